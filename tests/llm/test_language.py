"""Languages of words and texts, on made-up languages with endings of their own."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from riskframe.llm import language
from riskframe.llm.batches import Texts
from riskframe.llm.language import LanguageModel, train
from tests.llm.rows import ODD, documents

ENDINGS = {"aa": ["ilo", "anta", "ero"], "bb": ["ung", "schen", "keit"], "cc": ["eaux", "ique", "ons"]}


def speech(name: str, seed: int, n: int) -> str:
    draw = random.Random(f"{name}{seed}")
    return " ".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") + draw.choice(ENDINGS[name]) for _ in range(n))


def model() -> LanguageModel:
    pairs = [(speech(name, i, 60), name) for name in ENDINGS for i in range(40)]
    return train([t for t, _ in pairs], [name for _, name in pairs])


def test_chances_match_a_sum_over_all_paths():
    own = LanguageModel(["aa", "bb", "cc"])
    draw = np.random.default_rng(1)
    own.weights["moves"] = draw.standard_normal((3, 3))
    seen = draw.random((5, 2, 3)) + 0.1
    expected, moves = np.zeros((3, 3)), np.exp(own.weights["moves"])
    totals, pairs = np.zeros((5, 2, 3)), np.zeros((3, 3))
    for k in range(2):
        weights = {}
        for path in itertools.product(range(3), repeat=5):
            weight = np.prod([seen[t, k, s] for t, s in enumerate(path)])
            weights[path] = weight * np.prod([moves[a, b] for a, b in itertools.pairwise(path)])
        for path, weight in weights.items():
            for t, s in enumerate(path):
                totals[t, k, s] += weight / sum(weights.values())
            for pair in itertools.pairwise(path):
                pairs[pair] += weight / sum(weights.values())
    np.testing.assert_allclose(own.chances(seen, expected), totals, atol=1e-9)
    np.testing.assert_allclose(expected, pairs, atol=1e-9)


def test_mixed_texts_are_labelled_by_word(spark):
    texts = [speech("aa", 900, 30), f"{speech('bb', 901, 25)} {speech('cc', 902, 40)}. {speech('bb', 903, 30)}"]
    rows = language.add_language(documents(spark, [*texts, *ODD]), model()).orderBy("doc_id").collect()
    assert [r.language for r in rows[:2]] == ["aa", "bb"]
    spans = rows[1].language_spans
    assert [s.language for s in spans] == ["bb", "cc", "bb"]
    middle = texts[1][spans[1].start : spans[1].start + spans[1].length]
    assert abs(len(middle) - len(speech("cc", 902, 40))) < 15
    assert [(rows[2 + i].language, rows[2 + i].language_share) for i in (0, 1, 2, 4)] == [("und", 0.0)] * 4
    assert all(0 <= r.language_share <= 1 for r in rows)


def test_language_is_that_of_most_words_whatever_stands_at_the_ends():
    page = " ".join([speech("aa", 910, 25), speech("bb", 911, 2000), speech("aa", 912, 25)])
    names, shares, _ = model().describe(Texts(pa.array([page])))
    assert names == ["bb"] and shares[0] > 0.9


def test_learning_from_few_rows(spark):
    docs = spark.createDataFrame(
        [(speech("aa", 1, 50), "aa"), (speech("aa", 2, 50), None), (None, "bb"), (speech("cc", 1, 50), "cc")],
        "text string, lang string",
    )
    assert language.learn_languages(docs).languages == ["aa", "cc"]
    nothing = language.learn_languages(docs.limit(0))
    assert [r.language for r in language.add_language(docs, nothing).collect()] == ["und"] * 4
