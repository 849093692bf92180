"""The recurrent network's gradients, and toxicity on held-out texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from riskframe.llm import toxicity
from riskframe.llm.batches import Texts
from riskframe.llm.recurrent import Network, sigmoid
from tests.llm.rows import ODD, documents, prose

# Made-up insults: a stem with changing endings, so that the test texts hold unseen words.
INSULTS = ["snarkle" + end for end in ("", "s", "ing", "ed", "ly", "est", "ish", "ful", "ness", "able", "om", "ard")]


def labelled(start: int, n: int, insults: list[str]) -> tuple[list[str], list[int]]:
    texts, labels = [], []
    for i in range(start, start + n):
        words = prose(i, 40 + 13 * (i % 20)).split()
        if i % 3 == 0:
            words[(7 * i) % len(words)] = insults[i % len(insults)]
            words[(11 * i) % len(words)] = insults[(i + 1) % len(insults)]
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    return texts, labels


def test_gradients_match_differences():
    texts = Texts(pa.array([prose(i, 20 + i) for i in range(6)]))
    windows, network = toxicity.Windows(texts), Network(3)
    labels = np.arange(len(windows.owners)) % 2
    for name, values in network.weights.items():
        network.weights[name] = values.astype(np.float64)

    def loss() -> float:
        chance = sigmoid(network.logits(network.embed(*windows.features), windows.words, windows.real))
        return -np.log(np.where(labels == 1, chance, 1 - chance)).mean()

    gradients = network.gradients(windows.features, windows.words, windows.real, labels)
    random = np.random.default_rng(0)
    for name, gradient in gradients.items():
        rows, gradient = gradient if isinstance(gradient, tuple) else (None, gradient)
        at = tuple(random.integers(0, n) for n in gradient.shape)
        place = at if rows is None else (rows[at[0]], *at[1:])
        ends = []
        for change in (0.01, -0.02):
            network.weights[name][place] += change
            ends.append(loss())
        assert abs((ends[0] - ends[1]) / 0.02 - gradient[at]) < 2e-4, name


def test_held_out_texts_with_unseen_forms(spark):
    texts, labels = labelled(0, 240, INSULTS[:8])
    model = toxicity.train(texts, np.array(labels))
    unseen, truth = labelled(600, 90, INSULTS[8:])
    docs = documents(spark, [*unseen, *ODD], toxicity="replaced")
    scores = {r.doc_id: r.toxicity for r in toxicity.add_toxicity(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(t) for i, t in enumerate(truth)]) > 0.9
    assert all(0 <= s <= 1 for s in scores.values())
    assert [scores[len(unseen) + i] for i in (0, 1, 2, 4)] == [0.0] * 4
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}


def test_learning_from_odd_labels(spark):
    texts, labels = labelled(0, 60, INSULTS)
    docs = documents(spark, [*texts, None]).union(documents(spark, texts))
    rows = [*enumerate(labels), (0, None), (None, 1), (10**9, 1), (60, 0)]
    table = spark.createDataFrame(rows, "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(docs, table.union(table))
    assert toxicity.add_toxicity(docs, model).where("toxicity >= 0.5").count() > 0
    for few in (table.limit(0), table.where("toxic = 0")):
        model = toxicity.learn_toxicity(docs, few)
        assert toxicity.add_toxicity(docs, model).where("toxicity >= 0.5").count() == 0
