"""The language of every word of a text, by a linear-chain conditional random field.

A word speaks for a language by its character n-grams, framed so that affixes differ
from what stands inside, and by itself if it is in the lexicon. Learned transitions tell
how likely the next word is in another language. Forward-backward gives the probability
of each language for each word, also where languages are mixed. The language of a text is
the one with the highest sum of these over all words.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.batches import WORD_BYTES, Texts, add_text_columns, span_hashes
from riskframe.llm.learning import Adam, character_grams, sum_rows
from riskframe.session import materialize

SLOTS = 1 << 16
GRAM_SIZES = (2, 3, 4)

# Words are labelled in runs of this many, with neighbours on both sides for context: the
# chain forgets what lies farther away.
RUN = 56
CONTEXT = 4
LENGTH = RUN + 2 * CONTEXT

# At most so many labelled documents of each language are learned from, in so many made-up
# sequences that change the language at about one word in twenty.
SAMPLE_PER_LANGUAGE = 300
SEQUENCES = 4000
SWITCH = 0.05
EPOCHS = 3
BATCH = 100

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
LETTER_BYTES = WORD_BYTES.copy()
LETTER_BYTES[ord("0") : ord("9") + 1] = False

FIELDS = (
    "language string, language_share double, "
    "language_spans array<struct<language: string, start: int, length: int>>"
)


class Words:
    """The words of some texts: the number of each among the distinct ones, where they
    stand, and the slots of the distinct words' features."""

    def __init__(self, texts: Texts):
        data = texts.lower()
        self.starts, self.ends, self.first = texts.spans(LETTER_BYTES[data])
        hashes = span_hashes(data, self.starts, self.ends)
        distinct, example, self.own = np.unique(hashes, return_index=True, return_inverse=True)
        self.lexicon = (distinct % np.uint64(SLOTS)).astype(np.int64)
        self.grams, self.begins = self.lexicon, np.arange(len(distinct))
        if len(distinct):
            words = self.starts[example], self.ends[example]
            self.grams, self.begins = character_grams(data, *words, GRAM_SIZES, SLOTS)


class LanguageModel:
    """Weights of features and transitions for each of ``languages``."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        n = len(languages)
        self.weights = {
            "lexicon": np.zeros((SLOTS, n), np.float32),
            "grams": np.zeros((SLOTS, n), np.float32),
            "moves": np.zeros((n, n), np.float32),
        }

    def evidence(self, words: Words) -> np.ndarray:
        """How strongly each distinct word speaks for each language, at most 1."""
        out = self.weights["lexicon"][words.lexicon]
        out += np.add.reduceat(self.weights["grams"][words.grams], words.begins)
        return np.exp(np.maximum(out - out.max(axis=1, keepdims=True), -30))

    def chances(self, seen: np.ndarray, expected: np.ndarray | None = None) -> np.ndarray:
        """The probability of each language at each place.

        ``seen`` is the evidence, ``(length, sequences, languages)``. The expected number
        of each transition is added to ``expected``.
        """
        moves = np.exp(self.weights["moves"])
        forward, backward = np.empty_like(seen), np.ones_like(seen)
        state = seen[0]
        for t in range(len(seen)):
            state = state if t == 0 else (state @ moves) * seen[t]
            state = state / state.sum(axis=1, keepdims=True)
            forward[t] = state
        for t in range(len(seen) - 2, -1, -1):
            after = backward[t + 1] * seen[t + 1]
            if expected is not None:
                pairs = forward[t][:, :, None] * moves * after[:, None, :]
                expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            state = after @ moves.T
            backward[t] = state / state.sum(axis=1, keepdims=True)
        out = forward * backward
        return out / out.sum(axis=2, keepdims=True)

    def label(self, words: Words) -> np.ndarray:
        """The probability of each language for each word, ``(words, languages)``."""
        counts = np.diff(words.first)
        runs = -(-counts // RUN)
        number = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        begins = np.repeat(words.first[:-1], runs) + number * RUN
        at = begins + np.arange(-CONTEXT, RUN + CONTEXT)[:, None]
        inside = (at >= np.repeat(words.first[:-1], runs)) & (at < np.repeat(words.first[1:], runs))
        evidence = self.evidence(words)
        # Places beyond the text speak for no language.
        seen = np.concatenate([evidence, np.ones((1, len(self.languages)), np.float32)])
        own = np.where(inside, words.own[np.clip(at, 0, len(words.own) - 1)], len(evidence))
        chances = self.chances(seen[own])[CONTEXT:-CONTEXT].transpose(1, 0, 2)
        return chances[inside[CONTEXT:-CONTEXT].T]

    def describe(self, texts: Texts) -> list:
        """The values of ``FIELDS`` for each text."""
        names, shares, spans = [UNKNOWN] * len(texts), np.zeros(len(texts)), [[] for _ in range(len(texts))]
        words = Words(texts)
        if not len(words.own) or not self.languages:
            return [names, shares, spans]
        chances = self.label(words)
        filled = np.flatnonzero(np.diff(words.first))
        totals = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(chances, axis=0, dtype=np.float64)])
        begin, end = words.first[:-1][filled], words.first[1:][filled]
        main = (totals[end] - totals[begin]).argmax(axis=1)
        means = (totals[end, main] - totals[begin, main]) / (end - begin)
        best = chances.argmax(axis=1)
        owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
        changes = (best[1:] != best[:-1]) | (owner[1:] != owner[:-1])
        heads = np.concatenate([[0], np.flatnonzero(changes) + 1])
        tails = np.append(heads[1:], len(best)) - 1
        place = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
        start = place[words.starts[heads]] - place[texts.offsets[owner[heads]]]
        length = place[words.ends[tails]] - place[words.starts[heads]]
        source = texts.column.to_pylist()
        lettered = np.array([LETTER.search(text) is not None for text in source])
        for text, k, share in zip(filled.tolist(), main.tolist(), means.tolist(), strict=True):
            if lettered[text]:
                names[text], shares[text] = self.languages[k], min(max(share, 0.0), 1.0)
        for text, k, a, n in zip(*(x.tolist() for x in (owner[heads], best[heads], start, length)), strict=True):
            if lettered[text]:
                spans[text].append({"language": self.languages[k], "start": a, "length": n})
        return [names, shares, spans]


def train(texts: list[str], labels: list[str], seed: int = 0) -> LanguageModel:
    """Fit a model to ``texts``, each in the language that ``labels`` gives it.

    Sequences of words are put together from passages in random languages, so that the
    model also learns what a change of language looks like.
    """
    model = LanguageModel(sorted(set(labels)))
    words = Words(Texts(pa.array(texts, pa.string())))
    if not len(words.own):
        return LanguageModel([])
    random, adam = np.random.default_rng(seed), Adam(model.weights, rate=0.02)
    of_text = np.array([model.languages.index(label) for label in labels])
    language = np.repeat(of_text, np.diff(words.first))
    places = [np.flatnonzero(language == k) for k in range(len(model.languages))]
    spoken = np.array([k for k, own in enumerate(places) if len(own)])
    switch = random.random((LENGTH, SEQUENCES)) < SWITCH
    switch[0] = True
    truth = np.zeros((LENGTH, SEQUENCES), np.int64)
    drawn = np.zeros((LENGTH, SEQUENCES), np.int64)
    for t in range(LENGTH):
        fresh = np.flatnonzero(switch[t])
        if t:
            truth[t], drawn[t] = truth[t - 1], drawn[t - 1] + 1
        truth[t, fresh] = random.choice(spoken, len(fresh))
        drawn[t, fresh] = random.integers(0, 1 << 40, len(fresh))
    own = np.zeros_like(drawn)
    for k in spoken:
        own[truth == k] = words.own[places[k][drawn[truth == k] % len(places[k])]]
    sizes = np.diff(np.append(words.begins, len(words.grams)))
    identity = np.eye(len(model.languages), dtype=np.float32)
    for _ in range(EPOCHS):
        for batch in np.split(random.permutation(SEQUENCES), SEQUENCES // BATCH):
            expected = np.zeros_like(model.weights["moves"])
            seen, actual = own[:, batch], truth[:, batch]
            distinct, at = np.unique(seen, return_inverse=True)
            part = object.__new__(Words)
            part.lexicon, part.begins = words.lexicon[distinct], np.cumsum(sizes[distinct]) - sizes[distinct]
            offset = np.repeat(words.begins[distinct] - part.begins, sizes[distinct])
            part.grams = words.grams[offset + np.arange(len(offset))]
            chances = model.chances(model.evidence(part)[at.reshape(seen.shape)], expected)
            error = (chances - identity[actual]).reshape(-1, len(model.languages)) / BATCH
            error = sum_rows(at.ravel(), error)[1]
            np.add.at(expected, (actual[:-1].ravel(), actual[1:].ravel()), -1)
            adam.step(
                {
                    "lexicon": sum_rows(part.lexicon, error),
                    "grams": sum_rows(part.grams, np.repeat(error, sizes[distinct], axis=0)),
                    "moves": expected / BATCH,
                }
            )
    return model


def learn_languages(docs: DataFrame, language: str = "lang", text: str = "text") -> LanguageModel:
    """A model of the languages that ``docs`` name, trained on the driver.

    It learns from a bounded sample: of each language the ``SAMPLE_PER_LANGUAGE``
    different texts that come first by hash. Rows with null in either column are left out.
    """
    known = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    known = known.select(F.col(language).alias("label"), F.col(text).alias("text"))
    ranked = known.withColumn("order", F.xxhash64("text"))
    # Where each sample ends is found by hashes alone, so that only its texts are moved. Both
    # steps read the texts once, however many languages there are.
    place = F.row_number().over(Window.partitionBy("label").orderBy("order"))
    # Written, so that only the first of each task meet in the window of a language.
    different = materialize(ranked.select("label", "order").distinct(), "text-hashes")
    first = different.withColumn("place", place)
    ends = first.where(F.col("place") <= SAMPLE_PER_LANGUAGE).groupBy("label").agg(F.max("order").alias("last"))
    # Written, so that Spark sees how small it is and leaves the texts where they are.
    ends = materialize(ends, "language-samples")
    sample = ranked.join(ends, "label").where(F.col("order") <= F.col("last"))
    rows = sample.dropDuplicates(["label", "order"]).orderBy("label", "order").collect()
    return train([row["text"] for row in rows], [row["label"] for row in rows])


def add_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``language``, ``language_share`` and ``language_spans``.

    ``language`` is the text's main language and ``language_share`` the expected share of
    its words in it; ``language_spans`` lists runs of words in one language by start and
    length in characters. Null texts and texts without a letter are ``und`` with share 0.
    """

    def prepare() -> Callable[[Texts], list]:
        return model.describe

    return add_text_columns(docs, prepare, FIELDS, text, keep)
