"""Toxicity of whole texts: a recurrent network scores all overlapping windows.

A text is as toxic as its worst window. Labels are per document, so training looks
for the windows that make a document toxic: at first those with the words and
character n-grams that labelled toxic documents hold more often than others, later
those that the network itself scores highest.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import WORD_BYTES, Texts, add_text_columns, numbered, span_hashes
from riskframe.llm.learning import Adam, character_grams
from riskframe.llm.recurrent import GRAM_SIZES, GRAM_SLOTS, Network, sigmoid

# Words of a window, and how far the next one starts; each word is in two windows.
WINDOW = 32
STRIDE = 16

# At most so many labelled documents of each class are learned from.
SAMPLE_PER_CLASS = 1000
ROUNDS = 3
EPOCHS = 4
BATCH = 128


class Windows:
    """The words of some texts and the overlapping windows over them.

    ``features`` describe the distinct words. ``words`` gives the distinct word at each
    place of each window, ``real`` is false where a window reaches past its text, and
    ``owners`` gives the text of each window. Texts without words have no window.
    """

    def __init__(self, texts: Texts):
        data = texts.lower()
        starts, ends, first = texts.spans(WORD_BYTES[data])
        hashes, example, own = np.unique(
            span_hashes(data, starts, ends), return_index=True, return_inverse=True
        )
        if len(hashes):
            words = starts[example], ends[example]
            grams, begins = character_grams(data, *words, GRAM_SIZES, GRAM_SLOTS)
            self.features = hashes, grams, begins
        counts = np.diff(first)
        windows = np.where(counts > 0, 1 + -(-np.maximum(counts - WINDOW, 0) // STRIDE), 0)
        self.owners = np.repeat(np.arange(len(texts)), windows)
        number = np.arange(len(self.owners)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = (first[self.owners] + STRIDE * number)[:, None] + np.arange(WINDOW)
        self.real = at < first[self.owners + 1][:, None]
        self.words = own[np.where(self.real, at, first[self.owners][:, None])]

    def scores(self, network: Network, texts: int) -> np.ndarray:
        """The highest logit of each text's windows; minus infinity without words."""
        worst = np.full(texts, -np.inf)
        if len(self.owners):
            inputs = network.embed(*self.features)
            logits = np.concatenate(
                [
                    network.logits(inputs, self.words[i : i + 4096], self.real[i : i + 4096])
                    for i in range(0, len(self.words), 4096)
                ]
            )
            np.maximum.at(worst, self.owners, logits)
        return worst


class ToxicityModel:
    """A trained network, and the logit from which on a text counts as toxic."""

    def __init__(self, network: Network, border: float):
        self.network, self.border = network, border

    def score(self, texts: Texts) -> np.ndarray:
        return sigmoid(Windows(texts).scores(self.network, len(texts)) - self.border)


def telling_windows(windows: Windows, labels: np.ndarray) -> np.ndarray:
    """A first guess at the toxicity of each window.

    A character n-gram counts by how much more often toxic texts hold it; a word counts
    as its best n-gram, and a window as the sum over its words.
    """
    _, grams, begins = windows.features
    sizes = np.diff(np.append(begins, len(grams)))
    held = np.ones((2, GRAM_SLOTS))
    cuts = np.flatnonzero(np.diff(windows.owners)) + 1
    for text in np.split(np.arange(len(windows.owners)), cuts):
        words = np.unique(windows.words[text])
        at = np.repeat(begins[words] - np.cumsum(sizes[words]) + sizes[words], sizes[words])
        held[labels[windows.owners[text[0]]], np.unique(grams[at + np.arange(len(at))])] += 1
    shares = held / (np.bincount(labels, minlength=2)[:, None] + 2)
    telling = np.maximum(np.log(shares[1] / shares[0]) - 1, 0)
    return np.where(windows.real, np.maximum.reduceat(telling[grams], begins)[windows.words], 0).sum(axis=1)


def train(texts: list[str], labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit a network to ``texts`` with ``labels`` 0 and 1."""
    network = Network(seed)
    windows = Windows(Texts(pa.array(texts, pa.string())))
    if not len(windows.owners) or labels.min() == labels.max():
        # Nothing to tell apart: every text scores far on the only side there is.
        return ToxicityModel(network, -10.0 if len(labels) and labels.min() == 1 else 10.0)
    random, adam = np.random.default_rng(seed), Adam(network.weights)
    guess = telling_windows(windows, labels)
    toxic = labels[windows.owners] > 0
    for _ in range(ROUNDS):
        order = np.lexsort((guess, windows.owners))
        last = np.append(np.flatnonzero(np.diff(windows.owners)), len(order) - 1)
        best = order[last]
        plain = np.flatnonzero(~toxic)
        plain = random.choice(plain, min(len(plain), 2 * len(best)), replace=False)
        chosen = np.concatenate([best, plain])
        for _ in range(EPOCHS):
            random.shuffle(chosen)
            for part in (chosen[i : i + BATCH] for i in range(0, len(chosen), BATCH)):
                step(network, adam, windows, part, toxic[part])
        inputs = network.embed(*windows.features)
        guess = np.concatenate(
            [
                network.logits(inputs, windows.words[i : i + 4096], windows.real[i : i + 4096])
                for i in range(0, len(toxic), 4096)
            ]
        )
    return ToxicityModel(network, best_border(windows.scores(network, len(labels)), labels))


def step(network: Network, adam: Adam, windows: Windows, part: np.ndarray, labels: np.ndarray) -> None:
    """Learn from some windows, describing only the words that they hold."""
    hashes, grams, begins = windows.features
    words, own = np.unique(windows.words[part], return_inverse=True)
    sizes = np.diff(np.append(begins, len(grams)))[words]
    starts = np.cumsum(sizes) - sizes
    at = np.repeat(begins[words] - starts, sizes) + np.arange(sizes.sum())
    features = hashes[words], grams[at], starts
    adam.step(network.gradients(features, own.reshape(len(part), WINDOW), windows.real[part], labels))


def best_border(scores: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap between scores that splits the labels with fewest errors."""
    order = np.argsort(scores)
    ranked = labels[order] > 0
    wrong = np.cumsum(ranked) + np.append(np.cumsum(~ranked[::-1])[::-1][1:], 0)
    cut = int(np.argmin(wrong[:-1])) if len(wrong) > 1 else 0
    low, high = scores[order[cut]], scores[order[min(cut + 1, len(order) - 1)]]
    return float((max(low, high - 8) + high) / 2) if np.isfinite(high) else 0.0


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic"
) -> ToxicityModel:
    """A model of ``labels`` (``doc_id`` and 0 or 1), trained on the driver.

    It learns from a bounded sample: of each class the ``SAMPLE_PER_CLASS`` ids that
    come first by hash. Rows with null in either column are left out; of several labels
    of a document the highest counts, of several texts the greatest.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
    known = known.groupBy(doc_id).agg(F.max(label).alias("label"))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64(doc_id), doc_id).limit(SAMPLE_PER_CLASS)
        chosen = part if chosen is None else chosen.union(part)
    own = docs.select(F.col(doc_id), F.col(text).alias("own text"))
    sample = own.join(F.broadcast(chosen), doc_id).groupBy(doc_id).agg(
        F.max("own text").alias("text"), F.max("label").alias("label")
    )
    rows = sorted(sample.collect())
    return train([row["text"] or "" for row in rows], np.array([row["label"] for row in rows], np.int64))


def add_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1; texts from 0.5 on count as toxic.

    Null texts and texts without words score 0.
    """

    def prepare() -> Callable[[Texts], list]:
        return lambda texts: [model.score(texts)]

    return add_text_columns(docs, prepare, "toxicity double", text, keep)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` without the rows that count as toxic; all columns stay as they are."""
    own, names = numbered(docs)
    kept = add_toxicity(own, model, names[text]).where("toxicity < 0.5")
    return kept.select(*names.values()).toDF(*docs.columns)
