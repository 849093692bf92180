"""Documents that hold passages of a benchmark, found by the SimHash of their windows.

For every benchmark item, each run of as many word shingles in a document is a window.
Windows and items have a 64-bit fingerprint made of their shingles. An index over blocks
of bits finds every item within ``MAX_BITS`` of a window, and the exact similarity of the
two multisets of shingles decides. Case, punctuation and line breaks don't matter, in any
alphabet.

A text can hold a whole benchmark. So an item is only looked up in windows that hold one of
its rarer shingles: a similar window lacks few of an item's shingles, and of one more than
that at least one must be there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import (
    LOWER,
    WORD_BYTES,
    Texts,
    add_text_columns,
    numbered,
    span_hashes,
    window_hashes,
)

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# A window and an item with a similarity of 0.8 differ in about 10 of 64 bits, and in one
# case of 5,000 in more than this. Within it, one of 8 blocks differs in 2 bits at most.
MAX_BITS = 20
BLOCKS = 8
BYTE_VALUES = np.arange(256, dtype=np.uint8)
BITS = np.arange(64, dtype=np.uint64)

# Windows that are looked at together.
WINDOWS = 1 << 14

# Items that a task holds at a time. A larger benchmark takes more passes over the documents.
ITEMS_PER_PASS = 50_000

LEAKS = "leaks array<struct<item_id: bigint, similarity: double, passage: string>>"


def signs(hashes: np.ndarray) -> np.ndarray:
    """+1 for each of the 64 bits that is set and -1 for each that isn't."""
    return ((hashes[:, None] >> BITS) & np.uint64(1)).astype(np.int32) * 2 - 1


def pack(sums: np.ndarray) -> np.ndarray:
    """Fingerprints with a bit set where the sum of signs is positive."""
    return np.packbits(sums > 0, axis=-1, bitorder="little").view("<u8")[..., 0]


@cache
def letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point below 65,536: the code point in lower case, where that takes as
    many bytes, and whether it can be part of a word."""
    lower, word = np.arange(1 << 16), np.zeros(1 << 16, bool)
    for point in range(0x80, 1 << 16):
        small = chr(point).lower()
        if len(small) == 1 and (ord(small) < 0x800) == (point < 0x800) and ord(small) >= 0x80:
            lower[point] = ord(small)
        word[point] = category(chr(point))[0] in "LMN"
    return lower, word


def fold(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes in lower case, as many as before, and which of them belong to words."""
    data, lower_word = LOWER[data], WORD_BYTES[data]
    for lead, size in ((0xC0, 2), (0xE0, 3)):
        at = np.flatnonzero((data >= lead) & (data < lead + (0x20 if size == 2 else 0x10)))
        if not len(at):
            continue
        lower, word = letters()
        point = (data[at] - lead).astype(np.int64)
        for i in range(1, size):
            point = point << 6 | (data[at + i] & 0x3F)
        inside, point = word[point], lower[point]
        for i in range(size - 1, -1, -1):
            data[at + i] = (point & 0x3F | 0x80) if i else point | lead
            lower_word[at + i] = inside
            point = point >> 6
    return data, lower_word


class Items:
    """Benchmark items with the same number of words in a shingle, ready for lookups."""

    def __init__(self, ids: list[int | None], hashes: list[np.ndarray], size: int):
        self.ids, self.hashes, self.size = ids, hashes, size
        self.lengths = np.array([len(h) for h in hashes])
        # Shared shingles that an item's window has at least.
        self.needed = np.ceil(SIMILARITY * self.lengths - 1e-9).astype(np.int64)
        self.known, of_item = np.unique(np.concatenate(hashes), return_inverse=True)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known & np.uint64((1 << 20) - 1)] = True
        self.prints = pack(np.array([signs(h).sum(axis=0) for h in hashes]))
        # For each block and value of a byte: which items have a close byte there.
        own = self.prints.astype("<u8").view(np.uint8).reshape(-1, BLOCKS)
        self.close = [
            np.packbits(np.bitwise_count(BYTE_VALUES[:, None] ^ own[:, b]) <= MAX_BITS // BLOCKS, axis=1)
            for b in range(BLOCKS)
        ]
        # The shingles of each item, and the items of each shingle.
        self.of_item = np.split(of_item, np.cumsum(self.lengths)[:-1])
        order = np.argsort(of_item, kind="stable")
        self.holders = np.repeat(np.arange(len(ids)), self.lengths)[order]
        self.first_holder = np.searchsorted(of_item[order], np.arange(len(self.known) + 1))

    def places(self, shingles: np.ndarray) -> np.ndarray:
        """The place of each shingle among all that items have, or -1."""
        out = np.full(len(shingles), -1, np.int32)
        at = np.flatnonzero(self.maybe[shingles & np.uint64((1 << 20) - 1)])
        place = np.minimum(np.searchsorted(self.known, shingles[at]), len(self.known) - 1)
        found = self.known[place] == shingles[at]
        out[at[found]] = place[found]
        return out

    def near(self, prints: np.ndarray, item: int) -> tuple[np.ndarray, np.ndarray]:
        """Which windows are within ``MAX_BITS`` of an item, and their distances."""
        values = np.ascontiguousarray(prints, "<u8").view(np.uint8).reshape(-1, BLOCKS)
        found = np.zeros(len(prints), np.uint8)
        for block, close in enumerate(self.close):
            found |= close[values[:, block], item >> 3]
        window = np.flatnonzero(found & np.uint8(128 >> (item & 7)))
        distance = np.bitwise_count(prints[window] ^ self.prints[item])
        return window[distance <= MAX_BITS], distance[distance <= MAX_BITS]

    def search(self, shingles: np.ndarray, places: np.ndarray) -> dict[int, tuple[int, int, float]]:
        """Items found in one text, each with the first and last shingle of a window and
        its similarity. Of several windows the one with the closest fingerprint is taken,
        then the first. ``places`` tells which shingles the items have."""
        at = np.flatnonzero(places >= 0)
        at = at[np.argsort(places[at], kind="stable")]
        present, begins, counts = np.unique(places[at], return_index=True, return_counts=True)
        held = np.zeros(len(self.ids), np.int64)
        for part in np.array_split(present, 1 + len(present) // WINDOWS):
            sizes = self.first_holder[part + 1] - self.first_holder[part]
            skipped = np.repeat(self.first_holder[part] - np.cumsum(sizes) + sizes, sizes)
            held += np.bincount(self.holders[np.arange(sizes.sum()) + skipped], minlength=len(held))
        found: dict[int, tuple[int, int, float]] = {}
        for item in np.flatnonzero(held >= self.needed).tolist():
            own = self.of_item[item]
            # How often each of its shingles occurs in the text; the rarest come first.
            where = np.minimum(np.searchsorted(present, own), len(present) - 1)
            times = np.where(present[where] == own, counts[where], 0)
            rarest = np.argsort(times, kind="stable")[: self.lengths[item] - self.needed[item] + 1]
            rarest = np.unique(where[rarest[times[rarest] > 0]])
            anchors = np.sort(np.concatenate([at[begins[w] : begins[w] + counts[w]] for w in rarest.tolist()]))
            best = None
            for starts in self.starts(anchors, int(self.lengths[item]), len(shingles)):
                best = min(filter(None, (best, self.best_window(item, starts, shingles, places))), default=None)
            if best:
                found[item] = best[1], best[2], best[3]
        return found

    def starts(self, anchors: np.ndarray, length: int, n: int) -> Iterator[tuple[int, int]]:
        """Ranges of windows that hold one of ``anchors``, each of bounded size."""
        last = max(0, n - length)
        gaps = np.flatnonzero(np.diff(anchors) > length) + 1
        for own in np.split(anchors, gaps):
            first, end = max(0, int(own[0]) - length + 1), min(int(own[-1]), last) + 1
            for start in range(min(first, last), end, WINDOWS):
                yield start, min(start + WINDOWS, end)

    def best_window(
        self, item: int, starts: tuple[int, int], shingles: np.ndarray, places: np.ndarray
    ) -> tuple[int, int, int, float] | None:
        """Distance, first and last shingle and similarity of the closest of some windows."""
        length, (begin, end) = int(self.lengths[item]), starts
        near = slice(begin, min(end - 1 + length, len(shingles)))
        shared = np.concatenate([[0], np.cumsum(np.isin(places[near], self.of_item[item]))])
        first = np.arange(end - begin)
        last = np.minimum(first + length, len(shared) - 1)
        enough = shared[last] - shared[first] >= self.needed[item]
        first, last = first[enough], last[enough]
        if not len(first):
            return None
        sums = np.zeros((len(shared), 64), np.int32)
        np.cumsum(signs(shingles[near]), axis=0, out=sums[1:])
        window, distance = self.near(pack(sums[last] - sums[first]), item)
        for k in np.lexsort((window, distance)).tolist():
            a, b = begin + int(first[window[k]]), begin + int(last[window[k]])
            likeness = similarity(shingles[a:b], self.hashes[item])
            if likeness >= SIMILARITY:
                return int(distance[k]), a, b, likeness
        return None


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles over all shingles, repeats included."""
    values, own = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a = np.bincount(own[: len(a)], minlength=len(values))
    in_b = np.bincount(own[len(a) :], minlength=len(values))
    return float(np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum())


def split_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word, and the number of words before each text."""
    data, inside = fold(texts.data)
    starts, ends, first = texts.spans(inside)
    return span_hashes(data, starts, ends), starts, ends, first


def index_items(ids: list[int | None], texts: list[str | None]) -> list[Items]:
    """Items by the words of their shingles: 5, or all words of a shorter item. Items
    without words match nothing."""
    words, _, _, first = split_words(Texts(pa.array(texts, pa.string())))
    groups: dict[int, tuple[list, list]] = {}
    for item, start, end in zip(ids, first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end > start:
            size = min(SHINGLE_WORDS, end - start)
            own = groups.setdefault(size, ([], []))
            own[0].append(item)
            own[1].append(window_hashes(words[start:end], size))
    return [Items(*own, size) for size, own in groups.items()]


def find_leaks(texts: Texts, indexes: list[Items]) -> list[list[dict]]:
    """For each text, the items found in it."""
    words, starts, ends, first = split_words(texts)
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    for items in indexes:
        shingles = window_hashes(words, items.size)
        places = items.places(shingles)
        before = np.concatenate([[0], np.cumsum(places >= 0)])
        # The shingles of a text end where they would reach into the next.
        last = np.maximum(first[1:] - items.size + 1, first[:-1])
        hits = before[np.minimum(last, len(places))] - before[np.minimum(first[:-1], len(places))]
        for text in np.flatnonzero(hits >= max(1, SIMILARITY * items.lengths.min())).tolist():
            own = slice(first[text], last[text])
            for item, (a, b, likeness) in items.search(shingles[own], places[own]).items():
                begin, end = starts[first[text] + a], ends[first[text] + b + items.size - 2]
                passage = texts.data[begin:end].tobytes().decode()
                out[text].append({"item_id": items.ids[item], "similarity": likeness, "passage": passage})
    return out


def add_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items found in each text.

    A leak names the item, the similarity of the window found, and the passage. Of several
    windows that hold an item, the one with the closest fingerprint is named, then the first. Texts
    without any have an empty list, as have null and empty texts. Repeated items are all
    listed. The benchmark is read on the driver in passes of ``ITEMS_PER_PASS`` items.
    """
    items = benchmark.select(F.col(item_id).cast("bigint").alias("id"), F.col(item_text).alias("text"))
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    out = docs.drop("leaks")
    kept = [c for c in (docs.columns if keep is None else keep) if c != "leaks"]
    found = []
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number).collect()
        part.sort(key=lambda row: (row["id"] is None, row["id"], row["text"] or ""))
        ids, texts = [row["id"] for row in part], [row["text"] for row in part]

        def prepare(ids: list = ids, texts: list = texts) -> Callable[[Texts], list]:
            indexes = index_items(ids, texts)
            return lambda own: [find_leaks(own, indexes)]

        name = f"leaks of pass {number}"
        last = number == passes - 1
        columns = [*kept, *found] if last else [*out.columns]
        out = add_text_columns(out, prepare, LEAKS.replace("leaks", f"`{name}`", 1), text, columns)
        found.append(name)
    together = F.concat(*(out[f"`{name}`"] for name in found))
    return out.select(*(out[f"`{c}`"] for c in kept), together.alias("leaks"))


def drop_leaky(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold an item of ``benchmark``; all columns stay as
    they are."""
    own, names = numbered(docs)
    kept = add_leaks(own, benchmark, names[text]).where(F.size("leaks") == 0)
    return kept.select(*names.values()).toDF(*docs.columns)
