"""Token counts of documents that are edited, without encoding them anew.

A document is kept as its pre-tokens, the pieces that the tokenizer encodes on their own,
in the leaves of a tree that sums characters and tokens. An edit finds its place by the
sums of characters, splits the text around it until old and new borders of pre-tokens
meet again, encodes the pieces that are new, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import ROWS

# How the byte-level vocabularies split a text.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPLIT = regex.compile(PATTERN)

# Whether a piece ends where it does depends on at most so many characters after it.
CONTEXT = 2

LEAF_PIECES = 64
KNOWN_PIECES = 300_000


class Counter:
    """The number of tokens of pre-tokens, by a vocabulary of ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, int] = {}

    def __call__(self, piece: str) -> int:
        count = self.known.get(piece)
        if count is None:
            if len(self.known) > KNOWN_PIECES:
                self.known.clear()
            count = self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return count


@lru_cache(2)
def counter(path: str) -> Counter:
    return Counter(path)


class TokenTree:
    """The pre-tokens of one text under sums of their characters and tokens.

    Node 1 is the root, and node ``i`` has the children ``2 * i`` and ``2 * i + 1``; the
    leaves are the second half of the nodes.
    """

    def __init__(self, text: str, count: Counter):
        self.count = count
        self.encoded = 0
        self.build(SPLIT.findall(text))

    def build(self, pieces: list[str]) -> None:
        self.width = 1 << max(0, (len(pieces) - 1) // LEAF_PIECES).bit_length()
        self.leaves = [pieces[i * LEAF_PIECES : (i + 1) * LEAF_PIECES] for i in range(self.width)]
        self.chars = [0] * (2 * self.width)
        self.tokens = [0] * (2 * self.width)
        for leaf, own in enumerate(self.leaves):
            self.chars[self.width + leaf] = sum(map(len, own))
            self.tokens[self.width + leaf] = sum(map(self.count, own))
        for node in range(self.width - 1, 0, -1):
            self.sum_up(node)

    def sum_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def edit(self, start: int, deleted: int, inserted: str) -> None:
        """Replace ``deleted`` characters from ``start`` on by ``inserted``.

        Places beyond the text count as its end.
        """
        start = min(max(start, 0), self.chars[1])
        end = min(start + max(deleted, 0), self.chars[1])
        first, begin = self.find(max(0, start - CONTEXT))
        while begin > start - CONTEXT and begin > 0:
            first, begin = self.find(begin - 1)
        last, pieces = first, list(self.leaves[first])
        # Pieces that end well before the edit stay, and so does what follows a common border.
        kept, at = 0, begin
        while kept < len(pieces) and at + len(pieces[kept]) + CONTEXT <= start:
            at += len(pieces[kept])
            kept += 1
        while True:
            old = "".join(pieces[kept:])
            new = old[: start - at] + inserted + old[end - at :] if at + len(old) >= end else None
            whole = last == self.width - 1
            split = None if new is None else self.split(new, pieces[kept:], start - at + len(inserted), end - at, whole)
            if split:
                break
            last += 1
            pieces += self.leaves[last]
        fresh, rest = split
        self.encoded += len(fresh)
        self.leaves[first] = pieces[:kept] + fresh + pieces[len(pieces) - rest :]
        for leaf in range(first + 1, last + 1):
            self.leaves[leaf] = []
        if len(self.leaves[first]) > 8 * LEAF_PIECES:
            self.build([piece for own in self.leaves for piece in own])
            return
        for leaf in range(first, last + 1):
            self.chars[self.width + leaf] = sum(map(len, self.leaves[leaf]))
            self.tokens[self.width + leaf] = sum(map(self.count, self.leaves[leaf]))
        low, high = self.width + first, self.width + last
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                self.sum_up(node)

    @staticmethod
    def split(text: str, old: list[str], edited: int, end: int, whole: bool) -> tuple[list[str], int] | None:
        """The new pieces of ``text`` up to a border that it shares with the ``old`` pieces,
        and the number of old pieces after it.

        The edit ends at ``edited`` in the new text and at ``end`` in the old. None if there
        is no such border, unless ``text`` reaches to the end of the ``whole`` document.
        """
        borders, at = {}, 0
        for number, piece in enumerate(old):
            if at >= end:
                borders[at - end + edited] = len(old) - number
            at += len(piece)
        fresh = []
        for match in SPLIT.finditer(text):
            if match.start() in borders and match.start() >= edited:
                return fresh, borders[match.start()]
            if not whole and match.end() + CONTEXT > len(text):
                return None
            fresh.append(match[0])
        return (fresh, 0) if whole else None

    def text(self) -> str:
        return "".join(piece for own in self.leaves for piece in own)


def count_edited(
    docs: DataFrame,
    edits: DataFrame,
    ranks: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``doc_id``, ``tokens_before``, ``tokens``, ``edits`` and ``pieces_encoded`` per document.

    ``edits`` has ``doc_id``, ``seq`` (their order), ``start`` and ``deleted`` (characters of
    the text as the edits before have left it) and ``inserted``. Null texts count as empty,
    null places as 0. Several rows of a document count as one, with the greatest text. Edits
    of unknown documents and rows without an id are left out.

    ``ranks`` is the path of a byte-level vocabulary, readable on every executor; by default
    ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``. Documents and edits are dealt out by id
    and sorted, so a task holds one document at a time, however many edits it has.
    """
    none = F.lit(None)
    rows = docs.select(
        F.col(doc_id).alias("id"), none.cast("bigint").alias("seq"), none.cast("bigint").alias("start"),
        none.cast("bigint").alias("deleted"), F.coalesce(text, F.lit("")).alias("text"), F.lit(0).alias("kind"),
    )
    changes = edits.select(
        F.col(doc_id).alias("id"), "seq", F.coalesce("start", F.lit(0)).cast("bigint"),
        F.coalesce("deleted", F.lit(0)).cast("bigint"), F.coalesce("inserted", F.lit("")), F.lit(1),
    )
    log = rows.union(changes).where("id IS NOT NULL").repartition("id")
    log = log.sortWithinPartitions("id", "kind", "seq", F.desc("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {kind}, tokens_before bigint, tokens bigint, edits bigint, pieces_encoded bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        tree, own, done = None, [None, 0, 0, 0, 0], []

        def close() -> None:
            if tree:
                done.append([*own[:2], tree.tokens[1], own[3], tree.encoded])

        def flush() -> pa.RecordBatch:
            names = [doc_id, "tokens_before", "tokens", "edits", "pieces_encoded"]
            types = [id_type, *[pa.int64()] * 4]
            columns = zip(*done, strict=True) if done else [[]] * 5
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
            done.clear()
            return out

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("id").type
            for start in range(0, batch.num_rows, ROWS):
                for row in batch.slice(start, ROWS).to_pylist():
                    if row["id"] != own[0]:
                        close()
                        tree, own = None, [row["id"], 0, 0, 0, 0]
                        if row["kind"] == 0:
                            tree = TokenTree(row["text"], count)
                            own[1] = tree.tokens[1]
                    elif row["kind"] == 1 and tree:
                        tree.edit(row["start"], row["deleted"], row["text"])
                        own[3] += 1
                yield flush()
        close()
        if done:
            yield flush()

    return log.mapInArrow(run, schema)
