"""Hard negatives: for an anchor and one of its positives, the rows of other labels that
score nearly as high as the positive.

Scores are dot products of integer vectors. Several candidates share one wide integer: their
components, biased so that none is negative, stand in separate fields of it. One product
with an anchor's component then multiplies all of them, and the sum over all components
holds each candidate's score in its own field, exact to the last unit. Wide integers of up
to 53 bits are carried by floating-point numbers, which hold them exactly and for which
matrix products are fastest; wider ones are Python integers.

Anchors and candidates are packed into blocks. Every block of anchors meets every block of
candidates, and a task keeps only the best rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.vectors import scaled_integers
from riskframe.session import materialize

SCALE = 256
# Below this, the score of two vectors with up to 512 components fits 64 bits.
LARGEST = (1 << 27) - 1

# Bits of an integer that a double holds exactly, and of a Python integer with several fields.
DOUBLE_BITS = 53
WIDE_BITS = 1024

CANDIDATES_PER_BLOCK = 4096
ANCHORS_PER_BLOCK = 512
# Anchors whose best rows a task holds at a time; beyond that it passes them on and starts anew.
ANCHORS_HELD = 100_000

LOWEST = np.iinfo(np.int64).min


def packed_scores(candidates: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact dot products of all candidates (rows) with all anchors (columns)."""
    width = candidates.shape[1]
    bias = int(max(np.abs(candidates).max(), np.abs(anchors).max()))
    bits = (width * (2 * bias) ** 2).bit_length() or 1
    carrier = np.float64 if bits <= DOUBLE_BITS else object
    whole = np.int64 if bits <= DOUBLE_BITS else object
    fields = max(1, (DOUBLE_BITS if carrier is np.float64 else WIDE_BITS) // bits)
    biased = np.zeros((-(-len(candidates) // fields) * fields, width), np.int64)
    biased[: len(candidates)] = candidates + bias
    packed = sum(biased[i::fields].astype(whole) << i * bits for i in range(fields))
    products = (packed.astype(carrier) @ (anchors + bias).T.astype(carrier)).astype(whole)
    scores = np.empty((len(biased), len(anchors)), whole)
    for i in range(fields):
        scores[i::fields] = (products >> i * bits) & ((1 << bits) - 1)
    scores = scores[: len(candidates)]
    # What the bias has added to each product of components.
    scores -= (candidates.sum(axis=1).astype(whole) * bias)[:, None]
    scores -= (anchors.sum(axis=1).astype(whole) * bias + width * bias**2)[None]
    return scores.astype(np.int64)


class Best:
    """The ``k`` rows with the highest scores in each of ``slots``; of equal scores, the
    smaller ids."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.scores = np.full((slots, k), LOWEST)
        self.ids = np.zeros((slots, k), np.int64)

    def add(self, slot: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(slot):
            return
        touched = np.unique(slot)
        slot = np.concatenate([np.repeat(touched, self.k), slot])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -np.maximum(scores, LOWEST + 1), slot))
        slot, scores, ids = slot[order], scores[order], ids[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = rank < self.k
        self.scores[slot[kept], rank[kept]] = scores[kept]
        self.ids[slot[kept], rank[kept]] = ids[kept]


def in_blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """``rows`` written as blocks of up to ``size`` rows: each column becomes the bytes of all
    its values. Columns hold integers, packed integers, or arrays of one length."""

    def raw(column: pa.Array) -> bytes:
        if pa.types.is_binary(column.type):
            return b"".join(column.to_pylist())
        flat = column.flatten() if pa.types.is_list(column.type) else column
        return flat.to_numpy(zero_copy_only=False).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= size:
                table = pa.Table.from_batches(waiting)
                yield block(table.slice(0, size))
                waiting = table.slice(size).to_batches()
        if sum(b.num_rows for b in waiting):
            yield block(pa.Table.from_batches(waiting))

    def block(table: pa.Table) -> pa.RecordBatch:
        columns = [pa.array([raw(c.combine_chunks())], pa.binary()) for c in table.columns]
        return pa.RecordBatch.from_arrays(columns, table.schema.names)

    schema = T.StructType([T.StructField(c, T.BinaryType()) for c in rows.columns])
    return materialize(rows.mapInArrow(run, schema), name)


def best_rows(
    candidates: DataFrame,
    anchors: DataFrame,
    k: int,
    slots: int,
    choose: Callable[[dict[str, np.ndarray], dict[str, np.ndarray], np.ndarray, int], np.ndarray],
) -> DataFrame:
    """The best ``k`` candidates in each of an anchor's ``slots``, with their ``rank`` from 1.

    Both tables are in blocks. ``choose`` gets a block of each, all scores and the number of a
    slot, and tells which candidates may enter it.
    """

    def read(batch: pa.RecordBatch, row: int, side: str) -> dict[str, np.ndarray]:
        own = {n.removeprefix(side): batch.column(n)[row].as_buffer() for n in batch.schema.names if n.startswith(side)}
        kinds = {"components": "<i4"}
        return {name: np.frombuffer(data, kinds.get(name, "<i8")) for name, data in own.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[np.ndarray, Best]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                c, a = read(batch, row, "c_"), read(batch, row, "a_")
                key = a["id"].tobytes()
                if key not in held:
                    if len(held) * ANCHORS_PER_BLOCK >= ANCHORS_HELD:
                        yield from map(passed_on, held.values())
                        held.clear()
                    held[key] = a["id"], Best(len(a["id"]) * slots, k)
                best = held[key][1]
                whole = (part["components"].astype(np.int64).reshape(len(part["id"]), -1) for part in (c, a))
                scores = packed_scores(*whole)
                for slot in range(slots):
                    # What can't reach the best so far needn't be sorted.
                    fits = choose(c, a, scores, slot) & (scores >= best.scores[slot::slots, -1])
                    own, anchor = np.nonzero(fits)
                    best.add(anchor * slots + slot, scores[own, anchor], c["id"][own])
        yield from map(passed_on, held.values())

    def passed_on(own: tuple[np.ndarray, Best]) -> pa.RecordBatch:
        ids, best = own
        slot, rank = np.nonzero(best.scores > LOWEST)
        columns = [ids[slot // slots], slot % slots + 1, best.ids[slot, rank], best.scores[slot, rank]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["anchor_id", "slot", "id", "score"]
    # Blocks are few: one for thousands of rows. Spark broadcasts the anchors only if they are small.
    met = candidates.toDF(*(f"c_{c}" for c in candidates.columns)).crossJoin(
        anchors.toDF(*(f"a_{c}" for c in anchors.columns))
    )
    found = met.mapInArrow(run, ", ".join(f"{name} bigint" for name in names))
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = SCALE,
    vec_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """The best negatives for each positive of each row for which ``anchors`` holds.

    A row's score is the dot product with the anchor, of components times ``scale``, rounded
    down. Positives are the anchor's best ``positives`` other rows with its label (an integer).
    Negatives are the best ``negatives`` rows with other labels whose score lies within
    ``percent`` of the positive's, both ends included. Ties go to the smaller id. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id or label, and vectors that are null or hold null or non-finite
    components, take no part. A repeated row counts each time, but never as a positive for
    its own id; an anchor's id is used once. A positive with a negative score has no negatives.
    """
    low, high = percent
    chosen = vectors.select(
        F.col(vec_id).cast("bigint").alias("id"),
        F.col(label).cast("bigint").alias("label"),
        F.col(vector).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL")
    rows = materialize(scaled_integers(chosen, scale, LARGEST, "vector", ["id", "label", "anchor"]), "candidates")
    candidates = in_blocks(rows.select("id", "label", "components"), CANDIDATES_PER_BLOCK, "candidate-blocks")
    asked = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "components")).alias("own"))
    asked = materialize(asked.select("id", "own.*"), "anchors")

    def same_label(c: dict, a: dict, scores: np.ndarray, slot: int) -> np.ndarray:
        return (c["label"][:, None] == a["label"]) & (c["id"][:, None] != a["id"])

    def in_band(c: dict, a: dict, scores: np.ndarray, slot: int) -> np.ndarray:
        hundreds, rest = np.divmod(a["scores"].reshape(len(a["id"]), -1)[:, slot], 100)
        least, most = hundreds * low - (-rest * low // 100), hundreds * high + rest * high // 100
        # A missing positive, or one below zero, has no band.
        most = np.where(hundreds < 0, LOWEST, most)
        return (c["label"][:, None] != a["label"]) & (scores >= least) & (scores <= most)

    best = best_rows(candidates, in_blocks(asked, ANCHORS_PER_BLOCK, "anchor-blocks"), positives, 1, same_label)
    own = best.select("anchor_id", F.col("rank").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    own = materialize(own, "positives")
    ranked = F.sort_array(F.collect_list(F.struct("slot", "positive_score")))["positive_score"]
    padded = F.slice(F.concat(ranked, F.array_repeat(F.lit(-1).cast("bigint"), positives)), 1, positives)
    bands = own.groupBy(F.col("anchor_id").alias("id")).agg(padded.alias("scores"))
    blocks = in_blocks(asked.join(bands, "id"), ANCHORS_PER_BLOCK, "anchor-blocks")
    found = best_rows(candidates, blocks, negatives, positives, in_band)
    return found.join(own, ["anchor_id", "slot"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
