"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles. Two fingerprints are linked if they differ in few bits, and linked
documents form a group, also through others between them.

Finding links: the 64 bits are cut into views. Fingerprints within ``max_bits`` of
each other differ in at most ``max_bits // views`` bits of at least one view, so
each view has a tree of its own with that small radius. A node of a tree holds a
vantage point and a distance; nearer fingerprints belong to one side, the others to
the far side. By the triangle inequality only fingerprints within the radius of the
border can have partners on both sides, and only these also visit the other side.
The leaves are shards that tasks search independently. Leaves that turn out too large are
cut again, from a sample of their own; what can't be cut is compared in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskframe.llm.batches import LOWER, WHITE_SPACE, Texts, add_text_columns, numbered
from riskframe.operators.graph import connected_components
from riskframe.session import materialize

HASH_SEED = 42
VIEWS = 3
# Fingerprints that a leaf should hold, and how many a tree is planned on: a
# bounded sample, which decides where to cut but not what is compared.
LEAF_ROWS = 2000
SAMPLE_ROWS = 50_000
# A cut must leave each side with less than this share of a node's fingerprints.
WORST_SIDE = 0.9
# Leaves with more rows are cut again by as many levels of cuts, planned on about so many
# of the leaf's rows.
LARGEST_LEAF = 50_000
LEVELS = 4
PLANNED_ROWS = 4000
# A border that no fingerprint lies beyond.
UNCUT = 128


def fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    """The unsigned 64-bit fingerprint of each text; 0 for a text without words."""
    white = WHITE_SPACE[texts.data]
    starts, ends, first = texts.spans(~white)
    counts = np.diff(first)
    out = np.zeros(len(texts), np.uint64)
    if not len(starts):
        return out
    # One space after each word, whatever stood there.
    kept = ~white
    after = ends[ends < len(white)]
    kept[after] = True
    place = np.zeros(len(white) + 1, np.int64)
    np.cumsum(kept, out=place[1:])
    clean = np.where(white, np.uint8(0x20), LOWER[texts.data])[kept].tobytes()
    # The first and last word of each shingle; a short text is one shingle.
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], shingles)
    last = np.minimum(at + shingle_words, np.repeat(first[1:], shingles)) - 1
    cuts = map(slice, place[starts[at]].tolist(), place[ends[last]].tolist())
    digests = map(xxh64_intdigest, map(clean.__getitem__, cuts), repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.uint64, len(at))
    full = counts > 0
    out[full] = majority(hashes, begins[:-1][full], shingles[full])
    return out


def majority(hashes: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of ``hashes``, a word of the bits set in over half of them.

    Eight counters share a 64-bit word, one byte each, so runs are summed in blocks
    of at most 255 hashes.
    """
    blocks = -(-sizes // 255)
    of_run = np.concatenate([[0], np.cumsum(blocks)])
    within = np.arange(of_run[-1]) - np.repeat(of_run[:-1], blocks)
    at = np.repeat(begins, blocks) + 255 * within
    out = np.zeros(len(sizes), np.uint64)
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, at).astype("<u8").view(np.uint8).reshape(-1, 8)
        counts = np.add.reduceat(sums, of_run[:-1], axis=0, dtype=np.int64)
        for byte in range(8):
            bit = (2 * counts[:, byte] > sizes).astype(np.uint64)
            out |= bit << np.uint64(8 * byte + shift)
    return out


def add_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``fingerprint``, a bigint holding the 64 bits."""

    def prepare() -> Callable[[Texts], list]:
        return lambda texts: [fingerprints(texts, shingle_words).view(np.int64)]

    return add_text_columns(docs, prepare, "fingerprint bigint", text, keep)


def view_distances(values: np.ndarray, vantage: np.uint64, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((values ^ vantage) & mask).astype(np.int64)


def find_cut(
    sample: np.ndarray, lives: np.ndarray, mask: np.uint64, radius: int, random: np.random.Generator
) -> tuple[np.uint64, int] | None:
    """The vantage point and border that cut ``sample`` best, or None if none does so well enough.

    Rows near the border go to both sides: to the far one all, to the near one those that
    only visit.
    """
    best = (WORST_SIDE, np.uint64(0), 0)
    for vantage in random.choice(sample, 4):
        distance = view_distances(sample, vantage, mask)
        living = np.cumsum(np.bincount(distance[lives], minlength=65 + radius)) / len(sample)
        within = np.cumsum(np.bincount(distance, minlength=65 + radius)) / len(sample)
        near = living[:65] + (within - living)[radius:]
        beyond = np.concatenate([np.zeros(radius), within])[:65]
        worst = np.maximum(near, 1 - beyond)
        border = int(np.argmin(worst))
        best = min(best, (float(worst[border]), vantage, border))
    return best[1:] if best[0] < WORST_SIDE else None


class VantageTree:
    """Cuts of one view's fingerprints by distance from vantage points.

    ``nodes`` holds ``(vantage, border, near, far)`` for a cut and None for a leaf.
    """

    def __init__(self, sample: np.ndarray, mask: int, radius: int, leaf_rows: float, seed: int):
        self.mask = np.uint64(mask)
        self.radius = radius
        self.nodes: list[tuple[np.uint64, int, int, int] | None] = []
        self.random = np.random.default_rng(seed)
        self.grow(sample, leaf_rows)

    def grow(self, sample: np.ndarray, leaf_rows: float) -> int:
        node = len(self.nodes)
        self.nodes.append(None)
        large, lives = len(sample) > max(leaf_rows, 8), np.ones(len(sample), bool)
        cut = find_cut(sample, lives, self.mask, self.radius, self.random) if large else None
        if cut:
            vantage, border = cut
            distance = view_distances(sample, vantage, self.mask)
            near_node = self.grow(sample[distance <= border], leaf_rows)
            far_node = self.grow(sample[distance > border], leaf_rows)
            self.nodes[node] = (vantage, border, near_node, far_node)
        return node

    def route(self, values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each leaf reached: its number, the rows there, and which live there.

        Every row lives in one leaf. It visits the leaves where one living there
        could be within the radius, once for each pair of rows at least.
        """
        stack = [(0, np.arange(len(values)), np.ones(len(values), bool))]
        while stack:
            node, rows, lives = stack.pop()
            if not len(rows):
                continue
            if self.nodes[node] is None:
                yield node, rows, lives
                continue
            vantage, border, near_node, far_node = self.nodes[node]
            distance = view_distances(values[rows], vantage, self.mask)
            near = distance <= border
            to_near = near | (~lives & (distance <= border + self.radius))
            to_far = distance > border - self.radius
            stack.append((near_node, rows[to_near], lives[to_near]))
            stack.append((far_node, rows[to_far], (lives & ~near)[to_far]))


def views(count: int) -> list[int]:
    """Masks that cut 64 bits into ``count`` parts."""
    cuts = [64 * i // count for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def leaf_links(values: np.ndarray, lives: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within ``max_bits`` of each other in one leaf.

    Returns fingerprints and the smallest fingerprint of their group, leaving out
    pairs of equal ones: no more links than fingerprints, however dense the leaf.
    Rows are ordered by distance from a vantage point, so that a row is compared
    only with the rings in reach.
    """
    distance = np.bitwise_count(values ^ values[0]).astype(np.int64)
    order = np.lexsort((values, distance))
    values, lives, distance = values[order], lives[order], distance[order]
    group = np.arange(len(values))
    living = np.flatnonzero(lives)
    rings = np.searchsorted(distance, np.arange(66 + 2 * max_bits) - max_bits)
    step = max(1, (4 << 20) // len(values))
    for ring in np.unique(distance[living]):
        low, high = rings[ring], rings[ring + 2 * max_bits + 1]
        rows = living[distance[living] == ring]
        for block in (rows[i : i + step] for i in range(0, len(rows), step)):
            close = np.bitwise_count(values[block, None] ^ values[None, low:high]) <= max_bits
            for k in np.flatnonzero(close.sum(axis=1) > 1):
                groups = group[low:high][close[k]]
                smallest = groups.min()
                if groups.max() != smallest:
                    group[np.isin(group, groups)] = smallest
    signed = values.view(np.int64)
    least = np.full(len(values), np.iinfo(np.int64).max)
    np.minimum.at(least, group, signed)
    linked = least[group] != signed
    return signed[linked], least[group][linked]


def plan_cuts(sample: np.ndarray, lives: np.ndarray, mask: int, radius: int) -> list[dict]:
    """Cuts of one leaf in heap order: those of node n are at 2n and 2n + 1, counted from 1.

    Empty if the leaf can't be cut. A node that can't has all its rows on the near side.
    """
    random = np.random.default_rng(len(sample))
    nodes, cuts = {1: (sample, lives)}, []
    for node in range(1, 1 << LEVELS):
        own, lives = nodes[node]
        cut = find_cut(own, lives, np.uint64(mask), radius, random) if len(own) > 8 else None
        vantage, border = cut or (np.uint64(0), UNCUT)
        distance = view_distances(own, vantage, np.uint64(mask))
        near, far = distance <= border, distance > border - radius
        near_side = near | (~lives & (distance <= border + radius))
        nodes[2 * node] = own[near_side], lives[near_side]
        nodes[2 * node + 1] = own[far], (lives & ~near)[far]
        cuts.append({"vantage": int(vantage.view(np.int64)), "border": border})
    return cuts if cuts[0]["border"] != UNCUT else []


def cut_again(rows: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """``rows`` dealt to new leaves by the ``cuts`` of their leaf, like ``VantageTree.route`` does."""
    mask = F.array(*(F.lit(int(np.uint64(m).view(np.int64))) for m in masks))[F.col("view")]
    rows = rows.withColumn("node", F.lit(1))
    node, lives = F.col("node"), F.col("lives")
    for _ in range(LEVELS):
        cut = F.element_at("cuts", node)
        distance = F.bit_count(F.col("fingerprint").bitwiseXOR(cut["vantage"]).bitwiseAND(mask))
        near = distance <= cut["border"]
        to_near = near | (~lives & (distance <= cut["border"] + radius))
        to_far = distance > cut["border"] - radius
        sides = F.array(
            F.when(to_near, F.struct((2 * node).alias("node"), lives.alias("lives"))),
            F.when(to_far, F.struct((2 * node + 1).alias("node"), (lives & ~near).alias("lives"))),
        )
        rows = rows.select("view", "leaf", "fingerprint", "cuts", F.inline(F.filter(sides, F.isnotnull)))
    return rows.select("view", F.xxhash64("leaf", "node").alias("leaf"), "fingerprint", "lives")


def compare_in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` of leaves with ``n`` rows dealt to new leaves, one for each pair of blocks."""
    blocks = F.ceil(F.col("n") / (LARGEST_LEAF // 2))
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), blocks - 1), lambda block: block != own)
    pairs = rows.select("*", own.alias("own"), F.explode(others).alias("other"))
    leaf = F.xxhash64("leaf", F.least("own", "other"), F.greatest("own", "other"))
    return pairs.select("view", leaf.alias("leaf"), "fingerprint", "lives")


def bound_leaves(rows: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """``rows`` (view, leaf, fingerprint, lives) with leaves of about ``LARGEST_LEAF`` rows at most.

    New leaves are numbered by hashes. Should two get the same number, they are compared
    as one, which finds the same links.
    """

    def plan(table: pa.Table) -> pa.Table:
        table = table.sort_by("fingerprint")
        sample, lives = table.column("fingerprint").to_numpy().view(np.uint64), table.column("lives").to_numpy()
        cuts = plan_cuts(sample, lives, masks[table.column("view")[0].as_py()], radius)
        own = [(table.column("leaf")[0].as_py(), cuts)] if cuts else []
        kind = pa.list_(pa.struct([("vantage", pa.int64()), ("border", pa.int32())]))
        return pa.table([pa.array([a for a, _ in own], pa.int64()), pa.array([b for _, b in own], kind)], ["leaf", "cuts"])

    done = []
    while True:
        rows = materialize(rows, "leaves")
        large = rows.groupBy("leaf").agg(F.count("*").alias("n"), F.bool_or("lives").alias("lived in"))
        large = large.where(F.col("n") > LARGEST_LEAF)
        large = materialize(large, "large-leaves")
        if large.isEmpty():
            return reduce(DataFrame.union, done, rows)
        done.append(rows.join(large, "leaf", "left_anti").select(rows.columns))
        # Where no row lives, there is nothing to find.
        crowded = rows.join(large.where("`lived in`"), "leaf")
        chance = F.pmod(F.xxhash64("fingerprint", "leaf"), F.lit(1 << 30)) / (1 << 30)
        sample = crowded.where(chance < PLANNED_ROWS / F.col("n"))
        cuts = sample.select(rows.columns).groupBy("leaf").applyInArrow(
            plan, "leaf bigint, cuts array<struct<vantage: bigint, border: int>>"
        )
        cuts = materialize(cuts, "cuts")
        done.append(compare_in_blocks(crowded.join(cuts, "leaf", "left_anti")))
        rows = cut_again(crowded.join(cuts, "leaf"), masks, radius)


def similar_fingerprints(distinct: DataFrame, max_bits: int = 4, count: int | None = None) -> DataFrame:
    """Links ``(a, b)`` that join all of ``distinct`` within ``max_bits`` of each other.

    ``distinct`` has one row per ``fingerprint``. Of a group in which all are linked
    to others, directly or not, enough links are returned to hold it together.
    """
    count = distinct.count() if count is None else count
    share = min(1.0, SAMPLE_ROWS / max(count, 1))
    picked = F.pmod(F.xxhash64("fingerprint", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * share)
    sample = distinct.where(picked).select("fingerprint").toPandas()["fingerprint"]
    values = np.sort(sample.to_numpy(np.int64)).view(np.uint64)
    masks = views(min(VIEWS, max_bits + 1))
    radius = max_bits // len(masks)
    trees = [VantageTree(values, mask, radius, LEAF_ROWS * share, seed) for seed, mask in enumerate(masks)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            for view, tree in enumerate(trees):
                for leaf, rows, lives in tree.route(own.view(np.uint64)):
                    columns = {
                        "view": np.full(len(rows), view, np.int32),
                        "leaf": np.full(len(rows), leaf * len(trees) + view),
                        "fingerprint": own[rows],
                        "lives": lives,
                    }
                    yield pa.RecordBatch.from_pydict(columns)

    def search(table: pa.Table) -> pa.Table:
        own = table.column("fingerprint").to_numpy().view(np.uint64)
        a, b = leaf_links(own, table.column("lives").to_numpy(), max_bits)
        return pa.table({"a": a, "b": b})

    fields = "view int, leaf bigint, fingerprint bigint, lives boolean"
    shards = bound_leaves(distinct.select("fingerprint").mapInArrow(deal, fields), masks, radius)
    return shards.groupBy("leaf").applyInArrow(search, "a bigint, b bigint")


def group_fingerprints(prints: DataFrame, max_bits: int, doc_id: str) -> DataFrame:
    """For each ``fingerprint`` of ``prints``: ``component_id``, the smallest ``doc_id`` of
    its group, and ``first``, whether it is the one fingerprint that stands for the group:
    that of the smallest id."""
    distinct = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("lowest"))
    distinct = materialize(distinct, "distinct-fingerprints")
    groups = connected_components(similar_fingerprints(distinct, max_bits))
    joined = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
    root = F.coalesce("component", "fingerprint")
    rooted = materialize(joined.select("fingerprint", "lowest", root.alias("root")), "rooted")
    order = F.struct(F.col("lowest").isNull(), "lowest", "fingerprint")
    leaders = rooted.groupBy("root").agg(F.min(order).alias("leader"))
    first = F.col("fingerprint") == F.col("leader.fingerprint")
    out = rooted.join(leaders, "root")
    out = out.select("fingerprint", F.col("leader.lowest").alias("component_id"), first.alias("first"))
    return materialize(out, "components")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` of the row's group. Texts without
    words (null and empty ones too) have fingerprint 0 and are linked like others.
    Repeated rows come back as often as they came. Null ids don't count for the
    smallest; a group of them alone has a null ``component_id``.
    """
    prints = materialize(add_fingerprints(docs, shingle_words, text, [doc_id]), "fingerprints")
    groups = group_fingerprints(prints, max_bits, doc_id)
    return prints.join(groups, "fingerprint").select(doc_id, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that of the smallest ``doc_id``.

    Of rows with that id and the same fingerprint one is kept; all columns stay as they are.
    """
    own, names = numbered(docs)
    prints = materialize(add_fingerprints(own, shingle_words, names[text]), "fingerprints")
    groups = group_fingerprints(prints, max_bits, names[doc_id]).where("first")
    groups = groups.select(F.col("fingerprint").alias("own print"), "component_id")
    # Joined by id too, so that the copies of one text are spread over tasks.
    same_id = F.col(names[doc_id]).eqNullSafe(F.col("component_id"))
    kept = prints.join(groups, (F.col("fingerprint") == F.col("own print")) & same_id)
    kept = kept.dropDuplicates(["fingerprint", names[doc_id]])
    return kept.select(*names.values()).toDF(*docs.columns)
