"""Groups of near-duplicate vectors with equal labels.

Equal vectors are first counted as one. The vectors of a label then form a region, which one
task searches by a graph (``vector_graph``). Regions with too many vectors are cut. Where the
vectors form clusters, each goes to the part with the nearest centre, and also to other parts
if the border is so near that a partner could lie beyond it. Where they don't, nearly all
vectors would lie near borders; such a region is cut into blocks by hash, and a part holds
two blocks. So no link is lost by cutting, and each is counted in one part only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.vector_graph import SEARCHES, similar_rows
from riskframe.llm.vectors import map_batches, pack, unpack, whole_vectors
from riskframe.operators.graph import connected_components
from riskframe.session import materialize

SIMILARITY = 0.98

# Vectors that one task searches at a time, about.
REGION_ROWS = 4000

# Vectors on which the cuts of one region are planned, and parts that it is cut into at most.
SAMPLE_ROWS = 2000
CENTRES = 16

# Centres are used if the largest part has at most this share of the region's vectors, and a
# vector goes to no more parts than this on average.
LARGEST_PART = 0.6
PARTS_EACH = 2.0

# One vector in so many is also compared with its whole region, to measure what is found.
AUDIT_EVERY = 32

REGION = "region string, visits array<bigint>, part array<bigint>, block int, other int"


def visited(unit: np.ndarray, centres: np.ndarray, margin: float) -> np.ndarray:
    """Which parts each vector goes to: a line for each vector, a column for each centre.

    Two vectors at most twice ``margin`` apart share a part: if they are nearest to different
    centres, one of them is within ``margin`` of the border between these.
    """
    squares = (centres**2).sum(axis=1) - 2 * unit @ centres.T
    home = squares.argmin(axis=1)
    apart = np.linalg.norm(centres[home][:, None] - centres, axis=2)
    return squares - squares.min(axis=1, keepdims=True) <= 2 * margin * apart + 1e-9


def plan_cut(unit: np.ndarray, parts: int, margin: float) -> np.ndarray | None:
    """Centres that cut a region like the sample ``unit``, or None if it can't be cut by them."""
    centres = unit[:: max(1, len(unit) // parts)][:parts]
    for _ in range(8):
        home = ((centres**2).sum(axis=1) - 2 * unit @ centres.T).argmin(axis=1)
        centres = np.array([unit[home == i].mean(axis=0) for i in np.unique(home)])
    goes = visited(unit, centres, margin)
    fits = goes.mean(axis=0).max() <= LARGEST_PART and goes.sum(axis=1).mean() <= PARTS_EACH
    return centres if fits else None


def unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = unpack(column, "<f8")
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cut_regions(rows: DataFrame, margin: float) -> DataFrame:
    """``rows`` dealt to regions of about ``REGION_ROWS``; a row can be in several."""
    small: list[DataFrame] = []
    while True:
        sizes = rows.groupBy(F.col("region").alias("cut")).count().where(F.col("count") > REGION_ROWS)
        sizes = materialize(sizes, "large-regions")
        if sizes.isEmpty():
            small.append(rows)
            break
        joined = rows.join(sizes, rows["region"] == sizes["cut"], "left")
        small.append(joined.where("count IS NULL").select(rows.columns))
        large = joined.where("count IS NOT NULL")
        share = F.lit(float(SAMPLE_ROWS)) / F.col("count")
        sample = large.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)

        def plan(table: pa.Table) -> pa.Table:
            size = table.column("count")[0].as_py()
            unit = unit_vectors(table.sort_by("key").column("vector").combine_chunks())
            centres = plan_cut(unit, min(CENTRES, -(-2 * size // REGION_ROWS)), margin)
            data = None if centres is None else centres.astype("<f8").tobytes()
            return pa.table({"cut": table.column("region")[:1], "centres": pa.array([data], pa.binary())})

        centres = sample.select("region", "count", "key", "vector").groupBy("region")
        centres = materialize(centres.applyInArrow(plan, "cut string, centres binary"), "region-centres")
        planned = large.drop("cut").join(centres, large["region"] == centres["cut"], "left")
        dealt = deal(planned, margin, rows.columns)
        dealt = materialize(dealt, "regions")
        # Blocks are small enough; parts around centres may not be.
        small.append(dealt.where("block >= 0"))
        rows = dealt.where("block < 0")
    out = small[0]
    for more in small[1:]:
        out = out.union(more)
    return out


def deal(planned: DataFrame, margin: float, columns: list[str]) -> DataFrame:
    """Rows of large regions with the parts that they go to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from parts_of(batch)

    def parts_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        regions = np.array(batch.column("region").to_pylist(), object)
        for region in dict.fromkeys(regions.tolist()):
            own = batch.take(pa.array(np.flatnonzero(regions == region)))
            data, size = own.column("centres")[0].as_py(), own.column("count")[0].as_py()
            if data:
                unit = unit_vectors(own.column("vector"))
                centres = np.frombuffer(data, "<f8").reshape(-1, unit.shape[1])
                goes = visited(unit, centres, margin)
                bits = goes @ (1 << np.arange(len(centres)))
                for part in range(len(centres)):
                    rows = np.flatnonzero(goes[:, part])
                    if len(rows):
                        yield moved(own, rows, f"{region}/{part}", bits[rows], 1 << part)
            else:
                blocks = max(2, -(-2 * size // REGION_ROWS))
                block = np.array([int.from_bytes(k[:6], "big") % blocks for k in own.column("key").to_pylist()])
                for a in range(blocks):
                    for b in range(a + 1, blocks):
                        for mine, other in ((a, b), (b, a)):
                            rows = np.flatnonzero(block == mine)
                            if len(rows):
                                yield moved(own, rows, f"{region}/{a}+{b}", None, None, mine, other)

    def moved(own, rows, region, bits, part, block=-1, other=-1) -> pa.RecordBatch:
        taken = own.take(pa.array(rows))
        made = {"region": [region] * len(rows), "block": [block] * len(rows), "other": [other] * len(rows)}
        if part is not None:
            before = taken.column("visits").to_pylist()
            made["visits"] = [[*v, int(b)] for v, b in zip(before, bits, strict=True)]
            made["part"] = [[*v, part] for v in taken.column("part").to_pylist()]
        values = [pa.array(made[f.name], f.type) if f.name in made else taken.column(f.name) for f in taken.schema]
        return pa.RecordBatch.from_arrays(values, schema=taken.schema).select(columns)

    schema = planned.select(columns).schema
    return planned.select(*columns, "count", "centres").mapInArrow(run, schema)


def search_region(table: pa.Table, similarity: float) -> pa.Table:
    """For each vector of a region: its links, those that an audit by comparison with all
    vectors found (null if it wasn't audited), and the smallest id of its group."""
    table = table.sort_by("key").combine_chunks()
    column = {name: table.column(name).combine_chunks() for name in table.column_names}
    vectors = unpack(column["vector"], "<f8")
    linked = similar_rows(vectors, similarity)
    copies, ids = (column[name].to_numpy() for name in ("copies", "id"))
    counted = counted_here(column)
    links = np.zeros(len(ids), np.int64)
    for start in range(0, len(ids), SEARCHES):
        rows = np.arange(start, min(start + SEARCHES, len(ids)))
        links[rows] = (linked[rows] & counted(rows)) @ copies
    audited = np.array([int.from_bytes(key[-2:], "big") % AUDIT_EVERY == 0 for key in column["key"].to_pylist()])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = np.zeros(len(ids), np.int64)
    for rows in np.array_split(np.flatnonzero(audited), 1 + audited.sum() // SEARCHES):
        close = unit[rows] @ unit.T >= similarity
        close[np.arange(len(rows)), rows] = False
        true[rows] = (close & counted(rows)) @ copies
    smallest = group_minimum(linked, ids)
    return pa.table(
        {"key": column["key"], "links": links, "audited": pa.array(true, mask=~audited), "id": ids, "first": smallest}
    )


def counted_here(column: dict[str, pa.Array]) -> Callable[[np.ndarray], np.ndarray]:
    """Tells which pairs of ``rows`` with all rows are counted in this region.

    Of the parts that both vectors go to, that is the first. Two of the same block also meet
    in several parts, and count where the other block is the first other one.
    """
    n = len(column["key"])
    visits = np.array(column["visits"].to_pylist(), np.int64).reshape(n, -1)
    part = column["part"][0].as_py()
    block, other = (column[name].to_numpy() for name in ("block", "other"))

    def counted(rows: np.ndarray) -> np.ndarray:
        out = (block[rows, None] != block) | (other == (block == 0)) | (block < 0)
        for level, own in enumerate(part):
            common = visits[rows, level][:, None] & visits[:, level]
            out &= (common & -common) == own
        return out

    return counted


def group_minimum(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest of ``ids`` that each row reaches over links."""
    least = ids.copy()
    row, other = np.nonzero(linked)
    while True:
        before = least.copy()
        np.minimum.at(least, row, before[other])
        if (least == before).all():
            return least


def link_vectors(
    vectors: DataFrame,
    similarity: float = SIMILARITY,
    vec_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """One row for each row of ``vectors``: its id, ``n_links``, ``component_id``, ``audited_links``.

    Vectors are linked if their labels are equal and their cosine is at least ``similarity``.
    ``component_id`` is the smallest id that links reach, the own one included.
    ``audited_links`` is null but for about one vector in ``AUDIT_EVERY``; for these it is the
    number of links that a comparison with all vectors gives, so the sums of both columns
    over these rows tell how many links the search finds.

    Vectors that are null, zero, or hold null or non-finite components are linked with
    nothing, nor are rows without an id or label. Repeated rows count as vectors of their own.
    """

    def prepare() -> Callable[[pa.RecordBatch], list]:
        def compute(batch: pa.RecordBatch) -> list:
            rows, values = whole_vectors(batch.column(0))
            some = np.abs(values).max(axis=1, initial=0) > 0
            # Scaled, so that squares of very large or small numbers stay finite.
            values = values[some] / np.abs(values[some]).max(axis=1, keepdims=True)
            place = np.full(batch.num_rows, -1)
            place[rows[some]] = np.arange(len(values))
            packed = pack(values.astype("<f8")).take(pa.array(place, mask=place < 0))
            return [np.arange(batch.num_rows), packed]

        return compute

    # In hexadecimal digits, so that no label looks like a part of another label's region.
    region = F.hex(F.encode(F.col(label).cast("string"), "utf-8"))
    named = vectors.select(F.col(vec_id).alias("id"), region.alias("region"), F.col(vector).alias("source"))
    rows = map_batches(named, prepare, "vector binary", ["source"], ["id", "region"])
    usable = F.col("id").isNotNull() & F.col("region").isNotNull() & F.col("vector").isNotNull()
    key = F.when(usable, F.unhex(F.md5(F.concat("vector", F.encode("region", "utf-8")))))
    rows = materialize(rows.withColumn("key", key), "vectors")
    distinct = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.min("region").alias("region"), F.min("vector").alias("vector")
    )
    none = F.array().cast("array<bigint>")
    distinct = distinct.withColumns({"visits": none, "part": none, "block": F.lit(-1), "other": F.lit(-1)})
    distinct = materialize(distinct, "distinct-vectors")

    # Two vectors of length 1 with this cosine are so far apart; half of that is the margin.
    margin = (2 - 2 * similarity) ** 0.5 / 2
    schema = "key binary, links bigint, audited bigint, id bigint, first bigint"
    found = cut_regions(distinct, margin).groupBy("region").applyInArrow(lambda own: search_region(own, similarity), schema)
    found = materialize(found, "vector-links")
    groups = connected_components(found.where("id <> first").select("id", "first"))
    sums = found.groupBy("key").agg(F.sum("links").alias("links"), F.sum("audited").alias("audited"))
    known = distinct.select("key", "copies", F.col("id").alias("node")).join(sums, "key").join(groups, "node", "left")
    others = F.col("copies") - 1
    known = known.select(
        "key",
        (F.col("links") + others).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
        (F.col("audited") + others).alias("audited_links"),
    )
    # Written before the join, so that the rows of a very common vector can be split.
    joined = rows.select("id", "key").join(materialize(known, "vector-groups"), "key", "left")
    return joined.select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        "audited_links",
    )
