"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

All arithmetic is on integers, so a rerun gives the same codebooks however the rows are
partitioned. Distances need the dot products of parts and entries, which a floating-point
matrix product computes fastest but only gives exactly below 2**53. So every integer is
broken into a high and a low limb: the products of limbs stay below that, and are put
together again as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.vectors import map_batches, pack, scaled_integers, unpack
from riskframe.session import materialize

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

# Components are below 2**27: two limbs of 14 bits with a sign. A part of up to 2**25
# components then has exact limb products, and a vector of up to 128 an error that fits 64 bits.
LIMB_BITS = 14
LARGEST = (1 << 27) - 1

# The codebook of each part: one row of integers for each entry.
Codebooks = list[np.ndarray]


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products of the rows of ``a`` with the rows of ``b``, as 64-bit integers."""

    def limbs(values: np.ndarray) -> np.ndarray:
        return np.concatenate([values >> LIMB_BITS, values & ((1 << LIMB_BITS) - 1)]).astype(np.float64)

    products = (limbs(a) @ limbs(b).T).astype(np.int64)
    (high, mixed), (also_mixed, low) = (np.split(half, 2, axis=1) for half in np.split(products, 2))
    return (high << 2 * LIMB_BITS) + ((mixed + also_mixed) << LIMB_BITS) + low


def nearest_entries(vectors: np.ndarray, codebooks: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the entry nearest to each part and the sum of squared distances.

    Of entries equally near, the first is taken.
    """
    codes = np.zeros((len(vectors), len(codebooks)), np.uint8)
    errors = np.zeros(len(vectors), np.int64)
    for i, (part, entries) in enumerate(zip(cut(vectors, len(codebooks)), codebooks, strict=True)):
        # The square of the part itself is the same for all entries.
        distances = (entries**2).sum(axis=1) - 2 * dot_products(part, entries)
        codes[:, i] = distances.argmin(axis=1)
        errors += distances.min(axis=1) + (part**2).sum(axis=1)
    return codes, errors


def cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    """Equal consecutive parts of all vectors."""
    if vectors.shape[1] % parts:
        raise ValueError(f"vectors of {vectors.shape[1]} components can't be cut into {parts} equal parts")
    return np.split(vectors, parts, axis=1)


def to_integers(vectors: DataFrame, keep: list[str], scale: int = SCALE, vector: str = "embedding") -> DataFrame:
    """``keep`` and the integer ``components`` of all usable vectors, written as a table.

    Vectors that are null or hold null or non-finite components are left out.
    """
    return materialize(scaled_integers(vectors, scale, LARGEST, vector, keep), "integer-vectors")


def learn_codebooks(
    rows: DataFrame, vec_id: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> Codebooks:
    """Codebooks for the ``components`` of ``rows``, as written by :func:`to_integers`.

    They start as the vectors of the smallest ids (equal ids in order of components, null
    ids last), fewer if there are fewer rows. In each round every entry moves to the mean,
    rounded down, of all parts nearest to it; unused entries stay. Repeated rows count each
    time. There are no more than 256 entries. Without rows the codebooks are empty.
    """
    order = [F.col(vec_id).asc_nulls_last(), F.col("components").asc()]
    first = rows.select(vec_id, "components").orderBy(*order).limit(entries).collect()
    starts = np.array([np.frombuffer(row["components"], "<i4") for row in first], np.int64)
    if not len(starts):
        return [np.zeros((0, 0), np.int64)] * parts
    codebooks = cut(starts, parts)
    for _ in range(rounds):
        for row in entry_sums(rows, codebooks).collect():
            mean = [int(total) // row["n"] for total in row["totals"]]
            codebooks[row["part"]][row["entry"]] = mean
    return codebooks


def entry_sums(rows: DataFrame, codebooks: Codebooks) -> DataFrame:
    """For each used entry of each part: the number of its parts and their sum.

    Tasks add up their own rows first, so a round shuffles no more than the codebooks' size
    from each.
    """
    width = codebooks[0].shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(codebooks), len(codebooks[0])), np.int64)
        totals = np.zeros((*counts.shape, width), np.int64)
        for batch in batches:
            vectors = unpack(batch.column(0), "<i4").astype(np.int64)
            if not len(vectors):
                continue
            codes, _ = nearest_entries(vectors, codebooks)
            for i, part in enumerate(cut(vectors, len(codebooks))):
                np.add.at(totals[i], codes[:, i], part)
                counts[i] += np.bincount(codes[:, i], minlength=counts.shape[1])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"part": part, "entry": entry, "n": counts[part, entry], "totals": totals[part, entry].tolist()},
            pa.schema({"part": pa.int64(), "entry": pa.int64(), "n": pa.int64(), "totals": pa.list_(pa.int64())}),
        )

    own = rows.select("components").mapInArrow(add_up, "part bigint, entry bigint, n bigint, totals array<bigint>")
    # Decimals, since sums over very many rows can be over 64 bits.
    sums = (F.sum(F.col("totals")[i].cast("decimal(20,0)")) for i in range(width))
    return own.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*sums).alias("totals"))


def add_codes(rows: DataFrame, codebooks: Codebooks, keep: list[str] | None = None) -> DataFrame:
    """``rows`` (or the columns ``keep``) with ``code``, a byte for each part that holds the
    place of its entry, and ``error``, the squared distance that the code leaves."""

    def prepare() -> Callable[[pa.RecordBatch], list]:
        def compute(batch: pa.RecordBatch) -> list:
            if not batch.num_rows:
                return [[], [], []]
            codes, errors = nearest_entries(unpack(batch.column(0), "<i4").astype(np.int64), codebooks)
            return [np.arange(batch.num_rows), pack(codes), errors]

        return compute

    kept = [c for c in rows.columns if c != "components"] if keep is None else keep
    return map_batches(rows, prepare, "code binary, error bigint", ["components"], kept)


def restore_vectors(coded: DataFrame, codebooks: Codebooks, scale: int = SCALE) -> DataFrame:
    """``coded`` with ``restored``: the vectors that the codes stand for, in the original scale."""

    def prepare() -> Callable[[pa.RecordBatch], list]:
        def compute(batch: pa.RecordBatch) -> list:
            codes = unpack(batch.column(0), np.uint8)
            if not len(codes):
                return [[], []]
            whole = np.concatenate([own[codes[:, i]] for i, own in enumerate(codebooks)], axis=1)
            return [np.arange(len(codes)), (whole / scale).tolist()]

        return compute

    return map_batches(coded, prepare, "restored array<double>", ["code"], coded.columns)
