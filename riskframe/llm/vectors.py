"""Columns of embedding vectors as numpy matrices, and back as packed bytes.

A packed vector is a binary value that holds its components one after the other, which
tasks read without a loop over components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from riskframe.session import configure


def whole_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector is usable, and a matrix with their components as doubles.

    A vector is left out if it is null, or holds null or a number that isn't finite.
    The others must be of one length; it is a ``ValueError`` if they aren't.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(column)), sizes)
    usable = column.is_valid().to_numpy(zero_copy_only=False)
    usable[owner[~np.isfinite(flat)]] = False
    rows = np.flatnonzero(usable)
    lengths = np.unique(sizes[rows])
    if len(lengths) > 1:
        raise ValueError(f"vectors with {lengths[0]} and with {lengths[-1]} components in one column")
    return rows, flat[usable[owner]].reshape(len(rows), int(lengths[0]) if len(lengths) else 0)


def pack(matrix: np.ndarray) -> pa.Array:
    """A binary value for each row of ``matrix``."""
    width = matrix.dtype.itemsize * matrix.shape[1]
    ends = np.arange(len(matrix) + 1, dtype=np.int64) * width
    data = pa.py_buffer(np.ascontiguousarray(matrix).tobytes())
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), [None, pa.py_buffer(ends), data]).cast(pa.binary())


def unpack(column: pa.Array, kind: type) -> np.ndarray:
    """The matrix whose rows a binary column holds; all have the same length."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, kind).reshape(len(column), -1) if len(column) else np.zeros((0, 0), kind)


def map_batches(
    rows: DataFrame,
    prepare: Callable[[], Callable[[pa.RecordBatch], Sequence]],
    fields: str,
    sources: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """New columns ``fields`` for some or all of ``rows``, with the columns ``keep``.

    ``prepare`` runs once per task. What it returns gets a batch with ``sources`` as its
    first columns, and gives the places of the rows to return, then a column for each of
    ``fields``.
    """
    configure(rows.sparkSession)
    added = T.StructType.fromDDL(fields)
    kept = [c for c in keep if c not in added.names]
    schema = T.StructType([*(rows.schema[c] for c in kept), *added])
    types = to_arrow_schema(added).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            places, *made = compute(batch)
            columns = [c.take(pa.array(places)) for c in batch.columns[len(sources) :]]
            columns += [pa.array(own, kind) for own, kind in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    sent = [rows[f"`{c}`"].alias(f"source {i}") for i, c in enumerate(sources)]
    return rows.select(*sent, *(rows[f"`{c}`"] for c in kept)).mapInArrow(run, schema)


def scaled_integers(
    vectors: DataFrame, scale: int, largest: int, vector: str, keep: Sequence[str]
) -> DataFrame:
    """``keep`` and ``components``: each usable vector times ``scale``, rounded down, as packed
    32-bit integers. Others are left out. It is a ``ValueError`` if one is over ``largest``."""

    def prepare() -> Callable[[pa.RecordBatch], list]:
        def compute(batch: pa.RecordBatch) -> list:
            places, values = whole_vectors(batch.column(0))
            whole = np.floor(values * scale)
            if len(whole) and np.abs(whole).max(initial=0) > largest:
                raise ValueError(f"a component times {scale} is over {largest}, so sums could overflow")
            return [places, pack(whole.astype("<i4"))]

        return compute

    return map_batches(vectors, prepare, "components binary", [vector], keep)
