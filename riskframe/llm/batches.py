"""Feed whole texts to numpy code in slices of bounded size.

Operators see the texts of a slice as one array of UTF-8 bytes with the offset of
each text, so that splitting and hashing words needs no loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from riskframe.session import configure

# Bytes of text in one slice. A longer text makes a slice of its own.
SLICE_BYTES = 2 << 20

# The name under which a text is sent that isn't returned.
OWN_TEXT = "text to read"

# Rows that are handled as Python values at a time.
ROWS = 256

# Spans hashed at a time.
SPAN_BLOCK = 1 << 17

# Space and the control characters from tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# ASCII letters and digits, and every byte of a character outside ASCII.
WORD_BYTES = np.zeros(256, bool)
for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
    WORD_BYTES[ord(first) : ord(last) + 1] = True
WORD_BYTES[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Texts:
    """The texts of one slice: ``data`` (bytes) and ``offsets`` (one more than texts).

    ``column`` holds them as strings, and ``source`` as they came, with nulls.
    """

    def __init__(self, column: pa.Array):
        self.source = column
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)
        offsets = offsets[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        self.column = column
        self.data = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> np.ndarray:
        """The bytes with A-Z and the capitals of Latin-1 in lower case."""
        low = LOWER[self.data]
        if len(low) > 1:
            after = low[1:]
            after[(low[:-1] == 0xC3) & (after >= 0x80) & (after <= 0x9E) & (after != 0x97)] += 32
        return low

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes where ``inside`` holds, never across texts.

        Returns the start and end of each run, and the number of runs before each
        text with the total at the end.
        """
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = self.offsets[1:-1]
        cuts = cuts[cuts < len(inside)]
        begins[cuts] = inside[cuts]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        last = cuts[cuts > 0] - 1
        ends[last] = inside[last]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)


# An odd multiplier, its inverse modulo 2**64, and the multipliers of the final mixing.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(MIX[0])
    values ^= values >> np.uint64(27)
    values = values * np.uint64(MIX[1])
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit rolling hash of ``data[start:end]`` for every span, in order of start.

    The hash doesn't depend on where a span stands, so they are taken in blocks, which
    bounds the memory for running totals.
    """
    out = np.empty(len(starts), np.uint64)
    for block in (slice(i, i + SPAN_BLOCK) for i in range(0, len(starts), SPAN_BLOCK)):
        own, begin = data[starts[block][0] : ends[block][-1]], starts[block][0]
        totals = np.zeros(len(own) + 1, np.uint64)
        np.cumsum((own + np.uint64(1)) * powers(BASE, len(own)), dtype=np.uint64, out=totals[1:])
        scale = powers(INVERSE, len(own) + 1)[starts[block] - begin]
        out[block] = (totals[ends[block] - begin] - totals[starts[block] - begin]) * scale
    return mix(out)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` neighbouring word hashes, in order; ``len(words) - n + 1`` long."""
    size = max(0, len(words) - n + 1)
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + words[i : i + size]
    return mix(total)


def add_text_columns(
    docs: DataFrame,
    prepare: Callable[[], Callable[[Texts], Sequence]],
    fields: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` with new columns that depend on each row's whole text.

    ``prepare`` runs once per task and returns a function of a slice's ``Texts``
    that gives one sequence of values for each of ``fields`` (names and types as in
    SQL). ``keep`` names the columns of ``docs`` to return, by default all. A new
    column replaces one of the same name. A null text counts as empty.
    """
    configure(docs.sparkSession)
    added = T.StructType.fromDDL(fields)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    schema = T.StructType([*(docs.schema[c] for c in kept), *added])
    types = to_arrow_schema(added).types

    # A text that is returned anyway isn't sent twice.
    source = text if text in kept and docs.schema[text].dataType == T.StringType() else OWN_TEXT

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, source):
                values = compute(Texts(part.column(source)))
                columns = [part.column(c) for c in kept]
                columns += [pa.array(made, kind) for made, kind in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    sent = [docs[f"`{c}`"] for c in kept]
    if source == OWN_TEXT:
        sent.append(docs[f"`{text}`"].cast("string").alias(OWN_TEXT))
    return docs.select(*sent).mapInArrow(run, schema)


def add_columns(rows: DataFrame, sources: Sequence[str], compute: Callable[..., tuple], fields: str) -> DataFrame:
    """``rows`` with new columns ``fields``: ``compute`` gets a row's values of ``sources``
    and returns a value for each field."""
    added = T.StructType.fromDDL(fields)
    kept = [c for c in rows.columns if c not in added.names]
    schema = T.StructType([*(rows.schema[c] for c in kept), *added])
    types = to_arrow_schema(added).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                values = zip(*(part.column(c).to_pylist() for c in sources), strict=True)
                made = zip(*(compute(*own) for own in values), strict=True)
                columns = [part.column(c) for c in kept]
                columns += [pa.array(own, kind) for own, kind in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(run, schema)


def numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with names that no operator adds, and the new name of each column.

    For operators that return the columns of ``docs`` as they were, whatever their names.
    """
    names = {c: f"column {i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows with about ``SLICE_BYTES`` of text each."""
    if not batch.num_rows:
        return
    ends = Texts(batch.column(text)).offsets[1:]
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
        yield batch.slice(start, end - start)
