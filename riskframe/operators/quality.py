"""Profiling, validation and de-duplication of input tables.

Every report is one aggregate over the table, reshaped into rows with
``inline`` on the executors; nothing but the schema is read on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN treated as missing, for float columns."""
    c = F.col(name)
    return F.when(~F.isnan(c), c) if _is_float(df.schema[name].dataType) else c


def _reshape(row: DataFrame, fields: list[Column]) -> DataFrame:
    """Turn the one-row aggregate ``row`` into rows via ``inline``."""
    return row.select(F.inline(F.array(*fields)))


def _per_column_agg(
    df: DataFrame,
    with_distinct: bool = False,
    distinct_rows: bool = False,
    excluding: list[str] | None = None,
):
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, n in enumerate(names):
        aggs.append(F.count(present(df, n)).alias(f"_nn{i}"))
        if with_distinct:
            aggs.append(F.count_distinct(present(df, n)).alias(f"_nu{i}"))
    if distinct_rows:
        key = [n for n in names if n not in (excluding or [])]
        aggs.append(F.count_distinct(F.struct(*key)).alias("_distinct"))
    return names, df.agg(*aggs)


def schema_summary(df: DataFrame) -> DataFrame:
    """Position, column, Spark type and non-null count (NaN counts as null)."""
    names, row = _per_column_agg(df)
    fields = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(n).alias("column"),
            F.lit(df.schema[n].dataType.simpleString()).alias("dtype"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, n in enumerate(names)
    ]
    return _reshape(row, fields)


def table_report(df: DataFrame) -> DataFrame:
    """Per column: type and null count, with table-wide rows, cols, duplicates."""
    names, row = _per_column_agg(df, distinct_rows=True)
    fields = [
        F.struct(
            F.lit(n).alias("column"),
            F.lit(df.schema[n].dataType.simpleString()).alias("dtype"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("n_missing"),
            F.col("_rows").alias("rows"),
            F.lit(len(names)).alias("cols"),
            (F.col("_rows") - F.col("_distinct")).alias("duplicates"),
        )
        for i, n in enumerate(names)
    ]
    return _reshape(row, fields)


def column_report(df: DataFrame) -> DataFrame:
    """Type, missing percentage (2 decimals, half to even) and distinct count.

    Columns are unpivoted to ``(feature, value)`` text pairs, so distinct
    values are counted by one grouping on ``(feature, value)`` instead of one
    distinct aggregate per column. Float columns are normalised first (NaN is
    missing, -0.0 equals 0.0) so their text compares like the numbers.
    """
    names = df.columns

    def as_text(n: str) -> Column:
        c = present(df, n)
        if _is_float(df.schema[n].dataType):
            c = c + F.lit(0.0)
        return c.cast("string").alias(n)

    long = df.select(*[as_text(n) for n in names]).unpivot([], names, "feature", "value")
    missing = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls")
    )
    distinct = (
        long.where(F.col("value").isNotNull())
        .select("feature", "value")
        .distinct()
        .groupBy("feature")
        .agg(F.count(F.lit(1)).alias("n_unique"))
    )
    types = df.sparkSession.createDataFrame(
        [(n, df.schema[n].dataType.simpleString()) for n in names], "feature string, dtype string"
    )
    joined = types.join(missing, "feature", "left").join(distinct, "feature", "left")
    return joined.select(
        "feature",
        "dtype",
        F.bround(100.0 * F.col("nulls") / F.col("rows"), 2).alias("missing_pct"),
        F.coalesce(F.col("n_unique"), F.lit(0)).cast("long").alias("n_unique"),
    )


def duplicate_count(df: DataFrame, table_name: str, excluding: list[str] | None = None) -> DataFrame:
    """Rows and extra copies (rows minus distinct rows), nulls equal to nulls."""
    kept = df.select(*[c for c in df.columns if c not in (excluding or [])])
    _, row = _per_column_agg(kept, distinct_rows=True)
    return row.select(
        F.lit(table_name).alias("table_name"),
        F.col("_rows").alias("rows"),
        (F.col("_rows") - F.col("_distinct")).alias("duplicates"),
    )


def validate_keys(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Null keys per key column and repeats of the full key; never raises."""
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.struct(*keys)).alias("_distinct"),
        *[F.count_if(F.col(k).isNull()).alias(f"_null{i}") for i, k in enumerate(keys)],
    )
    fields = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(k).alias("key_column"),
            F.col(f"_null{i}").alias("n_null"),
            (F.col("_rows") - F.col("_distinct")).alias("n_repeated_keys"),
            F.col("_rows").alias("rows"),
        )
        for i, k in enumerate(keys)
    ]
    return _reshape(row, fields)


def profile(df: DataFrame, table_name: str, excluding: list[str] | None = None) -> DataFrame:
    """Per column: position, type, non-null and missing counts, table rows and
    duplicates over all columns but ``excluding``."""
    names, row = _per_column_agg(df, distinct_rows=True, excluding=excluding)
    fields = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(i + 1).alias("position"),
            F.lit(n).alias("column"),
            F.lit(df.schema[n].dataType.simpleString()).alias("dtype"),
            F.col(f"_nn{i}").alias("non_null"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("n_missing"),
            F.col("_rows").alias("rows"),
            (F.col("_rows") - F.col("_distinct")).alias("duplicates"),
        )
        for i, n in enumerate(names)
    ]
    return _reshape(row, fields)


def top_missing_columns(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` columns with the most missing values; ties by column name.

    The ranking window sees one row per column of the table.
    """
    names, row = _per_column_agg(df)
    fields = [
        F.struct(F.lit(n).alias("column"), (F.col("_rows") - F.col(f"_nn{i}")).alias("n_missing"))
        for i, n in enumerate(names)
    ]
    order = [F.desc("n_missing"), F.asc("column")]
    top = _reshape(row, fields).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "column", "n_missing")


def preview_head(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``key``; a bare ``limit`` is not stable."""
    return df.orderBy(key).limit(n)


def dedup_rows(df: DataFrame, keep_first_by: str | None = None) -> DataFrame:
    """Remove repeated rows, nulls equal to nulls and NaN equal to NaN.

    With ``keep_first_by``, rows are repeats when equal in every other column,
    and the one with the smallest ``keep_first_by`` value is kept.
    """
    if keep_first_by is None:
        return df.distinct()
    others = [c for c in df.columns if c != keep_first_by]
    kept = df.groupBy(*others).agg(F.min(keep_first_by).alias(keep_first_by))
    return kept.select(*df.columns)
