"""Jobs of the profiling and data-quality family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import quality as q
from riskframe.plans import inputs

SPLIT_TABLES = [
    ("train_users", "users", "train"),
    ("test_users", "users", "test"),
    ("train_transactions", "transactions", "train"),
    ("test_transactions", "transactions", "test"),
]


def _raw(spark: SparkSession, folder: str, kind: str, split: str) -> DataFrame:
    if kind == "users":
        return inputs.raw_users(spark, folder, split)
    return inputs.raw_attempts(spark, folder, split)


def schema_summary(spark: SparkSession, folder: str) -> DataFrame:
    return q.schema_summary(inputs.raw_attempts(spark, folder))


def table_report(spark: SparkSession, folder: str) -> DataFrame:
    return q.table_report(inputs.raw_users(spark, folder))


def column_report(spark: SparkSession, folder: str) -> DataFrame:
    return q.column_report(inputs.raw_users(spark, folder))


def validate_keys(spark: SparkSession, folder: str) -> DataFrame:
    train = q.validate_keys(inputs.raw_users(spark, folder, "train"), "train_users", ["id_user"])
    test = q.validate_keys(inputs.raw_users(spark, folder, "test"), "test_users", ["id_user"])
    return train.unionByName(test)


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    out = None
    for name, kind, split in SPLIT_TABLES:
        part = q.duplicate_count(_raw(spark, folder, kind, split), name, excluding=["tx_seq"])
        out = part if out is None else out.unionByName(part)
    return out


def profile_inputs(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """Profiles of the four raw tables; optionally prints the previews.

    With ``show`` it prints, per table, the first 5 rows in key order and the
    20 columns with the most missing values, as a profiling printout.
    """
    out = None
    for name, kind, split in SPLIT_TABLES:
        df = _raw(spark, folder, kind, split)
        if show:
            key = "id_user" if kind == "users" else "tx_seq"
            print(f"== {name}: first rows by {key}")
            q.preview_head(df, key).show(truncate=40)
            print(f"== {name}: columns with the most missing values")
            q.top_missing_columns(df).show()
        part = q.profile(df, name, excluding=["tx_seq"])
        out = part if out is None else out.unionByName(part)
    return out


def top_missing_columns(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return q.top_missing_columns(inputs.raw_attempts(spark, folder), k)


def preview_head(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return q.preview_head(inputs.raw_attempts(spark, folder), "tx_seq", n)


def dedup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return q.dedup_rows(inputs.raw_attempts(spark, folder), keep_first_by="tx_seq")


def dedup_users(spark: SparkSession, folder: str) -> DataFrame:
    return q.dedup_rows(inputs.raw_users(spark, folder))
