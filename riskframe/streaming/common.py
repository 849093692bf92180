"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import schemas
from riskframe.sources.tables import load_transactions


def attempt_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving attempt files as a stream, parsed like the batch loader."""
    reader = spark.readStream.schema(schemas.TRANSACTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return load_transactions(reader.parquet(source))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch=<id>`` of ``path``.

    Dynamic partition overwrite replaces only this batch's partition, so a
    replayed batch leaves exactly one copy of its rows.
    """
    (
        df.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def latest_by_key(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The most recent version of each key from a batch-partitioned change table.

    A key has at most one row in a batch, so all columns come from the same row. Taken one by
    one, numbers are aggregated by hash; a struct of them would have to be sorted.
    """
    return changes.groupBy(key).agg(*(F.max_by(c, "batch").alias(c) for c in columns))


def compact_changes(spark: SparkSession, changes: str, key: str, columns: list[str], target: str) -> int | None:
    """Fold the latest version of every key into one table in the new folder ``target``.

    Returns the last batch id folded in (None when there are no changes yet).
    Readers then combine ``target`` with the batches after it, so they no
    longer scan the whole change history.
    """
    table = spark.read.parquet(changes)
    last = table.agg(F.max("batch").alias("b")).first()["b"]
    if last is None:
        return None
    folded = latest_by_key(table.where(F.col("batch") <= last), key, columns)
    folded.withColumn("batch", F.lit(last).cast("long")).write.parquet(target)
    return int(last)


def read_latest(
    spark: SparkSession, changes: str, key: str, columns: list[str], compacted: str | None = None
) -> DataFrame:
    """Latest version of each key, from a compacted table plus newer batches."""
    table = spark.read.parquet(changes)
    if compacted:
        base = spark.read.parquet(compacted)
        upto = base.agg(F.max("batch").alias("b")).first()["b"]
        newer = table if upto is None else table.where(F.col("batch") > upto)
        table = base.select(key, *columns, "batch").unionByName(newer.select(key, *columns, "batch"))
    return latest_by_key(table, key, columns)
