"""Rolling per-attempt counts and means that stay exact when rows arrive late.

State is the table of attempts ingested so far, partitioned by event day. For
each micro-batch the job finds, per user, the time span of the new rows,
re-computes the rolling windows for that user's rows from the span's start to
one window width past its end (with one window width of context before it,
read only from the days concerned), and records the new values under the
batch id. The value of an attempt is its latest record, so
a row that arrives 20 days late still updates every frame it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions import epoch_micros
from riskframe.functions.timestamps import MICROS_PER_DAY
from riskframe.operators.windows import rolling_amounts
from riskframe.session import materialize
from riskframe.streaming.common import attempt_stream, compact_changes, read_latest, write_batch

STREAM_WINDOWS = {"1d": 1, "7d": 7}
# Day partition of attempts without a parseable time.
NO_DAY = "1900-01-01"
# Stands for all batches that a compacted store has folded together.
FOLDED_BATCH = -1
OUTPUT_COLUMNS = ["cnt_1d", "cnt_7d", "avg_1d", "avg_7d"]


def store_batch(batch: DataFrame, store: str, batch_id: int) -> None:
    """Append a batch to the attempt store, partitioned by event day and batch.

    The day partition lets later batches read only the days they can affect;
    the batch partition makes a replayed batch replace its own files. The rows of a day
    are brought together first, or every task would write a file for every day.
    """
    day = F.coalesce(F.to_date("timestamp_tr"), F.lit(NO_DAY))
    (
        batch.withColumns({"day": day, "batch": F.lit(batch_id).cast("long")})
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch")
        .parquet(store)
    )


def compact_attempts(spark: SparkSession, store: str, target: str) -> None:
    """Write the attempt store to the new folder ``target`` with few files a day.

    Every batch adds files to the days it touches. Stop the stream, compact its store, and
    start it again with ``target`` in place of ``store``. The latest batch stays apart,
    because a restarted stream may replay it.
    """
    table = spark.read.parquet(store)
    last = table.agg(F.max("batch").alias("batch")).first()["batch"]
    batch = F.when(F.col("batch") == last, last).otherwise(FOLDED_BATCH)
    folded = table.withColumn("batch", batch.cast("long")).hint("rebalance", "day", "batch")
    folded.write.partitionBy("day", "batch").parquet(target)


def update_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str, changes: str) -> None:
    """Fold one micro-batch into the attempt store and record changed values."""
    batch = batch.persist()
    store_batch(batch, store, batch_id)
    widest_days = max(STREAM_WINDOWS.values())
    widest = widest_days * MICROS_PER_DAY
    timed = batch.where(F.col("id_user").isNotNull() & F.col("timestamp_tr").isNotNull())
    spans = timed.groupBy("id_user").agg(
        F.min(epoch_micros("timestamp_tr")).alias("lo"), F.max(epoch_micros("timestamp_tr")).alias("hi")
    )
    # Written first, the spans get a shuffle of their own for the joins, so that adaptive
    # execution can split the attempts of a busy user.
    spans = materialize(spans, "spans")
    days = timed.agg(F.min(F.to_date("timestamp_tr")).alias("lo"), F.max(F.to_date("timestamp_tr")).alias("hi")).first()
    if days["lo"] is not None:
        stored = (
            spark.read.parquet(store)
            .where(
                (F.col("day") >= F.date_sub(F.lit(days["lo"]), widest_days + 1))
                & (F.col("day") <= F.date_add(F.lit(days["hi"]), widest_days + 1))
                & (F.col("batch") <= batch_id)
            )
            .drop("day", "batch")
        )
        us = epoch_micros("timestamp_tr")
        context = stored.join(spans, "id_user").where(
            (us >= F.col("lo") - widest) & (us < F.col("hi") + widest)
        )
        context = context.withColumn("affected", us >= F.col("lo")).drop("lo", "hi")
        # Written, since the rolling windows read their attempts several times.
        rolled = rolling_amounts(materialize(context, "context"), STREAM_WINDOWS, ["affected"])
        changed = rolled.where("affected").select("tx_seq", *OUTPUT_COLUMNS)
    else:
        changed = None
    untimed = batch.where(F.col("id_user").isNull() | F.col("timestamp_tr").isNull()).select(
        "tx_seq",
        *[F.lit(None).cast("long" if c.startswith("cnt") else "double").alias(c) for c in OUTPUT_COLUMNS],
    )
    write_batch(untimed if changed is None else changed.unionByName(untimed), changes, batch_id)
    batch.unpersist()


def start_rolling_counts(
    spark: SparkSession,
    source: str,
    store: str,
    changes: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    attempts = attempt_stream(spark, source, files_per_batch).select(
        "tx_seq", "id_user", "timestamp_tr", "amount"
    )
    return (
        attempts.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: update_batch(spark, df, batch_id, store, changes))
        .trigger(availableNow=True)
        .start()
    )


def current_rolling_counts(spark: SparkSession, changes: str, compacted: str | None = None) -> DataFrame:
    """Latest rolling values per attempt; ``compacted`` as for the user counts."""
    return read_latest(spark, changes, "tx_seq", OUTPUT_COLUMNS, compacted)


def compact_rolling_counts(spark: SparkSession, changes: str, target: str) -> int | None:
    return compact_changes(spark, changes, "tx_seq", OUTPUT_COLUMNS, target)
