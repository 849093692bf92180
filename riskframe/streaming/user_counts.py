"""Running per-user attempt counts kept in the streaming state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions import equals
from riskframe.streaming.common import attempt_stream, compact_changes, read_latest, write_batch

STATE_COLUMNS = ["tx_count", "error_any_count", "fail_count", "amount_sum"]


def running_counts(attempts: DataFrame) -> DataFrame:
    """Per-user aggregate of a stream; no watermark, so late rows always count."""
    return (
        attempts.where(F.col("id_user").isNotNull())
        .groupBy("id_user")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.count("error_group").alias("error_any_count"),
            F.count_if(equals("status", "fail")).alias("fail_count"),
            F.sum("amount").alias("amount_sum"),
        )
    )


def start_user_counts(
    spark: SparkSession,
    source: str,
    changes: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep per-user state across batches; write updated users per batch to ``changes``."""
    counts = running_counts(attempt_stream(spark, source, files_per_batch))
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, changes, batch_id))
        .trigger(availableNow=True)
        .start()
    )


def current_user_counts(spark: SparkSession, changes: str, compacted: str | None = None) -> DataFrame:
    """The per-user table as of the last committed batch.

    ``compacted`` names a table written by ``compact_user_counts``.
    """
    latest = read_latest(spark, changes, "id_user", STATE_COLUMNS, compacted)
    return latest.select(
        "id_user",
        "tx_count",
        "error_any_count",
        (F.col("fail_count") / F.col("tx_count")).alias("fail_status_coefficient"),
        F.coalesce(F.col("amount_sum"), F.lit(0.0)).alias("amount_sum"),
    )


def compact_user_counts(spark: SparkSession, changes: str, target: str) -> int | None:
    """Fold the per-user change history into ``target``; see ``compact_changes``."""
    return compact_changes(spark, changes, "id_user", STATE_COLUMNS, target)
