"""Continuous ingestion of payment attempts into an append-only table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.streaming.common import attempt_stream


def start_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse arriving attempt files and append them to the Parquet table ``output``.

    The file sink records every committed batch in its metadata log; reading
    ``output`` with Spark returns each row exactly once across restarts.
    Unparseable times are ingested as null.
    """
    writer = (
        attempt_stream(spark, source, files_per_batch)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
