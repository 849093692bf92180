"""Country-mismatch segments maintained over an attempt stream.

Each micro-batch is pre-aggregated per ``(id_user, card_country,
payment_country)`` and joined with the fixed user table, like the batch job;
the batch's partial sums are recorded under its id. The current segment table
sums all recorded partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.operators.stats import finish_geo_segments, geo_segment_partials
from riskframe.streaming.common import attempt_stream, write_batch


def start_geo_segments(
    spark: SparkSession,
    source: str,
    users: DataFrame,
    partials: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    attempts = attempt_stream(spark, source, files_per_batch).select(
        "id_user", "card_country", "payment_country"
    )
    return (
        attempts.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(
            lambda df, batch_id: write_batch(geo_segment_partials(users, df), partials, batch_id)
        )
        .trigger(availableNow=True)
        .start()
    )


def current_geo_segments(spark: SparkSession, partials: str) -> DataFrame:
    return finish_geo_segments(spark.read.parquet(partials).drop("batch"))
