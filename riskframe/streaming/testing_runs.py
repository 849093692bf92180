"""Card testing found while attempts arrive: each run is reported once, when it is over.

A run is a session of a user's attempts with short gaps. It is over when no attempt that
still counts could prolong it: attempts count up to a set delay behind the latest one seen.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions import equals
from riskframe.functions.timestamps import MICROS_PER_SECOND
from riskframe.operators.cards import RUN_GAP_SECONDS
from riskframe.streaming.common import attempt_stream

MAX_DELAY = "21 days"

# Attempts of a busy user are joined to sessions in every task before they are shuffled.
LOCAL_SESSIONS = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def start_testing_runs(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    gap_seconds: float = RUN_GAP_SECONDS,
    max_delay: str = MAX_DELAY,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append runs of attempts in which several cards were tried to the Parquet table ``output``.

    Attempts of a run are at most ``gap_seconds`` apart. State holds the open runs only, with
    the different cards of each. Attempts that arrive later than ``max_delay`` are left out;
    :func:`late_attempts` counts them.
    """
    spark.conf.set(LOCAL_SESSIONS, "true")
    attempts = attempt_stream(spark, source, files_per_batch).where("id_user IS NOT NULL AND timestamp_tr IS NOT NULL")
    # A session ends just before its gap is over, while an attempt just then belongs to the run.
    gap = f"{int(gap_seconds * MICROS_PER_SECOND) + 1} microseconds"
    sessions = attempts.withWatermark("timestamp_tr", max_delay).groupBy("id_user", F.session_window("timestamp_tr", gap))
    runs = sessions.agg(
        F.min("timestamp_tr").alias("run_start"),
        F.max("timestamp_tr").alias("run_end"),
        F.count("*").alias("attempts"),
        F.size(F.collect_set("card_mask_hash")).cast("long").alias("cards"),
        F.count_if(equals("status", "fail")).alias("failed"),
    )
    writer = runs.where("cards > 1").drop("session_window").writeStream.format("parquet").outputMode("append")
    return writer.option("path", output).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def late_attempts(query: StreamingQuery) -> int:
    """Attempts of the recent batches that came too late. Those of one user that a task had
    joined to one session count once."""
    operators = (operator for progress in query.recentProgress for operator in progress["stateOperators"])
    return sum(operator["numRowsDroppedByWatermark"] for operator in operators)
