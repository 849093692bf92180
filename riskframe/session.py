"""Session-level helpers: time zone and shared work folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. All of them are runtime SQL settings, so they can
# be applied to a session that someone else built.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Rows that are sent to Python at once; long texts make them large.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect (UTC session time, AQE on)."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without the setting gets a new local folder. Elsewhere that
    would scatter files over the executors' own disks, so it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except PySparkException:
        # Spark Connect sessions have settings only.
        context = None
    root = root or (context.getCheckpointDir() if context else None)
    if not root:
        if not context or not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="riskframe-checkpoints-")
    if context and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/riskframe-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage: write ``df`` once as Parquet below the checkpoint folder and
    read it back.

    Unlike ``DataFrame.checkpoint``, which computes an uncached input twice,
    the table is computed once; it lives in the cluster's shared folder, so a
    lost executor never forces the work before it to be redone.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)
