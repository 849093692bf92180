"""Outputs of jobs at a known place.

Every run of a job writes a folder of its own, and a list of published outputs names the
newest one. So readers see all of a run or nothing of it, no file of an earlier run mixes
with it, and a plan may still read what it is about to replace. Earlier folders stay until
someone deletes them.

The place is the folder in ``spark.riskframe.output.dir``, or one below the checkpoint
folder if that isn't set.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import checkpoint_root

OUTPUT_SETTING = "spark.riskframe.output.dir"


def output_root(spark: SparkSession) -> str:
    own = spark.conf.get(OUTPUT_SETTING, None)
    return own.rstrip("/") if own else f"{checkpoint_root(spark)}/riskframe-outputs"


def new_output(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output ``name``."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def source_version(*tables: DataFrame) -> str:
    """A digest of the files that ``tables`` are read from: their paths, sizes and times."""
    files = None
    for table in tables:
        own = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files = own if files is None else files.union(own)
    mixed = files.distinct().agg(F.sum(F.pmod(F.xxhash64("*"), F.lit(1 << 40))).alias("digest"))
    return str(mixed.first()["digest"])


def publish(spark: SparkSession, name: str, path: str, source: str = "") -> None:
    """Make the finished folder ``path`` the current output ``name`` made from ``source``."""
    row = spark.createDataFrame([(name, source, path)], "name string, source string, path string")
    row = row.withColumn("published", F.current_timestamp())
    row.coalesce(1).write.mode("append").parquet(f"{output_root(spark)}/published")


def current_output(spark: SparkSession, name: str, source: str | None = None) -> str | None:
    """The folder of the newest output ``name``, if there is one made from ``source``."""
    try:
        published = spark.read.parquet(f"{output_root(spark)}/published")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    wanted = F.col("name") == name
    if source is not None:
        wanted &= F.col("source") == source
    return published.where(wanted).agg(F.max_by("path", "published").alias("path")).first()["path"]
