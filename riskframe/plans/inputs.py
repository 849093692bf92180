"""Loading the four input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import configure
from riskframe.sources import load_transactions, load_users, read_transactions, read_users


def users(spark: SparkSession, folder: str, split: str = "train") -> DataFrame:
    configure(spark)
    return load_users(read_users(spark, folder, split))


def attempts(spark: SparkSession, folder: str, split: str = "train") -> DataFrame:
    configure(spark)
    return load_transactions(read_transactions(spark, folder, split))


def raw_users(spark: SparkSession, folder: str, split: str = "train") -> DataFrame:
    configure(spark)
    return read_users(spark, folder, split)


def raw_attempts(spark: SparkSession, folder: str, split: str = "train") -> DataFrame:
    configure(spark)
    return read_transactions(spark, folder, split)
