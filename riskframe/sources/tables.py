"""Parquet inputs with declared schemas.

A folder holds one Parquet table per name (``train_users``, ``test_users``,
``train_transactions``, ``test_transactions``). Reading with a declared schema
binds columns by name, keeps the scan to the columns a plan uses, and lets
filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import schemas
from riskframe.functions import email_domain, nan_to_null, parse_timestamp


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_users(spark: SparkSession, folder: str, split: str = "train") -> DataFrame:
    """Users of one split as delivered: times stay text, repeats stay."""
    schema = schemas.LABELLED_USERS if split == "train" else schemas.UNLABELLED_USERS
    return spark.read.schema(schema).parquet(table_path(folder, f"{split}_users"))


def read_transactions(spark: SparkSession, folder: str, split: str = "train") -> DataFrame:
    """Payment attempts of one split as delivered (times as text, NaN kept)."""
    return spark.read.schema(schemas.TRANSACTIONS).parquet(
        table_path(folder, f"{split}_transactions")
    )


def load_users(users: DataFrame) -> DataFrame:
    """Parse the registration time and add the lower-cased e-mail ``domain``."""
    return users.withColumns(
        {
            "timestamp_reg": parse_timestamp("timestamp_reg"),
            "domain": email_domain("email"),
        }
    )


def load_transactions(tx: DataFrame) -> DataFrame:
    """Parse the attempt time and turn NaN amounts into nulls."""
    return tx.withColumns(
        {"timestamp_tr": parse_timestamp("timestamp_tr"), "amount": nan_to_null("amount")}
    )


def distinct_users(users: DataFrame, *columns: str) -> DataFrame:
    """One row per non-null ``id_user``.

    Rows with equal ``id_user`` are exact copies, so any row represents the
    user; ``max`` picks one deterministically with a partial aggregate.
    """
    keyed = users.where(F.col("id_user").isNotNull())
    if not columns:
        return keyed.select("id_user").distinct()
    return keyed.groupBy("id_user").agg(*[F.max(c).alias(c) for c in columns])
