"""A small hand-checked input with the awkward cases of the real data.

All users, e-mails, card holders and amounts are invented for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe import schemas
from riskframe.sources import load_transactions, load_users

USERS = [
    (1, "2025-01-04 02:00:00+00:00", "Ann.Lee@Example.COM", "female", "Peru", "ppc", 1),
    (2, "2025-01-05 23:30:00-07:00", "bob.ray@example.com", "Male", "Peru", "cpa", 0),
    (3, "junk", None, None, None, "ppc", 0),
    (4, "2025-01-07T05:59:59Z", "dee@example.org", "female", "Chile", "unknown", 0),
]
TEST_USERS = [(5, "2025-01-08", "eve@example.net", "female", "Peru", "organic")]

TRANSACTIONS = [
    (1, 1, "2025-01-04 02:01:00", 10.0, "fail", "card_init", "fraud", "USD", "VISA", "DEBIT", "Peru", "ann lee", "h1", "Peru"),
    (2, 1, "2025-01-04 02:01:00", 20.0, "fail", "card_init", "3ds error", "USD", "VISA", "CREDIT", "Chile", "zed fox", "h2", "Peru"),
    (3, 1, "2025-01-05 02:01:00", 60.0, "success", "card_recurring", None, "USD", None, None, None, None, "h2", None),
    (4, 2, "2025-01-06 06:29:59.5", 5.0, "success", "apple-pay", None, "USD", "AMEX", "CREDIT", "Peru", "BOB RAY", "h3", "Peru"),
    (5, 3, "2025-01-06 00:00:00", None, "fail", "card_init", "antifraud", "USD", "VISA", "PREPAID", "Chile", None, "h4", "Chile"),
    (6, 9, "2025-01-06 00:00:00", 7.0, "fail", "resign", "card problem", "USD", "VISA", "DEBIT", "Peru", "kim poe", "h5", "Peru"),
]


def raw_users(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows or USERS, schemas.LABELLED_USERS)


def raw_test_users(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TEST_USERS, schemas.UNLABELLED_USERS)


def raw_transactions(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows or TRANSACTIONS, schemas.TRANSACTIONS)


def users(spark: SparkSession) -> DataFrame:
    return load_users(raw_users(spark))


def transactions(spark: SparkSession, rows=None) -> DataFrame:
    return load_transactions(raw_transactions(spark, rows))
