"""Jobs of the exploration family: segments, association tests, rolling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import email_domain, email_local_part
from riskframe.functions import parse_timestamp as parse_time
from riskframe.operators import accounts, patterns, stats
from riskframe.operators import attempts as ops
from riskframe.operators.users import FILLED_CATEGORIES, fill_unknown
from riskframe.operators.windows import rolling_amounts, rolling_with_previous
from riskframe.plans import inputs
from riskframe.sources.published import new_output, publish
from riskframe.sources.tables import distinct_users

PREVIOUS_MEANS = {"avg_1d": "avg_prev_1d", "avg_7d": "avg_prev_7d"}
ROLLING_TABLE_COLUMNS = [
    "tx_seq", "id_user", "timestamp_tr", "amount",
    "avg_1d", "avg_7d", "avg_30d", "cnt_1d", "cnt_7d", "cnt_30d", "avg_prev_1d", "avg_prev_7d",
]


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    rolled = rolling_amounts(inputs.attempts(spark, folder))
    return rolled.select("tx_seq", "avg_1d", "avg_7d", "avg_30d")


def rolling_count(spark: SparkSession, folder: str) -> DataFrame:
    rolled = rolling_amounts(inputs.attempts(spark, folder))
    return rolled.select("tx_seq", "cnt_1d", "cnt_7d", "cnt_30d")


def previous_rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    rolled = rolling_with_previous(inputs.attempts(spark, folder), PREVIOUS_MEANS, {"1d": 1, "7d": 7})
    return rolled.select("tx_seq", "avg_prev_1d", "avg_prev_7d")


def rolling_amount_table(spark: SparkSession, folder: str) -> DataFrame:
    rolled = rolling_with_previous(inputs.attempts(spark, folder), PREVIOUS_MEANS)
    return rolled.select(*ROLLING_TABLE_COLUMNS)


def sort_by_user_time(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sort_by_user_time(inputs.attempts(spark, folder))


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    tx = inputs.raw_attempts(spark, folder)
    return tx.select("tx_seq", parse_time("timestamp_tr").alias("timestamp_tr"))


def quarantine_bad_times(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the attempts with bad times as one table and the others, parsed, as
    another; returns the quarantined ones."""
    passed, quarantined = ops.split_bad_times(inputs.raw_attempts(spark, folder))
    paths = {}
    for name, table in {"bad_times": quarantined, "timed_transactions": passed}.items():
        paths[name] = new_output(spark, name)
        table.write.parquet(paths[name])
        publish(spark, name, paths[name], folder)
    return spark.read.parquet(paths["bad_times"])


def load_users(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.users(spark, folder)


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.attempts(spark, folder)


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.enrich_transactions(inputs.raw_users(spark, folder), inputs.raw_attempts(spark, folder))


def geo_mismatch_flags(spark: SparkSession, folder: str) -> DataFrame:
    return ops.geo_mismatch_flags(inputs.raw_users(spark, folder), inputs.raw_attempts(spark, folder))


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.orphan_transactions(inputs.raw_users(spark, folder), inputs.raw_attempts(spark, folder))


def geo_fraud_segments(spark: SparkSession, folder: str) -> DataFrame:
    segments = stats.geo_fraud_segments(inputs.raw_users(spark, folder), inputs.raw_attempts(spark, folder))
    return segments


def top_geo_segments(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    segments = stats.geo_fraud_segments(inputs.raw_users(spark, folder), inputs.raw_attempts(spark, folder))
    return stats.top_segments(segments, k)


def crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return stats.crosstab(inputs.raw_users(spark, folder))


def chi_square(spark: SparkSession, folder: str) -> DataFrame:
    return stats.chi_square(stats.crosstab(inputs.raw_users(spark, folder)))


def segment_cube(spark: SparkSession, folder: str) -> DataFrame:
    raw = inputs.raw_users(spark, folder)
    users = distinct_users(raw, "is_fraud", "gender", "reg_country", "traffic_type", "email")
    filled = fill_unknown(users.withColumn("domain", email_domain("email")))
    return stats.segment_cube(filled, FILLED_CATEGORIES)


def decline_surges(spark: SparkSession, folder: str) -> DataFrame:
    return stats.decline_surges(inputs.attempts(spark, folder))


def fraud_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.fraud_patterns(inputs.raw_users(spark, folder), inputs.raw_attempts(spark, folder))


def similar_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Over the users of both splits; only training users are known to be fraudsters."""
    train = distinct_users(inputs.raw_users(spark, folder), "email", "is_fraud")
    test = distinct_users(inputs.raw_users(spark, folder, "test"), "email").withColumn("is_fraud", F.lit(None).cast("int"))
    both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    return accounts.similar_accounts(both.withColumn("name", email_local_part("email")))
