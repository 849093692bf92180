"""Jobs of the per-user feature family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import email_domain, email_local_part, normalize_name as clean_name
from riskframe.operators import aggregates as agg
from riskframe.operators import users as uf
from riskframe.operators.windows import min_gap
from riskframe.plans import inputs
from riskframe.sources.tables import distinct_users


def _totals(spark: SparkSession, folder: str) -> DataFrame:
    return agg.attempt_totals(inputs.attempts(spark, folder))


def tx_count(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(spark, folder).select("id_user", "tx_count")


def error_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(spark, folder).select("id_user", "error_any_count", "fraud_error_count")


def fail_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(spark, folder).select("id_user", "fail_status_coefficient")


def error_group_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(spark, folder).select("id_user", *agg.ERROR_RATES)


def card_init_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(spark, folder).select("id_user", "tx_type_card_init_rate")


def country_mismatch_rates(spark: SparkSession, folder: str) -> DataFrame:
    users = inputs.users(spark, folder)
    tx = inputs.attempts(spark, folder)
    totals = agg.attempt_totals(tx).select("id_user", "tx_count", "country_CP_missmatch_coef")
    matches = agg.reg_country_matches(agg.value_counts(tx, ["card_country"]), users)
    joined = totals.join(matches, "id_user", "left")
    creg = (F.col("tx_count") - F.coalesce("reg_matches", F.lit(0))) / F.col("tx_count")
    return joined.select("id_user", "country_CP_missmatch_coef", creg.alias("country_CReg_missmatch"))


def _distinct(tx: DataFrame) -> DataFrame:
    ids = agg.keyed(tx).select("id_user").distinct()
    names = list(agg.DISTINCT_COLUMNS.values())
    profile = agg.value_profile(agg.value_counts(tx)).select("id_user", *names)
    return ids.join(profile, "id_user", "left").fillna(0, subset=names)


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct(inputs.attempts(spark, folder))


def amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    tx = inputs.attempts(spark, folder)
    stats = ["amount_mean", "amount_std", "amount_max", "amount_min", "amount_sum", "amount_range"]
    totals = agg.attempt_totals(tx).select("id_user", *stats)
    out = totals.join(agg.exact_median(tx), "id_user", "left")
    return out.select(
            "id_user",
            "amount_mean",
            "amount_std",
            "amount_max",
            "amount_min",
            "amount_median",
            "amount_sum",
            "amount_range",
        )


def _main_values(tx: DataFrame) -> DataFrame:
    ids = agg.keyed(tx).select("id_user").distinct()
    return ids.join(uf.main_values(tx), "id_user", "left")


def main_card_holder(spark: SparkSession, folder: str) -> DataFrame:
    out = _main_values(inputs.attempts(spark, folder))
    return out.select("id_user", F.coalesce("main_card_holder", F.lit("")).alias("main_card_holder"))


def main_card_country(spark: SparkSession, folder: str) -> DataFrame:
    return _main_values(inputs.attempts(spark, folder)).select("id_user", "card_country_mode")


def user_ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    tx = inputs.attempts(spark, folder)
    totals = agg.attempt_totals(tx).select("id_user", "tx_count", "error_any_count")
    joined = totals.join(_distinct(tx), "id_user", "left")
    ratios = agg.ratio_features()
    return joined.select("id_user", *[v.alias(k) for k, v in ratios.items()])


def time_to_first_tx(spark: SparkSession, folder: str) -> DataFrame:
    users = inputs.users(spark, folder)
    return uf.time_to_first_tx(users, inputs.attempts(spark, folder))


def min_tx_gap(spark: SparkSession, folder: str) -> DataFrame:
    tx = inputs.attempts(spark, folder)
    ids = agg.keyed(tx).select("id_user").distinct()
    out = ids.join(min_gap(tx), "id_user", "left").fillna(0.0, subset=["min_time_between_tx"])
    return out


def user_tx_features(spark: SparkSession, folder: str) -> DataFrame:
    users = inputs.users(spark, folder)
    return uf.user_tx_features(users, inputs.attempts(spark, folder))


def fill_unknown(spark: SparkSession, folder: str) -> DataFrame:
    users = distinct_users(inputs.raw_users(spark, folder), "gender", "reg_country", "traffic_type", "email")
    users = users.withColumn("domain", email_domain("email"))
    return uf.fill_unknown(users).select("id_user", *uf.FILLED_CATEGORIES)


def gender_flags(spark: SparkSession, folder: str) -> DataFrame:
    return uf.gender_flags(distinct_users(inputs.raw_users(spark, folder), "gender"))


def email_domain_job(spark: SparkSession, folder: str) -> DataFrame:
    users = distinct_users(inputs.raw_users(spark, folder), "email")
    return users.select("id_user", "email", email_domain("email").alias("domain"))


def email_local_part_job(spark: SparkSession, folder: str) -> DataFrame:
    users = distinct_users(inputs.raw_users(spark, folder), "email")
    return users.select("id_user", email_local_part("email").alias("email_name"))


def normalize_name(spark: SparkSession, folder: str) -> DataFrame:
    holders = inputs.raw_attempts(spark, folder).select("card_holder").distinct()
    return holders.select("card_holder", clean_name("card_holder").alias("holder_clean"))


def name_in_email(spark: SparkSession, folder: str) -> DataFrame:
    users = distinct_users(inputs.raw_users(spark, folder), "email")
    holders = uf.main_values(inputs.attempts(spark, folder)).select("id_user", "main_card_holder")
    return uf.name_in_email(users, holders)


def registration_calendar(spark: SparkSession, folder: str) -> DataFrame:
    users = distinct_users(inputs.users(spark, folder), "timestamp_reg")
    return uf.registration_calendar(users)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return agg.approx_distinct(inputs.attempts(spark, folder))


def approx_amount_median(spark: SparkSession, folder: str) -> DataFrame:
    return agg.approx_median(inputs.attempts(spark, folder))
