"""Attempt-level operators: enrichment, flags, orphans, time checks, ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import schemas
from riskframe.functions import is_bad_time_text, parse_timestamp
from riskframe.operators.stats import mismatch_flags
from riskframe.operators.windows import user_time_positions

USER_ATTRIBUTES = ["timestamp_reg", "email", "gender", "reg_country", "traffic_type", "is_fraud"]


def enrich_transactions(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Each attempt paired with every user row of equal ``id_user``.

    Attempts without a match, or without a user id, are kept once with null
    user columns. A shuffle join on ``id_user``; adaptive execution splits the
    partitions of very busy users on the attempt side.
    """
    right = users.select("id_user", *[c for c in USER_ATTRIBUTES if c in users.columns])
    return tx.join(right, "id_user", "left").select(
        *schemas.TRANSACTION_COLUMNS, *[c for c in USER_ATTRIBUTES if c in users.columns]
    )


def geo_mismatch_flags(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Per attempt, whether card, payment and registration countries differ."""
    # Grouped by both columns, the users get a shuffle of their own for the join, which
    # lets adaptive execution split the attempts of a busy user.
    reg = users.where("id_user IS NOT NULL").select("id_user", "reg_country").distinct()
    joined = tx.select("tx_seq", "id_user", "card_country", "payment_country").join(
        reg, "id_user", "left"
    )
    flags = mismatch_flags("card_country", "payment_country", "reg_country")
    return joined.select("tx_seq", *[v.alias(k) for k, v in flags.items()])


def orphan_transactions(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Attempts with a null user id or one that names no known user."""
    null_ids = tx.where(F.col("id_user").isNull()).select(
        "tx_seq", "id_user", F.lit("null_id").alias("reason")
    )
    unknown = (
        tx.where(F.col("id_user").isNotNull())
        .join(users.select("id_user"), "id_user", "left_anti")
        .select("tx_seq", "id_user", F.lit("unknown_user").alias("reason"))
    )
    return null_ids.unionByName(unknown)


def split_bad_times(tx: DataFrame, column: str = "timestamp_tr") -> tuple[DataFrame, DataFrame]:
    """Strict parse: ``(parsed rows, quarantined rows)``.

    Quarantined rows have time text that is present but not a valid time (the
    empty string included); they keep the raw text. The other rows, null
    times included, pass on with the time parsed.
    """
    bad = is_bad_time_text(column)
    quarantined = tx.where(bad).select("tx_seq", "id_user", column)
    passed = tx.where(~bad).withColumn(column, parse_timestamp(column))
    return passed, quarantined


def sort_by_user_time(tx: DataFrame) -> DataFrame:
    """Attempts by user (nulls last), time (nulls last) and ``tx_seq``, with the
    1-based position ``pos`` inside the user's group."""
    return user_time_positions(tx).orderBy(
        F.asc_nulls_last("id_user"), F.asc_nulls_last("timestamp_tr"), F.asc("tx_seq")
    )
