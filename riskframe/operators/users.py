"""Per-user features: the attempt profile, registration calendar, e-mail match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import schemas
from riskframe.functions import (
    email_local_part,
    epoch_micros,
    gender_flag,
    holder_in_local_part,
    utc_hour,
    utc_weekday,
)
from riskframe.functions.timestamps import MICROS_PER_SECOND
from riskframe.operators import aggregates as agg
from riskframe.operators.windows import min_gap
from riskframe.session import materialize
from riskframe.sources.tables import distinct_users

FILLED_CATEGORIES = ["gender", "reg_country", "traffic_type", "domain"]
UNKNOWN = "unknown"

# A user with more attempts than this is spread over several tasks.
BUSY_ATTEMPTS = 20_000


def busy_attempt_features(users: DataFrame, tx: DataFrame) -> DataFrame:
    """:func:`attempt_features` for users whose attempts are too many for one task.

    Combines the map-side aggregates, the value-level distinct counts and
    modes, registration-country matches, the exact median and the minimum gap.
    The attempts are read three times: for the aggregates, for the value counts that the
    distinct counts, modes, matches and the median share, and for the gaps.
    Each part ends in an aggregate keyed by ``id_user``; the joins between them
    are one row per user on each side.
    """
    counts = materialize(agg.value_counts(tx, number="amount"), "value-counts")
    amounts = counts.where("attr = 'amount'").select("id_user", "number", F.col("n").alias("c"))
    parts = [
        agg.value_profile(counts),
        agg.reg_country_matches(counts, users),
        agg.median_of_counts(amounts, "number", "amount_median"),
        min_gap(tx),
    ]
    out = agg.attempt_totals(tx)
    for part in parts:
        out = out.join(part, "id_user", "left")
    return out


def quiet_attempt_features(users: DataFrame, tx: DataFrame) -> DataFrame:
    """:func:`attempt_features` for users whose attempts fit into one task.

    The attempts are shuffled once, by user, and every feature is computed where they arrive.
    """
    columns = ["id_user", "timestamp_tr", "amount", "status", "transaction_type", "payment_country", *agg.DISTINCT_COLUMNS]
    rows = agg.keyed(tx).select(*columns).repartition("id_user")
    reg = distinct_users(users, "reg_country").withColumnRenamed("reg_country", "_reg_country")
    at = epoch_micros("timestamp_tr")
    gap = at - F.lag(at).over(Window.partitionBy("id_user").orderBy("timestamp_tr"))
    rows = rows.join(reg, "id_user", "left").withColumn("gap", gap)
    aggs = agg.attempt_aggregates() | {
        "reg_matches": F.count_if(F.col("card_country") == F.col("_reg_country")),
        "min_time_between_tx": F.min("gap") / F.lit(float(MICROS_PER_SECOND)),
        # One list is much faster than a set, a mode or a median for each column.
        "_values": F.collect_list(F.struct(*agg.DISTINCT_COLUMNS, "amount")),
    }

    def values(column: str) -> Column:
        return F.array_compact(F.col("_values")[column])

    out = rows.groupBy("id_user").agg(*(c.alias(name) for name, c in aggs.items()))
    distinct = {name: F.size(F.array_distinct(values(c))).cast("long") for c, name in agg.DISTINCT_COLUMNS.items()}
    return out.withColumns(
        distinct
        | {
            "amount_range": F.col("amount_max") - F.col("amount_min"),
            "amount_median": agg.middle_of_sorted(F.sort_array(values("amount"))),
            "main_card_holder": F.coalesce(agg.mode_of_sorted(F.sort_array(values("card_holder"))), F.lit("")),
            "card_country_mode": agg.mode_of_sorted(F.sort_array(values("card_country"))),
        }
    ).drop("_values")


def attempt_features(users: DataFrame, tx: DataFrame, busy_attempts: int = BUSY_ATTEMPTS) -> DataFrame:
    """Per-user attempt features for every non-null ``id_user`` of ``tx``.

    Users with more than ``busy_attempts`` attempts are spread over many tasks; all others
    need a single shuffle of their attempts. Contains ``first_tx_us`` for the time to
    the first attempt, ``main_card_holder`` and ``card_country_mode``.
    """
    counts = agg.keyed(tx).groupBy("id_user").count()
    busy = materialize(counts.where(F.col("count") > busy_attempts).select("id_user"), "busy-users")
    if busy.isEmpty():
        out = quiet_attempt_features(users, tx)
    else:
        # At most one user for every ``busy_attempts`` rows.
        own = F.broadcast(busy)
        # Written, since their features read them several times.
        many = materialize(tx.join(own, "id_user", "left_semi"), "busy-attempts")
        out = quiet_attempt_features(users, tx.join(own, "id_user", "left_anti")).unionByName(
            busy_attempt_features(users.join(own, "id_user", "left_semi"), many)
        )
    creg = (F.col("tx_count") - F.coalesce("reg_matches", F.lit(0))) / F.col("tx_count")
    return out.withColumn("country_CReg_missmatch", creg).drop("reg_matches")


def filled_profile(joined: DataFrame) -> DataFrame:
    """Rows with ``timestamp_reg`` and :func:`attempt_features`, complete and zero-filled."""
    ttf = agg.seconds_between(F.col("first_tx_us"), epoch_micros("timestamp_reg"))
    both = joined.withColumn("time_to_first_transaction", ttf).withColumns(agg.ratio_features())
    return both.fillna(0, subset=schemas.USER_TX_FEATURE_COLUMNS).fillna("", subset=["main_card_holder"])


def attempt_profile(users: DataFrame, tx: DataFrame) -> DataFrame:
    """All per-user attempt features for every id in either input, zero-filled.

    Users without attempts and attempts of unknown users both appear. Besides
    the 32 features it keeps ``main_card_holder`` (``""`` when unknown) and
    ``card_country_mode`` (null when unknown) for the user-level features.
    """
    both = distinct_users(users, "timestamp_reg").join(attempt_features(users, tx), "id_user", "full")
    return filled_profile(both).select(
        "id_user", *schemas.USER_TX_FEATURE_COLUMNS, "main_card_holder", "card_country_mode"
    )


def user_tx_features(users: DataFrame, tx: DataFrame) -> DataFrame:
    """The 32 per-user attempt features for every id in either input."""
    return attempt_profile(users, tx).select("id_user", *schemas.USER_TX_FEATURE_COLUMNS)


def time_to_first_tx(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Seconds from registration to the earliest timed attempt, per user."""
    reg = distinct_users(users, "timestamp_reg").select(
        "id_user", epoch_micros("timestamp_reg").alias("reg_us")
    )
    first = agg.keyed(tx).groupBy("id_user").agg(F.min(epoch_micros("timestamp_tr")).alias("first"))
    joined = reg.join(first, "id_user", "left")
    ttf = F.coalesce(agg.seconds_between(F.col("first"), F.col("reg_us")), F.lit(0.0))
    return joined.select("id_user", ttf.alias("time_to_first_transaction"))


def registration_calendar(users: DataFrame) -> DataFrame:
    """Hour, weekday (Monday = 0), night (hours 0-5) and weekend flags in UTC."""
    hour = utc_hour("timestamp_reg")
    day = utc_weekday("timestamp_reg")
    return users.select(
        "id_user",
        hour.alias("reg_hour"),
        day.alias("reg_dayofweek"),
        F.coalesce((hour <= 5).cast("int"), F.lit(0)).alias("reg_is_night"),
        F.coalesce((day >= 5).cast("int"), F.lit(0)).alias("reg_is_weekend"),
    )


def gender_flags(users: DataFrame) -> DataFrame:
    return users.select(
        "id_user",
        gender_flag("gender", "male").alias("is_male"),
        gender_flag("gender", "female").alias("is_female"),
    )


def fill_unknown(users: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace null categories with ``unknown``; other values stay as given."""
    return users.fillna(UNKNOWN, subset=columns or FILLED_CATEGORIES)


def name_in_email(users: DataFrame, holders: DataFrame) -> DataFrame:
    """1 when a token of the user's main card holder occurs in the e-mail.

    ``holders`` is ``(id_user, main_card_holder)``; users without one use ``""``.
    """
    joined = users.select("id_user", "email").join(holders, "id_user", "left")
    flag = holder_in_local_part(F.col("main_card_holder"), email_local_part("email"))
    return joined.select("id_user", flag.alias("name_in_email"))


def main_values(tx: DataFrame) -> DataFrame:
    """``(id_user, main_card_holder, card_country_mode)`` for users with attempts."""
    return agg.value_profile(agg.value_counts(tx, ["card_holder", "card_country"])).select(
        "id_user", "main_card_holder", "card_country_mode"
    )
