"""Combinations of values that many fraudsters have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import materialize
from riskframe.sources.tables import distinct_users

USER_ITEMS = ["reg_country", "traffic_type"]
ATTEMPT_ITEMS = ["card_country", "card_brand", "error_group"]

# A pattern holds for at least this share of the fraudsters, and for at least so many.
MIN_PERCENT = 5
MIN_USERS = 5


def items_of(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``id_user`` and ``item``: every value of ``columns`` that isn't null, as name=value."""
    texts = F.array(*(F.concat(F.lit(f"{c}="), F.col(c)) for c in columns))
    return rows.select("id_user", F.explode(texts).alias("item")).where("item IS NOT NULL")


def combinations(places: Column, base: Column) -> Column:
    """A number for each set of one to three ``places`` (ascending, from 1, below ``base``).

    The places are the digits of the number, with 0 for none.
    """

    def above(place: Column) -> Column:
        return F.filter(places, lambda other: other > place)

    def with_third(one: Column, two: Column) -> Column:
        triples = F.transform(above(two), lambda three: one + base * (two + base * three))
        return F.concat(F.array(one + base * two), triples)

    def with_second(one: Column) -> Column:
        return F.concat(F.array(one), F.flatten(F.transform(above(one), lambda two: with_third(one, two))))

    return F.flatten(F.transform(places, with_second))


def fraud_patterns(
    users: DataFrame, tx: DataFrame, min_percent: int = MIN_PERCENT, min_users: int = MIN_USERS
) -> DataFrame:
    """Sets of one to three items that many fraudsters hold together, with their fraud rate.

    Only items that are frequent among fraudsters can be part of a pattern. These are few,
    since each fraudster holds a limited number; they are numbered, and combinations are
    formed of the numbers. ``lift`` compares with the fraud rate of all users.
    """
    people = materialize(distinct_users(users, "is_fraud", *USER_ITEMS), "pattern-users")
    fraud = F.coalesce(F.col("is_fraud") == 1, F.lit(False))
    total, frauds = people.agg(F.count("*"), F.count_if(fraud)).first()
    items = items_of(people, USER_ITEMS).union(items_of(tx.where("id_user IS NOT NULL"), ATTEMPT_ITEMS)).distinct()
    items = materialize(items.join(people.select("id_user", fraud.alias("fraud")), "id_user"), "user-items")

    def frequent(count: Column) -> Column:
        return (count >= min_users) & (count * 100 >= min_percent * frauds)

    known = items.groupBy("item").agg(F.count_if("fraud").alias("frauds")).where(frequent(F.col("frauds")))
    # A hundred or so items, so one task can number them.
    known = known.select("item", F.row_number().over(Window.orderBy("item")).cast("long").alias("place"))
    known = materialize(known, "frequent-items")
    base = F.lit(known.count() + 1).cast("long")
    held = items.join(known, "item").groupBy("id_user", "fraud").agg(F.sort_array(F.collect_list("place")).alias("places"))
    counts = held.select("fraud", F.explode(combinations(F.col("places"), base)).alias("pattern")).groupBy("pattern").agg(
        F.count("*").alias("users"), F.count_if("fraud").alias("fraud_users")
    )
    counts = counts.where(frequent(F.col("fraud_users")))
    digits = F.array(F.col("pattern") % base, F.floor(F.col("pattern") / base) % base, F.floor(F.col("pattern") / (base * base)))
    placed = counts.withColumn("place", F.explode(F.filter(digits, lambda place: place > 0)))
    rate = F.col("fraud_users") / F.col("users")
    return placed.join(known, "place").groupBy("pattern", "users", "fraud_users").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    ).select(
        "items",
        "users",
        "fraud_users",
        rate.alias("fraud_rate"),
        (rate / F.lit(frauds / total if frauds else None)).alias("lift"),
    )
