"""What was known about a user and a card at the moment of an attempt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions import equals
from riskframe.functions.timestamps import MICROS_PER_SECOND, epoch_micros
from riskframe.operators.timelines import in_ranges, scan
from riskframe.session import materialize

# At one instant, an attempt asks before any attempt becomes history. After all of a key's
# rows, its closing row takes back what they added to the running sums.
ASKED, HAPPENED, CLOSING = 0, 1, 2
ORDER = ["key", "at", "kind", "late", "tx_seq"]
END_OF_TIME = (1 << 63) - 1


def timeline(asked: DataFrame, happened: DataFrame, sums: list[str]) -> DataFrame:
    """Attempts that ask and rows of history in one order, with a closing row for each key.

    All have ``key`` and ``at``; ``happened`` also has the columns ``sums``.
    """
    totals = happened.groupBy("key").agg(*((-F.sum(c)).alias(c) for c in sums))
    kinds = {ASKED: asked, HAPPENED: happened, CLOSING: totals.withColumn("at", F.lit(END_OF_TIME))}
    parts = [rows.withColumn("kind", F.lit(kind)) for kind, rows in kinds.items()]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return in_ranges(rows, ORDER, "timeline")


def first_uses(history: DataFrame, key: str) -> DataFrame:
    """When each user first paid with each card, by ``key`` of the two."""
    pairs = history.where("id_user IS NOT NULL AND card_mask_hash IS NOT NULL")
    first = pairs.groupBy("id_user", "card_mask_hash").agg(F.min("at").alias("at"))
    return first.withColumn("key", F.col(key))


def state_before(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """For each attempt of ``later``, the history of its user and card at that moment.

    History are the attempts of both tables with a strictly earlier time. ``prior_attempts``,
    ``prior_fails`` and ``prior_cards`` (distinct) count the user's, ``card_other_users`` the
    other users that had paid with the card. The last three columns compare the attempt with
    the user's last success: of several at one instant that of ``later``, then the one loaded
    last. All are null for attempts without a user or a time.

    Both tables have parsed times. Each user's and each card's rows are passed over in order
    of time, in as many tasks as they need.
    """
    columns = ["tx_seq", "id_user", epoch_micros("timestamp_tr").alias("at"), "status", "card_mask_hash", "payment_country"]
    both = earlier.select(*columns, F.lit(0).alias("late")).union(later.select(*columns, F.lit(1).alias("late")))
    both = materialize(both, "history")
    history = both.where("at IS NOT NULL")
    asked = history.where("late = 1 AND id_user IS NOT NULL")
    by_user = user_state(asked, history)
    by_card = card_state(asked, history)
    success = F.col("success")
    return (
        both.where("late = 1")
        .select("tx_seq", "id_user", "at", "card_mask_hash", "payment_country")
        .join(by_user, "tx_seq", "left")
        .join(by_card, "tx_seq", "left")
        .select(
            "tx_seq",
            "id_user",
            "prior_attempts",
            "prior_fails",
            "prior_cards",
            F.when(F.col("prior_attempts").isNotNull(), F.coalesce("others", F.lit(0))).alias("card_other_users"),
            ((F.col("at") - success["at"]) / F.lit(float(MICROS_PER_SECOND))).alias("seconds_since_success"),
            (F.col("card_mask_hash") == success["card_mask_hash"]).alias("same_card"),
            (F.col("payment_country") == success["payment_country"]).alias("same_country"),
        )
    )


def user_state(asked: DataFrame, history: DataFrame) -> DataFrame:
    """Counts of each asking user's earlier attempts, failures and cards, and the last success."""

    def flag(condition: Column) -> Column:
        return condition.cast("long")

    sums = {"attempts": "prior_attempts", "fails": "prior_fails", "cards": "prior_cards"}
    last = F.when(equals("status", "success"), F.struct("id_user", "at", "card_mask_hash", "payment_country"))
    attempts = history.where("id_user IS NOT NULL").select(
        F.col("id_user").alias("key"),
        "at",
        "late",
        "tx_seq",
        F.lit(1).cast("long").alias("attempts"),
        flag(equals("status", "fail")).alias("fails"),
        F.lit(0).cast("long").alias("cards"),
        last.alias("success"),
    )
    none = F.lit(0).cast("long")
    cards = first_uses(history, "id_user").select(
        "key", "at", none.alias("attempts"), none.alias("fails"), F.lit(1).cast("long").alias("cards")
    )
    happened = attempts.unionByName(cards, allowMissingColumns=True)
    rows = timeline(asked.select(F.col("id_user").alias("key"), "at", "tx_seq"), happened, list(sums))
    known = scan(rows, ORDER, sums, {"success": "last"}).where(F.col("kind") == ASKED)
    own = F.when(F.col("last.id_user") == F.col("key"), F.col("last"))
    return known.select("tx_seq", *sums.values(), own.alias("success"))


def card_state(asked: DataFrame, history: DataFrame) -> DataFrame:
    """How many other users had paid with each asking attempt's card."""
    first = materialize(first_uses(history, "card_mask_hash"), "first-uses")
    users = first.select("key", "at", F.lit(1).cast("long").alias("users"))
    carded = asked.where("card_mask_hash IS NOT NULL")
    own = carded.join(first.select("id_user", "card_mask_hash", F.col("at").alias("first")), ["id_user", "card_mask_hash"])
    # The user itself may have paid with the card before.
    self = (F.col("first") < F.col("at")).cast("long").alias("self")
    own = own.select(F.col("card_mask_hash").alias("key"), "at", "late", "tx_seq", self)
    known = scan(timeline(own, users, ["users"]), ORDER, {"users": "known"}).where(F.col("kind") == ASKED)
    return known.select("tx_seq", (F.col("known") - F.col("self")).alias("others"))
