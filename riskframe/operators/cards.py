"""What cards tell about users: sharing, groups tied together, and the testing of cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions import equals
from riskframe.functions.timestamps import MICROS_PER_SECOND, epoch_micros
from riskframe.operators.graph import connected_components
from riskframe.operators.timelines import in_ranges, scan
from riskframe.operators.windows import runs_of_attempts
from riskframe.session import materialize

RUN_GAP_SECONDS = 30 * 60

# A card that works after so many failures within this time was probably found by trying.
MIN_FAILS = 3
FAIL_WINDOW_SECONDS = 60 * 60

# How much of its cards' risk a user takes on, and how many cards away risk is felt.
DAMPING = 0.5
RISK_ROUNDS = 10


def card_users(tx: DataFrame) -> DataFrame:
    """Each user and card that paid together, once."""
    pairs = tx.where("id_user IS NOT NULL AND card_mask_hash IS NOT NULL")
    return materialize(pairs.select("id_user", "card_mask_hash").distinct(), "card-users")


def card_sharing(tx: DataFrame) -> DataFrame:
    """Per user, the cards, how many of them others use too, and the most users of one.

    Users are never joined to users. The counts per card are written before the join, so
    that adaptive execution can split the users of a widely shared card.
    """
    pairs = card_users(tx)
    cards = materialize(pairs.groupBy("card_mask_hash").agg(F.count("*").alias("users")), "cards")
    shared = pairs.join(cards, "card_mask_hash").groupBy("id_user").agg(
        F.count("*").alias("unique_cards"),
        F.count_if(F.col("users") > 1).alias("shared_cards"),
        F.max("users").alias("max_users_per_card"),
    )
    users = tx.where("id_user IS NOT NULL").select("id_user").distinct()
    return users.join(shared, "id_user", "left").fillna(0)


def card_rings(tx: DataFrame, labelled: DataFrame) -> DataFrame:
    """Users that shared cards tie together, directly or through others, with the size of
    their group and its number of known fraudsters.

    Each user of a card is linked to the card's smallest user, which ties them all with as
    many links as users.
    """
    pairs = card_users(tx)
    cards = pairs.groupBy("card_mask_hash").agg(F.min("id_user").alias("first"), F.count("*").alias("users"))
    shared = materialize(cards.where("users > 1"), "shared-cards")
    members = connected_components(pairs.join(shared, "card_mask_hash").select("id_user", "first"))
    # The smallest user of a group is its own component and has no link to itself.
    heads = members.select("component").distinct().select(F.col("component").alias("node"), "component")
    members = materialize(members.union(heads), "ring-members")
    fraud = labelled.where("is_fraud = 1").select(F.col("id_user").alias("node"), F.lit(1).alias("fraud")).distinct()
    rings = members.join(fraud, "node", "left").groupBy("component").agg(
        F.count("*").alias("ring_users"), F.count("fraud").alias("ring_fraud_users")
    )
    rings = materialize(rings, "rings")
    return members.join(rings, "component").select(
        F.col("node").alias("id_user"), F.col("component").alias("ring_id"), "ring_users", "ring_fraud_users"
    )


def card_testing_runs(tx: DataFrame, gap_seconds: float = RUN_GAP_SECONDS) -> DataFrame:
    """Runs of a user's attempts at most ``gap_seconds`` apart in which several cards were tried."""
    timed = tx.where("id_user IS NOT NULL AND timestamp_tr IS NOT NULL")
    timed = timed.select("tx_seq", "id_user", "timestamp_tr", "card_mask_hash", "status")
    runs = runs_of_attempts(timed, gap_seconds)
    found = runs.groupBy("id_user", "run").agg(
        F.min("timestamp_tr").alias("run_start"),
        F.max("timestamp_tr").alias("run_end"),
        F.count("*").alias("attempts"),
        F.count_distinct("card_mask_hash").alias("cards"),
        F.count_if(equals("status", "fail")).alias("failed"),
    )
    return found.where("cards > 1").drop("run")


def attempt_sequences(
    tx: DataFrame, min_fails: int = MIN_FAILS, window_seconds: float = FAIL_WINDOW_SECONDS
) -> DataFrame:
    """Payments that succeeded with a new card right after failures, one row for each.

    The failures of a success are the attempts with status ``fail`` since the user's last
    attempt with any other status, and at most ``window_seconds`` before it, that included. The
    card must be known and none of those that failed.

    Attempts are numbered by how many of them, over all users, ended a series of failures
    before. So a series has a number of its own, and a user's attempts can be in any number of
    tasks.
    """
    timed = tx.where("id_user IS NOT NULL AND timestamp_tr IS NOT NULL").select(
        "tx_seq",
        "id_user",
        "timestamp_tr",
        epoch_micros("timestamp_tr").alias("at"),
        "status",
        "card_mask_hash",
        (~equals("status", "fail")).cast("long").alias("ends"),
    )
    order = ["id_user", "at", "tx_seq"]
    counted = scan(in_ranges(timed, order), order, {"ends": "ended"})
    series = counted.withColumn("series", F.col("ended") - F.col("ends"))
    series = materialize(series.where(F.col("status").isin("fail", "success")), "failure-series")
    fails = series.where("status = 'fail'").select(
        "id_user", "series", F.col("at").alias("fail_at"), F.col("timestamp_tr").alias("fail_time"), F.col("card_mask_hash").alias("card")
    )
    success = series.where("status = 'success' AND card_mask_hash IS NOT NULL")
    recent = F.col("at") - F.col("fail_at") <= F.lit(int(window_seconds * MICROS_PER_SECOND))
    found = success.join(fails, ["id_user", "series"]).where(recent)
    matches = found.groupBy("tx_seq", "id_user", F.col("timestamp_tr").alias("success_time")).agg(
        F.min("fail_time").alias("first_fail_time"),
        F.count("*").alias("fails"),
        F.count_distinct("card").alias("failed_cards"),
        F.max(F.coalesce(F.col("card") == F.col("card_mask_hash"), F.lit(False))).alias("known"),
    )
    return matches.where((F.col("fails") >= min_fails) & ~F.col("known")).drop("known")


def concurrent_card_use(tx: DataFrame) -> DataFrame:
    """Cards that several users paid with during the same period, one row for each.

    A user's span on a card lasts from the first to the last attempt, both included. Of two
    spans that overlap, one begins while the other is open; so overlaps are counted where
    spans begin, and spans are never joined to spans.
    """
    timed = tx.where("id_user IS NOT NULL AND card_mask_hash IS NOT NULL AND timestamp_tr IS NOT NULL")
    spans = timed.groupBy("card_mask_hash", "id_user").agg(
        F.min("timestamp_tr").alias("first"), F.max("timestamp_tr").alias("last")
    )
    # At one instant, spans begin before others end.
    ends = F.array(
        F.struct(F.col("first").alias("at"), F.lit(0).alias("kind"), F.lit(1).alias("change")),
        F.struct(F.col("last").alias("at"), F.lit(1).alias("kind"), F.lit(-1).alias("change")),
    )
    order = ["card_mask_hash", "at", "kind", "id_user"]
    events = in_ranges(spans.select("card_mask_hash", "id_user", F.inline(ends)), order)
    begun = scan(events, order, {"change": "open"}).where("kind = 0")
    found = begun.groupBy("card_mask_hash").agg(
        F.count("*").alias("users"),
        F.sum(F.col("open") - 1).alias("overlapping_pairs"),
        F.max("open").alias("max_concurrent"),
        F.min(F.when(F.col("open") > 1, F.col("at"))).alias("first_overlap"),
    )
    return found.where("overlapping_pairs > 0")


def card_risk_spread(
    tx: DataFrame, labelled: DataFrame, rounds: int = RISK_ROUNDS, damping: float = DAMPING
) -> DataFrame:
    """Per user with a card, the risk that reaches it from known fraudsters over shared cards.

    Known fraudsters have a risk of 1 throughout. In each round a card takes the mean risk of
    its users, and any other user takes ``damping`` times the mean risk of its cards. Users
    are never joined to users: a round shuffles each user and shared card that paid together
    twice. A card with a single user always has that user's risk, so it is only counted.
    """
    fraud = labelled.where("is_fraud = 1").select("id_user", F.lit(1.0).alias("known")).distinct()
    pairs = card_users(tx)
    shared = pairs.groupBy("card_mask_hash").count().where("count > 1").select("card_mask_hash")
    # Numbers take far less room than card hashes in what every round shuffles.
    shared = materialize(shared.withColumn("card", F.monotonically_increasing_id()), "shared-cards")
    links = materialize(pairs.join(shared, "card_mask_hash").select("id_user", "card"), "card-links")
    counts = pairs.groupBy("id_user").agg(F.count("*").alias("cards"))
    counts = counts.join(links.groupBy("id_user").agg(F.count("*").alias("linked")), "id_user", "left")
    everyone = materialize(counts.join(fraud, "id_user", "left"), "known-risks")
    # Nothing reaches the others.
    users = everyone.where("linked IS NOT NULL")
    risks = users.withColumn("risk", F.coalesce("known", F.lit(0.0)))
    for _ in range(rounds):
        cards = links.join(risks.select("id_user", "risk"), "id_user").groupBy("card").agg(F.avg("risk").alias("card_risk"))
        # Written before the join, so that the users of a widely shared card can be split.
        cards = materialize(cards, "card-risks")
        taken = links.join(cards, "card").groupBy("id_user").agg(F.sum("card_risk").alias("taken"))
        own = (F.col("cards") - F.col("linked")) * F.col("risk")
        risk = F.coalesce("known", (F.col("taken") + own) / F.col("cards") * damping)
        risks = materialize(risks.join(taken, "id_user").select(*users.columns, risk.alias("risk")), "user-risks")
    found = everyone.join(risks.select("id_user", "risk"), "id_user", "left")
    return found.select("id_user", F.coalesce("risk", "known", F.lit(0.0)).alias("risk"))
