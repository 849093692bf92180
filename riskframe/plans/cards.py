"""Jobs on shared cards and card testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import cards, history
from riskframe.operators.quality import dedup_rows
from riskframe.plans import inputs
from riskframe.sources import load_transactions


def all_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """The training users' attempts with those that followed later."""
    first, later = (inputs.raw_attempts(spark, folder, split) for split in ("train", "followup"))
    return first.union(later)


def card_sharing(spark: SparkSession, folder: str) -> DataFrame:
    return cards.card_sharing(all_attempts(spark, folder))


def fraud_rings(spark: SparkSession, folder: str) -> DataFrame:
    return cards.card_rings(all_attempts(spark, folder), inputs.raw_users(spark, folder))


def card_testing_runs(spark: SparkSession, folder: str) -> DataFrame:
    return cards.card_testing_runs(inputs.attempts(spark, folder))


def attempt_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts delivered twice would count as two failures, so repeats are removed first."""
    once = dedup_rows(inputs.raw_attempts(spark, folder), keep_first_by="tx_seq")
    return cards.attempt_sequences(load_transactions(once))


def concurrent_card_use(spark: SparkSession, folder: str) -> DataFrame:
    return cards.concurrent_card_use(load_transactions(all_attempts(spark, folder)))


def card_risk_spread(spark: SparkSession, folder: str) -> DataFrame:
    return cards.card_risk_spread(all_attempts(spark, folder), inputs.raw_users(spark, folder))


def followup_state(spark: SparkSession, folder: str) -> DataFrame:
    return history.state_before(inputs.attempts(spark, folder, "followup"), inputs.attempts(spark, folder))
