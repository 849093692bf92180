"""Attempt features of busy and of quiet users."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from riskframe import schemas
from riskframe.operators.users import attempt_features

USERS = "id_user bigint, reg_country string"
ATTEMPTS = (
    "tx_seq bigint, id_user bigint, timestamp_tr timestamp, amount double, status string, transaction_type string, "
    "error_group string, card_brand string, card_type string, card_country string, card_holder string, "
    "card_mask_hash string, payment_country string"
)


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(7)

    def one(*values: str):
        return draw.choice([None, *values])

    # Made-up attempts of 30 users, with nulls in every column but the first.
    rows = [
        (
            i, draw.choice([None, *range(30)]),
            draw.choice([None, datetime(2024, 1, 1) + timedelta(minutes=draw.randrange(90_000))]),
            draw.choice([None, draw.randrange(40) / 4]), one("fail", "success"), one("card_init", "pay"),
            one("fraud", "antifraud"), one("a", "b"), one("x"), one("Forsland", "Ilvany", "Ünder"),
            one("ANA LUND", "BO"), one("c1", "c2", "c3"), one("Forsland", "Ilvany"),
        )
        for i in range(700)
    ]
    users = spark.createDataFrame([(i, one("Forsland", "Ilvany")) for i in range(32)], USERS)
    return users, spark.createDataFrame(rows, ATTEMPTS)


def test_busy_and_quiet_users_get_the_same_features(tables):
    def found(busy_attempts: int) -> dict:
        rows = attempt_features(*tables, busy_attempts=busy_attempts).collect()
        assert len({r.id_user for r in rows}) == len(rows)
        return {r.id_user: r.asDict() for r in rows}

    quiet, busy, mixed = found(10_000), found(0), found(22)
    assert quiet.keys() == busy.keys() == mixed.keys() and len(quiet) == 30
    for user, row in busy.items():
        for other in (quiet[user], mixed[user]):
            assert row.keys() == other.keys()
            assert all(other[name] == (pytest.approx(value) if isinstance(value, float) else value) for name, value in row.items())
    derived = {"time_to_first_transaction", "errors_per_tx", "countries_per_tx", "holders_per_tx", "holders_per_card", "errors_x_cards", "holders_x_cards"}
    assert set(schemas.USER_TX_FEATURE_COLUMNS) - derived <= quiet[0].keys()


def test_attempts_are_shuffled_once(tables):
    plan = attempt_features(*tables)._jdf.queryExecution().executedPlan().toString()
    # By user: the attempts, and the registration countries.
    assert plan.count("Exchange hashpartitioning") <= 2
