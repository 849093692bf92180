"""Risk along shared cards against a plain calculation, and what it writes."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from riskframe.operators.cards import card_risk_spread
from riskframe.session import checkpoint_root


def plain(pairs: set, fraud: set, rounds: int = 10) -> dict:
    users, cards = {}, {}
    for user, card in pairs:
        users.setdefault(user, []).append(card)
        cards.setdefault(card, []).append(user)
    risk = {u: float(u in fraud) for u in users}
    for _ in range(rounds):
        mean = {c: sum(risk[u] for u in own) / len(own) for c, own in cards.items()}
        risk = {u: 1.0 if u in fraud else 0.5 * sum(mean[c] for c in own) / len(own) for u, own in users.items()}
    return risk


def test_risk_matches_plain_rounds(spark):
    draw = random.Random(6)
    # Made-up cards: some shared by several users, others with one user.
    pairs = {(draw.randrange(60), f"card{draw.randrange(90)}") for _ in range(110)} | {(u, f"own{u}") for u in range(40, 70)}
    fraud = {1, 7, 41, 65}
    tx = spark.createDataFrame([*pairs, *pairs], "id_user bigint, card_mask_hash string")
    users = spark.createDataFrame([(u, int(u in fraud)) for u in range(70)], "id_user bigint, is_fraud int")
    got = {r.id_user: r.risk for r in card_risk_spread(tx, users).collect()}
    assert got == pytest.approx(plain(pairs, fraud), abs=1e-12)


def test_cards_of_one_user_take_no_part_in_the_rounds(spark):
    # Made-up card hashes.
    tx = spark.createDataFrame([(i // 2, f"{i * 7919:032x}") for i in range(20_000)], "id_user bigint, card_mask_hash string")
    users = spark.createDataFrame([(1, 1)], "id_user bigint, is_fraud int")
    kept = Path(checkpoint_root(spark))

    def written() -> int:
        return sum(path.stat().st_size for path in kept.rglob("*.parquet"))

    before = written()
    assert card_risk_spread(tx, users).where("risk > 0").count() == 1
    # The pairs of users and cards are written once, and a row for each user.
    assert written() - before < 60 * 20_000
