"""Attempts in order of time against plain loops, where one user or card has most of them."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from riskframe.operators import cards, history
from tests.test_properties import many_ranges

COLUMNS = "tx_seq bigint, id_user bigint, timestamp_tr timestamp, status string, card_mask_hash string, payment_country string"


def attempts(seed: int, n: int, first: int = 0) -> list[tuple]:
    """Made-up attempts: most by user 7, many at one instant, all on few cards."""
    draw = random.Random(seed)
    start = datetime(2024, 5, 1)
    return [
        (
            first + i,
            draw.choice([7, 7, 7, 7, 7, 7, 7, draw.randrange(9), None]),
            draw.choice([start + timedelta(minutes=draw.randrange(6000)), start + timedelta(minutes=50), None]),
            draw.choice(["fail", "fail", "fail", "fail", "fail", "success", "FAIL", None]),
            draw.choice([*"abcdefghijklmnop", "q", "q", None]),
            draw.choice(["Peru", "Chile", None]),
        )
        for i in range(n)
    ]


def timed(rows: list[tuple]) -> dict[int, list[tuple]]:
    out = {}
    for row in sorted((r for r in rows if r[1] is not None and r[2]), key=lambda r: (r[2], r[0])):
        out.setdefault(row[1], []).append(row)
    return out


def plain_sequences(rows: list[tuple]) -> set[tuple]:
    out = set()
    for user, own in timed(rows).items():
        fails = []
        for seq, _, at, status, card, _ in own:
            if status == "fail":
                fails.append((at, card))
                continue
            recent = [(t, c) for t, c in fails if at - t <= timedelta(hours=1)]
            tried = {c for _, c in recent if c}
            if status == "success" and card and len(recent) >= 3 and card not in tried:
                out.add((seq, user, at, recent[0][0], len(recent), len(tried)))
            fails = []
    return out


def test_attempt_sequences_of_a_busy_user(spark):
    rows = attempts(1, 3000)
    with many_ranges(spark):
        got = cards.attempt_sequences(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {tuple(r) for r in got} == plain_sequences(rows) and len(got) > 20


def test_concurrent_use_of_a_busy_card(spark):
    rows = attempts(2, 2000)
    rows = [(s, s // 4, at, status, card, country) for s, _, at, status, card, country in rows]
    spans = {}
    for _, user, at, _, card, _ in rows:
        if card and at:
            first, last = spans.setdefault(card, {}).get(user, (at, at))
            spans[card][user] = (min(first, at), max(last, at))
    expected = set()
    for card, own in spans.items():
        own = list(own.values())
        shared = [max(a, c) for i, (a, b) in enumerate(own) for c, d in own[:i] if a <= d and c <= b]
        if shared:
            deepest = max(sum(a <= at <= b for a, b in own) for at, _ in own)
            expected.add((card, len(own), len(shared), deepest, min(shared)))
    with many_ranges(spark):
        got = cards.concurrent_card_use(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {tuple(r) for r in got} == expected and len(expected) > 10


def test_state_before_attempts_of_a_busy_user(spark):
    earlier, later = attempts(3, 900), attempts(4, 700, first=5000)
    past = [(*r, late) for late, rows in enumerate((earlier, later)) for r in rows if r[2]]
    expected = set()
    for seq, user, at, _, card, country in later:
        if user is None or at is None:
            expected.add((seq, user, *[None] * 7))
            continue
        own = [r for r in past if r[1] == user and r[2] < at]
        others = {r[1] for r in past if card and r[4] == card and r[2] < at} - {user, None}
        won = max((r for r in own if r[3] == "success"), key=lambda r: (r[2], r[6], r[0]), default=None)
        same = [None if won is None or a is None or b is None else a == b for a, b in ((card, won and won[4]), (country, won and won[5]))]
        since = (at - won[2]).total_seconds() if won else None
        fails, used = sum(r[3] == "fail" for r in own), {r[4] for r in own} - {None}
        expected.add((seq, user, len(own), fails, len(used), len(others), since, *same))
    with many_ranges(spark):
        got = history.state_before(spark.createDataFrame(later, COLUMNS), spark.createDataFrame(earlier, COLUMNS))
        assert {tuple(r) for r in got.collect()} == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert cards.attempt_sequences(none).count() == cards.concurrent_card_use(none).count() == 0
    assert history.state_before(none, none).count() == 0
