"""Card-testing runs from a stream against those of the batch job."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

from riskframe.operators.cards import card_testing_runs
from riskframe.streaming.testing_runs import late_attempts, start_testing_runs
from tests import fixture

START = datetime(2025, 1, 1)


def attempt(seq: int, user: int, minutes: float, card: str, status: str = "fail") -> tuple:
    """A made-up attempt so many minutes after the start."""
    time = (START + timedelta(minutes=minutes)).isoformat(sep=" ")
    return (seq, user, time, 1.0, status, "card_init", None, "USD", "VISA", "DEBIT", "Peru", "ann lee", card, "Peru")


def test_runs_are_reported_once_when_they_are_over(spark):
    draw = random.Random(2)
    # Gaps of exactly half an hour still belong to a run.
    rows = [attempt(i, draw.choice([1, 1, 1, 2, 3]), 15 * draw.randrange(700), draw.choice("abc")) for i in range(400)]
    draw.shuffle(rows)
    much_later = [attempt(1000, 9, 60 * 24 * 60, "a")]
    too_late = [attempt(1001, 2, 17, "z"), attempt(1002, 9, 60 * 24 * 60 + 5, "b")]
    base, late, seen = tempfile.mkdtemp(prefix="riskframe-stream-"), [], []
    for arriving in (rows[:200], rows[200:], much_later, too_late):
        fixture.raw_transactions(spark, arriving).write.mode("append").parquet(f"{base}/source")
        query = start_testing_runs(spark, f"{base}/source", f"{base}/runs", f"{base}/checkpoint")
        query.awaitTermination()
        late.append(late_attempts(query))
        seen.append(spark.read.parquet(f"{base}/runs").count())
    got = spark.read.parquet(f"{base}/runs")
    expected = card_testing_runs(fixture.transactions(spark, rows))
    assert sorted(map(tuple, got.select(expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    # Nothing was over before the much later attempt, and the run it belongs to is still open.
    assert seen[1] == 0 and seen[2] == seen[3] > 20
    assert late == [0, 0, 0, 1]
