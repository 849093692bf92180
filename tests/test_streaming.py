"""Streaming jobs on the small fixture: results equal the batch jobs, across a
restart from the checkpoint and with a row that arrives days late."""

from __future__ import annotations

import tempfile

import pytest

from riskframe.operators import aggregates as agg
from riskframe.operators.stats import geo_fraud_segments
from riskframe.operators.windows import rolling_amounts
from riskframe.streaming.geo import current_geo_segments, start_geo_segments
from riskframe.streaming.ingest import start_ingest
from riskframe.streaming.rolling import compact_attempts, current_rolling_counts, start_rolling_counts
from riskframe.streaming.user_counts import current_user_counts, start_user_counts
from tests import fixture

LATE = (7, 1, "2025-01-04 20:00:00", 4.0, "fail", "card_init", "fraud", "USD", "VISA", "DEBIT", "Peru", "ann lee", "h1", "Peru")


@pytest.fixture()
def arrivals(spark):
    """Two arrival phases; the second holds a row timed before earlier rows."""
    first = fixture.TRANSACTIONS[:4]
    second = fixture.TRANSACTIONS[4:] + [LATE]
    return first, second


def run_two_phases(spark, arrivals, start):
    base = tempfile.mkdtemp(prefix="riskframe-stream-")
    for rows in arrivals:
        fixture.raw_transactions(spark, rows).write.mode("append").parquet(f"{base}/source")
        start(f"{base}/source", base).awaitTermination()
    return base


def all_rows(spark):
    return fixture.transactions(spark, fixture.TRANSACTIONS + [LATE])


def test_ingest_keeps_each_row_once(spark, arrivals):
    base = run_two_phases(spark, arrivals, lambda src, b: start_ingest(spark, src, f"{b}/out", f"{b}/ckpt"))
    got = spark.read.parquet(f"{base}/out")
    assert sorted(got.collect()) == sorted(all_rows(spark).collect())


def test_user_counts_match_batch(spark, arrivals):
    base = run_two_phases(
        spark, arrivals, lambda src, b: start_user_counts(spark, src, f"{b}/changes", f"{b}/ckpt")
    )
    got = {r.id_user: r for r in current_user_counts(spark, f"{base}/changes").collect()}
    want = {r.id_user: r for r in agg.attempt_totals(all_rows(spark)).collect()}
    assert set(got) == set(want)
    for uid, row in want.items():
        assert got[uid].tx_count == row.tx_count
        assert got[uid].error_any_count == row.error_any_count
        assert got[uid].fail_status_coefficient == pytest.approx(row.fail_status_coefficient)
        assert got[uid].amount_sum == pytest.approx(row.amount_sum)


def test_rolling_counts_include_late_rows(spark, arrivals):
    base = run_two_phases(
        spark,
        arrivals,
        lambda src, b: start_rolling_counts(spark, src, f"{b}/store", f"{b}/changes", f"{b}/ckpt"),
    )
    got = {r.tx_seq: (r.cnt_1d, r.cnt_7d, r.avg_1d, r.avg_7d) for r in current_rolling_counts(spark, f"{base}/changes").collect()}
    want = {
        r.tx_seq: (r.cnt_1d, r.cnt_7d, r.avg_1d, r.avg_7d)
        for r in rolling_amounts(all_rows(spark), {"1d": 1, "7d": 7}).collect()
    }
    assert got == want
    # The late row at 20:00 on day one falls into the frame of the next day's attempt.
    assert got[3][0] == 2


def test_a_batch_stores_each_day_in_one_file(spark):
    base = tempfile.mkdtemp(prefix="riskframe-stream-")
    rows = [(7 + i, 1, f"2025-01-{1 + i % 5:02} 20:00:00", *LATE[3:]) for i in range(40)]
    fixture.raw_transactions(spark, rows).repartition(4).write.parquet(f"{base}/source")
    start_rolling_counts(spark, f"{base}/source", f"{base}/store", f"{base}/changes", f"{base}/ckpt").awaitTermination()
    stored = spark.read.parquet(f"{base}/store")
    assert stored.count() == 40
    assert len(stored.inputFiles()) == 5


def test_geo_segments_match_batch(spark, arrivals):
    users = fixture.raw_users(spark)
    base = run_two_phases(
        spark, arrivals, lambda src, b: start_geo_segments(spark, src, users, f"{b}/partials", f"{b}/ckpt")
    )
    got = sorted(current_geo_segments(spark, f"{base}/partials").collect())
    want = sorted(geo_fraud_segments(users, fixture.raw_transactions(spark, fixture.TRANSACTIONS + [LATE])).collect())
    assert got == want


def test_compacted_history_gives_the_same_counts(spark, arrivals):
    from riskframe.streaming.user_counts import compact_user_counts

    base = tempfile.mkdtemp(prefix="riskframe-stream-")
    first, second = arrivals
    for i, rows in enumerate((first, second)):
        fixture.raw_transactions(spark, rows).write.mode("append").parquet(f"{base}/source")
        start_user_counts(spark, f"{base}/source", f"{base}/changes", f"{base}/ckpt").awaitTermination()
        if i == 0:
            assert compact_user_counts(spark, f"{base}/changes", f"{base}/compacted") is not None
    plain = sorted(current_user_counts(spark, f"{base}/changes").collect())
    compacted = sorted(current_user_counts(spark, f"{base}/changes", f"{base}/compacted").collect())
    assert compacted == plain
    assert {r.id_user: r.tx_count for r in plain}[1] == 4


def test_compacted_store_gives_the_same_rolling_counts(spark, arrivals):
    base = tempfile.mkdtemp(prefix="riskframe-stream-")
    store = f"{base}/store"
    # Row by row first, so that there are several batches to fold.
    for number, rows in enumerate([*([row] for row in arrivals[0]), arrivals[1]]):
        fixture.raw_transactions(spark, rows).write.mode("append").parquet(f"{base}/source")
        if number == len(arrivals[0]):
            compact_attempts(spark, store, f"{base}/compacted")
            assert spark.read.parquet(f"{base}/compacted").select("batch").distinct().count() == 2
            store = f"{base}/compacted"
        start_rolling_counts(spark, f"{base}/source", store, f"{base}/changes", f"{base}/ckpt").awaitTermination()
    got = current_rolling_counts(spark, f"{base}/changes").select("tx_seq", "cnt_1d", "cnt_7d", "avg_1d", "avg_7d")
    want = rolling_amounts(all_rows(spark), {"1d": 1, "7d": 7}).select(got.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
