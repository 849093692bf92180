"""Laws the jobs must keep whatever the data: grain, ranges, invariance, bounds."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from riskframe import schemas, session
from riskframe.operators import aggregates as agg
from riskframe.operators.features import build_feature_table
from riskframe.operators.model import stratified_split
from riskframe.operators.windows import (
    attempts_in_ranges,
    previous_values,
    rolling_amounts,
    user_time_positions,
)
from riskframe.plans import features, inputs, outputs
from riskframe.sources.tables import distinct_users

RATE_COLUMNS = [
    "fail_status_coefficient", "country_CP_missmatch_coef", "error_antifraud_rate", "country_CReg_missmatch",
    "fraud_error_rate", "tx_type_card_init_rate", "error_3ds_error_rate", "error_card_problem_rate",
    "card_country_mode_te", "reg_country_te", "traffic_type_te", "domain_te",
]


@pytest.fixture(scope="module")
def train_table(spark, odd):
    return outputs.train_features(spark, odd)


def test_one_row_per_user_row_and_no_nulls(spark, odd, train_table):
    assert train_table.count() == inputs.raw_users(spark, odd).count()
    nulls = train_table.select([F.count_if(F.col(c).isNull()).alias(c) for c in train_table.columns]).first()
    assert all(v == 0 for v in nulls.asDict().values())


def test_rates_lie_in_unit_interval(train_table):
    row = train_table.select(
        [F.min(c).alias(f"lo_{c}") for c in RATE_COLUMNS] + [F.max(c).alias(f"hi_{c}") for c in RATE_COLUMNS]
    ).first()
    for c in RATE_COLUMNS:
        assert 0.0 <= row[f"lo_{c}"] and row[f"hi_{c}"] <= 1.0, c


def test_user_tx_features_cover_both_inputs(spark, odd):
    out = features.user_tx_features(spark, odd)
    users = inputs.raw_users(spark, odd).select("id_user")
    payers = inputs.raw_attempts(spark, odd).where("id_user IS NOT NULL").select("id_user")
    ids = users.union(payers).distinct()
    assert out.count() == out.select("id_user").distinct().count() == ids.count()


def test_test_rows_never_change_encodings(spark, odd):
    users, tx = inputs.users(spark, odd), inputs.attempts(spark, odd)
    _, encoding = build_feature_table(users, tx)
    test_users = inputs.users(spark, odd, "test")
    test_tx = inputs.attempts(spark, odd, "test")
    full, _ = build_feature_table(test_users, test_tx, encoding, label=None)
    keep = test_users.where(F.pmod("id_user", F.lit(2)) == 0)
    half, _ = build_feature_table(keep, test_tx, encoding, label=None)
    cols = ["id_user", *schemas.ENCODED_COLUMNS]
    assert sorted(half.select(cols).collect()) == sorted(full.join(keep.select("id_user").distinct(), "id_user").select(cols).collect())


def test_rolling_counts_are_nested_and_partition_independent(spark, odd):
    tx = inputs.attempts(spark, odd)
    base = rolling_amounts(tx).select("tx_seq", "cnt_1d", "cnt_7d", "cnt_30d", "avg_30d")
    assert base.where("cnt_1d > cnt_7d OR cnt_7d > cnt_30d OR cnt_1d < 0").count() == 0
    expected = sorted(base.collect())
    with many_ranges(spark):
        fine = rolling_amounts(tx.repartition(3)).select(base.columns)
        assert sorted(fine.collect()) == expected


@contextmanager
def many_ranges(spark):
    """Keep every partition, however small."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    configure = session.configure
    session.RUNTIME_SETTINGS.pop("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        yield
    finally:
        session.RUNTIME_SETTINGS["spark.sql.adaptive.coalescePartitions.enabled"] = "true"
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        configure(spark)


def test_a_busy_user_spans_several_ranges(spark):
    # One user makes most attempts, nearly all at the same instant.
    tx = spark.range(6000).selectExpr(
        "id AS tx_seq",
        "IF(id % 10 = 0, id, 7) AS id_user",
        "timestamp_seconds(1700000000 + IF(id % 100 = 1, id, 0)) AS timestamp_tr",
        "CAST(1 AS double) AS amount",
    )
    with many_ranges(spark):
        placed = attempts_in_ranges(tx)
        sizes = [r["count"] for r in placed.groupBy("part").count().collect()]
        assert len(sizes) == 13 and max(sizes) < 3 * 6000 / 13
        assert placed.where("id_user = 7").select("part").distinct().count() > 8
        busy = rolling_amounts(tx).where("id_user = 7").orderBy("timestamp_tr", "tx_seq").collect()
        assert [r.cnt_1d for r in busy] == list(range(1, len(busy) + 1))
        places = user_time_positions(tx).where("id_user = 7").orderBy("timestamp_tr", "tx_seq").collect()
        assert [r.pos for r in places] == list(range(1, len(busy) + 1))
        before = previous_values(tx, {"tx_seq": "before"}).where("id_user = 7").orderBy("timestamp_tr", "tx_seq")
        seen = [(r.tx_seq, r.before) for r in before.collect()]
        assert [b for _, b in seen] == [None, *(seq for seq, _ in seen[:-1])]



def test_stratified_split_sizes_and_stability(spark, odd):
    users = distinct_users(inputs.raw_users(spark, odd), "is_fraud")
    split = stratified_split(users)
    counts = {(r["is_fraud"], r["subset"]): r["n"] for r in split.groupBy("is_fraud", "subset").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = users.count()
    val = sum(v for (label, s), v in counts.items() if s == "val")
    assert val == -(-total // 5)
    for label in (0, 1):
        m = counts.get((label, "val"), 0) + counts.get((label, "train"), 0)
        assert counts.get((label, "val"), 0) in (m // 5, -(-m // 5))
    again = stratified_split(users.repartition(5))
    assert sorted(again.collect()) == sorted(split.collect())
    other = stratified_split(users, seed=7)
    assert sorted(other.collect()) != sorted(split.collect())


def test_approx_distinct_within_bounds(spark, odd):
    tx = inputs.attempts(spark, odd)
    exact = agg.value_profile(agg.value_counts(tx, ["card_mask_hash", "card_holder"]))
    approx = agg.approx_distinct(tx)
    joined = approx.join(exact, "id_user", "left").fillna(0).collect()
    for r in joined:
        for est, true in [(r["approx_cards"], r["unique_cards_per_user"]), (r["approx_holders"], r["unique_card_holders"])]:
            if true <= 100:
                assert abs(est - true) <= 2
            else:
                assert abs(est - true) <= 0.1 * true


def test_approx_median_rank_bound(spark, odd):
    tx = inputs.attempts(spark, odd)
    approx = agg.approx_median(tx)
    amounts = tx.where("id_user IS NOT NULL AND amount IS NOT NULL").join(approx, "id_user")
    ranks = amounts.groupBy("id_user").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("amount") < F.col("amount_median_approx")).alias("below"),
        F.count_if(F.col("amount") <= F.col("amount_median_approx")).alias("upto"),
    ).collect()
    for r in ranks:
        tol = max(1.0, 0.01 * r["n"])
        # Some position of the value in the sorted list lies within tol of n/2.
        assert r["below"] - tol <= r["n"] / 2 <= r["upto"] + tol


def test_busy_user_is_computed_in_full(spark, odd):
    tx = inputs.attempts(spark, odd)
    busiest = tx.groupBy("id_user").count().orderBy(F.desc("count")).first()
    got = features.tx_count(spark, odd).where(F.col("id_user") == busiest["id_user"]).first()
    assert got["tx_count"] == busiest["count"]
