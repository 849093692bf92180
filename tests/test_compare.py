"""Drift, rules and thresholds against plain loops over made-up tables."""

from __future__ import annotations

import random

import pytest

from riskframe.operators import compare
from riskframe.operators.aggregates import approx_distinct
from riskframe.operators.model import review_tradeoff, roc_auc, train_classifier

FEATURES = ["a", "b"]


def table(spark, seed: int, n: int):
    draw = random.Random(seed)
    values = ([0.0, 0.5, 1e-9, draw.random() * seed] for _ in range(n))
    rows = [(draw.choice(own), draw.randrange(5), int(draw.random() < 0.3)) for own in values]
    return rows, spark.createDataFrame(rows, "a double, b int, is_fraud int")


def test_drift(spark):
    (one, first), (two, second) = table(spark, 1, 400), table(spark, 2, 300)
    got = {r.feature: r for r in compare.feature_drift(first, second, FEATURES).collect()}
    for i, name in enumerate(FEATURES):
        a, b = ([round(row[i], 6) for row in rows] for rows in (one, two))
        ks = max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})
        assert got[name].ks == pytest.approx(ks)
        assert got[name].mean_train == pytest.approx(sum(row[i] for row in one) / len(one))
    assert {r.ks for r in compare.feature_drift(first, first, FEATURES).collect()} == {0.0}
    assert {r.ks for r in compare.feature_drift(first, second.limit(0), FEATURES).collect()} == {None}


def test_values_are_counted_once(spark):
    """The tables are read for the counts alone, not again for each sum over them."""
    reads = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    _, frame = table(spark, 6, 200)
    counted = frame.mapInArrow(seen, frame.schema)
    assert compare.feature_drift(counted, frame, FEATURES).count() == len(FEATURES)
    assert reads.value == 200


def test_rounding_of_whole_odd_and_missing_numbers(spark):
    raw = [3.0, -0.0, 1e18, 0.1234564, 2.0000004, -1.5, float("nan"), float("inf"), None]
    frame = spark.createDataFrame([(x,) for x in raw], "a double")
    got = [repr(r.value) for r in compare.long_features(frame, ["a"]).collect()]
    assert got == ["3.0", "0.0", "1e+18", "0.123456", "2.0", "-1.5", "nan", "inf", "None"]


def test_rules(spark):
    rows, frame = table(spark, 3, 300)
    best = []
    for i, name in enumerate(FEATURES):
        found = []
        for value in {round(row[i], 6) for row in rows}:
            for direction in (">=", "<="):
                met = [r[2] for r in rows if (round(r[i], 6) >= value if direction == ">=" else round(r[i], 6) <= value)]
                f1 = 2 * sum(met) / (len(met) + sum(r[2] for r in rows))
                found.append((f1, -len(met), direction, value, sum(met)))
        best.append((name, *max(found)))
    best.sort(key=lambda r: (-r[1], r[0]))
    got = compare.feature_rules(frame, FEATURES).orderBy("rank").collect()
    assert [(r.feature, r.f1, -(r.tp + r.fp), r.direction, r.threshold, r.tp) for r in got] == [
        (name, pytest.approx(f1), *rest) for name, f1, *rest in best
    ]


def test_review_tradeoff_and_auc(spark):
    draw = random.Random(4)
    rows = [(draw.choice([0.0, 0.01, 0.29, 0.5, 1.0, draw.random()]), draw.randrange(2)) for _ in range(500)]
    scored = spark.createDataFrame(rows, "p_fraud double, is_fraud int")
    got = review_tradeoff(scored).orderBy("threshold_pct").collect()
    assert [(r.threshold_pct, r.tp, r.fp, r.fn) for r in got] == [
        (t, *(sum(p >= t / 100 and y == k for p, y in rows) for k in (1, 0)), sum(p < t / 100 and y for p, y in rows))
        for t in range(1, 100)
    ]
    wins = [(p > q) + (p == q) / 2 for p, y in rows if y for q, z in rows if not z]
    assert roc_auc(scored, "p_fraud").first()["auc"] == pytest.approx(sum(wins) / len(wins))


def test_same_trees_however_the_rows_are_partitioned(spark):
    _, frame = table(spark, 5, 400)
    parts = (frame.repartition(3), frame.repartition(11, "b"))
    trees = [train_classifier(part, FEATURES, rounds=3).toDebugString.split("\n", 1)[1] for part in parts]
    assert trees[0] == trees[1]


def test_small_distinct_counts_are_exact(spark):
    attempts = spark.range(3000 * 100).selectExpr(
        "id div 100 AS id_user", "md5(string(id)) AS card_mask_hash", "CAST(NULL AS string) AS card_holder"
    )
    got = approx_distinct(attempts).selectExpr("min(approx_cards)", "max(approx_cards)", "max(approx_holders)").first()
    assert min(got[:2]) >= 98 and max(got[:2]) <= 102 and got[2] == 0
