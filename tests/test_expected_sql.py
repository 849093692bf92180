"""Every job with expected-result SQL returns what the SQL states, on dirty data.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.01`` is a larger
regular sample.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.plans import cards, cards_sql, exploration, exploration_sql, features, features_sql
from riskframe.plans import outputs, quality, quality_sql
from tests.oracle import assert_same, duckdb_result


SAMPLE_CASES = [
    (cards.card_sharing, cards_sql.CARD_SHARING),
    (cards.fraud_rings, cards_sql.FRAUD_RINGS),
    (cards.card_testing_runs, cards_sql.CARD_TESTING_RUNS),
    (outputs.train_features, features_sql.TRAIN_FEATURES),
    (outputs.test_features, features_sql.TEST_FEATURES),
    (exploration.rolling_amount_table, exploration_sql.ROLLING_AMOUNT_TABLE),
    (exploration.geo_fraud_segments, exploration_sql.GEO_FRAUD_SEGMENTS),
]


@pytest.mark.parametrize("job,sql", SAMPLE_CASES, ids=[job.__name__ for job, _ in SAMPLE_CASES])
def test_job_matches_expected_sql_on_sample(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_fraud_patterns(spark, odd):
    found = exploration.fraud_patterns(spark, odd).withColumn("items", F.array_join("items", " + "))
    as_text = f"SELECT * REPLACE (array_to_string(items, ' + ') AS items) FROM ({exploration_sql.FRAUD_PATTERNS})"
    assert_same(found, odd, as_text)


def test_profile_inputs(spark, odd):
    assert_same(quality.profile_inputs(spark, odd, show=False), odd, quality_sql.PROFILE_INPUTS)


def test_chi_square_statistic(spark, odd):
    got = exploration.chi_square(spark, odd)
    assert_same(got.drop("p_value"), odd, exploration_sql.CHI_SQUARE)
    for row in got.collect():
        assert 0.0 <= row["p_value"] <= 1.0


def test_sorted_order_is_returned(spark, odd):
    got = [r.tx_seq for r in exploration.sort_by_user_time(spark, odd).collect()]
    want = list(duckdb_result(odd, exploration_sql.SORT_BY_USER_TIME)["tx_seq"])
    assert got == want


def test_feature_build_job_reports(spark, sf0001):
    rows = outputs.feature_build_job(spark, sf0001).collect()
    by_split = {s: [r for r in rows if r["split"] == s] for s in ("train", "test")}
    assert len(by_split["train"]) == 35 and len(by_split["test"]) == 34
    assert all(r["missing_pct"] == 0.0 for r in rows)
    train_table = outputs.train_features(spark, sf0001)
    distinct = {c: train_table.select(c).distinct().count() for c in ["id_user", "tx_count", "domain_te"]}
    got = {r["feature"]: r["n_unique"] for r in by_split["train"]}
    assert {c: got[c] for c in distinct} == distinct
