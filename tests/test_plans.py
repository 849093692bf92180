"""Physical plan checks: built-in expressions only, pushed filters, pruned scans,
and no window that puts every attempt of the table into one partition."""

from __future__ import annotations

import re

from riskframe.plans import exploration, features, quality


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_feature_plans(spark, sf0001):
    for job in (features.user_tx_features, exploration.rolling_amount_table, quality.column_report):
        text = plan_text(job(spark, sf0001))
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    text = plan_text(features.tx_count(spark, sf0001))
    scans = [line for line in text.splitlines() if "FileScan" in line]
    assert scans and all("IsNotNull(id_user)" in s for s in scans)
    assert all("ReadSchema: struct<id_user:bigint>" in s for s in scans)


def test_windows_are_partitioned(spark, sf0001):
    """By range, or by user; the gaps between attempts by user and day."""
    for job in (exploration.rolling_amount_table, exploration.sort_by_user_time, features.min_tx_gap):
        windows = [line for line in plan_text(job(spark, sf0001)).splitlines() if " Window [" in line]
        assert windows
        for line in windows:
            assert re.search(r"\], \[(part|id_user)#\d+L?(, day#\d+L?)?( ASC NULLS FIRST)?\]", line), line


def test_encoder_join_follows_the_broadcast_threshold(spark, sf0001):
    from riskframe.operators.encoding import apply_target_encoding
    from riskframe.operators.features import encoding_frame, fit_encoding
    from riskframe.plans import inputs

    users, tx = inputs.users(spark, sf0001), inputs.attempts(spark, sf0001)
    encoding, frame = fit_encoding(users, tx), encoding_frame(users, tx)
    small = sorted(map(repr, apply_target_encoding(frame, encoding).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = apply_target_encoding(frame, encoding)
        assert "BroadcastExchange" not in plan_text(large)
        assert sorted(map(repr, large.collect())) == small
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))


def test_user_features_read_the_attempts_three_times(spark, sf0001, monkeypatch):
    from riskframe import session
    from riskframe.operators import users, windows
    from riskframe.plans import inputs

    plans = []

    def watched(df, name="stage"):
        plans.append(plan_text(df))
        return session.materialize(df, name)

    monkeypatch.setattr(users, "materialize", watched)
    monkeypatch.setattr(windows, "materialize", watched)
    plans.append(plan_text(users.user_tx_features(inputs.users(spark, sf0001), inputs.attempts(spark, sf0001))))
    assert sum(len(re.findall(r"FileScan parquet.*train_transactions", plan)) for plan in plans) <= 3


def test_busy_users_are_split_in_joins(spark, sf0001, tmp_path):
    from riskframe.operators import attempts
    from riskframe.plans import inputs

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.files.openCostInBytes": "128m",
    }
    # Many files, so that a busy user's rows come from several tasks.
    inputs.raw_attempts(spark, sf0001).repartition(16).write.parquet(f"{tmp_path}/attempts")
    tx = spark.read.parquet(f"{tmp_path}/attempts")
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        for operator in (attempts.geo_mismatch_flags, attempts.orphan_transactions):
            result = operator(inputs.raw_users(spark, sf0001), tx)
            result.collect()
            assert "skew=true" in plan_text(result), operator.__name__
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
