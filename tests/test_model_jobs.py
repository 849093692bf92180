"""Jobs of the fraud classifier, with few trees."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskframe import schemas
from riskframe.operators import model as m
from riskframe.operators.features import build_feature_table
from riskframe.plans import inputs


def scores(spark, folder, parts):
    """Each user's score from attempts that come in so many partitions."""
    attempts = inputs.attempts(spark, folder).repartition(parts)
    table, _ = build_feature_table(inputs.users(spark, folder), attempts)
    table = table.cache()
    fitted = m.train_classifier(table, schemas.FEATURE_COLUMNS, rounds=2)
    rows = m.predict_proba(fitted, table, schemas.FEATURE_COLUMNS, ["id_user"]).collect()
    return {r.id_user: r.p_fraud for r in rows}


def test_scores_dont_depend_on_partitions(spark, sf0001, monkeypatch):
    monkeypatch.setattr(m, "ROWS_PER_PARTITION", 60)
    first, second = scores(spark, sf0001, 3), scores(spark, sf0001, 11)
    assert first == second and len(set(first.values())) > 5


def test_training_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def amount(number):
        computed.add(1)
        return float(number % 7)

    table = spark.range(40).select(amount("id").alias("amount"), (F.col("id") % 2).cast("int").alias("is_fraud"))
    m.train_classifier(table, ["amount"], rounds=1)
    assert computed.value == 40


def test_large_tables_train_on_few_large_partitions():
    assert [m.partitions_for(rows) for rows in (0, 49_999, 50_000, 3_000_000)] == [1, 1, 2, 61]
    assert m.partitions_for(24_000_000) < 100
