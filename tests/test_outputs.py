"""Published outputs: a later run takes the place of an earlier one."""

from __future__ import annotations

import os

from riskframe.operators.encoding import ENCODER_SCHEMA
from riskframe.plans import exploration, outputs
from riskframe.sources.published import OUTPUT_SETTING, current_output, new_output, publish
from riskframe.sources.text_files import read_json_lines


def contents(path: str) -> set[str]:
    """Data files below ``path`` without their random names."""
    found = set()
    for folder, _, names in os.walk(path.removeprefix("file://")):
        found |= {f"{os.path.relpath(folder, path)}/{os.path.splitext(n)[1]}" for n in names if n[0] not in "._"}
    return found


def test_second_run_replaces_the_first(spark, sf0001):
    rows = sorted(map(repr, outputs.csv_sink(spark, sf0001).collect()))
    first = current_output(spark, "train_features")
    with open(os.path.join(first, "table", "part-stray.csv"), "w") as file:
        file.write("not,a,feature\n")
    again = outputs.csv_sink(spark, sf0001)
    second = current_output(spark, "train_features")
    assert second != first and "stray" not in " ".join(os.listdir(os.path.join(second, "table")))
    assert sorted(map(repr, again.collect())) == rows
    assert contents(second) == {"table/.csv", "features_list/.txt"} == contents(first)


def test_scoring_uses_the_saved_encodings(spark, sf0001):
    outputs.target_encode_fit(spark, sf0001)
    source = outputs.training_files(spark, sf0001)
    saved = read_json_lines(spark, current_output(spark, "target_encodings", source), ENCODER_SCHEMA)
    before = outputs.target_encode_apply(spark, sf0001)
    assert before.where("domain_te = 7").count() == 0
    # Encodings that no fit could give show where the next job takes them from.
    path = new_output(spark, "target_encodings")
    saved.selectExpr("feature", "category", "7.0 AS mean", "n").write.json(path)
    publish(spark, "target_encodings", path, source)
    assert outputs.test_features(spark, sf0001).where("domain_te = 7").count() > 0
    outputs.target_encode_fit(spark, sf0001)
    assert sorted(map(repr, outputs.target_encode_apply(spark, sf0001).collect())) == sorted(map(repr, before.collect()))


def test_outputs_go_to_the_folder_that_is_set(spark, sf0001, tmp_path):
    spark.conf.set(OUTPUT_SETTING, str(tmp_path))
    try:
        assert current_output(spark, "bad_times") is None
        bad = exploration.quarantine_bad_times(spark, sf0001).count()
        passed = spark.read.parquet(current_output(spark, "timed_transactions"))
    finally:
        spark.conf.unset(OUTPUT_SETTING)
    total = exploration.load_transactions(spark, sf0001).count()
    assert passed.count() + bad == total and dict(passed.dtypes)["timestamp_tr"] == "timestamp"
