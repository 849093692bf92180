"""Jobs that write outputs: feature tables, reports, manifest and encodings.

Each run publishes a new folder that takes the place of the one before. A feature
table's folder holds ``table/`` (CSV with a header) and ``features_list/`` (a JSON array of
the feature names). The column reports of both tables are an output of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe import schemas
from riskframe.operators import compare
from riskframe.operators.encoding import ENCODER_SCHEMA, TargetEncoding, apply_target_encoding
from riskframe.operators.features import build_feature_table, encoding_frame, fit_encoding
from riskframe.operators.quality import column_report
from riskframe.plans import inputs
from riskframe.sources.published import current_output, new_output, publish, source_version
from riskframe.sources.tables import distinct_users
from riskframe.sources.text_files import (
    read_csv,
    read_json_lines,
    read_name_list,
    write_csv,
    write_json_lines,
    write_name_list,
)


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("missing_pct", T.DoubleType()),
        T.StructField("n_unique", T.LongType()),
    ]
)


def feature_table_schema(labelled: bool) -> T.StructType:
    """Declared schema of a feature table as written to CSV."""
    ints = {"is_fraud", "name_in_email", "is_male", "is_female"}
    longs = {
        "id_user", "errors_x_cards", "holders_x_cards", "unique_card_holders", "unique_error_types",
        "unique_cards_per_user", "tx_count", "unique_card_brands", "unique_card_types", "fraud_error_count",
    }
    names = ["id_user"] + (["is_fraud"] if labelled else []) + schemas.FEATURE_COLUMNS
    return T.StructType(
        [
            T.StructField(
                n, T.IntegerType() if n in ints else T.LongType() if n in longs else T.DoubleType()
            )
            for n in names
        ]
    )


def manifest_names(table: DataFrame) -> list[str]:
    """Feature names of a feature table: all columns but id and label."""
    return [c for c in table.columns if c not in {"id_user", "is_fraud", "timestamp_reg", "email"}]


def publish_table(spark: SparkSession, split: str, table: DataFrame, source: str) -> DataFrame:
    """Write a feature table with its manifest, and read the table back."""
    path = new_output(spark, f"{split}_features")
    write_csv(table, f"{path}/table")
    written = read_csv(spark, f"{path}/table", feature_table_schema(split == "train"))
    write_name_list(spark, manifest_names(table), f"{path}/features_list")
    publish(spark, f"{split}_features", path, source)
    return written


def publish_encoding(spark: SparkSession, encoding: TargetEncoding, source: str) -> DataFrame:
    """Write fitted encodings as JSON for later scoring, and read them back."""
    path = new_output(spark, "target_encodings")
    write_json_lines(encoding.table, path)
    publish(spark, "target_encodings", path, source)
    return read_json_lines(spark, path, ENCODER_SCHEMA)


def training_files(spark: SparkSession, folder: str) -> str:
    """Tells one state of the training tables from another."""
    return source_version(inputs.raw_users(spark, folder), inputs.raw_attempts(spark, folder))


def training_encoding(spark: SparkSession, folder: str) -> TargetEncoding:
    """The encodings that an earlier run fitted on the training tables as they are now, or
    newly fitted ones if there are none."""
    source = training_files(spark, folder)
    path = current_output(spark, "target_encodings", source)
    if path:
        return TargetEncoding.from_table(read_json_lines(spark, path, ENCODER_SCHEMA))
    encoding = fit_encoding(inputs.users(spark, folder), inputs.attempts(spark, folder))
    publish_encoding(spark, encoding, source)
    return encoding


def train_features(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled feature table: id, label and the 33 features.

    Published as CSV together with the encodings that it fits.
    """
    source = training_files(spark, folder)
    table, encoding = build_feature_table(inputs.users(spark, folder), inputs.attempts(spark, folder))
    publish_encoding(spark, encoding, source)
    return publish_table(spark, "train", table, source)


def test_features(spark: SparkSession, folder: str) -> DataFrame:
    """The unlabelled test feature table, encoded as the training table was. Published as CSV."""
    users, tx = inputs.users(spark, folder, "test"), inputs.attempts(spark, folder, "test")
    table, _ = build_feature_table(users, tx, training_encoding(spark, folder), label=None)
    return publish_table(spark, "test", table, training_files(spark, folder))


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the training feature table as CSV and returns the rows read back."""
    return train_features(spark, folder)


def feature_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Entry point: write every feature output and return both column reports."""
    tables = {"train": train_features(spark, folder), "test": test_features(spark, folder)}
    path = new_output(spark, "feature_reports")
    reports = []
    for split, table in tables.items():
        write_csv(column_report(table), f"{path}/{split}")
        report = read_csv(spark, f"{path}/{split}", REPORT_SCHEMA)
        reports.append(report.select(F.lit(split).alias("split"), "*"))
    publish(spark, "feature_reports", path, training_files(spark, folder))
    return reports[0].unionByName(reports[1])


def feature_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """``(position, feature)`` from the JSON array beside the training feature table."""
    source = training_files(spark, folder)
    if not current_output(spark, "train_features", source):
        train_features(spark, folder)
    return read_name_list(spark, f"{current_output(spark, 'train_features', source)}/features_list")


def target_encode_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fits the target encodings and keeps them for scoring later data."""
    encoding = fit_encoding(inputs.users(spark, folder), inputs.attempts(spark, folder))
    return publish_encoding(spark, encoding, training_files(spark, folder))


def encoder_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the fitted encodings as JSON and returns them as read back."""
    return target_encode_fit(spark, folder)


def target_encode_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct test users with the encodings of the training tables."""
    encoding = training_encoding(spark, folder)
    test_users = distinct_users(
        inputs.users(spark, folder, "test"),
        "timestamp_reg", "email", "gender", "reg_country", "traffic_type", "domain",
    )
    frame = encoding_frame(test_users, inputs.attempts(spark, folder, "test"), label=None)
    return apply_target_encoding(frame, encoding).select("id_user", *encoding.columns)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature's distribution differs between the two feature tables."""
    return compare.feature_drift(train_features(spark, folder), test_features(spark, folder), schemas.FEATURE_COLUMNS)


def feature_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The features ranked by their best single threshold for calling a user fraudulent."""
    return compare.feature_rules(train_features(spark, folder), schemas.FEATURE_COLUMNS)
