"""CSV and JSON files: raw CSV scans, feature-table sinks and JSON side files."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts that the source's CSV convention reads as missing.
CSV_NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A"]

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV text with a header, binding columns by header name.

    Every field is read as text first; fields equal to one of the null tokens
    become null, and the rest are converted to the types of ``schema`` (a value
    that does not convert becomes null). Columns of ``schema`` missing from the
    file are null. Doubled quotes inside quoted fields are one quote.
    """
    text = spark.read.options(**CSV_OPTIONS, inferSchema="false").csv(path)
    present = set(text.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            raw = F.col(f"`{field.name}`")
            cleaned = F.when(~raw.isin(CSV_NULL_TOKENS), raw)
            typed = cleaned if isinstance(field.dataType, T.StringType) else cleaned.try_cast(field.dataType)
        else:
            typed = F.lit(None).cast(field.dataType)
        cols.append(typed.alias(field.name))
    return text.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with a header to the new folder ``path``."""
    df.write.options(**CSV_OPTIONS, nullValue="", emptyValue='""').csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines to the new folder ``path``; text stays UTF-8 as is."""
    df.write.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_name_list(spark: SparkSession, names: list[str], path: str) -> None:
    """Write a JSON array of names as a single small text file.

    The names are a table's column names, so the list is bounded by the
    schema, not by the data.
    """
    text = json.dumps(list(names), ensure_ascii=False, indent=2)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)


def read_name_list(spark: SparkSession, path: str) -> DataFrame:
    """``(position, feature)`` rows of a JSON array written by :func:`write_name_list`."""
    whole = spark.read.text(path, wholetext=True)
    names = F.from_json(F.col("value"), T.ArrayType(T.StringType()))
    exploded = whole.select(F.posexplode(names).alias("pos", "feature"))
    return exploded.select((F.col("pos") + 1).cast("int").alias("position"), "feature")
