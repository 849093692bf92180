"""Round trips through the CSV and JSON readers and writers."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from riskframe.operators.encoding import ENCODER_SCHEMA, TargetEncoding
from riskframe.sources.text_files import (
    read_csv,
    read_json_lines,
    read_name_list,
    write_csv,
    write_json_lines,
    write_name_list,
)

SCHEMA = T.StructType(
    [T.StructField("k", T.LongType()), T.StructField("s", T.StringType()), T.StructField("x", T.DoubleType())]
)


def test_csv_tokens_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="riskframe-csv-")
    # Hand-written CSV text with the source's null tokens and quoting.
    text = 'x,s,k\n1.5,NA,1\n2.5,null,2\n,"x ""y"", z",3\nNaN, lead and trail ,4\n3.5,#N/A,5\n'
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    got = {r.k: (r.s, r.x) for r in read_csv(spark, folder, SCHEMA).collect()}
    assert got == {
        1: (None, 1.5),
        2: (None, 2.5),
        3: ('x "y", z', None),
        4: (" lead and trail ", None),
        5: (None, 3.5),
    }


def test_csv_round_trip_keeps_text(spark):
    rows = [(1, "Comma, inside", 1.25), (2, ' "quoted" ', None), (3, "Łódź São", -0.5), (4, None, 0.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = tempfile.mkdtemp(prefix="riskframe-csv-") + "/out"
    write_csv(df, path)
    # What a path already holds is never replaced.
    with pytest.raises(AnalysisException):
        write_csv(df.limit(1), path)
    assert sorted(read_csv(spark, path, SCHEMA).collect()) == sorted(df.collect())


def test_encoder_json_round_trip(spark):
    rows = [("reg_country_te", "Bosnia, Herzegovina", 0.25, 4), ("reg_country_te", "São Brevo ", 0.0, 2),
            ("_global_mean", None, 0.125, 8)]
    df = spark.createDataFrame(rows, ENCODER_SCHEMA)
    path = tempfile.mkdtemp(prefix="riskframe-json-") + "/enc"
    write_json_lines(df, path)
    back = read_json_lines(spark, path, ENCODER_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert TargetEncoding.from_table(back).prior == 0.125


def test_name_list_round_trip(spark):
    path = tempfile.mkdtemp(prefix="riskframe-json-") + "/names"
    write_name_list(spark, ["b", "a", "country_CReg_missmatch"], path)
    got = [(r.position, r.feature) for r in read_name_list(spark, path).orderBy("position").collect()]
    assert got == [(1, "b"), (2, "a"), (3, "country_CReg_missmatch")]
