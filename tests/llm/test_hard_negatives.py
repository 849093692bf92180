"""Hard negatives against a plain search through all rows."""

from __future__ import annotations

import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.llm import hard_negatives


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 27), st.integers(1, 9), st.integers(1, 9), st.integers(1, 70), st.integers(0, 99))
def test_packed_scores_are_exact(size, n, m, width, seed):
    random = np.random.default_rng(seed)
    a, b = (random.integers(-(1 << size) + 1, 1 << size, (k, width)) for k in (n, m))
    expected = [[sum(x * y for x, y in zip(u, v)) for v in b.tolist()] for u in a.tolist()]
    assert hard_negatives.packed_scores(a, b).tolist() == expected


def plain_negatives(rows, is_anchor, positives=5, negatives=3):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, own in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, other, v in rows)
        best = [(-s, i) for s, i, other in scored if other == label and i != a][:positives]
        for score, positive in best:
            fits = [(i, -s) for s, i, other in scored if other != label and 50 * score <= -100 * s <= 95 * score]
            out += [(a, positive, k + 1, i, score, s) for k, (i, s) in enumerate(fits[:negatives])]
    return sorted(out)


def test_negatives_match_plain_search(spark, monkeypatch):
    draw = random.Random(3)
    rows = [(i, draw.choice([0, 1, 2, 2, 2, None]), [draw.gauss(0.1, 0.3) for _ in range(6)]) for i in range(400)]
    # Ties, a label with one row, and vectors that can't be used.
    rows += [(400 + i, i % 3, [0.25] * 6) for i in range(60)] + [(500, 9, [0.3] * 6)]
    rows += [(510, 1, None), (511, 1, [None] * 6), (512, 1, [math.nan] * 6)]
    df = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>").repartition(5)
    expected = plain_negatives(rows, lambda i: i % 10 == 0)
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 300
    # Many small blocks, and a join that isn't broadcast.
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_BLOCK", 37)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 11)
    monkeypatch.setattr(hard_negatives, "ANCHORS_HELD", 11)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, got.collect())) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, 0, [1.0]), (2, 0, [1.0]), (3, 1, [0.9]), (None, 1, [0.9])], "vec_id bigint, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
    twice = hard_negatives.mine_hard_negatives(df.union(df), F.col("vec_id") == 1, positives=1)
    assert sorted(map(tuple, twice.collect())) == [(1, 2, 1, 3, 65536, 58880), (1, 2, 2, 3, 65536, 58880)]
