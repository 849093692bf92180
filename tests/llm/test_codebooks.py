"""Vector codes against plain Python integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import codebooks

INTS = st.integers(-codebooks.LARGEST, codebooks.LARGEST)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.tuples(INTS, INTS, INTS), min_size=1, max_size=5), st.lists(st.tuples(INTS, INTS, INTS), min_size=1, max_size=5))
def test_dot_products_are_exact(a, b):
    got = codebooks.dot_products(np.array(a, np.int64), np.array(b, np.int64))
    assert got.tolist() == [[sum(x * y for x, y in zip(u, v)) for v in b] for u in a]


def plain_codes(rows, parts, entries, rounds, scale):
    """The same codes, one vector and entry at a time."""
    kept = sorted((i, [math.floor(scale * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    pieces = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[own[p] for own in pieces[:entries]] for p in range(parts)]

    def nearest(piece, book):
        return min((sum((x - y) ** 2 for x, y in zip(piece, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for own in pieces:
                members[nearest(own[p], book)[1]].append(own[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, book)]
    found = [[nearest(own[p], books[p]) for p in range(parts)] for own in pieces]
    return books, {i: (bytes(k for _, k in own), sum(d for d, _ in own)) for (i, _), own in zip(kept, found)}


def vector_rows(n=300, width=8):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0, 1) for _ in range(width)]) for i in range(n)]
    # Ties, copies, and vectors that can't be used.
    rows += [(n + i, [0.5] * width) for i in range(40)]
    return rows + [(-1, None), (-2, [None] * width), (-3, [math.nan] * width), (-4, [math.inf] * width)]


def test_codes_match_plain_integers(spark):
    rows = vector_rows()
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(7)
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    whole = codebooks.to_integers(df, ["vec_id"], 100)
    books = codebooks.learn_codebooks(whole, parts=4, entries=6, rounds=5)
    expected, codes = plain_codes(rows, 4, 6, 5, 100)
    assert [b.tolist() for b in books] == expected
    coded = codebooks.add_codes(whole, books)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == codes
    # The error is the squared distance to the restored vector.
    own = {i: [math.floor(100 * x) for x in v] for i, v in rows if i >= 0}
    for r in codebooks.restore_vectors(coded, books, 100).collect():
        assert r.error == sum((x - round(100 * y)) ** 2 for x, y in zip(own[r.vec_id], r.restored))


def test_few_no_and_unusable_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (None, [3.0, 4.0]), (2, None)], "vec_id bigint, embedding array<double>")
    whole = codebooks.to_integers(df, ["vec_id"])
    books = codebooks.learn_codebooks(whole, parts=2)
    assert [b.tolist() for b in books] == [[[4096], [12288]], [[8192], [16384]]]
    assert {r.error for r in codebooks.add_codes(whole, books).collect()} == {0}
    for none in (df.limit(0), df.where("embedding IS NULL")):
        whole = codebooks.to_integers(none, ["vec_id"])
        assert codebooks.add_codes(whole, codebooks.learn_codebooks(whole)).count() == 0


def test_vectors_of_mixed_length_are_refused(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0])], "vec_id bigint, embedding array<double>").coalesce(1)
    with pytest.raises(Exception, match="with 1 and with 2 components"):
        codebooks.to_integers(df, ["vec_id"]).count()
