"""Groups of similar vectors against comparisons of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskframe.llm import vector_duplicates as vd
from riskframe.llm.vector_graph import similar_rows


def clustered(seed: int, clusters: int, each: int, spread: float, width: int = 12) -> np.ndarray:
    """Vectors around random directions; with a small spread many are near-duplicates."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(clusters, width))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return (centres[:, None] + spread * random.normal(size=(clusters, each, width))).reshape(-1, width)


def all_links(vectors: np.ndarray, similarity: float = 0.98) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= similarity
    np.fill_diagonal(links, False)
    return links


@pytest.mark.parametrize("clusters, each, spread", [(3000, 1, 1), (600, 5, 0.04), (6, 400, 0.05), (1, 1500, 0.02)])
def test_searches_find_nearly_all_links_and_no_others(clusters, each, spread):
    vectors = clustered(1, clusters, each, spread)
    true, found = all_links(vectors), similar_rows(vectors, 0.98)
    assert not (found & ~true).any()
    assert (found & true).sum() >= 0.98 * true.sum()
    assert (found == found.T).all()


def test_close_vectors_share_a_part():
    vectors = clustered(2, 40, 20, 0.05)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    goes = vd.visited(unit, unit[::100], (2 - 2 * 0.98) ** 0.5 / 2).astype(int)
    assert ((goes @ goes.T)[all_links(vectors)] > 0).all() and goes.mean() < 0.9


def plain_groups(rows):
    """Links and smallest reachable id of each id, from all pairs."""
    links, group = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    for label in {l for _, l, _ in rows if l is not None}:
        own = [(i, v) for i, l, v in rows if l == label and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
        if not own:
            continue
        true, ids = all_links(np.array([v for _, v in own])), np.array([i for i, _ in own])
        links.update(zip(ids.tolist(), true.sum(axis=1).tolist()))
        least = ids.copy()
        for _ in ids:
            least = np.minimum(least, np.where(true, least, ids.max()).min(axis=1))
        group.update(zip(ids.tolist(), least.tolist()))
    return {i: (links[i], group[i]) for i in links}


def test_groups_match_all_pairs_also_when_regions_are_cut(spark, monkeypatch):
    vectors = [("a", v) for v in clustered(3, 60, 10, 0.04).tolist()]
    # Label "b" has no clusters, "c" a dense one; "a/0" could be taken for a part of "a".
    vectors += [("b", v) for v in clustered(4, 300, 1, 1).tolist()] + [("c", v) for v in clustered(5, 1, 250, 0.03).tolist()]
    vectors += [("a/0", vectors[0][1]), ("a", vectors[0][1])] + [("b", vectors[700][1])] * 30
    vectors += [("a", None), ("a", [None] * 12), ("b", [math.nan] * 12), ("c", [0.0] * 12), (None, vectors[0][1])]
    order = np.random.default_rng(6).permutation(len(vectors)).tolist()
    rows = [(i, *vectors[k]) for i, k in enumerate(order)]
    df = spark.createDataFrame(rows, "vec_id bigint, label string, embedding array<double>").repartition(4)
    expected = plain_groups(rows)

    def groups():
        got = vd.link_vectors(df).collect()
        assert len(got) == len(rows)
        audited = [r for r in got if r.audited_links is not None]
        assert audited and sum(r.n_links for r in audited) == sum(r.audited_links for r in audited)
        return {r.vec_id: (r.n_links, r.component_id) for r in got}

    assert groups() == expected
    # Label "a" can be cut around centres, and "c" only into blocks.
    margin = (2 - 2 * 0.98) ** 0.5 / 2
    for made, fits in ((clustered(3, 60, 10, 0.04), True), (clustered(5, 1, 250, 0.03), False)):
        unit = made / np.linalg.norm(made, axis=1, keepdims=True)
        assert (vd.plan_cut(unit, 8, margin) is not None) == fits
    monkeypatch.setattr(vd, "REGION_ROWS", 80)
    assert groups() == expected


def test_empty_table_and_rows_without_id(spark):
    df = spark.createDataFrame([(None, 1, [1.0]), (4, 1, [1.0]), (4, 1, [1.0]), (7, 1, [-1.0])], "vec_id bigint, label int, embedding array<float>")
    assert vd.link_vectors(df.limit(0)).count() == 0
    got = sorted(tuple(r)[:3] for r in vd.link_vectors(df).where("vec_id IS NOT NULL").collect())
    assert got == [(4, 1, 4), (4, 1, 4), (7, 0, 7)]
