"""Near-duplicate groups against fingerprints and links computed pair by pair."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import simhash
from tests.llm.rows import ODD, documents, prose


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], max_bits: int = 4) -> list[int]:
    """The first place of each print's group."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= max_bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def near_copies() -> list[str]:
    """Texts in which one word after the other is replaced, so that links form a chain."""
    words = prose(7, 300).split()
    out = []
    for i in range(0, 60, 2):
        words[i * 4] = f"changed{i}"
        out.append(" ".join(words))
    return out


def test_groups_match_pairwise_links(spark):
    texts = [*ODD, *near_copies(), *(prose(i, 80) for i in range(40)), prose(3, 80), prose(3, 80).upper()]
    got = simhash.group_near_duplicates(documents(spark, texts)).collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(plain_groups(prints)))
    assert len(set(plain_groups(prints))) < len(set(prints))


def test_one_row_of_each_group_stays_with_its_columns(spark):
    texts = [None, "", prose(1, 90), prose(1, 90), prose(2, 90)]
    docs = documents(spark, texts, fingerprint="kept", component_id="kept")
    docs = docs.union(docs)
    got = simhash.drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [
        (0, None, "kept", "kept"), (2, texts[2], "kept", "kept"), (4, texts[4], "kept", "kept")
    ]


def test_empty_table_and_null_ids(spark):
    docs = documents(spark, [prose(1, 50)])
    assert simhash.group_near_duplicates(docs.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (5, "a b c d e")], docs.schema)
    assert {r.component_id for r in simhash.group_near_duplicates(nameless).collect()} == {5}
    assert [r.doc_id for r in simhash.drop_near_duplicates(nameless).collect()] == [5]


def routed_pairs(tree: simhash.VantageTree, values: np.ndarray) -> set[tuple[int, int]]:
    """Pairs that share a leaf in which at least one of them lives."""
    out = set()
    for _, rows, lives in tree.route(values):
        home = set(rows[lives].tolist())
        out |= {(min(a, b), max(a, b)) for a in home for b in rows.tolist() if a != b}
    return out


@settings(max_examples=20, deadline=None)
@given(st.integers(0, 1 << 30), st.sampled_from([1, 2, 4]))
def test_no_close_pair_is_separated(seed, radius):
    random = np.random.default_rng(seed)
    base = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 21, (40, 3), dtype=np.uint64)
    values = np.unique(np.concatenate([base, base ^ flips[:, 0], base ^ flips[:, 0] ^ flips[:, 1]]))
    mask = simhash.views(3)[0]
    tree = simhash.VantageTree(values, mask, radius, 10, seed)
    close = {
        (i, j)
        for i in range(len(values))
        for j in range(i + 1, len(values))
        if (int(values[i] ^ values[j]) & mask).bit_count() <= radius
    }
    assert close <= routed_pairs(tree, values)
    assert Counter(r for _, rows, lives in tree.route(values) for r in rows[lives].tolist()).most_common(1)[0][1] == 1


def test_dense_group_gives_no_more_links_than_members():
    random = np.random.default_rng(1)
    centre = np.uint64(0x0123456789ABCDEF)
    flips = np.uint64(1) << random.integers(0, 64, (3000, 2), dtype=np.uint64)
    values = np.unique(centre ^ flips[:, 0] ^ flips[:, 1])
    a, b = simhash.leaf_links(values, np.ones(len(values), bool), 4)
    assert len(a) == len(values) - 1 and len(set(b.tolist())) == 1


def test_crowded_leaves_are_cut_again_and_lose_no_link(spark, monkeypatch):
    random = np.random.default_rng(3)
    base = random.integers(0, 1 << 63, 1500, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 64, (1500, 4), dtype=np.uint64)
    # Fingerprints that share the bits of one view can't be cut there.
    alike = random.integers(0, 1 << 20, 500, dtype=np.uint64) << np.uint64(40)
    values = np.unique(np.concatenate([base, base ^ np.bitwise_xor.reduce(flips, axis=1), alike]))
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")

    # One leaf for each view at first, so that all cuts are made later.
    monkeypatch.setattr(simhash, "LEAF_ROWS", 1 << 20)
    monkeypatch.setattr(simhash, "LARGEST_LEAF", 300)
    sizes = []
    whole = simhash.bound_leaves

    def measured(*args):
        out = whole(*args)
        sizes.extend(row["count"] for row in out.groupBy("leaf").count().collect())
        return out

    monkeypatch.setattr(simhash, "bound_leaves", measured)
    links = simhash.similar_fingerprints(prints, 4).collect()
    # Blocks are dealt by hash, so a pair of them can be a little larger.
    assert len(sizes) > 30 and max(sizes) < 400
    group = {int(v): int(v) for v in values.view(np.int64)}

    def root(node: int) -> int:
        while group[node] != node:
            node = group[node]
        return node

    for a, b in links:
        group[root(a)] = root(b)
    signed = values.view(np.int64).tolist()
    for i, value in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values ^ value) <= 4).tolist():
            assert root(signed[i]) == root(signed[j])
    expected = len(set(plain_groups(values.tolist())))
    assert len({root(v) for v in signed}) == expected < len(values)
