"""Accounts whose e-mail names resemble each other, as scripts make them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import materialize

MAX_EDITS = 2

# Characters of a name that the index looks at. Longer names are still compared in full.
INDEXED_CHARACTERS = 24

# Names meet in tasks by so many first characters of what deletions leave of them.
PLACE_CHARACTERS = 4
NAMES_PER_TASK = 15_000
# Deletion variants, and candidate pairs, that a task holds at once.
VARIANTS_AT_ONCE = 8_000_000
PAIRS_AT_ONCE = 1_000_000

# A text's hash is a polynomial of its characters modulo 2**64. The base is odd, so it has an
# inverse there, and what follows a deleted character can be moved up by one place.
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)


def without_one(text: Column) -> Column:
    """All texts that ``text`` becomes when one character is deleted."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.transform(places, lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))))


def places(name: Column, deletions: int) -> Column:
    """The first characters of all that is left of ``name`` after up to so many deletions."""
    found = F.array(F.substring(name, 1, PLACE_CHARACTERS + deletions))
    for _ in range(deletions):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without_one))))
    return F.array_distinct(F.transform(found, lambda left: F.substring(left, 1, PLACE_CHARACTERS)))


class Texts:
    """Code points of many texts in one array; those past a text's end read as 0."""

    def __init__(self, texts: list[str]):
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.lengths) - self.lengths
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.codes = np.append(codes + np.uint32(1), np.uint32(0))

    def at(self, rows: np.ndarray, place: int) -> np.ndarray:
        inside = place < self.lengths[rows]
        return self.codes[np.where(inside, self.starts[rows] + place, -1)]

    def first(self, count: int) -> np.ndarray:
        """A row of the first ``count`` code points for each text."""
        rows = np.arange(len(self.lengths))
        return np.stack([self.at(rows, i) for i in range(count)], axis=1)


def within(texts: Texts, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Whether at most ``most`` edits turn text ``a`` into text ``b``, for many pairs at once.

    Only prefixes whose lengths differ by at most ``most`` matter, so each step over ``a``
    keeps that many distances to both sides.
    """
    far = np.int8(most + 1)
    size_a, gap = texts.lengths[a], texts.lengths[b] - texts.lengths[a]
    close = np.abs(gap) <= most
    shifts = range(-most, most + 1)
    band = [np.full(len(a), s if s >= 0 else far, np.int8) for s in shifts]
    ahead = [np.zeros(len(a), np.uint32)] * most + [texts.at(b, i) for i in range(most)]
    result = np.zeros(len(a), bool)
    for i in range(int(size_a.max(initial=0)) + 1):
        for s, distance in zip(shifts, band):
            result |= (size_a == i) & (gap == s) & (distance <= most)
        own = texts.at(a, i)
        ahead.append(texts.at(b, i + most))
        after = []
        for k, s in enumerate(shifts):
            if i + 1 + s < 0:
                after.append(np.full(len(a), far, np.int8))
                continue
            best = band[k] + (own != ahead[k]) if i + s >= 0 else np.full(len(a), far, np.int8)
            if k + 1 < len(band):
                best = np.minimum(best, band[k + 1] + np.int8(1))
            if k:
                best = np.minimum(best, after[k - 1] + np.int8(1))
            after.append(np.minimum(best, far).astype(np.int8))
        band, ahead = after, ahead[1:]
    return result & close


def variants(start: np.ndarray, place: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows, and for each the hash of a text that up to ``most`` deletions leave of it.

    ``start`` has a row of code points for each name, ``place`` the characters with which its
    variants have to begin.
    """
    width = start.shape[1]
    mixed = start.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    powers = np.array([pow(BASE, i, 1 << 64) for i in range(width)], np.uint64)
    sums = np.zeros((width + 1, len(start)), np.uint64)
    np.cumsum((mixed * powers).T, axis=0, out=sums[1:])
    sizes = (start > 0).sum(axis=1)
    by_place = defaultdict(list)
    for deleted in (cut for n in range(most + 1) for cut in combinations(range(width), n)):
        kept = [i for i in range(PLACE_CHARACTERS + most) if i not in deleted][:PLACE_CHARACTERS]
        by_place[tuple(kept)].append(deleted)
    for kept, cuts in by_place.items():
        rows = np.flatnonzero((start[:, kept] == place).all(axis=1))
        rows = rows[np.argsort(-sizes[rows], kind="stable")]
        longest_first, own = -sizes[rows], sums[:, rows]
        for cut in cuts:
            # A deleted character has to exist, so shorter names are left out.
            n = np.searchsorted(longest_first, -cut[-1], "left") if cut else len(rows)
            ends, begins = (*cut, width), (0, *(i + 1 for i in cut))
            pieces = (
                (own[end, :n] - own[begin, :n]) * np.uint64(pow(INVERSE, moved, 1 << 64))
                for moved, (begin, end) in enumerate(zip(begins, ends))
            )
            yield rows[:n], sum(pieces, np.zeros(n, np.uint64))


def meetings(rows: np.ndarray, hashes: np.ndarray, total: int) -> Iterator[np.ndarray]:
    """Numbers of all pairs of rows with a hash in common, the smaller row times ``total`` plus the other."""
    order = np.argsort(hashes)
    rows, hashes = rows[order], hashes[order]
    left, apart = np.arange(len(rows)), 1
    while len(left):
        left = left[left + apart < len(rows)]
        left = left[hashes[left] == hashes[left + apart]]
        for at in range(0, len(left), PAIRS_AT_ONCE):
            some = left[at : at + PAIRS_AT_ONCE]
            a, b = rows[some], rows[some + apart]
            yield (np.minimum(a, b) * total + np.maximum(a, b))[a != b]
        apart += 1


def similar_in_task(names: pa.Table, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of the similar names that meet here, and whether they begin alike.

    Names that begin alike also meet where other places are theirs. They count only at the
    place with which they begin.
    """
    texts = Texts(names["name"].to_pylist())
    start = texts.first(INDEXED_CHARACTERS)
    place = Texts(names["place"].to_pylist()).first(PLACE_CHARACTERS)
    begin, total = start[:, :PLACE_CHARACTERS], len(start)
    at_home = (begin == place).all(axis=1)
    found, waiting, held = np.zeros(0, np.int64), [], 0

    def compared() -> np.ndarray:
        codes = np.setdiff1d(np.concatenate([np.zeros(0, np.int64), *waiting]), found)
        a, b = codes // total, codes % total
        alike = (begin[a] == begin[b]).all(axis=1)
        wanted = (place[a] == place[b]).all(axis=1) & (~alike | at_home[a])
        codes, a, b = codes[wanted], a[wanted], b[wanted]
        # Pairs of one length at a time, so that one long name doesn't slow the others.
        order = np.argsort(texts.lengths[a], kind="stable")
        similar = [
            codes[some][within(texts, a[some], b[some], most)]
            for some in np.array_split(order, 1 + len(order) // 50_000)
        ]
        return np.union1d(found, np.concatenate(similar))

    count = sum(len(rows) for rows, _ in variants(start, place, most))
    slices = 1 + count // VARIANTS_AT_ONCE
    for part in range(slices):
        own = []
        for rows, hashes in variants(start, place, most):
            here = (hashes >> np.uint64(20)) % np.uint64(slices) == part
            own.append((rows[here], hashes[here]))
        for codes in meetings(*map(np.concatenate, zip(*own)), total):
            waiting.append(codes)
            held += len(codes)
            if held >= PAIRS_AT_ONCE:
                found, waiting, held = compared(), [], 0
    found = compared()
    a, b = found // total, found % total
    return a, b, (begin[a] == begin[b]).all(axis=1)


def similar_totals(names: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``id``, ``users`` and ``frauds``: the totals of all other names at most ``max_edits`` apart.

    ``names`` has one row per ``name``, with its ``id``, ``users`` and ``frauds``. Names that
    few edits turn into each other have a text in common that deletions alone make of both,
    and so have their first characters. A name has a hundred such texts or more, but these begin
    in a dozen ways; so names are sent to tasks by the beginnings, and the texts are only made
    there. Most similar names begin alike. These are added up where they meet; only pairs that
    begin differently, which can meet in several tasks, are sent on.
    """
    spread = names.withColumn("place", F.explode(places(F.col("name"), max_edits)))
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = spread.repartition(max(tasks, names.count() // NAMES_PER_TASK), "place")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(batches)
        if not own:
            return
        own = pa.Table.from_batches(own)
        a, b, alike = similar_in_task(own.select(["name", "place"]), max_edits)
        a, b, alike = np.append(a, b), np.append(b, a), np.append(alike, alike)
        ids, users, frauds = (own[c].to_numpy() for c in ("id", "users", "frauds"))
        sums = np.zeros((2, len(ids)), np.int64)
        np.add.at(sums[0], a[alike], users[b[alike]])
        np.add.at(sums[1], a[alike], frauds[b[alike]])
        here = np.flatnonzero(sums[0])
        yield pa.record_batch(
            {"id": ids[here], "other": pa.nulls(len(here), pa.int64()), "users": sums[0][here], "frauds": sums[1][here]}
        )
        a, b = a[~alike], b[~alike]
        for at in range(0, len(a), PAIRS_AT_ONCE):
            i, j = a[at : at + PAIRS_AT_ONCE], b[at : at + PAIRS_AT_ONCE]
            yield pa.record_batch({"id": ids[i], "other": ids[j], "users": users[j], "frauds": frauds[j]})

    found = spread.mapInArrow(totals, "id bigint, other bigint, users bigint, frauds bigint")
    once = found.groupBy("id", "other").agg(F.max("users").alias("users"), F.max("frauds").alias("frauds"))
    return once.groupBy("id").agg(F.sum("users").alias("users"), F.sum("frauds").alias("frauds"))


def similar_accounts(accounts: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Per account, how many others have a similar name, and how many of those are fraudulent.

    ``accounts`` has one row per account: ``split``, ``id_user``, ``name`` and ``is_fraud``
    (null if unknown). Accounts with an empty name, or without similar ones, are left out.
    Accounts of one name are counted before names are compared, so a common name costs no
    more than a rare one.
    """
    fraud = F.coalesce("is_fraud", F.lit(0)).cast("long")
    named = materialize(accounts.where("name <> ''").withColumn("fraud", fraud), "named-accounts")
    names = named.groupBy("name").agg(F.count("*").alias("users"), F.sum("fraud").alias("frauds"))
    names = materialize(names.withColumn("id", F.monotonically_increasing_id()), "account-names")
    others = similar_totals(names, max_edits).withColumnsRenamed({"users": "more_users", "frauds": "more_frauds"})
    totals = names.join(others, "id", "left").fillna(0).select(
        "name",
        (F.col("users") + F.col("more_users")).alias("users"),
        (F.col("frauds") + F.col("more_frauds")).alias("frauds"),
    )
    # Written before the join, so that the accounts of a common name can be split.
    totals = materialize(totals.where("users > 1"), "name-totals")
    return named.join(totals, "name").select(
        "split",
        "id_user",
        (F.col("users") - 1).alias("similar_users"),
        (F.col("frauds") - F.col("fraud")).alias("similar_fraud_users"),
    )
