"""Similar accounts against edit distances of all pairs."""

from __future__ import annotations

import random
from pathlib import Path

from riskframe.operators.accounts import similar_accounts
from riskframe.session import checkpoint_root


def edits(a: str, b: str) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def changed(name: str, draw: random.Random) -> str:
    """``name`` with up to three random edits."""
    for _ in range(draw.randrange(4)):
        at, new = draw.randrange(len(name) + 1), draw.choice(["", "x", "é", "🙂", "1"])
        name = name[:at] + new + name[at + draw.randrange(2) :]
    return name


def plain(accounts: list[tuple], most: int) -> dict:
    named = [a for a in accounts if a[2]]
    out = {}
    for own in named:
        similar = [a for a in named if a is not own and edits(a[2], own[2]) <= most]
        if similar:
            out[own[:2]] = (len(similar), sum(a[3] or 0 for a in similar))
    return out


def test_counts_match_all_pairs(spark):
    draw = random.Random(4)
    # Made-up names, some far longer than what the index looks at, and some very short.
    stems = ["ana.lund", "bo", "", "kim.oduya99", "x" * 40, "maria.del-carmen.fernandez.y.lopez", "łódź.ünal"]
    names = [changed(draw.choice(stems), draw) for _ in range(250)] + ["same.name"] * 30 + ["alone-in-the-world"]
    rows = [(draw.choice(["train", "test"]), i, name, draw.choice([0, 1, None])) for i, name in enumerate(names)]
    df = spark.createDataFrame(rows, "split string, id_user bigint, name string, is_fraud int")
    for most in (1, 2):
        got = {(r.split, r.id_user): (r.similar_users, r.similar_fraud_users) for r in similar_accounts(df, most).collect()}
        assert got == plain(rows, most)
    assert similar_accounts(df.limit(0)).count() == 0


def test_variants_of_names_are_not_written(spark):
    draw = random.Random(5)
    # Made-up names of 16 letters. Each has over a hundred variants.
    rows = [("test", i, "".join(draw.choices("abcdefghijklmnop", k=16)), None) for i in range(3000)]
    df = spark.createDataFrame(rows, "split string, id_user bigint, name string, is_fraud int")
    kept = Path(checkpoint_root(spark))

    def written() -> int:
        return sum(path.stat().st_size for path in kept.rglob("*.parquet"))

    before = written()
    similar_accounts(df).count()
    assert written() - before < 300 * len(rows)
