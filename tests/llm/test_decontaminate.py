"""Benchmark passages in documents against a comparison of all windows."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa

from riskframe.llm import decontaminate
from riskframe.llm.batches import Texts
from tests.llm.rows import ODD, documents, prose


def items(spark, texts: list[str | None]):
    return spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "item_id bigint, text string")


def plain_leaks(text: str | None, item: str) -> bool:
    """Whether any window as long as ``item`` is similar enough."""

    def shingles(value: str) -> list[tuple]:
        words = "".join(c if c.isalnum() else " " for c in value.lower()).split()
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    wanted, own = shingles(item), shingles(text or "")
    counts = Counter(wanted)
    for start in range(max(1, len(own) - len(wanted) + 1)):
        window = Counter(own[start : start + len(wanted)])
        if window and (window & counts).total() >= 0.8 * (window | counts).total():
            return True
    return False


def test_leaks_match_a_comparison_of_all_windows(spark):
    benchmark = [prose(50 + i, 30 + 7 * i) for i in range(6)]
    changed = [" ".join(w if k != 20 else "other" for k, w in enumerate(b.split())) for b in benchmark]
    texts = [*ODD, *(prose(i, 200) + " " + b + ". " + prose(i + 9, 30) for i, b in enumerate(benchmark))]
    texts += [f"{prose(8, 40)}\n{b.upper()}" for b in changed] + [b[: len(b) // 2] for b in benchmark]
    texts += [benchmark[3].replace(" ", ", "), " ".join(benchmark[2].split()[:-2])]
    got = decontaminate.add_leaks(documents(spark, texts), items(spark, benchmark)).collect()
    found = {(r.doc_id, leak.item_id) for r in got for leak in r.leaks}
    assert found == {(i, 100 + k) for i, t in enumerate(texts) for k, b in enumerate(benchmark) if plain_leaks(t, b)}
    assert len(got) == len(texts) and len(found) > 8
    assert all(leak.passage in texts[r.doc_id] for r in got for leak in r.leaks)


def test_several_passes_find_the_same(spark, monkeypatch):
    benchmark = items(spark, [prose(i, 40) for i in range(5)] + [None, "", "one two three"])
    docs = documents(spark, [prose(9, 20) + " " + prose(i, 40) for i in range(5)] + ["say one, two three!"])
    once = decontaminate.add_leaks(docs, benchmark, keep=["doc_id"]).collect()
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 3)
    passes = decontaminate.add_leaks(docs, benchmark, keep=["doc_id"]).collect()
    assert sorted((r.doc_id, [x.item_id for x in r.leaks]) for r in once) == [(i, [100 + i]) for i in range(5)] + [(5, [107])]
    assert sorted(map(repr, once)) == sorted(map(repr, passes))


def test_leaky_documents_are_dropped_and_columns_stay(spark):
    docs = documents(spark, [prose(1, 60), prose(2, 60), None], leaks="kept")
    got = decontaminate.drop_leaky(docs, items(spark, [prose(2, 60)]))
    assert sorted(map(tuple, got.collect())) == [(0, prose(1, 60), "kept"), (2, None, "kept")]
    assert decontaminate.drop_leaky(docs, items(spark, ["x"]).limit(0)).count() == 3
    assert decontaminate.drop_leaky(docs.limit(0), items(spark, ["x"])).count() == 0


def test_a_text_full_of_items_gives_them_all(monkeypatch):
    monkeypatch.setattr(decontaminate, "WINDOWS", 64)
    benchmark = [prose(1000 + i, 25 + i % 13) for i in range(900)] + [prose(1000, 25)]
    indexes = decontaminate.index_items(list(range(901)), benchmark)
    dump = Texts(pa.array(["\n".join(benchmark[:600]), (benchmark[5] + " ") * 300, "x " * 5000]))
    found = [{leak["item_id"] for leak in own} for own in decontaminate.find_leaks(dump, indexes)]
    # The last item is a copy of the first.
    assert found == [{*range(600), 900}, {5}, set()]


def test_case_and_punctuation_of_any_alphabet_dont_hide_a_copy():
    russian = "Съешь ещё этих мягких французских булок, да выпей же чаю в саду у дома"
    quoted = "It's said that \"the fox\" doesn't jump - it only walks, slowly... and far from home"
    pairs = [
        (russian, russian.upper()),
        (quoted, quoted.replace("'", "’").replace(' "', " “").replace('" ', "” ").replace("-", "—").replace("...", "…")),
        ("Ünal ẾCH ÀÉ ΑΒΓ ԱԲ one two three", "ünal ếch àé αβγ աբ ONE TWO　three"),
    ]
    indexes = decontaminate.index_items([0, 1, 2], [item for item, _ in pairs])
    leaks = decontaminate.find_leaks(Texts(pa.array([f"« {copy} »" for _, copy in pairs])), indexes)
    assert [[(x["item_id"], x["similarity"], x["passage"]) for x in own] for own in leaks] == [
        [(i, 1.0, copy)] for i, (_, copy) in enumerate(pairs)
    ]
