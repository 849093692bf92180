"""Token counts of edited texts against encoding them whole."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.token_counts import SPLIT, TokenTree, count_edited, counter
from tests.llm.rows import ODD, documents, prose

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def tokens(text: str | None) -> int:
    return len(counter(PATH).encoding.encode_ordinary(text or ""))


def changed(text: str, start: int, deleted: int, inserted: str) -> str:
    start = min(max(start, 0), len(text))
    return text[:start] + inserted + text[min(start + max(deleted, 0), len(text)) :]


piece = st.text(st.sampled_from("ab cd  \n'st re1!é."), max_size=80)
edit = st.tuples(st.integers(-3, 2500), st.integers(-1, 300), piece)


@settings(max_examples=100, deadline=None)
@given(piece, st.integers(1, 40), st.lists(edit, max_size=12))
def test_tree_splits_like_the_whole_text(start, times, edits):
    text = start * times
    tree = TokenTree(text, counter(PATH))
    for own in edits:
        text = changed(text, *own)
        tree.edit(*own)
        assert [p for leaf in tree.leaves for p in leaf] == SPLIT.findall(text)
        assert (tree.chars[1], tree.tokens[1]) == (len(text), tokens(text))


def test_small_edits_encode_few_pieces():
    text = prose(1, 20_000)
    tree = TokenTree(text, counter(PATH))
    for place in range(0, len(text), len(text) // 50):
        tree.edit(place, 3, " new ")
    assert tree.encoded < 50 * 8


def test_documents_with_edits(spark):
    texts = [*ODD, prose(2, 400)]
    docs = documents(spark, texts, seq="kept")
    last = len(texts) - 1
    rows = [(last, 2, 5, 40, ""), (last, 1, 100, 0, " put in "), (1, 1, None, None, "hello there"), (5, 1, 10**9, 1, "!")]
    rows += [(None, 1, 0, 0, "x"), (999, 1, 0, 0, "x"), (2, 1, 0, 0, None)]
    edits = spark.createDataFrame(rows, "doc_id bigint, seq bigint, start bigint, deleted bigint, inserted string")
    got = {r.doc_id: (r.tokens_before, r.tokens, r.edits) for r in count_edited(docs.union(docs), edits).collect()}
    after = {i: text or "" for i, text in enumerate(texts)}
    after[last] = changed(changed(after[last], 100, 0, " put in "), 5, 40, "")
    after[1], after[5] = "hello there", after[5] + "!"
    counts = {last: 2, 1: 1, 5: 1, 2: 1}
    assert got == {i: (tokens(texts[i]), tokens(text), counts.get(i, 0)) for i, text in after.items()}
    assert count_edited(docs.limit(0), edits).count() == 0
