"""Repetition counts against plain loops over words and lines."""

from __future__ import annotations

import re
from collections import Counter

from riskframe.llm import repetition
from tests.llm.rows import ODD, documents, prose


def runs(words: list[str], size: int, skip_first: bool) -> set[int]:
    """Places of words in runs of ``size`` that the text repeats."""
    grams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    counts, seen, out = Counter(grams), set(), set()
    for i, gram in enumerate(grams):
        if counts[gram] > 1 and not (skip_first and gram not in seen):
            out.update(range(i, i + size))
        seen.add(gram)
    return out


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    chars = max(1, sum(map(len, words)))
    covered = [sum(len(words[i]) for i in runs(words, n, True)) / chars for n in repetition.MAX_COVERED]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(runs(words, 3, False)),
        [round(share, 9) for share in covered],
    )


def test_counts_match_plain_loops(spark):
    texts = [*ODD, *(prose(i, 30 + 40 * i) for i in range(6)), "a b c a b c d a b c", "go on " * 60]
    texts += [prose(1, 40) + "\n" + prose(2, 12) + "\n\n" + prose(2, 12) + "\n #", prose(3, 60) + " " + prose(3, 60)]
    rows = repetition.add_repetition(documents(spark, texts, kept="replaced")).orderBy("doc_id").collect()
    for text, r in zip(texts, rows, strict=True):
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, [round(c, 9) for c in r.covered])
        assert got == plain(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert repetition.add_repetition(documents(spark, texts).limit(0)).count() == 0


def test_repeated_passages_and_lines_are_rejected(spark):
    clean = " ".join(f"word{i}" for i in range(200))
    line = " ".join(f"again{i}" for i in range(4))
    texts = [clean, clean + " " + " ".join(clean.split()[:60]), clean + f"\n{line}" * 16]
    rows = repetition.add_repetition(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, False, False]
    assert rows[1].covered[0] > 0.2 and rows[2].line_coverage > 0.2
