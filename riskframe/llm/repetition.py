"""Quality rules on repetition: how much of a text stands in repeated passages.

Word hashes are combined into rolling hashes of n-grams of several lengths. A character
is covered by a length if its word is part of an n-gram of that length that stood in the
text before, or by lines if its line equals an earlier one. A text with more than the
allowed share of covered characters for any length, or for lines, is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from riskframe.llm.batches import WHITE_SPACE, Texts, add_text_columns, mix, span_hashes, window_hashes

# The largest share of characters in repeated n-grams, by length, and in repeated lines.
MAX_COVERED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_IN_LINES = 0.20

MIN_WORDS = 50
REPEAT_WORDS = 3
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

FIELDS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "covered array<double>, line_coverage double, base_failed boolean, kept boolean"
)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``keys`` that occur more than once, and of all but the first of each."""
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
    return np.sort(order[(same[1:] | same[:-1])[: len(keys)]]), order[same[:-1][: len(keys)]]


def within(starts: np.ndarray, size: int, words: int) -> np.ndarray:
    """Which of ``words`` words stand in an n-gram of ``size`` at one of ``starts``."""
    marks = np.bincount(starts, minlength=words + 1) - np.bincount(starts + size, minlength=words + 1)
    return np.cumsum(marks[:words]) > 0


def repeated_words(words: np.ndarray, room: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each of ``sizes`` in rising order, which words stand in n-grams that are
    repeated, and which in repetitions of an earlier one.

    ``words`` are hashes that differ between texts, and ``room`` is the number of words
    from each to the end of its text. An n-gram can only be repeated if the shorter one
    at its start is, so longer ones are looked for among those alone.
    """
    out = []
    starts = np.arange(len(words))
    for size in sizes:
        starts = starts[room[starts] >= size]
        again, later = repeated(window_hashes(words, size)[starts] if len(starts) else starts)
        out.append((within(starts[again], size, len(words)), within(starts[later], size, len(words))))
        starts = starts[again]
    return out


def measure(texts: Texts) -> list:
    """The values of ``FIELDS`` for each text."""
    data, offsets = texts.data, texts.offsets
    white = WHITE_SPACE[data]
    starts, ends, first = texts.spans(~white)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    letters = np.concatenate([[0], np.cumsum(~white & ((data & 0xC0) != 0x80))])
    word_chars = np.diff(letters[offsets])
    n_words = np.diff(first)
    salts = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
    words = span_hashes(data, starts, ends) ^ salts[owner]
    room = first[owner + 1] - np.arange(len(words))
    in_runs, *longer = repeated_words(words, room, [REPEAT_WORDS, *MAX_COVERED])
    n_repeat = per_text(in_runs[0], first)
    sizes = letters[ends] - letters[starts]
    whole = np.maximum(word_chars, 1)
    shares = np.array([per_text(sizes * later, first) / whole for _, later in longer])

    # Lines end before each line feed; those without a word don't count.
    begins, stops, before = texts.spans(data != 0x0A)
    filled = letters[stops] > letters[begins]
    begins, stops = begins[filled], stops[filled]
    before = np.concatenate([[0], np.cumsum(filled)])[before]
    line_owner = np.repeat(np.arange(len(texts)), np.diff(before))
    lines = span_hashes(data, begins, stops) ^ salts[line_owner]
    later = np.zeros(len(lines), bool)
    later[repeated(lines)[1]] = True
    line_share = per_text((letters[stops] - letters[begins]) * later, before) / whole

    failed = (n_words < MIN_WORDS) | (100 * n_repeat > 50 * n_words)
    limits = np.array(list(MAX_COVERED.values()))[:, None]
    kept = ~failed & (shares <= limits).all(axis=0) & (line_share <= MAX_IN_LINES)
    return [
        n_words,
        word_chars,
        per_text(SYMBOLS[data], offsets),
        per_text(later, before),
        n_repeat,
        list(shares.T),
        line_share,
        failed,
        kept,
    ]


def add_repetition(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with counts, the shares of characters in repeated passages, and a verdict.

    Words are runs of characters between ASCII white space. ``word_chars`` counts their
    characters, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word
    that equal an earlier one, and ``n_repeat_words`` the words in runs of three that the
    text repeats. ``covered`` has a share for each length of ``MAX_COVERED``, in order.
    ``base_failed`` rejects texts of fewer than 50 words or with over half of them in
    repeated runs; ``kept`` is the verdict of all rules. Null texts count as empty.
    """

    def prepare() -> Callable[[Texts], list]:
        return measure

    return add_text_columns(docs, prepare, FIELDS, text, keep)
