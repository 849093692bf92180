"""Small tables of made-up texts for the tests of the text operators."""

from __future__ import annotations

import random

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards brew some tea near old mills".split()


def prose(seed: int, n: int) -> str:
    """``n`` random words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ing", "er"]) for _ in range(n))


def documents(spark, texts: list[str | None], **extra: str):
    """A documents table; ``extra`` adds columns that hold one value in every row."""
    rows = [(i, text, *extra.values()) for i, text in enumerate(texts)]
    columns = "".join(f", `{name}` string" for name in extra)
    return spark.createDataFrame(rows, f"doc_id bigint, text string{columns}")


ODD = [None, "", " \n\t", "word", "!!! ???", prose(1, 5000), "x" * 50_000, "naïve café Ünï", "日本語 🙂"]
