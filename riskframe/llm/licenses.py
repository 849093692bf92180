"""Licences of texts, looked up by the digest of their canonical form.

Case, punctuation, line breaks, copyright lines and equivalent spellings don't change what
a licence says, so they are normalised before hashing. A licence can be a text of its own
or stand in another: looked up is every run of whole lines that begins and ends like a
known text and has as many words.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.batches import Texts, add_text_columns
from riskframe.llm.license_texts import NAMES, OPENINGS, TITLES, WHOLE, full_texts

# So many words at either end of a run are compared before it is hashed.
EDGE = 3

# What a licence can be of a text, from the largest part to the smallest.
PARTS = ("text", "paragraph", "line")

# Copyright lines name years and holders, not terms. Where terms mention copyright, or have
# a clause (c), a line can begin alike; it goes on with one of these.
TERMS = (
    r"also|and|are|disclaimer|doctrines|holders?(?! *:)|if|interest|laws?|licen[sc]e|like|line|notices?|of|on|or"
    r"|owner(?:ship)?(?! *:)|patent|permission|representations|resulting|statement|the\s+(?:library|licenses|software)"
    r"|those|treaty|under|you"
)
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright\b|\(c\)|©)(?![^\p{L}\p{N}]+(?:" + TERMS + r")\b)[^\n]*(?:\n|$)"
)

# Different spellings that mean the same, applied in this order. Many copies name their holder
# in the terms, and number the conditions in their own way.
EQUIVALENT = (
    (r"(?s)neither\s+the\s+names?\s+of\s.{1,200}?\snor\s+the\s+names\s+of\s", "neither name of holder nor names of "),
    (r"(?s)software\s+is\s+provided\s+by\s.{1,200}?[^\p{L}\p{N}]as\s+is\b", "software is provided by holder as is"),
    (r"(?s)(\bas\s+is\W{1,5}and)\s.{1,100}?\sdisclaims\b", "$1 holder disclaims"),
    (r"(?s)in\s+no\s+event\s+shall\s.{1,200}?\sbe\s+liable\b", "in no event shall holder be liable"),
    (r"(?m)^[^\p{L}\p{N}\n]*\d[^\p{L}\p{N}\n]+(?=redistributions|neither\s)", " "),
    (r"all\s+rights\s+reserved", " "),
    (r"https?://", " "),
    (r"licence", "license"),
    (r"\bv(?:ersion|er)?[.\s]*(?=\d)", " "),
    (r"(?<=\d)\.0(?!\d)", " "),
    (r"&", " and "),
    (r"favour", "favor"),
    (r"non-commercial", "noncommercial"),
    (r"\bthe\b", " "),
    (r"[^\p{L}\p{N}\n]+", " "),
)


def canonical(text: Column) -> Column:
    """``text`` in the form that is hashed, with its line breaks."""
    out = F.regexp_replace(F.lower(text), r"\r\n?", "\n")
    out = F.regexp_replace(out, COPYRIGHT_LINE, "")
    for spelling, common in EQUIVALENT:
        out = F.regexp_replace(out, spelling, common)
    return out


def digest(words: list[str]) -> bytes:
    return hashlib.sha256(" ".join(words).encode()).digest()


class KnownLicenses:
    """Digests of known texts. ``texts`` are pairs of a licence and a canonical text."""

    def __init__(self, texts: list[tuple[str, str]]):
        self.names: dict[bytes, str] = {}
        self.shapes: dict[tuple, set] = defaultdict(set)
        for name, text in texts:
            words = text.split()
            self.names[digest(words)] = name
            self.shapes[tuple(words[:EDGE])].add((len(words), tuple(words[-EDGE:])))
        heads = "|".join(r"\s+".join(head) for head in sorted(self.shapes))
        self.head = re.compile(rf"^ *(?:{heads})\b", re.MULTILINE)

    def find(self, text: str) -> list[dict]:
        """Each licence in a canonical text, with the largest part that is the licence."""
        if not self.head.search(text):
            return []
        # Where lines begin and end, in words, and whether paragraphs do so too.
        words, begins, ends, blank = [], {}, {}, True
        for line in text.split("\n"):
            own = line.split()
            if own:
                begins[len(words)] = blank
                words += own
            ends[len(words)] = not own
            blank = not own
        ends[len(words)] = True
        found: dict[str, int] = {}
        for start, opens in begins.items():
            for size, tail in self.shapes.get(tuple(words[start : start + EDGE]), ()):
                end = start + size
                if end not in ends or tuple(words[end - EDGE : end]) != tail:
                    continue
                name = self.names.get(digest(words[start:end]))
                if name:
                    part = 0 if size == len(words) else 1 if opens and ends[end] else 2
                    found[name] = min(part, found.get(name, part))
        return [{"license": name, "part": PARTS[part]} for name, part in found.items()]


def known_texts() -> list[tuple[str, str]]:
    """Every known text and notice after the licence that it stands for."""
    texts = list(WHOLE.items())
    texts += [(name, f"{title}\n\n{WHOLE[name]}") for name, title in TITLES.items()]
    texts += [(name, f"{opening} {full}") for name, fulls in NAMES.items() for full in fulls for opening in OPENINGS]
    return texts + full_texts()


def known_licenses(spark: SparkSession) -> KnownLicenses:
    table = spark.createDataFrame(known_texts(), "license string, text string")
    return KnownLicenses([tuple(row) for row in table.select("license", canonical(F.col("text"))).collect()])


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``license`` and ``part`` for every licence that a text holds.

    ``part`` is the largest part that is the licence: ``text`` for the whole, else
    ``paragraph`` or ``line`` for one or more of these. A licence that a text repeats is
    listed once. Null and empty texts hold none; rows without a licence aren't returned.
    """
    known = known_licenses(docs.sparkSession)

    def prepare() -> Callable[[Texts], list]:
        return lambda texts: [[known.find(own) for own in texts.column.to_pylist()]]

    rows = docs.where(F.col(text).isNotNull()).select(doc_id, canonical(F.col(text)).alias("canonical text"))
    fields = "`found licenses` array<struct<license: string, part: string>>"
    found = add_text_columns(rows, prepare, fields, "canonical text", [doc_id])
    return found.select(doc_id, F.inline("found licenses"))
