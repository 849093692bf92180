"""The strict time parser against an independent Python reading of its grammar."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.functions import parse_timestamp

GRAMMAR = re.compile(
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)


def expected(text: str | None) -> datetime | None:
    """UTC instant of ``text`` by the grammar, or None."""
    if text is None or not GRAMMAR.fullmatch(text):
        return None
    try:
        day = datetime(int(text[0:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None
    if len(text) == 10:
        return day
    hour, minute, second = int(text[11:13]), int(text[14:16]), int(text[17:19])
    if hour > 23 or minute > 59 or second > 59:
        return None
    rest, micros = text[19:], 0
    if rest.startswith("."):
        digits = re.match(r"\.([0-9]+)", rest).group(1)
        micros, rest = int(digits.ljust(6, "0")), rest[1 + len(digits):]
    offset = 0
    if rest not in ("", "Z"):
        sign = 1 if rest[0] == "+" else -1
        offset = sign * (int(rest[1:3]) * 60 + int(rest[4:6]))
    return day.replace(hour=hour, minute=minute, second=second, microsecond=micros) - timedelta(minutes=offset)


two = st.integers(0, 99).map(lambda v: f"{v:02d}")
valid_time = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
    st.integers(1950, 2100),
    st.integers(1, 12),
    st.integers(1, 31),
    st.sampled_from([" ", "T"]),
    st.integers(0, 23),
    st.integers(0, 59),
    st.integers(0, 59),
    st.one_of(st.just(""), st.integers(1, 6).flatmap(lambda n: st.text("0123456789", min_size=n, max_size=n).map(lambda t: "." + t))),
    st.one_of(
        st.sampled_from(["", "Z"]),
        st.builds(lambda sign, h, m: f"{sign}{h:02d}:{m}", st.sampled_from("+-"), st.integers(0, 14), st.sampled_from(["00", "30", "45"])),
    ),
)
odd_time = st.one_of(
    st.builds(lambda y, mo, d: f"{y:04d}-{mo}-{d}", st.integers(1950, 2100), two, two),
    valid_time.map(lambda t: " " + t),
    valid_time.map(lambda t: t + " "),
    valid_time.map(lambda t: t.replace(":", "", 1)),
    valid_time.map(lambda t: t[:19] + ".1234567"),
    st.sampled_from(["", "unknown", "N/A", "--", "tomorrow", "2024-02-30", "2023-02-29 10:00:00", "2024-04-31T00:00:00Z"]),
    st.text(max_size=25),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(valid_time, odd_time, st.none()), min_size=50, max_size=150))
def test_parser_matches_grammar(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", parse_timestamp("t").alias("p")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == expected(text), text
