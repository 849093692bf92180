"""Strict ISO-8601 parsing of time text into UTC instants.

Accepted text, untrimmed: ``YYYY-MM-DD`` alone, or followed by a space or
``T`` and ``hh:mm:ss``, then optionally ``.`` and 1 to 6 fraction digits, then
optionally ``Z`` or an offset ``+hh:mm`` / ``-hh:mm``. Text without an offset is
UTC; a date alone is midnight UTC. Anything else, impossible calendar dates
included, parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end; ``$`` would also match before a final line feed.
ISO_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_timestamp(text: Column | str) -> Column:
    """Lenient parse: valid text becomes a timestamp, everything else null.

    The text is first checked against the strict grammar, then given an explicit
    UTC designator when it has none, so the result never depends on the session
    time zone. The cast rejects dates such as 30 February.
    """
    c = F.col(text) if isinstance(text, str) else text
    # In text of this grammar, a sign so near the end can only begin an offset.
    has_offset = c.endswith("Z") | F.substring(c, -6, 1).isin("+", "-")
    explicit = (
        F.when(F.length(c) == 10, F.concat(c, F.lit(" 00:00:00Z")))
        .when(has_offset, c)
        .otherwise(F.concat(c, F.lit("Z")))
    )
    return F.when(c.rlike(ISO_TIME_PATTERN), explicit.try_cast("timestamp"))


def is_bad_time_text(text: Column | str) -> Column:
    """True when time text is present but does not parse (empty text is bad)."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNotNull() & parse_timestamp(c).isNull()


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch; exact, unlike ``unix_timestamp``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day in UTC (0-23), independent of the session time zone."""
    us = epoch_micros(ts)
    return F.floor(F.pmod(us, F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Day of week in UTC with Monday = 0 and Sunday = 6.

    1970-01-01, day 0 of the epoch, was a Thursday (weekday 3).
    """
    us = epoch_micros(ts)
    return F.pmod(F.floor(us / F.lit(MICROS_PER_DAY)) + 3, F.lit(7)).cast("int")
