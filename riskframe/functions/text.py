"""Text columns of users and card holders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode white space, the no-break space included.
UNICODE_SPACES = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(email: Column | str) -> Column:
    """Lower-cased text after the last ``@``; the whole text when there is none."""
    return F.lower(F.substring_index(_col(email), "@", -1))


def email_local_part(email: Column | str) -> Column:
    """Lower-cased text before the first ``@``; a null e-mail gives ``""``."""
    return F.coalesce(F.lower(F.substring_index(_col(email), "@", 1)), F.lit(""))


def normalize_name(name: Column | str) -> Column:
    """Lower-case letter tokens of a free-text name, joined by single spaces.

    Characters that are neither Unicode letters nor plain spaces become spaces;
    tokens of one character are dropped. A null name gives ``""``.
    """
    letters = F.regexp_replace(F.lower(_col(name)), r"[^\p{L} ]", " ")
    tokens = F.filter(F.split(letters, " "), lambda t: F.length(t) > 1)
    return F.coalesce(F.array_join(tokens, " "), F.lit(""))


def holder_in_local_part(holder: Column | str, local: Column | str) -> Column:
    """1 when a holder token of 3 or more characters occurs in the local part.

    The holder is split on Unicode white space as typed, without lower-casing,
    so an upper-case holder only matches an upper-case local part.
    """
    tokens = F.split(F.coalesce(_col(holder), F.lit("")), UNICODE_SPACES)
    hit = F.exists(tokens, lambda t: (F.length(t) >= 3) & (F.instr(_col(local), t) > 0))
    return F.coalesce(hit, F.lit(False)).cast("int")


def gender_flag(gender: Column | str, value: str) -> Column:
    """1 when the lower-cased gender equals ``value`` exactly, else 0."""
    return F.lower(_col(gender)).eqNullSafe(F.lit(value)).cast("int")
