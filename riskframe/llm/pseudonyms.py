"""Personal data in texts replaced by pseudonyms of the same format.

A value is read as a number below the count of all values of its format, and a keyed
Feistel network permutes these numbers. So a card number stays a valid card number, a
date a date of the same century and an address an address; equal values get equal
pseudonyms in all documents, different values different ones, and who has the key can
turn them back. Numbers are replaced only if they are valid: check digits, octets and
calendar days are verified.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from riskframe.llm.batches import Texts, add_text_columns

ROUNDS = 8

# Only texts with one of these characters can hold personal data.
TELLING = np.zeros(256, bool)
TELLING[list(b"0123456789@=:")] = True

# Names of the months in English, German, French and Spanish, in full and cut short.
MONTHS = [
    names.split()
    for names in (
        "january february march april may june july august september october november december",
        "jan feb mar apr may jun jul aug sep oct nov dec",
        "jan feb mar apr may jun jul aug sept oct nov dec",
        "januar februar märz april mai juni juli august september oktober november dezember",
        "jan feb mär apr mai jun jul aug sep okt nov dez",
        "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
        "janv févr mars avr mai juin juil août sept oct nov déc",
        "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
        "ene feb mar abr may jun jul ago sep oct nov dic",
    )
]
NAME = "|".join(sorted({name for names in MONTHS for name in names}, key=len, reverse=True))
MONTH = rf"(?:{NAME})\b\.?"
DAY_PART = re.compile(rf"\d+|{NAME}", re.IGNORECASE)

PATTERN = re.compile(
    rf"""
    (?P<lead>\b(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)\b["']?\s*[:=]\s*["']?)
        (?P<secret>[A-Za-z0-9+/_-]{{8,}})
    | (?P<key>\b(?:AKIA|ASIA)[0-9A-Z]{{16}}\b)
    | (?<![\w.+-])(?P<email>[\w.+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{{2,}})
    | (?<![\w+])(?P<phone>\+\d{{1,3}}(?:[ .-]?\(\d{{2,4}}\)|[ .-]?\d{{2,4}})(?:[ .-]?\d{{2,4}}){{1,3}}
        | \(\d{{3}}\)[ ]?\d{{3}}-\d{{4}} | \d{{3}}-\d{{3}}-\d{{4}})(?!\d)
    | (?<![\w.-])(?P<card>\d{{13,19}} | \d{{4}}([ -])\d{{4}}\7\d{{4}}\7\d{{4}} | \d{{4}}[ -]\d{{6}}[ -]\d{{5}})(?!\w)
    | (?<![\w.])(?P<address>(?:\d{{1,3}}\.){{3}}\d{{1,3}})(?!\w|\.\d)
    | (?<![\w-])(?P<social>\d{{3}}-\d{{2}}-\d{{4}})(?![\w-])
    | (?<![\w./-])(?P<day>\d{{4}}([-/.])\d\d?\11\d\d? | \d\d?([-/.])\d\d?\12\d{{4}}
        | \d\d?(?:st|nd|rd|th|er|\.)?[ -]?(?:(?:of|de)[ ])?{MONTH},?[ -]?(?:del?[ ])?\d{{4}}
        | {MONTH}[ -]?\d\d?(?:st|nd|rd|th)?,?[ -]\d{{4}} | \d{{4}}[ -]{MONTH}[ -]?\d\d?)(?!\d|[-/.]\d)
    | \b(?P<account>[A-Z]{{2}}\d{{2}}(?:[A-Z0-9]{{11,30}} | (?:[ ][A-Z0-9]{{4}}){{2,7}}(?:[ ][A-Z0-9]{{1,3}})?))\b
    """,
    re.VERBOSE | re.IGNORECASE,
)

# Country codes of one and two digits; all others have three.
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")

HEX = "0123456789abcdef"
DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def luhn(digits: str) -> int:
    """The sum that a valid card number has divisible by ten."""
    own = [int(d) for d in reversed(digits)]
    return sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])


class Pseudonyms:
    """The permutations that belong to one ``key``; ``back`` turns pseudonyms back."""

    def __init__(self, key: str, back: bool = False):
        self.key = hashlib.blake2b(key.encode()).digest()
        self.back = back

    def noise(self, kind: str, number: int, value: int) -> int:
        text = f"{kind} {number} {value}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key).digest())

    def permute(self, value: int, size: int, kind: str, valid: Callable[[int], bool] = lambda _: True) -> int:
        """A permutation of the valid numbers below ``size``.

        The number is cut in two halves, and each round shifts one by a keyed hash of
        the other. Results that are too large or not valid are permuted again, which
        ends at the latest at ``value`` itself.
        """
        rows = math.isqrt(size - 1) + 1
        columns = -(-size // rows)
        kind = f"{kind} {size}"
        while True:
            left, right = divmod(value, columns)
            for number in range(ROUNDS)[:: -1 if self.back else 1]:
                sign = -1 if self.back else 1
                if number % 2:
                    left = (left + sign * self.noise(kind, number, right)) % rows
                else:
                    right = (right + sign * self.noise(kind, number, left)) % columns
            value = left * columns + right
            if value < size and valid(value):
                return value

    def spell(self, text: str, kind: str, alphabets: str = "") -> str:
        """``text`` with letters and digits permuted, other characters and case kept.

        ``alphabets`` gives all characters a common alphabet.
        """
        own = [alphabets or (DIGITS if c in DIGITS else LETTERS if c in LETTERS else "") for c in text.lower()]
        value, size = 0, 1
        for c, alphabet in zip(text.lower(), own, strict=True):
            if alphabet:
                value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
        value, out = self.permute(value, size, kind) if size > 1 else 0, []
        for c, alphabet in zip(reversed(text), reversed(own), strict=True):
            if alphabet:
                value, place = divmod(value, len(alphabet))
                # In one alphabet of digits and letters, the case is that of the text.
                upper = text.isupper() if alphabets else c.isupper()
                c = alphabet[place].upper() if upper else alphabet[place]
            out.append(c)
        return "".join(reversed(out))

    def fill(self, text: str, digits: str) -> str:
        """``text`` with its digits replaced in order."""
        new = iter(digits)
        return "".join(next(new) if c in DIGITS else c for c in text)

    def secret(self, text: str) -> str:
        return self.spell(text, "secret", HEX if set(text.lower()) <= set(HEX) else "")

    def key_id(self, text: str) -> str:
        return text[:4] + self.spell(text[4:], "key", DIGITS + LETTERS)

    def email(self, text: str) -> str:
        name, _, top = text.rpartition(".")
        return f"{self.spell(name, 'email')}.{top}"

    def phone(self, text: str) -> str | None:
        country = COUNTRY.match(text)
        kept = country.end() if country else 0
        if not 7 <= sum(c in DIGITS for c in text[kept:]) <= 14:
            return None
        return text[:kept] + self.spell(text[kept:], "phone")

    def card(self, text: str) -> str | None:
        digits = "".join(c for c in text if c in DIGITS)
        if luhn(digits) % 10:
            return None
        body = self.spell(digits[:-1], "card")
        return self.fill(text, body + str(-luhn(body + "0") % 10))

    def address(self, text: str) -> str | None:
        octets = [int(part) for part in text.split(".")]
        if max(octets) > 255:
            return None
        value = self.permute(int.from_bytes(bytes(octets)), 1 << 32, "address")
        return ".".join(map(str, value.to_bytes(4)))

    def social(self, text: str) -> str | None:
        def valid(value: int) -> bool:
            area, rest = divmod(value, 1_000_000)
            return area not in (0, 666) and area < 900 and rest // 10_000 > 0 and rest % 10_000 > 0

        value = int(text.replace("-", ""))
        if not valid(value):
            return None
        return self.fill(text, f"{self.permute(value, 10**9, 'social', valid):09}")

    def day(self, text: str) -> str | None:
        places = list(DAY_PART.finditer(text))
        own = [place[0] for place in places]
        named = [part.isalpha() for part in own]
        names: list[str] = []
        if any(named):
            # Some names are the same in several languages; German has a dot after the day.
            name, german = own[named.index(True)].lower(), bool(re.match(r"\d+\.", text))
            spoken = [months for months in MONTHS if name in months]
            if not spoken:
                return None
            names = next((months for months in spoken if months[-1].startswith("dez") == german), spoken[0])
        parts = [names.index(p.lower()) + 1 if p.isalpha() else int(p) for p in own]
        orders = [(0, 1, 2)] if len(own[0]) == 4 and not named[0] else [(2, 1, 0), (2, 0, 1)]
        for order in orders:
            if names and not named[order[1]]:
                continue
            try:
                day = date(*(parts[i] for i in order))
            except ValueError:
                continue
            first = date(max(1, day.year // 100 * 100), 1, 1)
            last = date(day.year // 100 * 100 + 99, 12, 31)

            def shape(day: date) -> tuple:
                # Keeps one digit one digit, and a day that can't be a month such a day, so
                # that the new date is read the same way in every spelling.
                return day.day > 9, day.day > 12, day.month > 9

            def valid(value: int, first: date = first, own: tuple = shape(day)) -> bool:
                return shape(date.fromordinal(first.toordinal() + value)) == own

            moved = self.permute((day - first).days, (last - first).days + 1, f"day {first}", valid)
            new = date.fromordinal(first.toordinal() + moved)
            out = text
            for i, value in sorted(zip(order, (new.year, new.month, new.day), strict=True), reverse=True):
                spelled = f"{value:0{len(own[i])}}"
                if named[i]:
                    spelled = names[value - 1]
                    spelled = spelled.upper() if own[i].isupper() else spelled.title() if own[i].istitle() else spelled
                out = out[: places[i].start()] + spelled + out[places[i].end() :]
            ending = "th" if 10 < new.day < 14 else {1: "st", 2: "nd", 3: "rd"}.get(new.day % 10, "th")
            out = re.sub(r"(?<=\d)(?:st|nd|rd|th)\b", ending, out, flags=re.IGNORECASE)
            return out if new.day == 1 else re.sub(r"(?<=\d)er\b", "", out)
        return None

    def account(self, text: str) -> str | None:
        """``text`` may go on with words that aren't part of the number; they stay."""

        def rest(number: str) -> int:
            return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97

        groups = text.split(" ")
        for end in range(len(groups), 0, -1):
            own = "".join(groups[:end])
            if 15 <= len(own) <= 34 and own.isascii() and rest(own) == 1:
                body = self.spell(own[4:], "account")
                new = iter(f"{own[:2]}{98 - rest(own[:2] + '00' + body):02}{body}")
                return " ".join(["".join(next(new) for _ in group) for group in groups[:end]])
        return None

    def replace(self, text: str) -> tuple[str, list[dict]]:
        """``text`` with pseudonyms, and the kind and place of each."""
        found: list[dict] = []
        out, length, copied, at = [], 0, 0, 0
        while match := PATTERN.search(text, at):
            kind = "secret" if match["secret"] else match.lastgroup
            own, start, at = match[kind], match.start(kind), match.end()
            new = (self.key_id if kind == "key" else getattr(self, kind))(own)
            if kind == "account":
                # Spaced numbers keep their length; what follows them can hold other values.
                at = start + (len(new) if new else 4)
            if new is None:
                continue
            end = at if kind == "account" else match.end(kind)
            out += [text[copied:start], new]
            length += start - copied
            found.append({"kind": kind, "start": length, "length": len(new)})
            length += len(new)
            copied = end
        return "".join([*out, text[copied:]]), found


def pseudonymise(docs: DataFrame, key: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and with ``pseudonyms``.

    ``pseudonyms`` lists the kind, start and length (in characters) of each replacement
    in the new text: ``secret`` and ``key`` (credentials), ``email``, ``phone``, ``card``,
    ``address`` (network), ``social``, ``day`` and ``account``. Null texts stay null and
    have an empty list.
    """

    def prepare() -> Callable[[Texts], list]:
        own = Pseudonyms(key)

        def compute(texts: Texts) -> list:
            before = np.concatenate([[0], np.cumsum(TELLING[texts.data])])
            telling = np.diff(before[texts.offsets]) > 0
            new, found = texts.source.to_pylist(), [[] for _ in range(len(texts))]
            for row in np.flatnonzero(telling).tolist():
                new[row], found[row] = own.replace(new[row])
            return [new, found]

        return compute

    fields = f"`{text}` string, pseudonyms array<struct<kind: string, start: int, length: int>>"
    columns = docs.columns if keep is None else keep
    out = add_text_columns(docs, prepare, fields, text, columns)
    return out.select(*(f"`{c}`" for c in columns if c != "pseudonyms"), "pseudonyms")
