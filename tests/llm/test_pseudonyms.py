"""Pseudonyms keep formats, stay linked and can be turned back. All values are made up."""

from __future__ import annotations

import re

import pytest

from riskframe.llm.jobs import KEY_SETTING, pseudonym_key
from riskframe.llm.pseudonyms import DAY_PART, MONTHS, Pseudonyms, luhn, pseudonymise
from tests.llm.rows import ODD, documents

PRIVATE = {
    "card": "4111 1111 1111 1111",
    "phone": "+1 (312) 555-0199",
    "email": "Jo.Doe34@mail7.example.com",
    "address": "97.51.17.173",
    "day": "1980-02-29",
    "social": "123-45-6789",
    "account": "GB82WEST12345698765432",
    "secret": "b44e15e09fd311c3cf3163b66d5a9875b883d8ce",
}


@pytest.mark.parametrize("kind", PRIVATE)
def test_value_is_replaced_in_its_format_and_turned_back(kind):
    own = PRIVATE[kind]
    lead = "token: " if kind == "secret" else ""
    text = f'before {lead}"{own}" after, again {lead}{own}!'
    new, found = Pseudonyms("key").replace(text)
    assert own not in new and [f["kind"] for f in found] == [kind, kind]
    values = [new[f["start"] : f["start"] + f["length"]] for f in found]
    assert values[0] == values[1] != own
    if kind not in ("address", "secret", "account"):
        shapes = {re.sub(r"\d", "0", re.sub("[A-Za-z]", "a", value)) for value in (values[0], own)}
        assert len(shapes) == 1
    assert Pseudonyms("key", back=True).replace(new)[0] == text
    assert Pseudonyms("other").replace(text)[0] != new


PHONES = [
    ("+13125550199", ["+1 312 555 0199", "+1 (312) 555-0199", "+1-312-555-0199", "(312) 555-0199", "312-555-0199"]),
    ("+442079460018", ["+44 20 7946 0018", "+44 207 946 0018"]),
    ("+35315550199", ["+353 1555 0199", "+353 15 55 01 99"]),
]


@pytest.mark.parametrize(("plain", "others"), PHONES)
def test_phone_numbers_stay_linked_and_keep_their_country(plain, others):
    new = Pseudonyms("key").replace(plain)[0]
    code = len(re.match(r"\+\d+", others[0])[0])
    assert new[:code] == plain[:code] and new != plain
    for text in others:
        digits = re.sub(r"\D", "", Pseudonyms("key").replace(text)[0])
        assert digits == new[1 if text[0] == "+" else code :]
        assert Pseudonyms("key", back=True).replace(Pseudonyms("key").replace(text)[0])[0] == text


def test_sessions_without_a_key_draw_one_and_keep_it(spark):
    spark.conf.unset(KEY_SETTING)
    key = pseudonym_key(spark)
    assert len(key) == 64 and pseudonym_key(spark) == key
    spark.conf.unset(KEY_SETTING)
    assert pseudonym_key(spark) != key


SPELLINGS = [
    ("1985-03-14", ["14.3.1985", "3/14/1985", "14.03.1985", "March 14, 1985", "14th of March 1985", "14 MAR 1985", "14. März 1985"]),
    ("1990-05-01", ["1.5.1990", "1990-5-1", "May 1, 1990", "1 mai 1990", "1 de mayo de 1990"]),
    ("DE89370400440532013000", ["DE89 3704 0044 0532 0130 00"]),
    ("AT611904300234573201", ["AT61 1904 3002 3457 3201"]),
]


@pytest.mark.parametrize(("plain", "others"), SPELLINGS)
def test_spellings_of_a_value_stay_linked(plain, others):
    own, back = Pseudonyms("key"), Pseudonyms("key", back=True)

    def value(text: str) -> object:
        if plain[0].isalpha():
            return text.replace(" ", "")
        numbers = [place[0].lower() for place in DAY_PART.finditer(text)]
        month = next((names.index(n) + 1 for n in numbers for names in MONTHS if n in names), None)
        return sorted([int(n) for n in numbers if n.isdigit()] + ([month] if month else []))

    for text in others:
        new, found = own.replace(f"born {text} from here, 4111 1111 1111 1111")
        assert [f["kind"] for f in found] == ["account" if plain[0].isalpha() else "day", "card"]
        new = new[found[0]["start"] :][: found[0]["length"]]
        assert new != text and value(new) == value(own.replace(plain)[0])
        assert value(back.replace(new)[0]) == value(text)


def test_card_numbers_stay_valid_and_invalid_ones_stay():
    own = Pseudonyms("key")
    assert luhn(own.card("4111111111111111")) % 10 == 0
    for clean in ("4111111111111112", "CC BY-NC 4.0, version 3.14", "300.1.1.1", "2024-02-30", "in 1999 or 12:30"):
        assert own.replace(clean) == (clean, [])


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation(size):
    own, back = Pseudonyms("key"), Pseudonyms("key", back=True)
    images = [own.permute(i, size, "test") for i in range(size)]
    assert sorted(images) == list(range(size))
    assert [back.permute(i, size, "test") for i in images] == list(range(size))


def test_documents_without_personal_data_stay_as_they_are(spark):
    docs = documents(spark, [*ODD, f"mail {PRIVATE['email']}", f"{PRIVATE['email']} wrote"], pseudonyms="replaced")
    rows = {r.doc_id: r for r in pseudonymise(docs, "key").collect()}
    assert [rows[i].text for i in range(len(ODD))] == ODD
    first, second = (rows[len(ODD) + i].text.split() for i in (0, 1))
    assert first[1] == second[0] != PRIVATE["email"]
    assert pseudonymise(docs.limit(0), "key").count() == 0
