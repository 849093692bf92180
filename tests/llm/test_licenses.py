"""Licences in texts of different spelling. The holders named are made up."""

from __future__ import annotations

import re
import textwrap

import pytest

from riskframe.llm.license_texts import WHOLE, full_texts
from riskframe.llm.licenses import find_licenses, known_texts
from tests.llm.rows import ODD, documents, prose

MIT = WHOLE["MIT"]
HEADER = "# Copyright 2020 Some Holder\n#\n" + textwrap.indent(WHOLE["Apache-2.0"], "# ", lambda line: True)
GPL = next(text for name, text in full_texts() if name == "GPL-3.0-only")
# The same terms with a named holder, other quotes and other numbers.
NAMED = WHOLE["BSD-3-Clause"].replace("the copyright holder nor", "Some Holder, Inc. nor")
NAMED = NAMED.replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "SOME HOLDER AND\nCONTRIBUTORS").replace('"AS IS"', "``AS IS''")
NAMED = NAMED.replace("THE COPYRIGHT\nHOLDER OR CONTRIBUTORS", "SOME HOLDER")
CASES = [
    (NAMED, {("BSD-3-Clause", "text")}),
    (NAMED.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "), {("BSD-3-Clause", "text")}),
    (NAMED.replace("may be\nused", "may never be\nused"), set()),
    (f"{prose(8, 30)}\n\n{WHOLE['ISC'].replace('THE AUTHOR', 'SOME HOLDER')}", {("ISC", "paragraph")}),
    (MIT, {("MIT", "text")}),
    ("MIT License\n\nCopyright (c) 2020 Some Holder\nAll rights reserved.\n\n" + MIT.upper().replace("\n", "\r\n"), {("MIT", "text")}),
    (MIT.replace(",", "").replace('"', "'"), {("MIT", "text")}),
    (MIT.replace("without\nrestriction", "with restrictions"), set()),
    (prose(1, 30) + "\nReleased under the MIT Licence!!", {("MIT", "line")}),
    (prose(2, 30) + "\nLicensed under the Apache License, Version 2.0.\nLicensed under the Apache License 2.0", {("Apache-2.0", "line")}),
    (prose(3, 30) + "\n\nThis work is licensed under the\nGNU General Public License, version 3.", {("GPL-3.0-only", "paragraph")}),
    ("SPDX-License-Identifier: CC-BY-NC-4.0", {("CC-BY-NC-4.0", "text")}),
    ("They lost their licence to fish.", set()),
    (f"#!/bin/sh\n{HEADER}\n\necho {prose(4, 30)}", {("Apache-2.0", "paragraph")}),
    (f"{HEADER}\nimport os\n", {("Apache-2.0", "line")}),
    (f"{prose(5, 30)}\n\n## License\n\n{MIT}\n", {("MIT", "paragraph")}),
    (f"{MIT}\n\n{prose(6, 30)}\n\n{GPL}\n\n{prose(7, 30)}", {("MIT", "paragraph"), ("GPL-3.0-only", "paragraph")}),
]


@pytest.fixture(scope="module")
def found(spark):
    texts = [*(text for text, _ in CASES), *ODD]
    return find_licenses(documents(spark, texts, digest="kept", license="kept")).collect()


def test_licences_and_parts(found):
    got = [{(r.license, r.part) for r in found if r.doc_id == i} for i in range(len(CASES))]
    assert got == [expected for _, expected in CASES]


def test_each_notice_is_listed_once(found):
    assert len(found) == len(set(found)) == sum(len(expected) for _, expected in CASES)


def test_every_known_text_is_found_on_its_own(spark):
    known = known_texts()
    found = find_licenses(documents(spark, [text for _, text in known])).collect()
    assert {(r.doc_id, r.license) for r in found if r.part == "text"} == {(i, name) for i, (name, _) in enumerate(known)}


def test_full_texts_are_found_at_any_line_width(spark):
    full = full_texts()
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= {n for n, _ in full}

    def filled(text: str, width: int) -> str:
        # A copyright line stays a line of its own, as in any copy.
        parts = re.split(r"\n\s*\n", text)
        return "\n\n".join(p if "copyright (c)" in p.lower() else textwrap.fill(p, width) for p in parts)

    texts = [filled(text, width) for width in (50, 90) for _, text in full]
    found = find_licenses(documents(spark, texts)).collect()
    assert {(r.doc_id, r.license) for r in found if r.part == "text"} == {
        (i, full[i % len(full)][0]) for i in range(len(texts))
    }


def test_empty_table(spark):
    assert find_licenses(documents(spark, [MIT]).limit(0)).count() == 0
