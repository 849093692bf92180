"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm import bpe
from tests.llm.rows import ODD, documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def expected(library, text: str | None) -> tuple[list[int], str]:
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


# Made-up texts with special tokens, contractions and characters that change their case oddly.
MARKED = ["a<|endoftext|>b <|startoftext|>", "don't I'LL we’re", "ΌΣΟΣ İıſK ß", "a\x1cb\x85c\xa0d", "1234 ½²!?", "Å"]


def test_documents_are_encoded_like_the_library_does(spark, library):
    texts = [*ODD, *MARKED]
    docs = documents(spark, texts, token_ids="replaced")
    got = {r.doc_id: (np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded) for r in bpe.encode_documents(docs).collect()}
    assert got == {i: expected(library, text) for i, text in enumerate(texts)}
    assert bpe.encode_documents(docs.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aabcdeinthsré'! \n1ſßİ<|>日"), max_size=40), max_size=4))
def test_any_text_round_trips(texts):
    own, library = bpe.vocabulary(PATH), Tokenizer.from_file(PATH)
    ids = own.encode(texts)
    got = list(zip((np.frombuffer(x, "<u4").tolist() for x in ids), own.decode(ids), strict=True))
    assert got == [expected(library, text) for text in texts]
