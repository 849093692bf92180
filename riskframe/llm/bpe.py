"""Byte-pair encoding and decoding of whole texts.

The encoding of a word ends in one *last token*, and what stands before that token is
the encoding of a shorter prefix of the same word. So a prefix needs only its last
token, and words that begin alike share it. Each task inserts the distinct words it
meets into a trie, walks it depth-first and finds the last token of every prefix once;
texts then only look up their words.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from collections.abc import Callable, Iterable
from copy import copy
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from riskframe.llm.batches import Texts, add_text_columns

# Words that a task remembers. When they are more, it starts anew.
KNOWN_WORDS = 300_000

# Up to here, letters have had the same case and class in all versions of Unicode that
# matter; texts with other characters are split by the tokenizer's own rules.
BEYOND_LATIN = regex.compile("[^\x00-ɏ]")

# Python counts these as white space, Unicode doesn't.
NO_SPACE = regex.compile("[\x1c-\x1f]")

NEVER = 1 << 60


class Vocabulary:
    """Merge rules of a ``tokenizers`` file of the kind BPE, applied by prefixes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        model = held["model"]
        self.tokenizer = Tokenizer.from_file(path)
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.names = {i: token for token, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.names |= {i: token for token, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = self.ids[left], self.ids[right]
            self.rank[pair] = rank
            self.parts.setdefault(self.ids[left + right], (*pair, rank))
        self.tails = {token[i:] for token in self.ids for i in range(len(token))}
        splits = held["pre_tokenizer"]["pretokenizers"]
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
        self.marks = regex.compile("|".join(f"({regex.escape(s)})" for s in self.special) or r"(?!)")
        self.letters = byte_letters()
        self.bytes = {letter: byte for byte, letter in enumerate(self.letters)}
        self.forget()

    def forget(self) -> None:
        """Drop all encodings that are remembered."""
        self.fits = lru_cache(1 << 18)(self.stay_apart)
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def fresh(self) -> Vocabulary:
        """The same vocabulary with a memory of its own, which goes with its user."""
        own = copy(self)
        own.forget()
        return own

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols at one edge of ``token`` while it was merged, each with the rank
        of the merge that ended it; ``side`` is 0 for the left and 1 for the right."""
        out = [(token, NEVER)]
        while token in self.parts:
            *halves, rank = self.parts[token]
            token = halves[side]
            out.append((token, rank))
        return out

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side stay as they are.

        They don't if symbols that once touched at their border had a merge of their
        own that came first. Of equal merges the leftmost comes first.
        """
        for a, a_ends in self.edge(left, 1):
            for b, b_ends in self.edge(right, 0):
                rank = self.rank.get((a, b), NEVER)
                if rank < a_ends and rank <= b_ends:
                    return False
        return True

    def last_token(self, word: str, end: int, last: list[int], suffix: str) -> tuple[int, int]:
        """The last token of ``word[:end]`` and where it starts; ``last`` has the last
        tokens of all shorter prefixes. Exactly one token fits."""
        for start in range(end - 1, -1, -1):
            tail = word[start:end] + suffix
            token = self.ids.get(tail)
            if token is not None and (not start or self.fits(last[start], token)):
                return token, start
            if tail not in self.tails:
                break
        raise ValueError(f"the vocabulary can't spell {word!r}")

    def encode_words(self, words: Iterable[str]) -> None:
        """Remember the encodings of distinct ``words``.

        In sorted order, words follow each other as in a depth-first walk of their
        trie: the path to a word keeps what it shares with the word before.
        """
        path, last, start = "", [-1], [0]
        for spelled, word in sorted((self.spell(word), word) for word in words):
            inner = len(spelled) - 1 if self.suffix else len(spelled)
            shared = 0
            for a, b in zip(path, spelled[:inner], strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], start[shared + 1 :]
            for end in range(shared + 1, inner + 1):
                token, begin = self.last_token(spelled, end, last, "")
                last.append(token)
                start.append(begin)
            path = spelled[:inner]
            ids, end = [], inner
            if self.suffix:
                token, end = self.last_token(spelled, inner + 1, last, self.suffix)
                ids.append(token)
            while end:
                ids.append(last[end])
                end = start[end]
            self.words[word] = pack(ids[::-1])

    def spell(self, word: str) -> str:
        """One printable character for each byte of ``word``."""
        if word.isascii() and word.isprintable():
            return word
        return "".join(map(self.letters.__getitem__, word.encode()))

    def split(self, text: str) -> list[str]:
        """The words and special tokens of a text, in order."""
        if text.isascii() and text.isalpha():
            return [text.lower()]
        if self.marks.search(text):
            pieces = (piece for piece in self.marks.split(text) if piece)
            return [w for p in pieces for w in ([p] if p in self.special else self.split(p))]
        if BEYOND_LATIN.search(text):
            if self.tokenizer.normalizer:
                text = self.tokenizer.normalizer.normalize_str(text)
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return [bytes(map(self.bytes.__getitem__, piece)).decode() for piece, _ in pieces]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        return self.pattern.findall(text.lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        No word holds white space, so texts are cut there and each distinct chunk
        between is split into words once.
        """
        if len(self.chunks) > KNOWN_WORDS:
            self.chunks.clear()
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        chunks = [[text] if NO_SPACE.search(text) else text.split() for text in texts]
        split = {chunk: self.split(chunk) for chunk in set().union(*chunks) - self.chunks.keys()}
        self.words |= {token: pack([i]) for token, i in self.special.items()}
        self.encode_words(set().union(*split.values()) - self.words.keys())
        for chunk, words in split.items():
            self.chunks[chunk] = b"".join(map(self.words.__getitem__, words))
        return [b"".join(map(self.chunks.__getitem__, own)) for own in chunks]

    def decode(self, ids: list[bytes]) -> list[str]:
        """The text of each list of ids, special tokens included."""
        lists = (np.frombuffer(x, "<u4").tolist() for x in ids)
        if self.tokenizer.decoder:
            return self.tokenizer.decode_batch(list(lists), skip_special_tokens=False)
        return [" ".join(map(self.names.__getitem__, x)) for x in lists]


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    itself where it has one, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


@lru_cache(2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``.

    ``token_ids`` (binary) holds the ids as little-endian unsigned 32-bit integers, as
    training jobs read them; ``decoded`` is the text that they stand for. Null and empty
    texts have no ids. ``tokenizer`` is the path of a ``tokenizers`` file with word ends,
    readable on every executor; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """

    def prepare() -> Callable[[Texts], list]:
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        own = vocabulary(path).fresh()

        def compute(texts: Texts) -> list:
            ids = own.encode(texts.column.to_pylist())
            return [ids, own.decode(ids)]

        return compute

    return add_text_columns(docs, prepare, "token_ids binary, decoded string", text, keep)
