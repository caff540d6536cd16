"""Byte-level BPE of whole tables of texts, and its inverse.

Texts are split into words of letters, digits, signs or white space, and each
distinct word of the table is encoded once (see ``word_table``).
"""

from __future__ import annotations

import base64
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.batches import string_bytes
from tablefit.llm.word_table import encode_by_words

# How the vocabularies' texts are split; ``word_starts`` follows this pattern without running it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]
SPACE, LETTER, DIGIT, SIGN = 0, 1, 2, 3


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """SPACE, LETTER, DIGIT or SIGN for every code point."""
    kinds = np.full(0x110000, SIGN, np.uint8)
    # Surrogates are no characters of a text.
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (DIGIT, r"\p{N}")):
        kinds[[ord(c) for c in regex.findall(pattern, every)]] = kind
    return kinds


def word_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where words begin in a row of code points; ``first`` marks the first one of each text."""
    if not len(codes):
        return np.zeros(0, bool)
    kinds = character_kinds()[codes]
    fresh = first.copy()
    fresh[1:] |= kinds[1:] != kinds[:-1]
    space = kinds == SPACE
    # The last white space before a word stands apart from those before it; a plain space joins the word.
    before_word = np.zeros(len(codes), bool)
    before_word[:-1] = space[:-1] & ~space[1:] & ~first[1:]
    joined = np.zeros(len(codes), bool)
    joined[1:] = before_word[:-1] & (codes[:-1] == ord(" "))
    starts = (fresh & ~joined) | before_word
    # English endings: the letters behind an apostrophe that begins a word belong to it, what follows does not.
    marks = np.flatnonzero(starts & (codes == ord("'")))
    text = np.cumsum(first)
    for ending in ENDINGS:
        at = marks[marks + len(ending) < len(codes)]
        for k, letter in enumerate(ending, 1):
            at = at[(codes[at + k] == ord(letter)) & (text[at + k] == text[at])]
        starts[at + 1] = False
        after = at + len(ending) + 1
        starts[after[after < len(codes)]] = True
        marks = np.setdiff1d(marks, at, assume_unique=True)
    return starts


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in a row as bytes, and how many each text has."""
    data, offsets = string_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    places = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(len(codes) + 1, bool)
    first[np.searchsorted(places, offsets[:-1])] = True
    starts = places[word_starts(codes, first[:-1])]
    cuts = np.append(starts, len(data)).astype(np.int32)
    words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(data.copy())])
    return words.dictionary_encode(), np.diff(np.searchsorted(starts, offsets))


def read_ranks(path: str) -> bytes:
    """A rank file's content, read once where the job is planned and sent along with its tasks."""
    with open(path, "rb") as f:
        return f.read()


def token_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def word_encoder(ranks: bytes) -> tiktoken.Encoding:
    """Encodes each string as one word, however it might be split."""
    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=token_ranks(ranks), special_tokens={})


def encode_words(ranks: bytes, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and how many each has."""
    encoder = word_encoder(ranks)
    ids = [encoder.encode_ordinary(w.decode("utf-8")) for w in words.to_pylist()]
    return np.array([i for word in ids for i in word], np.int64), np.array([len(word) for word in ids], np.int64)


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """The ids of every whole text: (doc_id, ids array<int>); see ``encode_by_words`` for odd rows.

    ``ranks`` is the content of a rank file (see ``read_ranks``).  Marker
    strings in a text are ordinary text.
    """
    return encode_by_words(docs, split_words, partial(encode_words, ranks), max(token_ranks(ranks).values()))


def decode_ids(encoded: DataFrame, ranks: bytes, into: str = "decoded") -> DataFrame:
    """Adds the bytes that the column ``ids`` stands for.

    Each id is joined to its bytes by position in the token table, whose size is
    the vocabulary's.  No ids give no bytes, null ids null, and ids outside
    the vocabulary are skipped.
    """
    table = token_ranks(ranks)
    spelled = [""] * (max(table.values()) + 1)
    for token, rank in table.items():
        spelled[rank] = token.hex()
    # One constant array: the split is folded when the query is planned.
    tokens = F.split(F.lit(" ".join(spelled)), " ")
    return encoded.withColumn(into, F.unhex(F.array_join(F.transform("ids", lambda i: F.get(tokens, i)), "")))
