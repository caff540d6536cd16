"""Byte-pair encoding of whole tables through a table of distinct words, and its inverse.

Each distinct word of the table is encoded once (see ``word_table``).  A task's
words are merged together, in NumPy: each round joins, in every word, the
leftmost pair of the lowest rank.

Normalisation and the split of a word into letters, digits and signs are the
tokenizer's own, so the ids are those of the tokenizers library.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablefit.llm.batches import pieces_of, ragged, string_bytes, sums_of, texts_of
from tablefit.llm.word_table import encode_by_words

# Text that a task encodes at a time where it makes no table of words.
BATCH_BYTES = 4_000_000

NO_RANK = np.int32(2**31 - 1)
# Words that lower case maps letter by letter and NFC leaves alone: printable ASCII and Latin letters.
LATIN_WORD = r"^[!-&(-~\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{17F}]+$"
# The split that such words follow here: letters together, digits alone, other signs together.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTER, DIGIT, SIGN = 0, 1, 2
BYTE_CLASS = np.array(
    [DIGIT if 48 <= b < 58 else LETTER if b >= 128 or chr(b).isalpha() else SIGN for b in range(256)], np.uint8
)


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b if b in shown else next(other)) for b in range(256)]


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read once where the job is planned and sent along with its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes distinct words with a BPE tokenizer whose tokens never cross white space."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        model = parts["model"]
        vocab = model["vocab"]
        end = model.get("end_of_word_suffix") or ""
        self.added = [t["content"] for t in parts["added_tokens"]]
        self.splits_words = any(
            p.get("pattern") == {"Regex": WORD_SPLIT} for p in parts["pre_tokenizer"].get("pretokenizers", [])
        )
        # Ids of single bytes within a word and at its end.
        self.inner = np.array([vocab[c] for c in byte_characters()], np.int64)
        self.last = np.array([vocab[c + end] for c in byte_characters()], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocab[m[k]] for m in merges], np.int64) for k in (0, 1))
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        keys = (left << 32) | right
        # A pair listed twice counts by its later rank, as in the library.
        order = np.lexsort((-np.arange(len(keys)), keys))
        first = np.concatenate(([True], keys[order][1:] != keys[order][:-1])) if len(keys) else np.zeros(0, bool)
        self.keys, self.ranks = keys[order][first], order[first].astype(np.int32)
        self.made = made

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def _merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every piece, and how many each has."""
        data, offsets = string_bytes(pieces)
        count, ends = np.diff(offsets), offsets[1:] - 1
        symbols = self.inner[data]
        symbols[ends] = self.last[data[ends]]
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        word = np.arange(len(pieces))
        # The rank of each symbol with its right neighbour; the last one of a piece has none.
        rank = np.full(len(symbols), NO_RANK, np.int32)
        rank[:-1] = self._rank(symbols[:-1], symbols[1:])
        rank[ends] = NO_RANK
        while len(word):
            starts = np.cumsum(count) - count
            best = np.minimum.reduceat(rank, starts)
            open_ = best != NO_RANK
            if not open_.all():
                keep = np.repeat(open_, count)
                done.append((word[~open_], count[~open_], symbols[~keep]))
                word, count, best = word[open_], count[open_], best[open_]
                symbols, rank = symbols[keep], rank[keep]
                if not len(word):
                    break
                starts = np.cumsum(count) - count
            hit = np.flatnonzero(rank == np.repeat(best, count))
            owner = np.searchsorted(starts, hit, side="right") - 1
            at = hit[np.concatenate(([True], owner[1:] != owner[:-1]))]
            symbols[at] = self.made[best]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            shift = at - np.arange(len(at))
            symbols, rank = symbols[stay], rank[stay]
            count = count - 1
            starts = np.cumsum(count) - count
            ends = starts + count - 1
            right = np.minimum(shift + 1, len(symbols) - 1)
            rank[shift] = np.where(shift == ends, NO_RANK, self._rank(symbols[shift], symbols[right]))
            inside = shift > starts
            rank[shift[inside] - 1] = self._rank(symbols[shift[inside] - 1], symbols[shift[inside]])
        words, counts = np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])
        flat, lengths = np.concatenate([d[2] for d in done]), np.empty(len(pieces), np.int64)
        lengths[words] = counts
        begin = np.empty(len(pieces), np.int64)
        begin[words] = np.cumsum(counts) - counts
        return flat[ragged(begin, lengths)].astype(np.int32), lengths

    def plain(self, words: pa.Array) -> np.ndarray:
        """Which words can be lowered and cut here; markers are looked for in the text as it is written."""
        latin = pc.match_substring_regex(words, LATIN_WORD)
        for token in self.added:
            latin = pc.and_(latin, pc.invert(pc.match_substring(words, token)))
        return latin.to_numpy(zero_copy_only=False) & self.splits_words

    def cut(self, words: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Runs of letters, single digits and runs of signs of plain words in a row, and how many each has."""
        data, offsets = string_bytes(pc.utf8_lower(words))
        kind = BYTE_CLASS[data]
        begins = np.ones(len(data), bool)
        begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
        begins[offsets[:-1]] = True
        starts = np.flatnonzero(begins)
        cuts = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        pieces = pa.StringArray.from_buffers(len(starts), cuts, pa.py_buffer(data)).dictionary_encode()
        return pieces, np.diff(np.searchsorted(starts, offsets))

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        latin = self.plain(words)
        lengths, parts = np.zeros(len(words), np.int64), []
        plain, rest = np.flatnonzero(latin), np.flatnonzero(~latin)
        if len(plain):
            pieces, counts = self.cut(words.take(pa.array(plain)))
            ids, size = self._merge(pieces.dictionary)
            index = pieces.indices.to_numpy()
            first = np.cumsum(size) - size
            parts.append((plain, ids[ragged(first[index], size[index])]))
            lengths[plain] = sums_of(size[index], np.concatenate(([0], np.cumsum(counts))))
        if len(rest):
            found = self.tokenizer.encode_batch(words.take(pa.array(rest)).to_pylist(), add_special_tokens=False)
            lengths[rest] = [len(e.ids) for e in found]
            parts.append((rest, np.array([i for e in found for i in e.ids], np.int32)))
        out = np.empty(int(lengths.sum()), np.int32)
        begin = np.cumsum(lengths) - lengths
        for which, ids in parts:
            out[ragged(begin[which], lengths[which])] = ids
        return out, lengths

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pieces that can be encoded apart, of all texts in a row, and how many each text has.

        Plain words are lowered and cut into letters, digits and signs; others stay whole.
        """
        split = pc.ascii_split_whitespace(texts)
        at = split.offsets.to_numpy().astype(np.int64)
        table = split.flatten().dictionary_encode()
        words = table.dictionary
        plain = self.plain(words)
        pieces, counts = self.cut(words.take(pa.array(np.flatnonzero(plain))))
        rest = words.take(pa.array(np.flatnonzero(~plain)))
        distinct = pa.concat_arrays([pieces.dictionary, rest]).dictionary_encode()
        # The distinct pieces of every distinct word, in order.
        lengths = (pc.binary_length(words).to_numpy(zero_copy_only=False) > 0).astype(np.int64)
        lengths[plain] = counts
        first = np.cumsum(lengths) - lengths
        index, known = np.empty(int(lengths.sum()), np.int64), distinct.indices.to_numpy()
        index[ragged(first[plain], counts)] = known[pieces.indices.to_numpy()]
        whole = lengths[~plain] > 0
        index[first[~plain][whole]] = known[len(pieces.dictionary) :][whole]
        word = table.indices.to_numpy()
        found = pa.array(index[ragged(first[word], lengths[word])], pa.int32())
        return pa.DictionaryArray.from_arrays(found, distinct.dictionary.cast(pa.binary())), sums_of(lengths[word], at - at[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets where each text's begin."""
        split = pc.ascii_split_whitespace(texts)
        at = split.offsets.to_numpy().astype(np.int64)
        table = split.flatten().dictionary_encode()
        if not len(table):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        ids, size = self.encode_words(table.dictionary)
        first = np.cumsum(size) - size
        word = table.indices.to_numpy()
        offsets = np.concatenate(([0], np.cumsum(sums_of(size[word], at - at[0]))))
        return ids[ragged(first[word], size[word])], offsets


@lru_cache(maxsize=2)
def encoder(spec: str) -> WordEncoder:
    """One encoder for each tokenizer in a Python process; its tasks share it."""
    return WordEncoder(spec)


def split_pieces(spec: str, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    return encoder(spec).split(texts)


def encode_pieces(spec: str, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return encoder(spec).encode_words(pieces.cast(pa.string()))


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The ids of every whole text: (doc_id, ids array<int>); see ``encode_by_words`` for odd rows.

    ``tokenizer`` is the content of a tokenizers file (see ``read_tokenizer``)
    with a BPE model that drops white space.  Its markers count where a text
    spells them exactly, and are ordinary text in other case.
    """
    largest = max(encoder(tokenizer).tokenizer.get_vocab().values())
    return encode_by_words(docs, partial(split_pieces, tokenizer), partial(encode_pieces, tokenizer), largest)


def encode_in_batches(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """As ``encode_texts``, with ``end_id`` behind each text's ids, in one pass without a shuffle.

    A word is encoded once in each batch that has it, which costs less where
    the ids are written at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces_of(batch, "text", BATCH_BYTES):
                ids, offsets = encoder(tokenizer).encode(texts_of(part.column("text")))
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str, into: str = "decoded") -> DataFrame:
    """Adds the text that the column ``ids`` spells, as the tokenizers library decodes without a decoder.

    Each id is joined to its piece by position in the piece table, whose size
    is the tokenizer's vocabulary.  Ids outside the vocabulary are skipped, as
    the library does; no ids give an empty text and null ids a null one.
    """
    parts = json.loads(tokenizer)
    vocab = parts["model"]["vocab"] | {t["content"]: t["id"] for t in parts["added_tokens"]}
    pieces = [""] * (max(vocab.values()) + 1)
    for piece, i in vocab.items():
        pieces[i] = piece
    # One constant array: the split is folded when the query is planned.
    table = F.split(F.lit(" ".join(pieces)), " ")
    spelled = F.transform("ids", lambda i: F.get(table, i))
    return encoded.withColumn(into, F.array_join(spelled, " "))
