"""Encodes whole tables of texts through one table of all distinct words.

1. Texts are split into words.  A block of texts sends each of its distinct
   words once, with the word's place in the block, so a word that is everywhere
   costs one row a block.
2. The words are shuffled by their bytes.  All rows of a word meet in one task,
   which encodes it once and sends the ids back to every block.
3. Each block joins the ids to its texts, which hold places instead of words.

Blocks are named by a digest of their rows.  The texts are read twice, for the
words and for the places, and a block that a lost executor makes again gets
the same name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablefit.llm.batches import pieces_of, ragged, runs_within, string_bytes, sums_of, texts_of
from tablefit.llm.token_files import pack, unpack

BLOCK_BYTES = 32_000_000
SPLIT_BYTES = 2_000_000
# Words of a block's texts that are packed or joined to their ids at a time.
PART_WORDS = 500_000

# The words of all texts in a row, as a dictionary array of bytes, and how many each text has.
Split = Callable[[pa.Array], tuple[pa.DictionaryArray, np.ndarray]]
# The ids of all words in a row, and how many each has.
Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def places_by_length(words: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The order of words that gives frequent ones places of few bytes.

    Among places of equally many bytes it is the words' own order: neighbours
    are then alike, and their rows compress better in the shuffle.
    """
    spelled = np.empty(len(words), np.int64)
    spelled[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.argsort(-counts, kind="stable")
    for n_bytes in range(4):
        same = slice(256**n_bytes if n_bytes else 0, 256 ** (n_bytes + 1))
        order[same] = order[same][np.argsort(spelled[order[same]])]
    return order


def read_block(block: pa.RecordBatch, split: Split) -> tuple[int, pa.Array, np.ndarray, np.ndarray]:
    """A block of whole texts: name, distinct words, each word's place among them, words a text."""
    name = hashlib.blake2b(repr(block.column("doc_id").to_pylist()).encode(), digest_size=8)
    words, counts = [], []
    for part in pieces_of(block, "text", SPLIT_BYTES):
        texts = texts_of(part.column("text"))
        name.update(string_bytes(texts)[0])
        found, sizes = split(texts)
        words.append(found)
        counts.append(sizes)
    words = pa.chunked_array(words).unify_dictionaries().chunks
    distinct = words[0].dictionary
    # One piece after the other, since counting widens the numbers that it reads.
    order = places_by_length(distinct, sum(np.bincount(w.indices.to_numpy(), minlength=len(distinct)) for w in words))
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    key = int.from_bytes(name.digest(), "little", signed=True)
    places = np.concatenate([place[w.indices.to_numpy()] for w in words])
    return key, distinct.take(pa.array(order)), places, np.concatenate(counts)


def in_blocks(rows_of: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Applies ``rows_of`` to one block after the other; what it held for a block is free before the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in pieces_of(batch, "text", BLOCK_BYTES):
                yield from rows_of(block)

    return run


def words_of_blocks(split: Split) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows_of(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        key, distinct = read_block(block, split)[:2]
        keys, places = np.full(len(distinct), key), np.arange(len(distinct), dtype=np.int32)
        yield pa.RecordBatch.from_arrays([distinct, pa.array(keys), pa.array(places)], names=["word", "block", "place"])

    return in_blocks(rows_of)


def places_of_blocks(split: Split) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows_of(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        key, _, places, counts = read_block(block, split)
        offsets = np.concatenate(([0], np.cumsum(counts)))
        for start, stop in runs_within(counts, PART_WORDS):
            own = offsets[start : stop + 1]
            control, data = pack(places[own[0] : own[-1]], own - own[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(stop - start, key)), block.column("doc_id").slice(start, stop - start), pa.array(counts[start:stop]), control, data],
                names=["block", "doc_id", "n_words", "control", "data"],
            )

    return in_blocks(rows_of)


def encode_sorted(encode: Encode, width: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces words, whose equal ones follow each other, by their place and ids in one binary value.

    Each distinct word is encoded once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_ids = None, np.zeros(0, width)
        for batch in batches:
            if not batch.num_rows:
                continue
            table = batch.column("word").dictionary_encode()
            words = table.dictionary
            # A word whose rows began in the batch before has its ids already.
            known = int(words[0].as_py() == last)
            ids, sizes = encode(words.slice(known))
            if known:
                ids, sizes = np.concatenate((last_ids, ids)), np.concatenate(([len(last_ids)], sizes))
            ids = ids.astype(width)
            last, last_ids = words[-1].as_py(), ids[len(ids) - int(sizes[-1]) :]
            cuts = np.concatenate(([0], np.cumsum(sizes) * ids.itemsize)).astype(np.int32)
            spelled = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
            places = batch.column("place").to_numpy().astype("<u4")
            places = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4), len(places), [None, pa.py_buffer(places)])
            both = pc.binary_join_element_wise(places.cast(pa.binary()), spelled.take(table.indices), b"")
            yield pa.RecordBatch.from_arrays([batch.column("block"), both], names=["block", "ids"])

    return run


def join_block(width: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ids of a block's texts from the ids of its words."""

    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        data, cuts = string_bytes(words.column("ids").combine_chunks())
        known, at = np.unique(data[ragged(cuts[:-1], np.full(len(cuts) - 1, 4))].view("<u4"), return_index=True)
        bytes_ = np.diff(cuts)[at] - 4
        flat = data[ragged(cuts[:-1][at] + 4, bytes_)].view(width)
        size = bytes_ // np.dtype(width).itemsize
        first = np.cumsum(size) - size
        parts = []
        for start, stop in runs_within(texts.column("n_words").to_numpy(), PART_WORDS):
            part = texts.slice(start, stop - start).combine_chunks()
            counts = part.column("n_words").to_numpy()
            control, data = (part.column(c).combine_chunks() for c in ("control", "data"))
            places = unpack(control, data, counts) if counts.sum() else np.zeros(0, np.int64)
            if len(places) and places.max() >= len(known):
                raise RuntimeError("the texts changed between two reads; encode a stored table instead")
            ids = flat[ragged(first[places], size[places])].astype(np.int32)
            sizes = sums_of(size[places], np.concatenate(([0], np.cumsum(counts))))
            ends = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
            parts.append(pa.table({"doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(ends, pa.array(ids))}))
        return pa.concat_tables(parts) if parts else pa.table({"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int32()))})

    return run


def encode_by_words(docs: DataFrame, split: Split, encode: Encode, largest_id: int) -> DataFrame:
    """The ids of every whole text, word by word: (doc_id, ids array<int>).

    A null or empty text has no ids; repeated rows and ids of documents stay as
    they are, and columns other than doc_id and text are left out.  An empty
    table gives an empty one.  A task holds one block of texts, or a longer
    text alone.
    """
    texts, width = docs.select("doc_id", "text"), "<u2" if largest_id < 1 << 16 else "<u4"
    words = texts.mapInArrow(words_of_blocks(split), "word binary, block long, place int")
    encoded = words.repartition("word").sortWithinPartitions("word").mapInArrow(encode_sorted(encode, width), "block long, ids binary")
    placed = texts.mapInArrow(places_of_blocks(split), "block long, doc_id long, n_words long, control binary, data binary")
    return placed.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(join_block(width), "doc_id long, ids array<int>")
