"""Blocks of texts and their distinct words, on made-up texts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tablefit.llm.language_model import split_words
from tablefit.llm.word_table import encode_sorted, join_block, places_of_blocks, words_of_blocks

N_TEXTS, N_WORDS = 3000, 1000


def numbers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word ``w<n>`` has the one id n."""
    return np.array([int(w.as_py()[1:]) for w in words], np.int64), np.ones(len(words), np.int64)


def traced(job):
    """What the job returns, and the bytes that it needed at once besides that."""
    tracemalloc.start()
    try:
        made = job()
        left, peak = tracemalloc.get_traced_memory()
        return made, peak - left
    finally:
        tracemalloc.stop()


def test_a_block_needs_few_bytes_a_word():
    spelled = " ".join(f"w{i % 250}" for i in range(N_WORDS))
    block = pa.RecordBatch.from_pydict({"doc_id": np.arange(N_TEXTS), "text": [spelled] * N_TEXTS})
    placed, packing = traced(lambda: pa.Table.from_batches(list(places_of_blocks(split_words)(iter([block])))))
    words = pa.Table.from_batches(list(words_of_blocks(split_words)(iter([block])))).sort_by("word").combine_chunks()
    encoded = pa.Table.from_batches(list(encode_sorted(numbers, "<u2")(iter(words.to_batches()))))
    joined, joining = traced(lambda: join_block("<u2")(placed, encoded))
    assert joined.column("doc_id").to_pylist() == list(range(N_TEXTS))
    assert (joined.column("ids").combine_chunks().flatten().to_numpy() == np.tile(np.arange(N_WORDS) % 250, N_TEXTS)).all()
    assert max(packing, joining) < 20 * N_TEXTS * N_WORDS, (packing, joining)
