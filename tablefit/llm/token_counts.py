"""Token counts by greedy longest match, without building a token.

The vocabulary becomes a trie.  Each node that the next byte cannot follow has
a failure link to the node where matching goes on, and the number of tokens
that are popped on the way; both are worked out beforehand, so a word is
counted in one pass over its bytes.  The automaton is one table of
(state, byte) -> (state, popped tokens), and all words of a batch walk through
it side by side.

A word is a run of letters (any byte beyond ASCII counts as one), of digits or
of other signs, together with one space in front of it if white space precedes it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablefit.llm.batches import pieces_of, string_bytes, sums_of, texts_of
from tablefit.llm.bpe import BYTE_CLASS, byte_characters

SPACE = 3
KIND = BYTE_CLASS.copy()
KIND[[9, 10, 11, 12, 13, 32]] = SPACE
POPPED = 24  # the table keeps popped tokens above this bit and the state below it


def vocabulary(spec: str) -> list[bytes]:
    """The tokens of a byte-level tokenizers file as bytes."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    tokens = json.loads(spec)["model"]["vocab"]
    return [bytes(byte_of[c] for c in token) for token in tokens if all(c in byte_of for c in token)]


class Automaton:
    """Longest-match automaton over bytes; every single byte counts as a token, so no word fails."""

    def __init__(self, tokens: list[bytes]):
        children: list[dict[int, int]] = [{}]
        is_token = [False]
        for token in {*tokens, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for byte in token:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    is_token.append(False)
                node = children[node][byte]
            is_token[node] = True
        # Only nodes with children are states: a leaf is popped as soon as it is reached.
        state = {0: 0}
        order = [0]
        link, popped = [0], [0]
        rows = [np.zeros(256, np.int64)]
        flush = [0]
        for node in order:
            own = state[node]
            for byte, child in children[node].items():
                if not children[child]:
                    continue
                # Where matching goes on once the child's string is cut at its longest token.
                if is_token[child]:
                    to, count = 0, 1
                else:
                    step = int(self._step(rows, link, popped, own, byte))
                    to, count = step & ((1 << POPPED) - 1), step >> POPPED
                state[child] = len(order)
                order.append(child)
                link.append(to)
                popped.append(count)
                rows.append(None)
                flush.append(count + flush[to])
            if node:
                rows[own] = rows[link[own]] + (popped[own] << POPPED)
            row = rows[own]
            for byte, child in children[node].items():
                row[byte] = state[child] if children[child] else 1 << POPPED
        self.table = np.concatenate(rows).astype(np.int32)
        self.flush = np.array(flush, np.int32)

    @staticmethod
    def _step(rows, link, popped, own, byte) -> int:
        """The move on ``byte`` from where ``own`` fails to; links lead to shorter strings, whose rows are done."""
        return rows[link[own]][byte] + (popped[own] << POPPED)

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens in each word ``data[start:start + length]``."""
        order = np.argsort(-lengths, kind="stable")
        at, size = starts[order], lengths[order]
        state, total = np.zeros(len(at), np.int32), np.zeros(len(at), np.int32)
        left = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), side="right")
        for step, n in enumerate(left):
            move = self.table[(state[:n] << 8) + data[at[:n] + step]]
            state[:n] = move & ((1 << POPPED) - 1)
            total[:n] += move >> POPPED
        out = np.empty(len(at), np.int64)
        out[order] = total + self.flush[state]
        return out


@lru_cache(maxsize=2)
def automaton(spec: str) -> Automaton:
    return Automaton(vocabulary(spec))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every word of texts that lie in a row, the space in front included."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = KIND[data]
    begins = np.concatenate(([True], kind[1:] != kind[:-1]))
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(data))
    word = kind[first] != SPACE
    first, last = first[word], last[word]
    spaced = (first > 0) & (data[first - 1] == 32) & ~np.isin(first, offsets)
    first = first - spaced
    return first, last - first


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Greedy token counts of every whole text: (doc_id, n_words long, n_tokens long).

    ``tokenizer`` is the content of a byte-level tokenizers file, of which only
    the vocabulary is used.  A null or empty text has no words and no tokens;
    repeated rows are counted one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces_of(batch, "text", 8_000_000):
                data, offsets = string_bytes(texts_of(part.column("text")))
                starts, lengths = word_spans(data, offsets)
                tokens = automaton(tokenizer).count(data, starts, lengths)
                bounds = np.searchsorted(starts, offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(sums_of(tokens, bounds))],
                    names=["doc_id", "n_words", "n_tokens"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")
