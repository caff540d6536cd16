"""Byte-level BPE against the tiktoken library, on made-up texts."""

import os
import random

import pyarrow as pa
import pytest
import regex
import tiktoken

from tablefit.llm import byte_bpe, word_table

# Made-up texts: null, empty, white space of all kinds, endings, markers, other scripts, one very long word.
TEXTS = [
    None, "", " ", "  \n\n\t x", "It's we'll they'd 'tis 's's''s \n's 've", "<|endoftext|> is text", "naïve ÉTÉ 漢字かな 123٣٤ ½",
    "emoji 👩‍👩‍👧　 end  ", "x" * 300_000, "same", "same", "tail \r\n",
]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_words_are_those_of_the_pattern():
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab'sstrevemld  \n\t\r12!.,é漢　 -’", k=rng.randrange(40))) for _ in range(20_000)]
    words, counts = byte_bpe.split_words(pa.array(texts))
    expected = [regex.findall(byte_bpe.SPLIT, t) for t in texts]
    assert counts.tolist() == [len(e) for e in expected]
    assert [w.decode() for w in words.to_pylist()] == [w for e in expected for w in e]


@pytest.mark.parametrize("block", [200, word_table.BLOCK_BYTES])
def test_ids_are_the_librarys_and_decode_to_the_text(spark, ranks, monkeypatch, block):
    monkeypatch.setattr(word_table, "BLOCK_BYTES", block)
    rng = random.Random(7)
    texts = [*TEXTS, *(" ".join(rng.choices(["one", "two's", "drei", "quatré", "\n", "55"], k=30)) for _ in range(200))]
    # Extra columns with the names of the operator's own ones, a repeated row and a null doc_id.
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(5, texts[5], "x", 5), (None, "no id", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, block long").repartition(3)
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.token_ranks(ranks), special_tokens={}
    )
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect()
    expected = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in rows]
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in found), key=repr) == sorted(expected, key=repr)


def test_an_empty_table_gives_an_empty_one(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect() == []
