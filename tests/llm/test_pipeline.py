"""Each stage of the corpus pipeline on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablefit.llm.token_files import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, lines: int = 12) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(9000)}" for _ in range(12)) + "." for _ in range(lines)]


@pytest.fixture(scope="module")
def docs(spark):
    clean = ["\n".join(prose(i)) for i in range(40)]
    near = clean[0].replace(clean[0].split()[5], "other", 1)
    passage = "\n".join(prose(999, 8))
    texts = [*clean, clean[0], near, f"{clean[1][:0]}" + "\n".join(prose(50, 20)) + "\n" + passage, "\n".join(prose(51, 20)) + "\n" + passage, None, "", "too short"]
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t) if t else None) for i, t in enumerate(texts)]
    rows.append((None, "\n".join(prose(77)), None, None, None))
    return stored(spark.createDataFrame(rows, SCHEMA), "pipeline-test")


def test_stages_keep_clean_documents_and_their_decisions_take_effect(spark, docs):
    cleaned = stored(corpus_pipeline.clean_lines(spark, docs, ""), "t1")
    ids = {r.doc_id for r in cleaned.collect()}
    assert ids == {*range(44), None} and cleaned.columns == docs.columns
    single = stored(corpus_pipeline.drop_near_duplicates(spark, cleaned, ""), "t2")
    assert {r.doc_id for r in single.collect()} == ids - {40, 41} and single.columns == docs.columns
    cut = stored(corpus_pipeline.drop_repeated_passages(spark, single, ""), "t3")
    rows = {r.doc_id: r for r in cut.collect()}
    assert set(rows) == ids - {40, 41} and cut.columns == docs.columns
    last = prose(999, 8)[3]
    assert last not in rows[42].text and last not in rows[43].text and prose(50, 20)[3] in rows[42].text
    before = {r.doc_id: r.text for r in single.collect()}
    assert all(rows[i].text == before[i] and rows[i].n_chars == len(before[i]) for i in range(40))
    mixed = stored(corpus_pipeline.mix_sources(spark, cut, ""), "t4")
    counts = mixed.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).collect()
    assert max(r.n for r in counts) <= 2 and mixed.columns == docs.columns
    encoded = corpus_pipeline.encode(spark, mixed, "")
    assert encoded.count() == mixed.count() > 0 and encoded.where("size(ids) = 0").count() == 0


def test_cuts_inside_a_character_leave_whole_characters(spark):
    # The passages end in letters that share their first byte; the last text has a mark of its own.
    passage = "\n".join(prose(5, 8))
    texts = [f"start {passage}é end", f"other {passage}è stop", "a \ufffd b"]
    docs = spark.createDataFrame([(i, t, None, None, len(t)) for i, t in enumerate(texts)], SCHEMA)
    rows = corpus_pipeline.drop_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["start end", "other stop", "a \ufffd b"]


def test_passages_of_over_50_words_go_however_short(spark):
    def words(seed, count):
        rng = random.Random(seed)
        return [rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("klmné") for _ in range(count)]

    long, short = words(1, 51), words(2, 50)
    assert len(" ".join(long).encode()) < 400
    own = [" ".join(words(10 + i, 60)) for i in range(5)]
    texts = [
        f"{own[0]} {' '.join(long)} end", f"{own[1]}\n{'  '.join(long)}", f"{' '.join(long)}\n{own[2]}",
        f"{own[3]} {' '.join(short)} end", f"{own[4]} {' '.join(short)}",
    ]
    docs = spark.createDataFrame([(i, t, None, None, len(t)) for i, t in enumerate(texts)], SCHEMA)
    rows = corpus_pipeline.drop_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in rows] == [f"{own[0]} end", f"{own[1]}\n", own[2], *texts[3:]]


def test_columns_with_the_stages_own_names_stay(spark, docs):
    names = ["_lines", "_rest", "_copies", "_plan", "_copy", "plan", "size"]
    marked = docs.where("doc_id < 12").select("*", *(F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, marked, "").collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_no_documents(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_run_over_odd_documents(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
