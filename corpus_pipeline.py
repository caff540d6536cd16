"""From raw documents to token ids: clean, de-duplicate, mix and encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run`` writes
what a stage returns as a Parquet table in the shared checkpoint folder and
hands the stored table to the next one, so a lost executor never repeats more
than its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm import bpe, line_cleaning, mixing, near_duplicates, repeats
from tablefit.llm.jobs import documents, tokenizer_file
from tablefit.llm.token_files import stored
from tablefit.llm.words import count_words
from tablefit.session import checkpoint_root


def unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_text(docs: DataFrame, text: str) -> DataFrame:
    """The documents with another text, and their length where they carry one."""
    docs = docs.withColumn("text", F.expr(text))
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops failing lines, and documents that are short, repetitive or lose too much."""
    lines = unused(docs, "_lines")
    judged = line_cleaning.judge_lines(docs, lines).where(f"{lines}.kept")
    return with_text(judged, f"{lines}.cleaned").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the least doc_id of each near-duplicate group; null doc_ids stay."""
    groups = near_duplicates.near_duplicate_groups(docs)
    others = groups.where("doc_id > class_id").select("doc_id").distinct()
    # Rows that share the least doc_id are told apart by their text.
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 400 bytes or of over 50 words that occur elsewhere; documents with no words left go."""
    rest = unused(docs, "_rest")
    cut = repeats.remove_repeats(docs, into=rest, words=51)
    # A cut inside a character leaves bytes that belong to none; they are marked and dropped.
    left = f"cast({rest}.kept AS string)"
    kept = with_text(cut, f"if(is_valid_utf8({left}), {left}, replace(make_valid_utf8({left}), '\\ufffd', ''))")
    return kept.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and samples documents until each source has its share of words."""
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).checkpoint()
    copies, plan, copy = (unused(docs, name) for name in ("_copies", "_plan", "_copy"))
    taken = mixing.take_copies(docs, mixing.plan_mix(sized), into=copies, plan_into=plan, size=count_words(docs["text"]))
    repeated = taken.where(F.col(copies) > 0).withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), copies)))
    return repeated.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    spec = tokenizer_file("word_bpe_49k.json")
    return bpe.decode_ids(bpe.encode_texts(docs, spec), spec)


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a data folder."""
    checkpoint_root(spark)
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
