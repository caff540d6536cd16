"""Jobs over the table ``documents`` (doc_id, text, lang, source, n_chars) of a data folder.

Each applies one operator of this package to every whole text and returns a
row for each document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm import bpe, byte_bpe, language_model, languages, line_cleaning, mixing, near_duplicates, repeats, token_counts, token_files
from tablefit.llm.words import count_words
from tablefit.session import checkpoint_root, scratch_folder
from tablefit.sources.tables import table_path

END_ID = 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return bpe.read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their five-word shingles: doc_id, class_id, n_links."""
    return near_duplicates.near_duplicate_groups(documents(spark, data_dir))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy token counts: doc_id, n_words, n_tokens."""
    return token_counts.count_tokens(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every text's ids and of the text they decode to: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    spec = tokenizer_file("word_bpe_49k.json")
    both = bpe.decode_ids(bpe.encode_texts(documents(spark, data_dir), spec), spec)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_level_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``encoded_and_decoded``, by byte-level ranks for many languages; ids are joined by commas."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    both = byte_bpe.decode_ids(byte_bpe.encode_texts(documents(spark, data_dir), ranks), ranks)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of line-first cleaning for each document."""
    judged = line_cleaning.judge_lines(documents(spark, data_dir).select("doc_id", "text"))
    return judged.select("doc_id", "lines.*").drop("cleaned")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages, learned from the documents outside the held-out quarter."""
    docs = documents(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    fitted = languages.fit_language_filter(docs.where(~F.coalesce("held_out", F.lit(False))))
    found = languages.identify_languages(docs, fitted)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all texts' ids to compact files and reads them back: doc_id, start, n_tokens, ids_crc32."""
    encoded = bpe.encode_in_batches(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), END_ID)
    path = scratch_folder(spark, "token-files")
    ranking = token_files.write_token_files(token_files.stored(encoded, "token-ids", token_files.CODEC), path)
    return token_files.read_token_files(spark, path, ranking)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked log-likelihood of each document under a network trained on all of them."""
    return language_model.fit_language_model(documents(spark, data_dir))[1]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without strings of 400 bytes that occur elsewhere too."""
    cleaned = repeats.remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select(
        "doc_id", "rest.n_bytes", "rest.n_removed", "rest.n_spans", F.sha2("rest.kept", 256).alias("kept_sha256")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix takes from each document: doc_id, size, source_size, target, taken."""
    docs = documents(spark, data_dir)
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).checkpoint()
    taken = mixing.take_copies(sized, mixing.plan_mix(sized))
    return taken.select(
        "doc_id", "size", "plan.source_size", "plan.target", (F.col("size") * F.col("copies")).alias("taken")
    )
