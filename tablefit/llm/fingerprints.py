"""Merkle-tree fingerprints of texts.

A text is a tree: sections parted by blank lines, paragraphs parted by line
breaks, and sentences.  A sentence's node is the hash of its characters, every
other node the hash of its children's.  Equal roots mean equal texts; where
roots differ, following the differing branches leads to the edits.

The fingerprint spells the tree as ``root:section;section``, a section as
``paragraph,paragraph`` and a paragraph as the first eight hex digits of each
of its sentences' hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefit.llm.words import text_or_empty

SENTENCE_BREAK = r"(?<=[.!?。！？]) "
BUCKET_ROWS = 2000
MOST_BUCKETS = 50_000
EDGES = 256


def merkle_tree(text: Column) -> Column:
    """The sentences' hashes by section and paragraph; a null text reads as an empty one."""
    return F.transform(
        F.split(text_or_empty(text), "\n\n", -1),
        lambda section: F.transform(
            F.split(section, "\n", -1), lambda line: F.transform(F.split(line, SENTENCE_BREAK, -1), F.md5)
        ),
    )


def section_hash(section: Column) -> Column:
    return F.md5(F.array_join(F.transform(section, lambda p: F.md5(F.array_join(p, ""))), ""))


def fingerprint(tree: Column) -> Column:
    root = F.md5(F.array_join(F.transform(tree, section_hash), ""))

    def short(p: Column) -> Column:
        return F.array_join(F.transform(p, lambda s: F.left(s, F.lit(8))), "")

    spelled = F.array_join(F.transform(tree, lambda s: F.array_join(F.transform(s, short), ",")), ";")
    return F.concat(root, F.lit(":"), spelled)


def leaves(tree: Column) -> Column:
    """The distinct sentences of a tree."""
    return F.array_distinct(F.flatten(F.flatten(tree)))


def likeness(a: Column, b: Column) -> Column:
    """Shared sentences over all sentences of two trees' leaves, 0 to 1."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def compare_with(docs: DataFrame, others: list[str]) -> DataFrame:
    """Replaces ``text`` and the text columns ``others`` by fingerprints and by the text's likeness to each other one.

    ``text`` becomes ``fingerprint``, and another column c becomes
    ``c_fingerprint`` and ``near_c``.  Null texts read as empty ones.
    """
    kept = [c for c in docs.columns if c not in ("text", *others)]
    trees = docs.select(*kept, *(merkle_tree(F.col(c)).alias(c) for c in ("text", *others)))
    shown = trees.select(
        *kept,
        *(fingerprint(F.col(c)).alias("fingerprint" if c == "text" else f"{c}_fingerprint") for c in ("text", *others)),
        *(leaves(F.col(c)).alias(c) for c in ("text", *others)),
    )
    return shown.select("*", *(likeness(F.col("text"), F.col(c)).alias(f"near_{c}") for c in others)).drop("text", *others)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Places (section, paragraph) where trees differ, also those that only one has; sections with equal hashes are skipped."""

    def places(x: Column, y: Column) -> Column:
        return F.sequence(F.lit(0), F.greatest(F.size(x), F.size(y)) - 1)

    return F.flatten(F.transform(places(a, b), lambda i: F.when(
        F.coalesce(section_hash(F.get(a, i)) == section_hash(F.get(b, i)), F.lit(False)),
        F.array().cast("array<struct<section:int,paragraph:int>>"),
    ).otherwise(F.transform(
        F.filter(places(F.get(a, i), F.get(b, i)), lambda k: ~F.get(F.get(a, i), k).eqNullSafe(F.get(F.get(b, i), k))),
        lambda k: F.struct(i.alias("section"), k.alias("paragraph")),
    ))))


def with_next(docs: DataFrame, columns: list[str], rows_in_bucket: int = BUCKET_ROWS) -> DataFrame:
    """Adds ``next_<column>`` from the row that follows in ascending doc_id; the first row follows the last.

    Null doc_ids come first and equal ones in the order of ``columns``.  Rows
    are dealt into ranges of doc_id with about as many rows each, and the first
    row of each range also goes to the range before, so the table is shuffled
    once and no task needs more than a range.
    """
    shares = [i / EDGES for i in range(EDGES + 1)]
    stats = docs.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("doc_id", shares, 10_000).alias("edges")).first()
    edges = sorted(set(stats.edges or [0]))
    steps = max(1, min(stats.n // rows_in_bucket, MOST_BUCKETS) // len(edges))
    starts = F.array(*[F.lit(e).cast("long") for e in edges])
    at = F.size(F.filter(starts, lambda e: e <= F.col("doc_id")))
    low, high = F.get(starts, at - 1), F.get(starts, at)
    inside = F.floor((F.col("doc_id") - low).cast("double") / (high - low).cast("double") * steps)
    bucket = F.coalesce(at * steps + F.least(F.coalesce(inside, F.lit(0)), F.lit(steps - 1)), F.lit(-1)).cast("long")

    firsts = docs.select("doc_id", bucket.alias("_bucket")).groupBy("_bucket").agg(F.min("doc_id").alias("_first"))
    order = Window.orderBy("_bucket")
    last = F.max("_bucket").over(Window.partitionBy(F.lit(1)))
    firsts = firsts.select("_bucket", "_first", F.coalesce(F.lag("_bucket").over(order), last).alias("_before"))
    own = docs.select("doc_id", *columns, bucket.alias("_bucket")).join(firsts, "_bucket")
    copies = F.when(
        F.col("doc_id").eqNullSafe(F.col("_first")),
        F.array(
            F.struct(F.col("_bucket").alias("to"), F.lit(False).alias("lent")),
            F.struct(F.col("_before").alias("to"), F.lit(True).alias("lent")),
        ),
    ).otherwise(F.array(F.struct(F.col("_bucket").alias("to"), F.lit(False).alias("lent"))))
    rows = own.select("doc_id", *columns, F.inline(copies))
    following = Window.partitionBy("to").orderBy("lent", "doc_id", *columns)
    ahead = [F.lead(c).over(following).alias(f"next_{c}") for c in columns]
    return rows.select("doc_id", *columns, "lent", *ahead).where("not lent").drop("lent")
