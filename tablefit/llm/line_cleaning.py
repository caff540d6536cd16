"""Line-first cleaning: lines are judged one by one, then a document by what it lost.

Each line that holds a word must pass every line rule:

* it ends like a sentence, in one of ``. ! ? … " ' ) ] : ;`` or a closing quote;
* it is no navigation row, which is made of short entries between ``|``, ``>`` or ``»``;
* it is not decorated: fewer than a third of its words carry doubled signs such as ``***`` or ``!!``;
* it is no boilerplate, a short line about cookies, logins, sharing, rights or licences;
* it does not repeat an earlier line of the document.

Failing lines go.  A document that loses more than ``MOST_LOST`` of its words,
is shorter than ``LEAST_WORDS`` words, or mostly consists of repeated
three-word windows is rejected.  Everything is a column expression over one
row: no shuffle, whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.llm.words import text_or_empty

SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_LOST = 0.4
WINDOW = 3

SPACE_RUN = r"[\x20\x09-\x0D]+"
ENDS_SENTENCE = list(""".!?…"'”’»)]:;。！？""")
DECORATION = r"[#*$%&|<>!?]{2,}(?=[\x20\x09-\x0D,.;:]|$)"
SEPARATOR = r"[|>»]"
MARKED = r"[#*$%&|<>!?]{2}|[|>»]"
BOILERPLATE = (
    r"(?i)\b(accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)|all rights reserved"
    r"|licensed under|released under the|click here|read more|sign in|log in|subscribe|share this"
    r"|enable javascript|skip to (main )?content|back to top)\b"
)
BOILERPLATE_WORDS = 20


def words_in(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE_RUN, -1), "")


def good_line(line: Column, words: Column) -> Column:
    """Whether a line with ``words`` words passes the rules that look at it alone."""
    return (
        ((words > BOILERPLATE_WORDS) | ~line.rlike(BOILERPLATE))
        & F.right(F.rtrim(line), F.lit(1)).isin(*ENDS_SENTENCE)
        & (
            ~line.rlike(MARKED)
            | (
                (F.regexp_count(line, F.lit(DECORATION)) * 3 < words)
                & (F.regexp_count(line, F.lit(SEPARATOR)) * 4 < words)
            )
        )
    )


def window_hashes(words: Column) -> Column:
    """One hash for each window of three neighbouring words, in text order."""
    last = F.size(words) - WINDOW
    hashes = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))
    )
    return F.when(last >= 0, hashes).otherwise(F.array().cast("array<long>"))


def covered_words(hashes: Column) -> Column:
    """How many words lie under windows that occur at least twice."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Equal windows are neighbours once sorted.  The outer array has one entry; it names the sorted array.
    places = F.flatten(F.transform(F.array(placed), lambda p: F.transform(
        F.filter(p, lambda w, k: (F.get(p, k - 1)["h"] == w["h"]) | (F.get(p, k + 1)["h"] == w["h"])),
        lambda w: w["i"],
    )))
    return F.aggregate(
        F.sort_array(places),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )


def judge_lines(docs: DataFrame, into: str = "lines") -> DataFrame:
    """Adds the struct ``into`` with a document's measures, verdict and cleaned text.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long),
    base_failed, kept (boolean), cleaned (string: the passing lines).  A null
    or empty text has no words, so it is rejected; its cleaned text is empty.
    Repeated rows are judged alike.  A column already called ``into`` is
    replaced; all others stay.
    """
    rest = [docs[c] for c in docs.columns if c != into]
    text = text_or_empty(docs["text"])
    lines = F.transform(
        F.split(text, "\n", -1), lambda line: F.struct(line.alias("line"), words_in(line).alias("words"))
    )
    step = docs.select(
        F.struct(*rest).alias("row"),
        F.filter(lines, lambda x: F.size(x["words"]) > 0).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
    )
    # A line break parts words too, so the text's words are those of its lines.
    step = step.select(
        "row", "n_symbols",
        F.transform("lines", lambda x: F.struct(x["line"].alias("line"), F.size(x["words"]).alias("n"))).alias("lines"),
        F.flatten(F.col("lines.words")).alias("words"),
    )
    step = step.select(
        "row", "lines", "n_symbols",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        window_hashes(F.col("words")).alias("hashes"),
        F.array_distinct("lines").alias("distinct"),
    )
    step = step.select(
        "row", "word_chars", "n_symbols", "n_words",
        (F.size("lines") - F.size("distinct")).alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("hashes")) == F.size("hashes"), 0)
        .otherwise(covered_words(F.col("hashes"))).alias("n_repeat_words"),
        F.filter("distinct", lambda x: good_line(x["line"], x["n"])).alias("good"),
    )
    step = step.select(
        "row", "word_chars", "n_symbols", "n_words", "n_dup_lines", "n_repeat_words",
        F.array_join(F.col("good.line"), "\n").alias("cleaned"),
        F.aggregate("good", F.lit(0), lambda n, x: n + x["n"]).alias("left"),
    )
    base = (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT
    )
    enough = F.col("left") >= F.col("n_words") * (1 - MOST_LOST)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdict = F.struct(
        *(F.col(c).cast("long").alias(c) for c in counts),
        base.alias("base_failed"), (~base & enough).alias("kept"), F.col("cleaned"),
    )
    # Generated rows keep a later filter on the verdict from being evaluated inside the steps above.
    return step.select("row", F.explode(F.array(verdict)).alias("verdict")).select("row.*", F.col("verdict").alias(into))
