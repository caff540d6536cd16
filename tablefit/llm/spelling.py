"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

The vocabulary's acceptor is composed with a one-edit transducer and with the
acceptor again; every pair of words that the result accepts is near.

- **Partitions.**  One edit leaves either half of a word as it is, so words are
  grouped by their first and by their second half.  Each group has an initial
  state of its own and only the other half is left to accept.  Groups that are
  still large are halved again, down to one free character.
- **Acceptors** are minimal: equal endings share their states.  Two
  readings that meet in one state after the edit agree on all that follows.
- Words have numbers: how many accepted words come before them.  A composition
  adds the numbers up along its arcs, so no spelling is built on the way.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.token_files import stored

# Words of a group that one initial state may serve, and rows that one task takes at a time.
GROUP_WORDS = 20_000
TASK_ROWS = 50_000


class Acceptors:
    """Minimal acceptors of word lists; all of them share their states."""

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        # Of each state: whether a word may end there, how many words it accepts, and its arcs by
        # character: the next state, and how many words come before those behind the arc.
        self.final: list[bool] = []
        self.size: list[int] = []
        self.arcs: list[dict[str, tuple[int, int]]] = []

    def state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        key = (final, *arcs)
        if key not in self.known:
            self.known[key] = len(self.size)
            before, table = int(final), {}
            for character, target in arcs:
                table[character] = (target, before)
                before += self.size[target]
            self.final.append(final)
            self.size.append(before)
            self.arcs.append(table)
        return self.known[key]

    def accept(self, words: list[str]) -> int:
        """The initial state for distinct words in ascending order."""
        path: list[tuple[list[bool], list[tuple[str, int]]]] = [([False], [])]
        last = ""
        for word in [*words, ""]:
            shared = len(commonprefix((last, word)))
            while len(path) > shared + 1:
                final, arcs = path.pop()
                path[-1][1].append((last[len(path) - 1], self.state(final[0], arcs)))
            path.extend(([False], []) for _ in word[shared:])
            if word or words[:1] == [""]:
                path[-1][0][0] = True
            last = word
        return self.state(path[0][0][0], path[0][1])

    def common(self, p: int, q: int, i: int, j: int, but: str = "") -> Iterator[tuple[int, int]]:
        """Numbers of the endings that both states accept, without those that begin with ``but``."""
        open_ = [(p, q, i, j, but)]
        while open_:
            p, q, i, j, but = open_.pop()
            if p == q and not but:
                yield from zip(range(i, i + self.size[p]), range(j, j + self.size[p]))
                continue
            if self.final[p] and self.final[q]:
                yield i, j
            other = self.arcs[q]
            for character, (target, before) in self.arcs[p].items():
                if character in other and character != but:
                    open_.append((target, other[character][0], i + before, j + other[character][1], ""))

    def replaced(self, start: int) -> Iterator[tuple[int, int]]:
        """Numbers of two accepted words that differ in one character; each pair once."""
        open_ = [(start, 0)]
        while open_:
            p, i = open_.pop()
            arcs = list(self.arcs[p].values())
            for k, (target, before) in enumerate(arcs):
                open_.append((target, i + before))
                for other, further in arcs[k + 1 :]:
                    yield from self.common(target, other, i + before, i + further)

    def dropped(self, long: int, short: int) -> Iterator[tuple[int, int]]:
        """Numbers of a word of ``long`` and of the word of ``short`` that it becomes without one character."""
        open_ = [(long, short, 0, 0)]
        while open_:
            p, q, i, j = open_.pop()
            for character, (target, before) in self.arcs[p].items():
                # In a run of equal characters the last one goes, so each pair is met once.
                yield from self.common(target, q, i + before, j, character)
                if character in self.arcs[q]:
                    same, further = self.arcs[q][character]
                    open_.append((target, same, i + before, j + further))


def near_pairs(table: pa.Table) -> pa.Table:
    """All near words in a task's groups, each pair in both directions."""
    groups: dict[str, tuple[int, int, dict, dict]] = {}
    for key, length, lo, hi, word, n in zip(*(table.column(c).to_pylist() for c in ("key", "length", "lo", "hi", "word", "n"))):
        group = groups.setdefault(key, (lo, hi, {}, {}))
        less = length - len(word)
        group[2 + less][word[lo : hi - less]] = (word, n)
    acceptors = Acceptors()
    found: dict[str, list] = defaultdict(list)
    for lo, hi, long, short in groups.values():
        if len(long) + len(short) < 2 or not long:
            continue
        longs, shorts = sorted(long), sorted(short)
        start = acceptors.accept(longs)
        pairs = [(long[longs[i]], long[longs[j]]) for i, j in acceptors.replaced(start)]
        if shorts:
            pairs += [(long[longs[i]], short[shorts[j]]) for i, j in acceptors.dropped(start, acceptors.accept(shorts))]
        for (word, n), (near, near_n) in pairs:
            # A run of equal characters may reach over both halves; the half with the first difference counts.
            if lo <= len(commonprefix((word, near))) < hi:
                found["word"] += word, near
                found["near"] += near, word
                found["near_n"] += near_n, n
    return pa.table(
        {"word": pa.array(found["word"], pa.string()), "near": pa.array(found["near"], pa.string()),
         "near_n": pa.array(found["near_n"], pa.int64())}
    )


def halved(spans: DataFrame) -> DataFrame:
    """Each row once for either half of its free characters; single ones stay."""
    middle = "(lo + hi) div 2"
    cuts = f"if(hi - lo < 2, array(struct(lo, hi)), array(struct(lo, {middle} as hi), struct({middle} as lo, hi)))"
    parts = spans.withColumn("cut", F.explode(F.expr(cuts)))
    return with_key(parts.select("word", "n", "length", F.col("cut.lo").cast("int").alias("lo"), F.col("cut.hi").cast("int").alias("hi")))


def with_key(spans: DataFrame) -> DataFrame:
    """Names the group: lengths, the free part's place, and all characters outside it."""
    fixed = "left(word, lo), substring(word, hi - length + char_length(word) + 1)"
    return spans.withColumn("key", F.expr(f"concat_ws(' ', length, lo, hi, {fixed})"))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words in both directions: (word, near, near_n)."""
    # ``length`` is that of the longer word of a pair, which a word may be or lack one character of.
    length = F.explode(F.expr("array(char_length(word), char_length(word) + 1)"))
    spans = words.select("word", "n", length.alias("length")).selectExpr("*", "0 AS lo", "length AS hi")
    spans = halved(spans)
    while True:
        large = spans.where("hi - lo > 1").groupBy("key").count().where(F.col("count") > GROUP_WORDS).select("key")
        if large.isEmpty():
            break
        smaller = halved(spans.join(large, "key", "left_semi"))
        spans = stored(spans.join(large, "key", "left_anti").unionByName(smaller), "spelling-groups")
    tasks = 1 + spans.count() // TASK_ROWS
    dealt = spans.withColumn("task", F.pmod(F.xxhash64("key"), F.lit(tasks)))
    return dealt.groupBy("task").applyInArrow(near_pairs, "word string, near string, near_n long")


def spelling_variants(words: DataFrame) -> DataFrame:
    """The likeliest intended form of every word: (word, form, root, n, n_near, form_n).

    ``words`` has distinct words and how often each occurs (word, n).  A word's
    form is its near word of largest n (ties: the smallest in code-point order)
    where that occurs at least twice as often; ``root`` follows forms to the
    last.  Words without near ones have n_near 0, a null form and themselves as
    root.  Null words are left out; an empty table gives an empty one; other
    columns are ignored.
    """
    words = words.where("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n"))
    words = stored(words, "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    nearest = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    forms = words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.expr("if(-best.less >= 2 * n, best.near, null)").alias("form"),
        F.expr("if(-best.less >= 2 * n, -best.less, null)").alias("form_n"),
    )
    forms = stored(forms.withColumn("root", F.coalesce("form", "word")), "spelling-forms")
    return last_forms(forms).select("word", "form", "root", "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follows ``root`` to words that are their own; each round doubles the steps.

    A form occurs at least twice as often as its word, so chains are as short as
    the logarithm of the largest count.
    """
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next")).where("root <> next")
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        moved = forms.join(further, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
        forms = stored(moved, "spelling-roots")
