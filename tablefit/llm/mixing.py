"""Mixing sources to target weights by whole copies and a Pareto sample.

Sources share a number of words by weight.  None gets more than ``most``
times its own words; what it cannot use goes to the others.  Within a source
the expected number of copies grows with a document's length, up to ``most``.
A document that should appear 1.3 times is taken once for certain, and once
more with inclusion probability 0.3: each document draws a uniform number from
its id, and those with the smallest ratio of drawn odds to inclusion odds are
taken until the source's words are used up.  Later documents that still fit
then fill what is left, and after them second copies, so small sources meet
their targets too.

Only sums for each source and slice of ranks are shuffled.  The exact cut is
found inside one slice of the ranks, a small share of a source's documents,
so a source may hold any part of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096
# Expected copies grow with this power of a document's length, which counts by its power of two.
LENGTH_POWER = 0.25
# Documents of each length that may fill what the cut leaves.
FILLERS = 4
# Tasks that share the documents of one source where its cut is joined to them.
SHARES = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words that each source gives: (source, source_size, target), from one row for each source.

    ``weights`` go round the sources by code point, a null source last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = sizes.withColumn("_at", F.row_number().over(by_name) - 1)
    table = table.withColumn("_w", F.get(F.array(*map(F.lit, map(float, weights))), F.col("_at") % len(weights)))
    table = table.withColumn("_cap", F.col("source_size") * float(most))
    every = Window.partitionBy(F.lit(1))
    # Sources reach their cap in the order of cap to weight, so running sums settle all of them at once.
    full = Window.orderBy(F.col("_cap") / F.col("_w"), "_at").rowsBetween(Window.unboundedPreceding, -1)
    table = table.withColumn(
        "_level",
        (F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("_cap").over(full), F.lit(0.0)))
        / (F.sum("_w").over(every) - F.coalesce(F.sum("_w").over(full), F.lit(0.0))),
    )
    open_ = F.when(F.col("_cap") > F.col("_level") * F.col("_w"), F.struct(F.col("_cap") / F.col("_w"), "_at", "_level"))
    table = table.withColumn("_level", F.min(open_).over(every)["_level"])
    target = F.least(F.col("_cap"), F.coalesce(F.col("_level") * F.col("_w"), F.col("_cap")))
    return table.select("source", "source_size", target.alias("target"))


def draw(seed: int) -> Column:
    """A uniform number in (0, 1) from the document's id; equal ids draw alike."""
    return (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def odds_rank(seed: int, inclusion: Column) -> Column:
    """Drawn odds over inclusion odds, mapped from (0, infinity) into (0, 1)."""
    u = draw(seed)
    ratio = F.try_divide(u * (1 - inclusion), (1 - u) * inclusion)
    return ratio / (1 + ratio)


def length_class(size: Column) -> Column:
    """The number of binary digits of a size, so at most 63."""
    return F.length(F.bin(size))


def expected_copies(sums: DataFrame, most: float) -> DataFrame:
    """Expected copies by length: (source, rates map<int,double>, words), from sums of words by source and length.

    ``words`` is what the whole copies leave for the sample.  ``sums`` has
    source, target, length and n.
    """
    weight = F.pow(F.lit(2.0), F.col("length") * LENGTH_POWER)
    longer = Window.partitionBy("source").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("source")
    # The longest documents reach ``most`` first; the rate is right where the next ones stay below it.
    full, heavy = (F.coalesce(F.sum(c).over(longer), F.lit(0.0)) for c in (F.col("n"), F.col("n") * weight))
    rate = F.try_divide(F.col("target") - full * most, F.sum(F.col("n") * weight).over(every) - heavy)
    table = sums.withColumn("_weight", weight).withColumn("_rate", rate)
    open_ = F.when(F.col("_rate") * F.col("_weight") < most, F.struct("length", "_rate"))
    table = table.withColumn("_rate", F.max(open_).over(every)["_rate"])
    copies = F.coalesce(F.least(F.col("_rate") * F.col("_weight"), F.lit(float(most))), F.lit(float(most)))
    table = table.withColumn("_copies", F.when(F.col("target") > 0, copies).otherwise(0.0))
    return table.groupBy("source").agg(
        F.map_from_entries(F.collect_list(F.struct("length", "_copies"))).alias("rates"),
        F.sum((F.col("_copies") - F.floor("_copies")) * F.col("n")).alias("words"),
    )


def fillers(beyond: DataFrame) -> DataFrame:
    """Copies that fill the words left: (_source, extra array<double>).

    ``beyond`` has source, size, _left and the _rank of each copy that may be
    added: below 1 for a document behind the cut, and 1 more for a second copy.
    Of each length, the first of every ``FILLERS`` slices stands by.  Second copies
    come last, otherwise the longest that fits goes first, and a last one
    is taken if more than half of it fits.
    """
    first = (
        beyond.groupBy("source", length_class(F.col("size")), F.floor("_rank"), F.floor(F.col("_rank") * SLICES) % FILLERS)
        .agg(F.min(F.struct("_rank", "size")).alias("_doc"), F.first("_left").alias("_left"))
    )
    offered = first.groupBy(F.col("source").alias("_source")).agg(
        F.sort_array(F.collect_list(F.struct((F.col("_doc._rank") < 1).alias("_new"), "_doc.size", "_doc._rank")), asc=False).alias("_docs"),
        F.first("_left").alias("_left"),
    )

    def add(state: Column, doc: Column, fits: Column) -> Column:
        return F.when(
            fits, F.struct((state["left"] - doc["size"]).alias("left"), F.array_append(state["extra"], doc["_rank"]).alias("extra"))
        ).otherwise(state)

    start = F.struct(F.col("_left").alias("left"), F.array().cast("array<double>").alias("extra"))
    filled = offered.withColumn("_fill", F.aggregate("_docs", start, lambda s, d: add(s, d, d["size"] <= s["left"])))
    last = F.aggregate(
        F.reverse("_docs"),
        F.col("_fill"),
        lambda s, d: add(s, d, (d["size"] < 2 * s["left"]) & ~F.array_contains(s["extra"], d["_rank"])),
    )
    return filled.select("_source", last["extra"].alias("extra"))


def plan_mix(
    sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 7
) -> DataFrame:
    """What each source gives: (source, source_size, target, rates, cut, extra), one row for each source.

    ``sized`` has doc_id, source and size, and is read four times.  ``rates``
    are the expected copies by length.  Every document is taken as often as its
    rate's whole part says, and once more if its rank is at most ``cut`` or in
    ``extra``, which marks second copies by a rank that is 1 higher.
    """
    sums = sized.groupBy("source", length_class(F.col("size")).alias("length")).agg(F.sum("size").alias("n")).checkpoint()
    targets = source_targets(sums.groupBy("source").agg(F.sum("n").alias("source_size")), weights, share, most)
    targets = targets.withColumnRenamed("source", "_source").checkpoint()
    same = F.col("source").eqNullSafe(F.col("_source"))
    rates = expected_copies(sums.join(targets, same).drop("_source"), most)
    plan = targets.join(rates, same).select("source", "source_size", "target", "rates", "words").checkpoint()

    open_ = plan.where("words > 0").select(F.col("source").alias("_source"), "rates", F.col("words").alias("_words"))
    ranked = sized.join(open_, same).select(
        "source", "size", "_words",
        sample_rank(seed, F.col("rates"), F.col("size")).alias("_rank"),
        whole_copies(F.col("rates"), F.col("size")).alias("_whole"),
    )
    ranked = ranked.where("_rank IS NOT NULL").withColumn("_slice", F.floor(F.col("_rank") * SLICES))
    slices = ranked.groupBy("source", "_slice").agg(F.sum("size").alias("_n"), F.first("_words").alias("_words"))
    slices = slices.withColumn("_upto", F.sum("_n").over(Window.partitionBy("source").orderBy("_slice")))
    edge = (
        slices.where("_upto >= _words")
        .groupBy(F.col("source").alias("_source"))
        .agg(F.min(F.struct("_slice", (F.col("_upto") - F.col("_n")).alias("_before"))).alias("_edge"))
    )
    last = ranked.join(edge, same & (F.col("_slice") == F.col("_edge._slice")))
    last = last.withColumn("_run", F.sum("size").over(Window.partitionBy("source").orderBy("_rank")) + F.col("_edge._before"))
    fits = F.col("_run") <= F.col("_words")
    cuts = last.groupBy(F.col("source").alias("_source")).agg(
        F.coalesce(F.max(F.when(fits, F.col("_rank"))), F.max("_edge._slice") / SLICES).alias("cut"),
        (F.max("_words") - F.coalesce(F.max(F.when(fits, F.col("_run"))), F.max("_edge._before"))).alias("_left"),
    ).checkpoint()
    shared = cuts.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    own_share = F.col("_slice") % SHARES == F.col("_share")
    fitting = ranked.where("size > 0").join(shared, same & own_share & (F.col("size") < 2 * F.col("_left")))
    second = F.when((F.col("_whole") == 0) & F.lit(most >= 2), F.col("_rank") + 1)
    added = F.array_compact(F.array(F.when(F.col("_rank") > F.col("cut"), F.col("_rank")), second))
    extra = fillers(fitting.select("source", "size", "_left", F.explode(added).alias("_rank")))
    # Without a cut the sample takes every document that has a rank.
    plan = plan.join(cuts, same, "left").drop("_source").join(extra, same, "left")
    return plan.select("source", "source_size", "target", "rates", F.coalesce("cut", F.lit(1.0)).alias("cut"), "extra").checkpoint()


def whole_copies(rates: Column, size: Column) -> Column:
    return F.floor(F.try_element_at(rates, length_class(size)))


def sample_rank(seed: int, rates: Column, size: Column) -> Column:
    """The document's rank in its source's sample; null where its expected copies are whole."""
    rate = F.try_element_at(rates, length_class(size))
    return odds_rank(seed, rate - F.floor(rate))


def take_copies(
    docs: DataFrame, plan: DataFrame, seed: int = 7, into: str = "copies", plan_into: str = "plan", size: Column | None = None
) -> DataFrame:
    """Adds how often the mix takes each document, and its source's row of the plan as ``plan_into``.

    ``size`` is the document's size as in the plan, by default the column of
    that name.  Documents with a null source form a source of their own.  Repeated rows
    share a draw, so they are taken alike.  Columns already called ``into`` or
    ``plan_into`` are replaced; all others stay.
    """
    size = F.col("size") if size is None else size
    per_source = plan.select(F.struct(*plan.columns).alias(plan_into))
    joined = docs.drop(plan_into, into).join(per_source, docs["source"].eqNullSafe(F.col(f"{plan_into}.source")))
    rates, cut, extra = (F.col(f"{plan_into}.{c}") for c in ("rates", "cut", "extra"))
    rank = sample_rank(seed, rates, size)
    more = [(rank <= cut) | F.array_contains(extra, rank), F.array_contains(extra, rank + 1)]
    first, second = (F.coalesce(m, F.lit(False)).cast("long") for m in more)
    return joined.withColumn(into, whole_copies(rates, size) + first + second)
