"""Near-duplicate documents: an n-gram Jaccard join with Bayesian pruning.

Texts are compared as sets of five-word shingles.

1. Documents with the same words are one text; only distinct texts are compared.
2. Each text gets 64 MinHash values.  Texts that agree in one of 21 bands are
   candidates.  Candidate pairs are compared a few values at a time, and a pair
   is dropped as soon as the posterior probability that its similarity reaches
   the threshold falls below the tolerance.
3. What is left links texts into families.  Within a family, the shingle sets
   themselves are compared, so every link that is reported is exact.

Pairs never become rows: tasks compare texts in blocks and report the links of
each text as a count and one link that holds its group together.  Large
bands and families are split into blocks that meet in different tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.llm.batches import pieces_of, ragged, string_bytes, texts_of
from tablefit.llm.components import connected_components
from tablefit.llm.rolling import SubstringHashes
from tablefit.llm.token_files import stored

SHINGLE = 5
VALUES = 64
BANDS = 21
STEP = 8
TOLERANCE = 1e-7
SLICE = 2_000_000
BAND_BLOCK = 20_000
FAMILY_BLOCK = 1_000
FAMILY_SHINGLES = 500_000
_RANDOM = np.random.default_rng(20)
FLIPS = _RANDOM.integers(0, 2**32, VALUES, dtype=np.uint32)
FACTORS = _RANDOM.integers(0, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def plain_words(texts: pa.Array) -> pa.Array:
    """Texts in lower case with one space between words."""
    return pc.binary_join(pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts))), " ")


def shingles(plain: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, and how many each text has.

    A shorter text is a single run; a text without words has none.
    """
    data, offsets = string_bytes(plain)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(plain), np.int64)
    full = np.flatnonzero(np.diff(offsets))
    starts = np.sort(np.concatenate((np.flatnonzero(data == 32) + 1, offsets[:-1][full])))
    bounds = np.searchsorted(starts, offsets)
    words = np.diff(bounds)
    count = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
    first = ragged(bounds[:-1], count)
    end = np.repeat(offsets[1:], count)
    after = first + size
    inner = after < np.repeat(bounds[1:], count)
    end[inner] = starts[after[inner]] - 1
    return SubstringHashes(data).of(starts[first], end), count


def min_hashes(hashes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The least value of each text's shingles under ``VALUES`` orders; texts must have shingles."""
    narrow, starts = (hashes >> np.uint64(32)).astype(np.uint32), np.cumsum(count) - count
    out = np.empty((len(count), VALUES), np.uint32)
    for k in range(VALUES):
        out[:, k] = np.minimum.reduceat((narrow ^ FLIPS[k]) * FACTORS[k], starts)
    return out


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """How many of the first STEP, 2 * STEP, ... values must match for a pair to stay.

    With every similarity equally likely beforehand, the posterior of a
    similarity of at least t after m matches in n values is the chance of at
    most m successes in n + 1 trials of probability t.
    """
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, row, text_key, n_shingles, signature) of each document; equal keys mean equal words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces_of(batch, "text", SLICE):
                plain = plain_words(texts_of(part.column("text")))
                hashes, count = shingles(plain)
                data, offsets = string_bytes(plain)
                known = SubstringHashes(data).of(offsets[:-1], offsets[1:]) if len(data) else np.zeros(len(plain), np.uint64)
                values = np.zeros((len(count), VALUES), np.uint32)
                if len(hashes):
                    values[count > 0] = min_hashes(hashes, count[count > 0])
                # The least values tell texts apart that the first half of the key does not.
                key = np.stack((known, values[:, :2].copy().view(np.uint64)[:, 0]), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row"), _binary(key), pa.array(count), _binary(values)],
                    names=["doc_id", "row", "text_key", "n_shingles", "signature"],
                )

    schema = "doc_id long, row long, text_key binary, n_shingles long, signature binary"
    return with_row(docs).mapInArrow(run, schema)


def with_row(docs: DataFrame) -> DataFrame:
    """doc_id and text with a key of both, since a doc_id may stand for several texts."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    cuts = pa.py_buffer(np.arange(0, (len(rows) + 1) * width, width, dtype=np.int32))
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, cuts, pa.py_buffer(np.ascontiguousarray(rows))])


def block_pairs(node: Column, blocks: Column) -> Column:
    """The pairs of blocks (lo, hi) that a member takes part in, so that all blocks meet."""
    own = F.pmod(F.xxhash64(node), blocks)
    return F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda k: F.struct(F.least(own, k).alias("lo"), F.greatest(own, k).alias("hi"), own.alias("own")),
    )


def by_group(rows: DataFrame, key: str, solve: Callable[[pa.Table, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Runs ``solve`` on tables of whole groups; it also gets the offsets where groups begin.

    Groups are bounded by the caller.  Many small ones share a call.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                held.append(batch.slice(start, 1000))
                if sum(p.num_rows for p in held) < 4000 and sum(p.nbytes for p in held) < 8 * SLICE:
                    continue
                table = pa.Table.from_batches(held).combine_chunks()
                keys = table[key].to_numpy()
                stop = int(np.flatnonzero(keys == keys[-1])[0])
                if stop:
                    yield solve(table.slice(0, stop), _bounds(keys[:stop]))
                    held = table.slice(stop).combine_chunks().to_batches()
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            yield solve(table, _bounds(table[key].to_numpy()))

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def _bounds(keys: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))


def link_candidates(texts: DataFrame, threshold: float) -> DataFrame:
    """Edges (a, b) that connect all texts whose MinHash values allow the threshold."""
    rows = VALUES // BANDS * 4
    bands = texts.select(
        "node", F.explode(F.array(*(F.xxhash64(F.lit(b), F.substring("signature", b * rows + 1, rows)) for b in range(BANDS)))).alias("band")
    )
    full = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = bands.join(full, "band").select(
        "node", "band", F.explode(block_pairs(F.col("node"), F.ceil(F.col("n") / BAND_BLOCK))).alias("pair")
    )
    members = members.select("node", F.xxhash64("band", "pair.lo", "pair.hi").alias("bucket"))
    needed = least_matches(threshold)

    def solve(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        node = table["node"].to_numpy()
        data, _ = string_bytes(table["signature"].chunk(0))
        values = data.view(np.uint32).reshape(-1, VALUES)
        group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        free = np.ones(len(node), bool)
        claimed_by = np.arange(len(node))
        edges = []
        while free.any():
            # The first text of each group that no other one has claimed meets the whole group.
            open_ = np.flatnonzero(free)
            groups, first = np.unique(group[open_], return_index=True)
            leader = open_[first]
            free[leader] = False
            size = np.diff(bounds)[groups]
            other = ragged(bounds[groups], size)
            mine = np.repeat(leader, size)
            keep = other != mine
            other, mine, same = other[keep], mine[keep], np.zeros(int(keep.sum()), np.int64)
            for k, least in enumerate(needed):
                part = slice(k * STEP, (k + 1) * STEP)
                same += (values[other, part] == values[mine, part]).sum(axis=1)
                stay = same >= least
                other, mine, same = other[stay], mine[stay], same[stay]
            # Texts that another one claimed before are linked already; one edge to each such claim is enough.
            fresh, claims = free[other], mine * len(node) + claimed_by[other]
            keep = fresh.copy()
            keep[np.flatnonzero(~fresh)[np.unique(claims[~fresh], return_index=True)[1]]] = True
            claimed_by[other[fresh]] = mine[fresh]
            free[other] = False
            edges.append((node[mine[keep]], node[other[keep]]))
        a, b = (np.concatenate([e[k] for e in edges]) for k in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return by_group(members.join(texts.select("node", "signature"), "node"), "bucket", solve, "a long, b long")


def exact_links(families: DataFrame, threshold: float) -> DataFrame:
    """Compares the shingle sets of all texts of a family: (node, other, links).

    ``families`` has family, node, copies, n_shingles and text.  ``links`` counts
    documents with other words that are similar enough; ``other`` is one of
    those texts, chosen so that all such rows connect what is linked.
    """
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("total"))
    blocks = F.greatest(F.ceil(F.col("n") / FAMILY_BLOCK), F.ceil(F.col("total") / FAMILY_SHINGLES))
    sizes = sizes.select("family", blocks.alias("blocks"))
    rows = families.join(sizes, "family").select(
        "node", "copies", "text", "family", F.explode(block_pairs(F.col("node"), F.col("blocks"))).alias("pair")
    )
    rows = rows.select(
        "node", "copies", "text", F.xxhash64("family", "pair.lo", "pair.hi").alias("bucket"),
        (F.col("pair.own") == F.col("pair.lo")).alias("low"), (F.col("pair.lo") == F.col("pair.hi")).alias("inner"),
    )

    def solve(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        low, inner = table["low"].to_numpy(), table["inner"].to_numpy()
        found = []
        for start, stop in zip(bounds[:-1], bounds[1:]):
            # A row that is stored twice brings its text twice.
            own = start + np.unique(node[start:stop], return_index=True)[1]
            near = similar(table["text"].take(pa.array(own)), threshold)
            if not inner[start]:
                # Two blocks meet here; each meets itself elsewhere.
                near &= low[own, None] != low[None, own]
            linked = near.any(axis=1)
            label = np.arange(len(own))
            while True:
                least = np.minimum(label, np.where(near, label[None, :], len(label)).min(axis=1))
                if (least == label).all():
                    break
                label = least
            found.append((node[own[linked]], node[own[label[linked]]], (near @ copies[own])[linked]))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([f[k] for f in found])) for k in range(3)], names=["node", "other", "links"]
        )

    return by_group(rows, "bucket", solve, "node long, other long, links long")


def similar(texts: pa.ChunkedArray, threshold: float) -> np.ndarray:
    """Which texts of a group share at least ``threshold`` of their joint shingles; none with itself."""
    hashes, count = shingles(plain_words(texts_of(texts)))
    owner = np.repeat(np.arange(len(count)), count)
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    fresh = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))) if len(hashes) else np.zeros(0, bool)
    hashes, owner = hashes[fresh], owner[fresh]
    size = np.bincount(owner, minlength=len(count))
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = times[which] > 1
    column = np.cumsum(np.concatenate(([0], np.diff(which[shared]) > 0))) if shared.any() else np.zeros(0, np.int64)
    owner = owner[shared]
    both = np.zeros((len(count), len(count)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        has = np.zeros((len(count), 4096), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        both += has @ has.T
    either = size[:, None] + size[None, :] - both
    near = (both >= threshold * either - 1e-6) & (both > 0)
    np.fill_diagonal(near, False)
    return near


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The near-duplicate group of each document: (doc_id, class_id, n_links long).

    ``class_id`` is the least doc_id of all documents that links connect, and
    ``n_links`` counts the other documents that share at least ``threshold`` of
    the joint five-word shingles, copies included.  Texts of fewer than five
    words link to equal ones only.  A null text or one without words links to
    none and is its own class, as is a document with a null doc_id.  Rows that
    are stored twice are copies of each other.
    """
    signed = stored(signatures(docs), "signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    texts = usable.groupBy("text_key").agg(
        F.min(F.struct("doc_id", "row", "signature", "n_shingles")).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    texts = stored(
        texts.select(
            F.xxhash64("text_key").alias("node"), "text_key", "copies",
            "first.doc_id", "first.row", "first.signature", "first.n_shingles",
        ),
        "distinct-texts",
    )
    family = connected_components(link_candidates(texts, threshold))
    members = texts.join(family.withColumnRenamed("root", "family"), "node").select(
        "node", "family", "copies", "n_shingles", "row"
    )
    whole = with_row(docs).join(members, "row")
    links = exact_links(whole, threshold).checkpoint()
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    placed = texts.select("node", "text_key", "doc_id", "copies").join(groups, "node", "left").join(counts, "node", "left")
    placed = placed.withColumn("root", F.coalesce("root", "node"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    placed = placed.join(least, "root").select(
        "text_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    alone = signed.where("n_shingles = 0 or doc_id is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")
    )
    return usable.select("doc_id", "text_key").join(placed, "text_key").select("doc_id", "class_id", "n_links").unionByName(alone)
