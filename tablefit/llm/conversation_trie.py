"""Statistics of every conversation prefix, from double-array tries over shards of sorted conversations.

Equal conversations are counted first and go on as one row.  The distinct ones
are sorted by their turns and cut into shards of bounded size, so a prefix that
many conversations share is spread over as many shards as it needs.  Each shard
packs its turns, numbered densely, into BASE and CHECK arrays and walks them.

Neighbouring shards share upper nodes.  Each shard knows how many turns its
first conversation shares with the last one before it, and its last with the
next one, so it counts only what no other shard does.  All numbers of a shared
node are then sums (or minima) over shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefit.llm.token_files import stored
from tablefit.llm.words import count_words, text_or_empty

SHARD_TURNS = 500_000
# Conversations whose ids are joined into one piece of text before the pieces of a node meet.
IDS_TOGETHER = 1000
NODE_SCHEMA = (
    "shard int, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long,"
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


class DoubleArray:
    """A trie whose node s has its child for turn t at BASE[s] + t, where CHECK names s.

    Paths are the runs ``offsets[i]:offsets[i + 1]`` of ``turns``, sorted so that
    equal beginnings are neighbours.  The root is node 0.  A base may be negative.
    """

    def __init__(self, turns: np.ndarray, offsets: np.ndarray):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0] = 0
        self.low, self.end = 1, 1
        node, lengths, depth = np.zeros(len(offsets) - 1, np.int64), np.diff(offsets), 0
        open_ = np.flatnonzero(lengths)
        while len(open_):
            parents, children = node[open_], turns[offsets[open_] + depth]
            fresh = np.ones(len(open_), bool)
            fresh[1:] = (parents[1:] != parents[:-1]) | (children[1:] != children[:-1])
            self._place(parents[fresh], children[fresh])
            node[open_] = self.base[parents] + children
            depth += 1
            open_ = open_[lengths[open_] > depth]

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate((self.base, np.zeros(more, np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1, np.int64)))

    def _free(self, count: int) -> np.ndarray:
        """The first free places."""
        span = 2 * count + 64
        while True:
            self._grow(self.low + span)
            places = np.flatnonzero(self.check[self.low : self.low + span] < 0)
            if len(places) >= count:
                return places[:count] + self.low
            span *= 2

    def _place(self, parents: np.ndarray, children: np.ndarray) -> None:
        """Gives all children of each parent places that are free together."""
        first = np.flatnonzero(np.concatenate(([True], parents[1:] != parents[:-1])))
        sizes = np.diff(np.append(first, len(parents)))
        for start, size in zip(first[sizes > 1], sizes[sizes > 1]):
            family = children[start : start + size]
            bases = self._free(64) - family.min()
            self._grow(int(max(bases[-1], self.end) + family.max()) + 1)
            fits = np.flatnonzero((self.check[bases[:, None] + family] < 0).all(axis=1))
            # Behind all nodes there is always room.
            base = bases[fits[0]] if len(fits) else self.end - family.min()
            self._settle(parents[start], family, base)
        alone = first[sizes == 1]
        places = self._free(len(alone))
        self._settle(parents[alone], children[alone], places - children[alone])
        self.low = int(self._free(1)[0])

    def _settle(self, parents: np.ndarray, children: np.ndarray, bases: np.ndarray) -> None:
        self.base[parents] = bases
        self.check[bases + children] = parents
        self.end = max(self.end, int((bases + children).max(initial=0)) + 1)

    def walk(self, turns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The node behind each turn of the given paths; all of them must be in the trie."""
        nodes, lengths, depth = np.empty(len(turns), np.int64), np.diff(offsets), 0
        at, open_ = np.zeros(len(lengths), np.int64), np.flatnonzero(lengths)
        while len(open_):
            places = offsets[open_] + depth
            reached = self.base[at[open_]] + turns[places]
            if (self.check[reached] != at[open_]).any():
                raise KeyError("a path is not in the trie")
            nodes[places] = at[open_] = reached
            depth += 1
            open_ = open_[lengths[open_] > depth]
        return nodes


def prefix_keys(turns: list[bytes], depth: int) -> list[bytes]:
    """Digests of the first 0, 1, ... ``depth`` turns."""
    running = hashlib.sha256()
    keys = [running.digest()[:16]]
    for turn in turns[:depth]:
        running.update(turn)
        keys.append(running.digest()[:16])
    return keys


def shard_nodes(table: pa.Table) -> pa.Table:
    """What one shard knows of each of its nodes; nodes that other shards have too carry a key."""
    table = table.sort_by("place").combine_chunks()
    paths = table.column("turns").combine_chunks()
    offsets = paths.offsets.to_numpy().astype(np.int64)
    coded = paths.values.dictionary_encode()
    turns = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    trie = DoubleArray(turns, offsets)
    nodes = trie.walk(turns, offsets)
    lengths, size = np.diff(offsets), trie.end
    path = np.repeat(np.arange(len(lengths)), lengths)
    n, conv_id = table.column("n").to_numpy(), table.column("conv_id").to_numpy()

    depth, words, convs = (np.zeros(size, np.int64) for _ in range(3))
    depth[nodes] = np.arange(len(turns)) - offsets[path] + 1
    words[nodes] = table.column("words").combine_chunks().values.to_numpy()
    np.add.at(convs, nodes, n[path])
    least = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(least, nodes, conv_id[path])
    convs[0], least[0] = n.sum(), conv_id.min()
    ends = np.full(size, None, object)
    last = np.where(lengths > 0, nodes[np.maximum(offsets[1:] - 1, 0)] if len(nodes) else 0, 0)
    ends[last] = table.column("ends").to_pylist()

    used = np.flatnonzero(trie.check[:size] >= 0)
    parent = trie.check[:size]
    keys = np.full(size, None, object)
    # Only nodes of the outer paths can be in other shards.
    counted, open_end = np.ones(size, bool), np.ones(size, bool)
    for which, shared, mine in ((0, "before", counted), (len(lengths) - 1, "after", open_end)):
        common = table.column(shared)[0].as_py()
        if common >= 0:
            outer = np.concatenate(([0], nodes[offsets[which] : offsets[which] + common]))
            keys[outer] = prefix_keys(paths[which].as_py(), common)
            mine[outer] = False

    below = used[used > 0]
    children = np.bincount(parent[below], counted[below], size).astype(np.int64)
    childless = np.bincount(parent[below], minlength=size) == 0
    leaves = (childless & open_end).astype(np.int64)
    saved = (convs - counted) * words
    by_depth = below[np.argsort(-depth[below], kind="stable")]
    levels = np.flatnonzero(np.diff(depth[by_depth])) + 1
    for level in np.split(by_depth, levels):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])

    above = parent[used]
    parent_keys, root = keys[above], used == 0
    parent_keys[root] = None
    shard = np.full(len(used), table.column("shard")[0].as_py(), np.int32)
    numbers = [depth[used], least[used], pa.array(least[above], mask=root), convs[used], children[used], leaves[used], saved[used]]
    columns = [shard, pa.array(keys[used], pa.binary()), pa.array(parent_keys, pa.binary()), *numbers, pa.array(ends[used], pa.string())]
    return pa.table(columns, names=[c.split()[0] for c in NODE_SCHEMA.split(",")])


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path from its pieces, which follow each other: least id, count and the ids' SHA-256."""
    path = running = row = None
    for batch in batches:
        done = []
        for piece in batch.to_pylist():
            if piece["path"] != path:
                if row:
                    done.append(row | {"ends": running.hexdigest()})
                path, running = piece["path"], hashlib.sha256(piece["ids"].encode())
                row = {c: piece[c] for c in ("turns", "words", "conv_id", "n")}
            else:
                running.update(b"," + piece["ids"].encode())
                row["n"] += piece["n"]
        yield pa.RecordBatch.from_pylist(done, PATHS)
    if row:
        yield pa.RecordBatch.from_pylist([row | {"ends": running.hexdigest()}], PATHS)


PATHS = pa.schema(
    {"turns": pa.list_(pa.binary()), "words": pa.list_(pa.int64()), "conv_id": pa.int64(), "n": pa.int64(), "ends": pa.string()}
)


def digest(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def distinct_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each distinct sequence of turns with its least conv_id, their number and the digest of all their ids."""
    role, text = text_or_empty("role"), text_or_empty("text")
    turn = F.struct(
        "turn", role.alias("role"), digest(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)).alias("digest"),
        count_words(text).alias("words"),
    )
    paths = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("path"))
    if conversations is not None:
        paths = conversations.select("conv_id").distinct().join(paths, "conv_id", "left")
    paths = paths.where("conv_id IS NOT NULL").select(
        "conv_id", *(F.coalesce(F.col(f"path.{c}"), F.array().cast(t)).alias(a)
                     for c, a, t in (("digest", "turns", "array<binary>"), ("words", "words", "array<bigint>"))),
    )
    path = digest(F.array_join(F.transform("turns", F.hex), ""))
    pieces = paths.groupBy(path.alias("path"), F.floor(F.col("conv_id") / IDS_TOGETHER).alias("piece")).agg(
        F.any_value("turns").alias("turns"), F.any_value("words").alias("words"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    ordered = pieces.repartition("path").sortWithinPartitions("path", "piece")
    return ordered.mapInArrow(digest_ends, "turns array<binary>, words array<long>, conv_id long, n long, ends string")


def sorted_shards(paths: DataFrame) -> DataFrame:
    """The paths in order, each with its shard and the turns which that shares with its neighbours."""
    turns = paths.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ordered = paths.repartitionByRange(1 + turns // SHARD_TURNS, "turns").sortWithinPartitions("turns")
    shards = stored(
        ordered.select("*", F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("place")),
        "conversation-shards",
    )
    # One row for each shard.
    beside = Window.orderBy("shard")
    edges = shards.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    edges = edges.select(
        "shard", "first", "last", F.lag("last").over(beside).alias("previous"), F.lead("first").over(beside).alias("next")
    )

    def common(a: str, b: str) -> Column:
        """How many turns two different paths share from the start; -1 without a neighbour."""
        equal = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
        return F.coalesce(F.array_position(equal, False) - 1, F.lit(-1)).alias("common")

    edges = edges.select("shard", common("previous", "first").alias("before"), common("last", "next").alias("after"))
    return shards.join(edges, "shard")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; turns are ordered by turn (null
    first; ties by role, then by a digest of the text), and a null role or text
    is empty.  ``conversations`` may name conversations (conv_id) without turns.
    Repeated rows are repeated turns, null conv_ids are left out, other
    columns are ignored and an empty table gives no rows.

    Returned for each node: conv_id, its least member; depth; parent_conv_id,
    the parent's conv_id; n_convs, its members; n_children; n_leaves, nodes
    without children in its subtree; saved_tokens, the words of the subtree's
    turns that a cache of prefixes saves, which are those of each node's last
    turn for every member but one; ends_sha256, the SHA-256 of the ascending,
    comma-joined ids of members that end there.

    A task holds one shard, or one longer conversation, at 24 bytes a turn.
    """
    shards = sorted_shards(stored(distinct_paths(turns, conversations), "conversation-paths"))
    nodes = stored(shards.groupBy("shard").applyInArrow(shard_nodes, NODE_SCHEMA), "conversation-nodes")
    shared = nodes.where("key IS NOT NULL")
    merged = shared.groupBy("key").agg(
        F.min("shard").alias("shard"), F.any_value("parent_key").alias("parent_key"), F.any_value("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"),
    )
    # A shared parent's conv_id comes by shard, so that a parent of very many nodes is no hot key.
    parents = shared.select("shard", "key").join(merged.select("key", F.col("conv_id").alias("shared_id")), "key")
    parents = parents.withColumnRenamed("key", "parent_key")
    whole = nodes.where("key IS NULL").unionByName(merged)
    under_shared = whole.where("parent_key IS NOT NULL").join(parents, ["shard", "parent_key"])
    under_shared = under_shared.withColumn("parent_conv_id", F.col("shared_id")).drop("shared_id")
    return whole.where("parent_key IS NULL").unionByName(under_shared).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
