"""Statistics of conversation prefixes against a dictionary of all prefixes, on made-up turns."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablefit.llm import conversation_trie


def prefix_table(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c, path in conversations.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[: d - 1]].add(path[:d])
    leaves, saved = Counter(), Counter()
    for p in sorted(members, key=len, reverse=True):
        leaves[p] += not children[p]
        if p:
            saved[p] += (len(members[p]) - 1) * len(p[-1][1].split())
            leaves[p[:-1]] += leaves[p]
            saved[p[:-1]] += saved[p]
    return [
        (
            min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
            hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)).encode()).hexdigest(),
        )
        for p, m in members.items()
    ]


@pytest.mark.parametrize("shard", [conversation_trie.SHARD_TURNS, 300, 40])
def test_nodes_are_those_of_a_table_of_prefixes(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard)
    rng = random.Random(4)
    # Made-up chat turns from a few sentences, so that many conversations begin or are alike.
    said = [(r, t) for r in ("user", "assistant", "") for t in ("hello there", "yes", "", "one two three")]
    conversations = {c: tuple(rng.choices(said, [9] + [1] * 11, k=rng.choice([0, 1, 2, 3, 5]))) for c in range(-20, 400)}
    conversations |= {c: (said[0],) * 4 for c in range(5000, 5200)} | {9000: tuple(rng.choices(said, k=900))}
    rows = [(c, t if t else None, r or None, x or None, "x") for c, p in conversations.items() for t, (r, x) in enumerate(p)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no id", "x")], "conv_id long, turn long, role string, text string, key string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie.prefix_nodes(turns, ids).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(prefix_table(conversations), key=repr)


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_double_array_finds_its_paths_and_no_others():
    rng = random.Random(8)
    paths = sorted({tuple(rng.choices(range(300), [50] + [1] * 299, k=rng.randint(1, 6))) for _ in range(3000)})
    flat, offsets = np.array([t for p in paths for t in p]), np.cumsum([0, *map(len, paths)])
    trie = conversation_trie.DoubleArray(flat, offsets)
    nodes = trie.walk(flat, offsets)
    prefixes = {p[:d] for p in paths for d in range(1, len(p) + 1)}
    named = {p[:d]: nodes[offsets[i] + d - 1] for i, p in enumerate(paths) for d in range(1, len(p) + 1)}
    assert len(set(nodes.tolist())) == len(prefixes) == len(set(named.values()))
    missing = next(t for t in range(300) if (0, 0, t) not in prefixes and (0, 0) in prefixes)
    with pytest.raises(KeyError):
        trie.walk(np.array([0, 0, missing]), np.array([0, 3]))
