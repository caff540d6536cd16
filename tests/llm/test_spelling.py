"""Spelling variants against a comparison of all pairs, on made-up words."""

import random

import pytest

from tablefit.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def all_pairs(words: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= 2 * words[w] else None
    rows = []
    for w, n in words.items():
        root = w
        while form[root] is not None:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), None if form[w] is None else words[form[w]]))
    return rows


@pytest.mark.parametrize("group, task", [(20_000, 50_000), (5, 60)])
def test_forms_and_roots_are_those_of_all_pairs(spark, monkeypatch, group, task):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group)
    monkeypatch.setattr(spelling, "TASK_ROWS", task)
    rng = random.Random(group)
    words = {"".join(rng.choices("aabé", k=rng.randint(1, 7))): rng.choice([3, 3, 4, 8, 20, 41]) for _ in range(600)}
    # Long runs of one letter, and words that share all but their ends.
    words |= {"a" * 3000: 5, "a" * 3001: 10, "a" * 2999 + "b": 30, "prefix" * 4 + "x": 3, "prefix" * 4 + "y": 9, "alone": 7}
    rows = [(w, n, "x") for w, n in words.items()] + [(None, 5, "x")]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int, root string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == sorted(all_pairs(words))


def test_an_empty_vocabulary_gives_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_equal_endings_share_states():
    acceptors = spelling.Acceptors()
    start = acceptors.accept(sorted(a + b for a in "xyz" for b in ("ing", "ed", "")))
    assert acceptors.size[start] == 9 and len({target for target, _ in acceptors.arcs[start].values()}) == 1
