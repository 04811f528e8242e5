"""The prefix tree against a plain walk over every beginning. All turns are made up."""

import hashlib
import random
import re

import pytest

from shelfwise.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string"
COLUMNS = [field.split()[0] for field in prefixes.NODE.split(", ")]


def plain_tree(conversations):
    """Rows as ``prefix_tree`` returns them, from a dictionary of conversation id to (role, text) turns."""
    members = {}
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(name)
    found = []
    for path, names in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(n) for n in sorted(names) if tuple(conversations[n]) == path)
        found.append((min(names), len(path), min(members[path[:-1]]) if path else None, len(names),
                      sum(q[:-1] == path for q in members if q), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def made_up(seed, count=120):
    draw, told = random.Random(seed), {}
    for name in draw.sample(range(-9000, 9000), count):
        told[name] = [(draw.choice(["user", "", "assistant"]), draw.choice(["", "hi", "so it  is\n", "a b c"])) for _ in range(draw.choice([0, 1, 2, 3, 6]))]
    return told


@pytest.mark.parametrize("container", [1, 7, 10_000])
def test_nodes_equal_a_plain_walk(spark, container, monkeypatch):
    told = made_up(container)
    told |= {20_000 + i: [("user", "same")] * 9 for i in range(30)}  # copies that no further turn tells apart
    monkeypatch.setattr(prefixes, "COPIES", 2)
    rows = [(name, n, role or None, text or None) for name, turns in told.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    names = spark.createDataFrame([(name,) for name in told], "conv_id long")
    found = prefixes.prefix_tree(turns, names, container).select(COLUMNS)
    assert sorted(map(tuple, found.collect()), key=str) == plain_tree(told)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, "user", "then"), (1, 0, "user", "then"), (None, 0, "user", "nobody's"), (2, 5, "user", "first")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' AS path", "1 AS n_convs")  # names that the result uses too
    found = prefixes.prefix_tree(turns).select(COLUMNS)
    told = {1: [("user", "first"), ("user", "then"), ("user", "then")], 2: [("user", "first")]}
    assert sorted(map(tuple, found.collect()), key=str) == plain_tree(told)
    assert prefixes.prefix_tree(turns.limit(0)).count() == 0


def test_one_very_long_conversation(spark):
    turns = spark.range(30_000).selectExpr("id DIV 29999 AS conv_id", "id AS turn", "'user' AS role", "'word ' || id AS text")
    found = prefixes.prefix_tree(turns)
    assert found.count() == 30_001 and found.agg({"depth": "max"}).first()[0] == 29_999
