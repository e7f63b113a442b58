"""The prefix trie and its subtree totals against plain loops, on made-up conversations and trees."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from logwarden.llm.conversation_trie import branched_prefixes, conversation_prefix_trie, prefix_trie
from logwarden.llm.tree_totals import subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def _plain_trie(rows):
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(found)] for c, found in own.items()}
    rebuilt = {}
    for c, found in turns.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = turns.get(c - c % 100, [])[:h] + found[h:]
    members = defaultdict(list)
    for c, found in sorted(rebuilt.items()):
        for d in range(len(found) + 1):
            members[tuple(found[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    result = {}
    for node in sorted(members, key=len, reverse=True):
        below = [result[c] for c in children[node]]
        ends = ",".join(str(c) for c in members[node] if len(rebuilt[c]) == len(node))
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        result[node] = (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                        len(below), sum(b[5] for b in below) or 1, saved + sum(b[6] for b in below),
                        hashlib.sha256(ends.encode()).hexdigest())
    return sorted(result.values(), key=str)


def _conversations():
    rng = random.Random(4)
    rows = []
    for conv in [*range(0, 40), *range(100, 130), *range(205, 230), 301, 400, 5000]:
        for turn in range(rng.randint(1, 9)):
            rows.append((conv, turn, rng.choice(["user", "assistant"]), rng.choice(["a", "b", "é🙂", ""]), "x", "y"))
    rows += [(401, t, "user", f"long {t % 7}", None, None) for t in range(150)]  # one long dialogue
    rows += [(400, None, None, None, None, None), (None, 1, "user", "lost", None, None), (7, 100, None, "a", None, None)]
    return [*rows, rows[0], rows[3]]


def test_trie_equals_the_plain_loop(spark):
    rows = _conversations()
    # Equal turn numbers are put into some fixed order; keep them apart here to know which.
    unique = list({(r[0], r[1]): r for r in rows}.values())
    found = prefix_trie(branched_prefixes(spark.createDataFrame(unique, SCHEMA).repartition(4))).collect()
    assert sorted(map(tuple, found), key=str) == _plain_trie(unique)


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = [(0, 0, "user", "hi", None, None)] * 3
    found = prefix_trie(branched_prefixes(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted(map(tuple, found), key=str) == _plain_trie(rows)


def test_stored_conversations(spark, dataset):
    path, duck = dataset
    rows = duck.execute("SELECT conv_id, turn, role, text FROM read_parquet(?)", [f"{path}/conversations.parquet"]).fetchall()
    found = [tuple(r) for r in conversation_prefix_trie(spark, path).collect()]
    assert len(found) == len({(r[0], r[1]) for r in found})
    if len({(r[0], r[1]) for r in rows}) == len(rows):
        assert sorted(found, key=str) == _plain_trie(rows)


def test_no_conversation_gives_no_node(spark):
    assert prefix_trie(branched_prefixes(spark.createDataFrame([], SCHEMA))).count() == 0


@pytest.mark.parametrize("shape", ["chain", "star", "random", "caterpillar"])
def test_totals_of_any_tree(spark, shape):
    rng = random.Random(9)
    parent = {0: None}
    for n in range(1, 80):
        parent[n] = {"chain": n - 1, "star": 0, "random": rng.randrange(n), "caterpillar": n - 1 - n % 2 if n > 1 else 0}[shape]
    depth = {0: 0}
    for n in range(1, 80):
        depth[n] = depth[parent[n]] + 1
    values, totals = {n: rng.randint(0, 9) for n in parent}, defaultdict(int)
    for n in parent:
        at = n
        while at is not None:
            totals[at] += values[n]
            at = parent[at]
    rows = [(n, p, depth[n], sum(q == n for q in parent.values()), values[n]) for n, p in parent.items()]
    table = spark.createDataFrame(rows, "node long, parent long, depth int, n_children long, value long")
    assert {r[0]: r[1] for r in subtree_totals(table, ["value"]).collect()} == dict(totals)
