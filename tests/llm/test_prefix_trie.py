"""The prefix trie against one built turn by turn. All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from salesmart.llm import jobs
from tests.llm.corpus import WORD


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))

    def below(node):
        leaves, saved = (0, 0) if children[node] else (1, 0)
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved + (len(members[node]) - 1) * (len(WORD.findall(node[-1][1])) if node else 0)

    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *below(node),
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest())
                  for node, m in members.items())


def rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(c, t, role, text) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]


def test_trie_matches_brute_force(spark):
    rng = random.Random(4)
    conversations = {c: [(rng.choice(["user", "tool"]), rng.choice(["a b", "a  b c", "", "é"])) for _ in range(rng.choice([1, 2, 4, 9]))]
                     for c in rng.sample(range(10 ** 5), 400)}
    long = [("user", f"turn {i}") for i in range(120)]
    conversations |= {-5 - i: long[:90 + i] for i in range(20)} | {-100 - i: list(long) for i in range(60)} | {7: [], 8: []}
    turns = spark.createDataFrame(rows(conversations), "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(7,), (8,)], "conv_id long")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several ranges also of few rows
    try:
        got = [tuple(r) for r in jobs.prefix_trie_report(turns.repartition(3), ids).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sorted(got) == brute_force(conversations)


def test_nulls_ties_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string, path string, words int"
    turns = spark.createDataFrame([(1, 5, "user", "last", "x", 1), (1, None, None, None, "x", 1), (1, 3, "b", "", "x", 1), (1, 3, "a", "", "x", 1),
                                   (None, 1, "user", "no id", "x", 1), (2, 1, "", "", "x", 1), (2, 1, "", "", "x", 1)], schema)
    got = sorted((r.conv_id, r.depth, r.n_convs) for r in jobs.prefix_trie_report(turns).collect())
    assert got == [(1, 0, 2), (1, 1, 2), (1, 2, 1), (1, 3, 1), (1, 4, 1), (2, 2, 1)]
    assert jobs.prefix_trie_report(turns.limit(0)).count() == 0
