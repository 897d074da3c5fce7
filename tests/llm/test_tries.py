"""The prefix tree of made-up conversations against a plain version."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from tillwise.llm import tries

TURNS = "conv_id long, turn int, role string, text string, key string, words string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ends_sha256"]


def plain(talks: dict[int, list[tuple]]) -> list[tuple]:
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * words
            leaves[node[:depth]] += node not in children
    ends = lambda node: ",".join(map(str, sorted(c for c in members[node] if len(talks[c]) == len(node))))
    return sorted((min(c), len(n), min(members[n[:-1]]) if n else None, len(c), children[n], leaves[n], saved[n],
                   hashlib.sha256(ends(n).encode()).hexdigest()) for n, c in members.items())


def found(talks, folder: str) -> list[tuple]:
    return sorted(tuple(r) for r in tries.prefix_tree(talks, folder).select(COLUMNS).collect())


def test_equals_brute_force(spark, scratch_dir):
    rng = random.Random(5)
    talks = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "yes", "no  thanks", "a b c"])) for _ in range(rng.randint(0, 4))] for c in range(-3, 400)}
    # Made up: one conversation that many others repeat, over several blocks of ids, and a long one.
    talks |= {c: [("user", "hello there"), ("assistant", "hi")] for c in range(8_000, 13_000)}
    talks[20_000] = [("user", f"step {k}") for k in range(120)]
    rows = spark.createDataFrame(list(talks.items()), "conv_id long, turns array<struct<role string, text string>>")
    assert found(rows, f"{scratch_dir}/tree") == plain(talks)


def test_odd_turns(spark, scratch_dir):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (1, 2, "user", "b"), (2, 1, None, None), (None, 1, "user", "x"), (3, 1, "", "")]
    turns = spark.createDataFrame([(*r, "k", "w") for r in rows], TURNS)
    expected = plain({1: [("user", "a"), ("user", "b"), ("user", "b")], 2: [("", "")], 3: [("", "")]})
    assert found(tries.conversations(turns), f"{scratch_dir}/tree") == expected
    assert found(tries.conversations(turns.limit(0)), f"{scratch_dir}/none") == []
