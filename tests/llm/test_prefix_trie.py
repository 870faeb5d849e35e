"""The prefix trie against nested dictionaries. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from series_lens.llm.prefix_trie import find_close, prefix_nodes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def _expected(paths: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in paths.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        size = len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(x for x, _ in below) or 1, sum(x for _, x in below) + (len(members[node]) - 1) * size)
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]),
                   *totals[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                  for node, m in members.items())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(6)
    said = [("user", t) for t in ("hi", "hello", "ü" * 40, "")] + [("assistant", "hi"), ("", "hi"), ("use", "rhi")]
    paths = {i: [rng.choice(said[:rng.randint(1, 7)]) for _ in range(rng.randint(0, 7))] for i in range(300)}
    paths |= {i: [said[0], said[4]] for i in range(300, 420)}  # many equal conversations
    paths |= {420 + i: [said[k % 5] for k in range(90 + 3 * i)] for i in range(4)}  # long ones
    return paths


@pytest.mark.parametrize("turns_per_shard", [12, 150, 100_000])
def test_nodes_match_nested_dictionaries(spark, conversations, turns_per_shard):
    rows = [(c, None if not k else k, r or None, t or None, "more")
            for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", "")],
                                  "conv_id long, turn int, role string, text string, path string")
    listed = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_nodes(turns, listed, turns_per_shard).select(COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_expected(conversations), key=str)


def test_an_empty_table_has_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_nodes(turns).collect() == []


def test_every_parenthesis_finds_its_partner():
    draw = random.Random(8)
    for length in (1, 40, 3000):
        signs, depth = [], 0
        for _ in range(length):
            up = depth == 0 or draw.random() < 0.52
            signs.append(1 if up else -1)
            depth += signs[-1]
        signs += [-1] * depth
        stack, want = [], {}
        for i, s in enumerate(signs):
            if s > 0:
                stack.append(i)
            else:
                want[stack.pop()] = i
        opens = np.flatnonzero(np.array(signs) > 0)
        assert find_close(np.cumsum(signs, dtype=np.int32), opens).tolist() == [want[i] for i in opens.tolist()]
