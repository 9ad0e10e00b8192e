"""Shared openings of conversations against nested dictionaries, on made-up turns."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from snapmart.llm import prefix_tree as tree

from pyspark.sql import functions as F

TURNS = "conv_id long, turns array<struct<role string, text string>>"


def _conversations():
    """Made-up conversations: shared openings, many copies, empty, missing and very long ones."""
    rng = np.random.default_rng(2)
    rows = [(n, [("user" if d % 2 == 0 else "assistant", " ".join(["hm"] * int(rng.integers(0, 3))))
                 for d in range(int(rng.integers(0, 6)))]) for n in range(300)]
    rows += [(n, [("user", "same question"), ("assistant", "same answer")]) for n in range(300, 420)]
    rows += [(420, [("user", "very long")] * 300), (421, [("user", "very long")] * 299 + [("user", "end")]),
             (422, None), (423, [(None, None)]), (424, [("", "")]), (425, [None]), (None, [("user", "same question")]),
             (None, [("user", "alone")]), (-7, [("user", "a"), ("b", "")]), (-8, [("user", "ab"), ("", "")]),
             (5, [("user", "repeated id")]), (300, [("user", "same question"), ("assistant", "same answer")])]
    return rows


def _expected(rows):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in rows:
        path = tuple((t[0] or "", t[1] or "") if t else ("", "") for t in turns or [])
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * words

    def least(node):
        return min((c for c in members[node] if c is not None), default=None)
    out = []
    for node, convs in members.items():
        ids = ",".join(str(c) for c in sorted(c for c in ends[node] if c is not None))
        out.append((len(node), least(node), least(node[:-1]) if node else None, len(convs), children[node],
                    leaves[node], saved[node], hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_turns", [200_000, 60])
def test_tree_equals_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(tree, "SHARD_TURNS", shard_turns)
    rows = _conversations()
    frame = spark.createDataFrame(rows, TURNS).repartition(3).select(
        "*", *[F.lit("other").alias(n) for n in ("path", "words", "shard", "node_id", "digests", "before", "depth")])
    nodes, ends = tree.prefix_tree(frame)
    found = nodes.join(tree.member_digests(ends), "node_id", "left").select(
        "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    assert sorted((tuple(r) for r in found.collect()), key=str) == _expected(rows)


def test_tree_of_no_conversations(spark):
    nodes, ends = tree.prefix_tree(spark.createDataFrame([], TURNS))
    assert nodes.count() == 0 and ends.count() == 0 and tree.member_digests(ends).count() == 0


def test_turns_are_ordered_with_missing_numbers_first(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", None), (1, 1, None, "b"), (1, 1, None, "b"), (2, 0, "user", "x")]
    got = tree.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r[0]: [tuple(t) for t in r[1]] for r in got.collect()} == {
        1: [("user", ""), ("", "b"), ("", "b"), ("user", "c")], 2: [("user", "x")]}


def test_medians_name_every_position_once():
    assert sorted(tree.medians(11)) == list(range(11)) and next(tree.medians(11)) == 5
