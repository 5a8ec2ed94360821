"""The tree of conversation openings against a plain dictionary of all prefixes.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from ticklens.llm.prefixes import opening_tree

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
TURNS = "conv_id long, turn int, role string, text string, depth string"  # the last has a result's name


def plain(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    rows, leaves, saved = [], {}, {}
    for opening in sorted(members, key=len, reverse=True):
        own, below = members[opening], children[opening]
        leaves[opening] = sum(leaves[c] for c in below) or 1
        saved[opening] = sum(saved[c] for c in below) + (len(own) - 1) * (len(opening[-1][1]) if opening else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(opening))
        parent = min(members[opening[:-1]]) if opening else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(own), len(opening), parent, len(own), len(below), leaves[opening], saved[opening], digest))
    return sorted(rows, key=str)


def found(spark, conversations, **options):
    rows = [(c, i, *turn, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    tree = opening_tree(spark.createDataFrame(rows, TURNS).repartition(3), ids, **options)
    return sorted(map(tuple, tree.select(*COLUMNS).collect()), key=str)


@pytest.mark.parametrize("block_turns", [1, 5, 200_000])
def test_tree_equals_all_prefixes(spark, block_turns):
    """Copies, openings of each other, a long chain, no turns, and blocks that cut through all of them."""
    rng = random.Random(block_turns)
    kinds = [("user", "é a"), ("user", ""), ("tool", "é a"), ("", "longer text")]
    conversations = {i: rng.choices(kinds[: rng.randrange(1, 5)], k=rng.randrange(6)) for i in range(8, 120)}
    conversations |= {i: [kinds[0]] * 40 for i in range(200, 240)} | {300: [kinds[0]] * 45}
    assert found(spark, conversations, block_turns=block_turns) == plain(conversations)


def test_nulls_repeats_and_missing_ids(spark):
    rows = [(1, None, "b", None, ""), (1, 0, None, "x", ""), (1, 0, None, "x", ""), (2, 5, "b", "", ""), (None, 1, "b", "", "")]
    got = opening_tree(spark.createDataFrame(rows, TURNS)).select(*COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == plain({1: [("b", ""), ("", "x"), ("", "x")], 2: [("b", "")]})


def test_no_conversations_have_no_root(spark):
    assert opening_tree(spark.createDataFrame([], TURNS)).count() == 0
