"""The conversation tree against a plain one."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from trees import plain_tree

from tessella.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string"


def found(nodes, ends) -> dict:
    at = defaultdict(list)
    for r in ends.collect():
        at[r.node_conv_id, r.depth].append(r.conv_id)
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, sorted(at[r.conv_id, r.depth])) for r in nodes.collect()}


def table(spark, conversations: dict):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


def made_up(seed: int) -> dict:
    """Made-up chats with a common first turn, many equal ones, one long chain with side branches, and some without turns."""
    rng = random.Random(seed)
    chain = [("user", f"é{i % 7}") for i in range(90)]
    chats = [[("user", rng.choice("ab")) for _ in range(rng.randint(0, 6))] for _ in range(150)]
    chats += [[("system", "hello"), *[("user", rng.choice("abcdef")) for _ in range(3)]] for _ in range(150)]
    chats += [[("system", "hello"), ("user", "x")]] * 60 + [[*chain[: rng.randint(1, 90)], ("user", str(i))] for i in range(40)] + [chain]
    return dict(zip(rng.sample(range(10_000), len(chats)), chats))


@pytest.mark.parametrize(("seed", "piece_nodes"), [(1, 2_000), (2, 25), (3, 8)])
def test_equals_plain_tree(spark, seed, piece_nodes):
    chats = made_up(seed)
    assert found(*prefix_tree(*table(spark, chats), piece_nodes=piece_nodes)) == plain_tree(chats)


def test_odd_rows(spark):
    """Null and repeated turn numbers, null roles and texts, null ids, an empty and a very long text."""
    long = "w" * 300_000
    rows = [(1, None, "user", "a"), (1, 0, None, None), (2, None, "user", "a"), (2, 5, "", ""), (3, 1, "us", "era"), (4, 1, "user", "a"), (5, 1, "user", long), (6, 1, "user", long), (None, 1, "user", "a")]
    rows += [(7, 1, "user", "b"), (7, 1, "user", "a"), (8, 1, "user", "a"), (8, 1, "user", "b")]
    got = found(*prefix_tree(spark.createDataFrame(rows, TURNS).selectExpr("*", "text as node", "turn as depth", "1 as weight")))
    a, b = ("user", "a"), ("user", "b")
    chats = {1: [a, ("", "")], 2: [a, ("", "")], 3: [("us", "era")], 4: [a], 5: [("user", long)], 6: [("user", long)]}
    assert got in [plain_tree(chats | {7: equal, 8: equal}) for equal in ([a, b], [b, a])]


def test_empty_tables(spark):
    turns, ids = table(spark, {1: [("user", "a")]})
    assert [t.collect() for t in prefix_tree(turns.limit(0))] == [[], []]
    assert [t.collect() for t in prefix_tree(turns.limit(0), ids.limit(0))] == [[], []]
    assert found(*prefix_tree(turns.limit(0), ids)) == plain_tree({1: []})
