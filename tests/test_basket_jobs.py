"""Basket jobs: parsing edge cases built here, and whole-table agreement with its SQL statement."""

from __future__ import annotations

import itertools
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tessella.operators import baskets as ops

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# Transaction lines made up for the test, one per parsing rule; line 1 is delivered twice.
EDGE = [
    (1, "f", 1, "t1\ta b c"),
    (1, "f", 1, "t1\ta b c"),
    (2, "f", 2, "t2\tb a"),
    (3, "f", 3, "t3\tc c d"),
    (4, "f", 4, "t4\td  e"),
    (5, "f", 5, "t5\tsolo"),
    (6, "f", 6, "t6\t"),
    (7, "f", 7, ""),
    (8, "f", 8, "  \t "),
    (9, "f", 9, "t7 a b"),
    (10, "f", 10, "t8\ta\tb"),
    (11, "f", 11, "t9\t d c "),
    (12, "f", 12, "t1\t9 10"),
    (13, "f", 13, None),
    (14, "f", 14, "t10\t　x y \r"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE, LINE_SCHEMA)


def test_parse_and_reject(edge):
    baskets = {r.line_id: (r.transaction_id, list(r.items)) for r in ops.parse_transactions(edge.dropDuplicates(["line_id"])).collect()}
    assert baskets[4] == ("t4", ["d", "", "e"])
    assert baskets[6] == ("t6", [""])
    assert baskets[11] == ("t9", ["d", "c"])
    assert baskets[14] == ("t10", ["x", "y"])
    assert 8 not in baskets and 7 not in baskets and 13 not in baskets
    rejected = {r.line_id: r.n_fields for r in ops.rejected_transactions(edge.dropDuplicates(["line_id"])).collect()}
    assert rejected == {9: 1, 10: 3}


def test_pairs_follow_positions_and_string_order(edge):
    counts = {(r.item_a, r.item_b): r.pair_count for r in ops.pair_counts(ops.distinct_baskets(edge)).collect()}
    assert counts[("c", "d")] == 3
    assert counts[("a", "b")] == 2
    assert counts[("c", "c")] == 1
    assert counts[("", "d")] == 1 and counts[("", "e")] == 1
    assert counts[("10", "9")] == 1
    assert sum(counts.values()) == 3 + 1 + 3 + 3 + 0 + 0 + 1 + 1 + 1


def test_top_pair_tie_goes_to_greatest(spark, edge):
    only_first = edge.where("line_id = 1")
    top = ops.most_frequent_pair(ops.pair_counts(ops.distinct_baskets(only_first))).collect()
    assert [(r.pair, r.pair_count) for r in top] == [("b c", 1)]
    none = ops.most_frequent_pair(ops.pair_counts(ops.distinct_baskets(edge.where("line_id = 5")))).collect()
    assert none == []
    full = ops.most_frequent_pair(ops.pair_counts(ops.distinct_baskets(edge))).collect()
    assert [(r.pair, r.pair_count) for r in full] == [("c d", 3)]


def test_pairs_match_brute_force(spark, edge):
    baskets = ops.distinct_baskets(edge).collect()
    want = sorted(
        (r.line_id, i, j, min(r["items"][i], r["items"][j]), max(r["items"][i], r["items"][j]))
        for r in baskets
        for i, j in itertools.combinations(range(len(r["items"])), 2)
    )
    got = sorted(tuple(r) for r in ops.item_pairs(ops.distinct_baskets(edge)).collect())
    assert got == want


def test_heavy_hitters_with_pruned_summary(spark):
    # Made-up baskets: one pair in every basket, and many pairs seen once, so a
    # small summary has to prune.
    rows = [(i, "f", i, f"T{i}\thot pot u{i} v{i} w{i}") for i in range(3000)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA).repartition(3)
    baskets = ops.distinct_baskets(lines)
    exact = {(r.item_a, r.item_b): r.pair_count for r in ops.pair_counts(baskets).collect()}
    total = sum(exact.values())
    got = {(r.item_a, r.item_b): r for r in ops.frequent_pairs_one_pass(baskets, support=0.05, error=0.01).collect()}
    assert ("hot", "pot") in got
    for pair, r in got.items():
        assert exact[pair] >= 0.04 * total
        assert exact[pair] - 0.01 * total <= r.approx_count <= exact[pair]
        assert r.n_occurrences == total
    # The two-pass filter with few buckets (many collisions) still finds exactly the frequent pairs.
    two_pass = {(r.item_a, r.item_b): r.approx_count for r in ops.frequent_pairs(baskets, support=0.05, buckets=16).collect()}
    assert two_pass == {p: n for p, n in exact.items() if n >= 0.05 * total}


def test_distinct_pair_estimate_counts_every_basket(spark):
    # Made-up baskets: empty, single item, and two with pairs.
    df = spark.createDataFrame([(1, []), (2, ["a"]), (3, ["a", "b", "a"]), (4, ["b", "a"])], "line_id long, items array<string>")
    row = ops.distinct_pair_estimate(df).first()
    assert (row.n_baskets, row.n_occurrences, row.distinct_pairs_estimate) == (4, 4, 2.0)
