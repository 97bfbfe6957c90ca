"""Properties checked against plain Python over many generated inputs at once."""

from __future__ import annotations

import itertools
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessella.functions.text import is_blank, strip_whitespace, tokens
from tessella.operators import baskets as ops


def test_white_space_matches_python_strip_for_every_bmp_character(spark):
    chars = [chr(c) for c in range(0x10000) if not 0xD800 <= c <= 0xDFFF]
    df = spark.createDataFrame([(c,) for c in chars], "c string")
    got = df.select("c", is_blank("c").alias("blank"), strip_whitespace(F.concat(F.col("c"), F.lit("x"), F.col("c"))).alias("s")).collect()
    for row in got:
        assert row.blank == (row.c.strip() == ""), hex(ord(row.c))
        assert row.s == (row.c + "x" + row.c).strip(), hex(ord(row.c))


SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from("aZq'_- 9\tÜé　﻿xyz"), max_size=30), min_size=1, max_size=60))
def test_tokens_match_python_findall(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i long, s string")
    got = {r.i: list(r.t) for r in df.select("i", tokens("s").alias("t")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == re.findall("[a-zA-Z]+", s)


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["a", "b", "c", "", "10", "9", "Ü"]), max_size=9), min_size=1, max_size=40))
def test_pair_counts_match_brute_force_under_any_partitioning(spark, baskets):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "line_id long, items array<string>")
    want = Counter()
    for b in baskets:
        for x, y in itertools.combinations(b, 2):
            want[(min(x, y), max(x, y))] += 1
    for parts in (1, 7):
        got = {(r.item_a, r.item_b): r.pair_count for r in ops.pair_counts(df.repartition(parts)).collect()}
        assert got == dict(want)
        assert sum(got.values()) == sum(len(b) * (len(b) - 1) // 2 for b in baskets)


def test_stripping_a_long_white_space_run_is_linear(spark):
    import time

    # A made-up line with a 50,000-character run of spaces inside and white space at both ends.
    s = "\t a" + " " * 50_000 + "b 　"
    df = spark.createDataFrame([(s,)], "v string")
    df.select(strip_whitespace(F.lit("  x  ")).alias("x")).first()
    start = time.perf_counter()
    got = df.select(strip_whitespace("v").alias("x")).first().x
    assert got == s.strip()
    assert time.perf_counter() - start < 20
