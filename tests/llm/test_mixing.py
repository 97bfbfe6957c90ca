"""Raking against plain iterative fitting, and the drawn mix against its targets."""

from __future__ import annotations

import numpy as np
import pytest
from corpus import DOCS, documents, odd_texts

from tessella.llm import mixing


def test_raking_meets_both_marginals(spark):
    rng = np.random.default_rng(0)
    table, rows, columns = rng.uniform(1, 50, (4, 3)), np.array([10.0, 20, 30, 40]), np.array([50.0, 25, 25])
    cells = [(i, j, float(table[i, j]), float(rows[i]), float(columns[j])) for i in range(4) for j in range(3)]
    got = mixing.rake(spark.createDataFrame(cells, "a int, b int, weight double, want_a double, want_b double"), {"a": "want_a", "b": "want_b"}, tolerance=1e-9, most_sweeps=60)
    for _ in range(500):
        table *= (rows / table.sum(axis=1))[:, None]
        table *= columns / table.sum(axis=0)
    assert {(r.a, r.b): pytest.approx(r.weight, rel=1e-6) for r in got.collect()} == {(i, j): table[i, j] for i in range(4) for j in range(3)}


def test_mix_of_a_table(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    mix = mixing.mix_documents(docs, topics=3).toPandas()
    tokens = docs.selectExpr("doc_id", "lang", r"size(filter(split(text, '[ \\t-\\r]+'), x -> x != '')) as n").toPandas()
    assert mix.set_index("doc_id").tokens.to_dict().items() <= tokens.set_index("doc_id").n.to_dict().items()
    share = (mix.tokens * mix.copies).groupby(mix.lang).sum()
    target = tokens.groupby("lang").n.sum() ** 0.7
    assert abs(share / share.sum() - target / target.sum()).max() < 0.06
    assert 0.4 < share.sum() / tokens.n.sum() < 0.6
    assert mixing.mix_documents(docs, topics=3).count() == len(mix)


def test_odd_rows(spark):
    mix = mixing.mix_documents(documents(spark, odd_texts(), source=None), budget=2.0).collect()
    assert {r.doc_id for r in mix} <= set(odd_texts()) - {0, 1, 2, 12} and all(r.source is None for r in mix)
    assert mixing.mix_documents(spark.createDataFrame([], DOCS)).collect() == []
