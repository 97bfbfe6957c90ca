"""The pipeline removes what it should and keeps clean documents."""

from __future__ import annotations

import corpus_pipeline
from corpus import documents, read
from test_phrase_index import words
from test_set_join import groups_by_all_pairs


def test_stages_on_a_table(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, mid_dir).cache()
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
        assert docs.count() == len(seen[name])
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.dtypes == before.dtypes
    assert all(len((t or "").split()) >= 40 for t in seen["quality rules"].values())
    groups = groups_by_all_pairs(seen["line dedup"], words=5, percent=80)
    assert set(seen["n-gram Jaccard join"]) == {top for _, top in groups.values()}
    items = read(spark, mid_dir, "benchmark")
    passages = {tuple(w[i : i + 10]) for w in map(words, items.text) for i in range(len(w) - 9)}
    clean = {i for i, t in seen["n-gram Jaccard join"].items() if passages.isdisjoint(zip(*(words(t)[j:] for j in range(10))))}
    assert set(seen["benchmark decontamination"]) == clean
    assert set(seen["source mix"]) <= clean and len(seen["source mix"]) > 100


def test_near_copies_by_five_words(spark):
    """One other word in 50 leaves 80.4 % of the five-word shingles, but only 84.3 % of those of four words."""
    text = [f"word{i}" for i in range(50)]
    docs = documents(spark, {1: " ".join(text), 2: " ".join([*text[:25], "other", *text[26:]])})
    assert [r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()] == [1]
