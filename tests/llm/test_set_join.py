"""The signature join against all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from corpus import DOCS, documents, odd_texts, read
from pyspark.sql import functions as F

from tessella.llm import set_join
from tessella.llm.components import connected_components
from tessella.llm.set_join import link_components, rarest, signatures


def groups_by_all_pairs(texts: dict, words: int = 4, percent: int = 85) -> dict:
    sets, holders, top = {}, {}, {i: i for i in texts}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, s in sets.items():
        for j, n in Counter(j for x in s for j in holders.get(x, ())).items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                top[b] = a
        for x in s:
            holders.setdefault(x, []).append(i)
    return {i: (len(sets[i]), root(i)) for i in texts}


def found(frame) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


def test_table_equals_all_pairs(spark, mid_dir):
    docs = read(spark, mid_dir, "documents")
    assert found(link_components(spark.read.parquet(f"{mid_dir}/documents.parquet"))) == groups_by_all_pairs(dict(zip(docs.doc_id, docs.text)))


def test_odd_rows(spark):
    assert found(link_components(documents(spark, odd_texts()))) == groups_by_all_pairs(odd_texts())


def test_chains_of_edits_and_shared_passages(spark):
    """Copies that drift word by word link only through their neighbours; a shared passage alone links nothing."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    texts, passage = {}, [word() for _ in range(60)]
    for chain in range(6):
        words = [word() for _ in range(rng.choice((9, 30, 120, 400)))]
        for _ in range(12):
            words[rng.randrange(len(words))] = word()
            texts[len(texts)] = " ".join(words)
    for _ in range(80):
        texts[len(texts)] = " ".join(passage + [word() for _ in range(rng.choice((5, 12, 40)))])
    ids = rng.sample(range(10_000), len(texts))
    texts = dict(zip(ids, texts.values()))
    assert found(link_components(documents(spark, texts))) == groups_by_all_pairs(texts)


@pytest.mark.parametrize("size", [6, 7, 12, 40, 300])
def test_similar_sets_share_a_signature(size):
    rng = np.random.default_rng(size)
    for _ in range(60):
        base = rng.integers(0, 2**64, 2 * size, dtype=np.uint64)
        larger = base[: int(rng.integers(size, size * 100 // 85 + 1))]
        drop = int(rng.integers(0, size))
        smaller = np.delete(larger, rng.choice(len(larger), min(drop, int(0.15 * len(larger))), replace=False))
        if 100 * len(smaller) < 85 * len(larger) or len(smaller) == len(larger):
            continue
        owners = np.repeat([0, 1], [len(larger), len(smaller)])
        sets, keys = signatures(owners, np.concatenate((np.sort(larger), np.sort(smaller))), np.bincount(owners), 85)
        assert set(keys[sets == 0]) & set(keys[sets == 1])


def test_rarest_elements_tell_a_shared_passage_from_a_similar_set():
    rng = np.random.default_rng(3)
    passage = np.sort(rng.integers(0, 2**64, 57, dtype=np.uint64))

    def rare(sets, frequent):
        sizes = np.array([len(s) for s in sets])
        owners, elements = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
        kept = rarest(owners, elements, sizes, 85, frequent, np.full(len(frequent), 9))
        return [set(elements[kept[owners[kept] == i]]) for i in range(len(sets))]

    apart = rare([np.concatenate((passage, rng.integers(0, 2**64, 12, dtype=np.uint64))) for _ in range(40)], passage)
    assert len(set.union(*apart)) == sum(map(len, apart)) == 40 * 11
    for _ in range(200):
        base = rng.integers(0, 2**64, int(rng.integers(6, 90)), dtype=np.uint64)
        part = rng.permutation(base)[: -(-85 * len(base) // 100)]
        for frequent in (passage[:0], np.sort(base[::2]), np.sort(part)):
            one, other = rare([base, part], frequent)
            assert one & other


def test_documents_compared_with_all_of_their_groups_are_not_read_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(set_join, "fresh_folder", lambda _, purpose: f"{tmp_path}/{purpose}")
    passage = " ".join(f"p{i}" for i in range(100))
    texts = {k: f"{passage} " + " ".join(f"w{k}x{i}" for i in range(12)) for k in range(2)}
    assert found(link_components(documents(spark, texts))) == groups_by_all_pairs(texts) == {0: (109, 0), 1: (109, 1)}
    stored = {name: spark.read.parquet(f"{tmp_path}/set-join/{name}").count() for name in ("members", "open")}
    assert stored["members"] > 0 and stored["open"] == 0


def test_folded_bits_never_differ_more_than_all_bits(spark):
    rng = np.random.default_rng(1)
    rows = [([int(x) for x in rng.integers(-(2**62), 2**62, n)], [int(x) for x in rng.integers(-(2**62), 2**62, m)]) for n, m in ((2, 2), (2, 4), (4, 8), (8, 8), (16, 32))]
    a, b = F.col("a"), F.col("b")
    sides = spark.createDataFrame(rows, "a array<long>, b array<long>")
    bits = sides.select(set_join._differing_bits(set_join._folded(a), set_join._folded(b)).alias("few"), set_join._differing_bits(a, b).alias("all"), F.size(set_join._folded(b)).alias("n"))
    assert all(0 < r.few <= r["all"] and r.n <= 4 for r in bits.collect())


def test_empty_table_and_components(spark):
    assert link_components(spark.createDataFrame([], DOCS)).collect() == []
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (70, 70)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 60: 50}
