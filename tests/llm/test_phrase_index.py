"""Phrase matches of the positional index against a plain search."""

from __future__ import annotations

import hashlib
import re

from corpus import DOCS, documents, odd_texts, read

from tessella.llm import jobs, phrase_index


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(docs: dict, items: list[tuple], window: int = 10) -> dict:
    wanted = {}
    for item, text in items:
        w = words(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            wanted.setdefault(tuple(w[i : i + n]), set()).add(item)
    out = {}
    for doc, text in docs.items():
        w, hit, met = words(text), set(), set()
        for n in {len(k) for k in wanted}:
            for i in range(len(w) - n + 1):
                if found := wanted.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    met |= found
        out[doc] = (len(w), len(hit), sorted(str(x) for x in met if x is not None))
    return out


def test_table_equals_plain_search(spark, mid_dir):
    docs, items = read(spark, mid_dir, "documents"), read(spark, mid_dir, "benchmark")
    want = plain(dict(zip(docs.doc_id, docs.text)), list(zip(items.item_id, items.text)))
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in jobs.benchmark_overlap(spark, mid_dir).collect()}
    assert got == {i: (n, hit, len(met), hashlib.sha256(",".join(met).encode()).hexdigest(), hit > 0) for i, (n, hit, met) in want.items()}
    assert any(x[4] for x in got.values())


def test_odd_rows(spark):
    items = [(1, "a b c"), (2, "a b c"), (3, None), (4, "..."), (5, "five ONE two"), (6, " ".join("abcdefghijkl")), (6, "É é"), (None, "naïve café"), (7, "a a a"), (7, "a a a"), (8, "four five one two three four five one two three four")]
    texts = odd_texts() | {200: "a a a a a", 201: "x A-b,c! a b", 202: "b c d e f g h i j k l"}
    frame = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, list(r.item_ids)) for r in phrase_index.find_contamination(documents(spark, texts), frame).collect()}
    assert got == plain(texts, items)
    assert phrase_index.find_contamination(spark.createDataFrame([], DOCS), frame).collect() == []
    clean = phrase_index.find_contamination(documents(spark, texts), frame.limit(0)).collect()
    assert len(clean) == len(texts) and not any(r.n_hit for r in clean)


def test_near_matches(spark, tmp_path):
    docs = documents(spark, {1: "red x green x blue", 2: "blue green red", 3: "red green " + "x " * 30 + "blue", 4: "red green"})
    phrases = phrase_index.read_phrases(spark.createDataFrame([(1, "red green blue")], "item_id long, text string"))
    index = phrase_index.build_index(docs, str(tmp_path / "index"))
    assert {r.doc for r in phrase_index.near_matches(index, phrases, within=5).collect()} == {1, 2}
