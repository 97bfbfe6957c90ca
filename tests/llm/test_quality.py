"""Quality measures against plain Python, and host verdicts."""

from __future__ import annotations

from collections import Counter

from corpus import DOCS, documents, odd_texts, read

from tessella.llm import quality


def plain(text: str | None) -> tuple:
    raw = (text or "").encode()
    words = [w.decode() for w in raw.split()]
    triples = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for j in range(3)}
    lines = [x for x in raw.split(b"\n") if x.split()]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(raw.count(c) for c in b"#*$%&|<>"), len(lines) - len(set(lines)), len(covered), failed


def measured(frame) -> dict:
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in frame.collect()}


def test_measures(spark, mid_dir):
    docs = read(spark, mid_dir, "documents")
    texts = dict(zip(docs.doc_id, docs.text))
    assert measured(quality.judge_documents(spark.read.parquet(f"{mid_dir}/documents.parquet"))) == {i: plain(t) for i, t in texts.items()}
    assert measured(quality.judge_documents(documents(spark, odd_texts(), source=None))) == {i: plain(t) for i, t in odd_texts().items()}
    assert quality.judge_documents(spark.createDataFrame([], DOCS)).collect() == []


def test_hosts_decide_on_soft_rules(spark):
    """Made-up hosts: one mostly junk, one mostly good, one with a single bad page."""
    good = " ".join(f"word{i}" for i in range(80))
    marked = good.replace("word", "#word#")
    rows = [(i, marked if i % 10 else good, "en", "junk", 0) for i in range(200)]
    rows += [(1000 + i, good if i % 20 else marked, "en", "fine", 0) for i in range(400)]
    rows += [(2000, marked, "en", "tiny", 0), (2001, marked, "en", None, 0), (2002, good, "en", None, 0)]
    rows += [(3000 + i, good, "en", f"h{i % 30}", 0) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert {i for i, text, *_ in rows if text == good} <= kept
    assert not kept & {i for i in range(200) if i % 10}
    assert {1000, 2000, 2001} <= kept
    assert quality.keep_good(docs).columns == docs.columns
