"""Jobs over a folder of tables, one for each operator; all take ``(spark, base_dir)`` and read whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import bpe, extraction, language, line_dedup, mixing, phrase_index, pii, quality, secret_scan, set_join, spans, warc
from tessella.session import fresh_folder
from tessella.sources.tables import table_path

DICTIONARY_PAGES = 200


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _spans_digest(found: DataFrame, base: str, kinds: tuple[str, ...]) -> DataFrame:
    counts = (spans.count_kind(base, k).alias(f"n_{k}") for k in kinds)
    return found.select("doc_id", *counts, F.sha2(spans.as_text(base), 256).alias("base_sha256"), spans.as_text("spans").alias("spans"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page in Zstandard WARC files and list the records read back from them.

    The dictionary is trained on ``DICTIONARY_PAGES`` pages; it affects the files' size only.
    """
    pages = warc.mark_revisits(_read(spark, base_dir, "pages").select("page_id", "url", "html"))
    samples = [r[0].encode() for r in _read(spark, base_dir, "pages").where("length(html) between 1 and 100000").select("html").limit(DICTIONARY_PAGES).collect()]
    path = fresh_folder(spark, "archives")
    warc.write_archives(pages, path, warc.train_dictionary(samples))
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, found through a new ledger: each distinct text is scanned once."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    return _spans_digest(secret_scan.scan_versions(docs, fresh_folder(spark, "secret-ledger")), "spans", secret_scan.KINDS)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in every document."""
    return _spans_digest(pii.find_personal_data(_read(spark, base_dir, "documents")), "base", pii.KINDS)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, its source serving as its host."""
    found = quality.judge_documents(_read(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host", "host_rate")


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents' words that lie in passages of benchmark items."""
    found = phrase_index.find_contamination(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def passage_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the long stretches and the passages of several lines that an earlier document has."""
    return line_dedup.drop_repeated_passages(_read(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 or more of their four-word shingles."""
    return set_join.link_components(_read(spark, base_dir, "documents").select("doc_id", "text"))


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, by wrapper induction over the pages of its host."""
    return extraction.main_text(_read(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every page and its probability."""
    return language.identify_languages(_read(spark, base_dir, "pages"))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half of all tokens, drawn so that rare sources, languages and topics weigh more than they do in the table."""
    return mixing.mix_documents(_read(spark, base_dir, "documents"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digests of every document's tokens, and of the text that they decode to."""
    encoder = bpe.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = _read(spark, base_dir, "documents").select("doc_id", bpe.token_ids("text", encoder).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2(bpe.text_of_ids("ids", encoder), 256).alias("decoded_sha256")
    )
