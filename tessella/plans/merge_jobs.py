"""Daily merge jobs: apply each ingestion day of the line tables to persistent count tables.

A rerun over the same state folder applies nothing twice; see
``tessella.streaming.merge`` for the state layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessella.session import fresh_folder
from tessella.sources.tables import read_table
from tessella.streaming.merge import merge_letter_counts, merge_pair_counts


def letter_counts_merge(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Letter counts after applying every ingestion day of ``text_lines`` (``[letter, word_count, last_batch_day]``)."""
    return merge_letter_counts(spark, read_table(spark, base_dir, "text_lines"), state or fresh_folder(spark, "letter_merge"))


def pair_counts_merge(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Pair counts after applying every ingestion day of ``basket_lines`` (``[item_a, item_b, pair_count, first_day]``)."""
    return merge_pair_counts(spark, read_table(spark, base_dir, "basket_lines"), state or fresh_folder(spark, "pair_merge"))


LETTER_COUNTS_MERGE_SQL = """
WITH f AS (SELECT line_id, min(CAST(timezone('UTC', ingested_at) AS DATE)) AS day FROM text_lines GROUP BY line_id),
l AS (SELECT t.line_id, any_value(t.value) AS value, any_value(f.day) AS day
      FROM text_lines t JOIN f ON t.line_id = f.line_id AND CAST(timezone('UTC', t.ingested_at) AS DATE) = f.day GROUP BY t.line_id),
tok AS (SELECT day, lower(unnest(regexp_extract_all(value, '[a-zA-Z]+'))[1]) AS letter FROM l WHERE value IS NOT NULL)
SELECT letter, CAST(count(*) AS BIGINT) AS word_count, max(day) AS last_batch_day
FROM tok WHERE letter IN ('a', 'c', 'f', 'g', 'h', 'j', 'm', 's', 'u') GROUP BY letter
"""
