"""Agreement jobs over ``hypothesis_labels`` and ``target_labels``.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessella.operators import agreement as ops
from tessella.sources.tables import read_table


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "hypothesis_labels"), read_table(spark, base_dir, "target_labels")


def agreement_match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every candidate and every target labelling, the items on which they agree."""
    return ops.match_counts(*_inputs(spark, base_dir))


def agreement_tally(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per candidate, how many targets it matches on exactly k items."""
    return ops.agreement_tally(*_inputs(spark, base_dir))


def hypothesis_agreement_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per candidate labelling, its total agreement with all targets."""
    return ops.candidate_scores(*_inputs(spark, base_dir))


def best_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The candidate labellings with the highest total agreement, ties all returned."""
    return ops.best_candidates(ops.candidate_scores(*_inputs(spark, base_dir)))


_PAIRS_CTE = """
WITH t AS (SELECT target_id, item_id, any_value(label) AS label FROM target_labels GROUP BY target_id, item_id),
h AS (SELECT candidate, item_id, any_value(label) AS label FROM hypothesis_labels GROUP BY candidate, item_id),
grid AS (SELECT c.candidate, g.target_id FROM (SELECT DISTINCT candidate FROM h) c, (SELECT DISTINCT target_id FROM t) g),
m AS (SELECT h.candidate, t.target_id, count(*) FILTER (WHERE h.label = t.label) AS matches, count(*) AS n_items
      FROM h JOIN t USING (item_id) WHERE h.label IS NOT NULL AND t.label IS NOT NULL GROUP BY 1, 2),
pc AS (SELECT grid.candidate, grid.target_id, CAST(coalesce(matches, 0) AS BIGINT) AS matches,
              CAST(coalesce(n_items, 0) AS BIGINT) AS n_items
       FROM grid LEFT JOIN m USING (candidate, target_id)),
sc AS (SELECT candidate, CAST(sum(matches) AS BIGINT) AS score FROM pc GROUP BY candidate)
"""

AGREEMENT_MATCH_COUNTS_SQL = _PAIRS_CTE + "SELECT candidate, target_id, matches, n_items FROM pc"

AGREEMENT_TALLY_SQL = _PAIRS_CTE + """
SELECT candidate, matches, CAST(count(*) AS BIGINT) AS n_targets FROM pc GROUP BY candidate, matches
"""

HYPOTHESIS_AGREEMENT_REPORT_SQL = _PAIRS_CTE + """
SELECT candidate, score, (SELECT CAST(count(DISTINCT target_id) AS BIGINT) FROM t) AS n_targets FROM sc
"""

BEST_CANDIDATES_SQL = _PAIRS_CTE + """
SELECT candidate, score, CAST(count(*) OVER () AS BIGINT) AS n_tied FROM sc WHERE score = (SELECT max(score) FROM sc)
"""
