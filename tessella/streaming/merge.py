"""Idempotent daily merges into persistent count tables.

Input lines are applied in batches, one per UTC calendar day of ``ingested_at``,
in day order: a line counts once, in the first batch that holds any copy of it,
unless an earlier committed batch already applied it. The state folder holds:

* ``applied/attempt=<a>/day=<d>``  line ids applied by batch ``d`` (the ledger),
* ``deltas/attempt=<a>/day=<d>``   count changes made by batch ``d``, keyed like the table,
* ``commits/attempt=<a>/day=<d>``  the marker, written last: batch ``d`` is committed by attempt ``a``.

Every run writes under a fresh attempt id, and readers only see the attempt a
day was committed by, so a run stopped half-way leaves nothing visible and is
simply redone; applying committed days again is a no-op. All pending days are
applied in one pass (each line is credited to its first pending day with a
single aggregate), and the count table is read as the sum of committed deltas
per key (merge on read), so a batch writes only its own changes.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.keys import utc_day
from tessella.functions.text import COUNTED_LETTERS
from tessella.operators import baskets as bsk
from tessella.operators import text as txt
from tessella.session import checkpoint_root

DAY = "day"


class DailyMerge:
    def __init__(
        self,
        spark: SparkSession,
        state: str,
        keys: Sequence[str],
        delta: Callable[[DataFrame, Column], DataFrame],
    ):
        """``delta(lines, day)`` maps new, distinct lines to ``[day, *keys, n]`` count changes."""
        self.spark = spark
        self.state = state.rstrip("/")
        self.keys = list(keys)
        self.delta = delta

    def _read(self, part: str, schema: str) -> DataFrame:
        full = f"{schema}, attempt string, {DAY} date"
        try:
            return self.spark.read.schema(full).parquet(f"{self.state}/{part}")
        except AnalysisException as err:
            # A state folder with no committed batch yet has nothing to read.
            if err.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], full)
            raise

    def commits(self) -> DataFrame:
        """``[attempt, day]`` of committed batches (one row per day)."""
        return self._read("commits", "n_days int").select("attempt", DAY).distinct()

    def committed_days(self) -> list[datetime.date]:
        return sorted(r[DAY] for r in self.commits().select(DAY).distinct().collect())

    def _committed(self, part: str, schema: str) -> DataFrame:
        # The commit list has one row per calendar day, so broadcasting it is bounded.
        return self._read(part, schema).join(F.broadcast(self.commits()), ["attempt", DAY], "left_semi")

    def apply(self, lines: DataFrame, days: Sequence[datetime.date] | None = None) -> list[datetime.date]:
        """Apply the lines of the given ingestion days (default: every day present) that were not applied yet.

        A day may arrive in several parts: only the ids of its lines tell what has been applied.
        Returns the days that had new lines or were not committed before.
        """
        tagged = lines.withColumn(DAY, utc_day("ingested_at"))
        present = sorted(r[DAY] for r in tagged.select(DAY).distinct().collect() if r[DAY] is not None)
        committed = set(self.committed_days())
        pending = [d for d in present if days is None or d in days]
        if not pending:
            return []
        applied = self._committed("applied", "line_id bigint").select("line_id")
        fresh = tagged.where(F.col(DAY).isin(pending)).join(applied, "line_id", "left_anti")
        # Copies share every column but their arrival time; one row per line, credited to its first day.
        carried = [c for c in fresh.columns if c not in ("ingested_at", DAY)]
        credited = fresh.groupBy(*carried).agg(F.min(DAY).alias(DAY))
        checkpoint_root(self.spark)
        credited = credited.checkpoint(eager=True)
        changed = {r[DAY] for r in credited.select(DAY).distinct().collect()}
        pending = [d for d in pending if d in changed or d not in committed]
        if not pending:
            return []
        attempt = uuid.uuid4().hex
        credited.select("line_id", DAY).write.partitionBy(DAY).parquet(
            f"{self.state}/applied/attempt={attempt}"
        )
        self.delta(credited, F.col(DAY)).write.partitionBy(DAY).parquet(
            f"{self.state}/deltas/attempt={attempt}"
        )
        marks = self.spark.createDataFrame([(len(pending), d) for d in pending], f"n_days int, {DAY} date")
        marks.write.partitionBy(DAY).parquet(f"{self.state}/commits/attempt={attempt}")
        return pending

    def table(self, delta_schema: str) -> DataFrame:
        """Current totals per key with the first and last batch day that changed them."""
        deltas = self._committed("deltas", delta_schema)
        return deltas.where(F.col("n") != 0).groupBy(*self.keys).agg(
            F.sum("n").alias("n"), F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day")
        )


def letter_deltas(lines: DataFrame, day: Column) -> DataFrame:
    counts = txt.initial_letter_counts(lines, by=[(DAY, day)], letters=COUNTED_LETTERS)
    return counts.select(DAY, "letter", F.col("word_count").alias("n"))


def pair_deltas(lines: DataFrame, day: Column) -> DataFrame:
    counts = bsk.pair_counts(bsk.distinct_baskets(lines, keep=[(DAY, day)]), by=[DAY])
    return counts.select(DAY, "item_a", "item_b", F.col("pair_count").alias("n"))


def merge_letter_counts(spark: SparkSession, lines: DataFrame, state: str) -> DataFrame:
    """Apply all ingestion days of ``lines`` into the letter-count table under ``state``; return the table."""
    merge = DailyMerge(spark, state, ["letter"], letter_deltas)
    merge.apply(lines)
    return merge.table("letter string, n bigint").select(
        "letter", F.col("n").alias("word_count"), F.col("last_day").alias("last_batch_day")
    )


def merge_pair_counts(spark: SparkSession, lines: DataFrame, state: str) -> DataFrame:
    """Apply all ingestion days of ``lines`` into the pair-count table under ``state``; return the table."""
    merge = DailyMerge(spark, state, ["item_a", "item_b"], pair_deltas)
    merge.apply(lines)
    return merge.table("item_a string, item_b string, n bigint").select(
        "item_a", "item_b", F.col("n").alias("pair_count"), "first_day"
    )
