"""A keyed result table that streaming batches upsert into, exactly once.

Each micro-batch writes the rows it changed to
``<path>/batch_id=<n>/attempt=<random>``. The values are absolute (the
streaming state holds the running totals), so a batch replayed after a failure
writes the same rows again under a new attempt; readers take, for each key, a
row of the highest batch id, so a replay never adds twice and nothing is deleted.

A table with ``sums`` needs no running totals in the stream's state: each batch writes only what it adds to these
columns, and readers add the batches up. A record in ``<path>.written`` follows each attempt; of a batch's attempts one
that has such a record counts.

``compact`` writes the current table as a snapshot ``<path>.snapshots/through=<n>``;
readers then take the newest snapshot plus the batches after it, so reads stay
fast on a long-running stream (older batch folders can be removed by their owner).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class UpsertLog:
    def __init__(self, path: str, keys: Sequence[str], sums: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.sums = list(sums)

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        attempt = f"batch_id={batch_id}/attempt=a{uuid.uuid4().hex}"
        changed.write.parquet(f"{self.path}/{attempt}")
        if self.sums:
            changed.sparkSession.range(1).write.parquet(f"{self.path}.written/{attempt}")

    def _snapshots(self) -> str:
        return f"{self.path}.snapshots"

    def _newest_snapshot(self, spark: SparkSession) -> int | None:
        try:
            row = spark.read.parquet(self._snapshots()).agg(F.max("through").alias("n")).first()
        except AnalysisException as err:
            # No snapshot has been written yet.
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return None if row is None else row["n"]

    def _rows(self, spark: SparkSession) -> DataFrame:
        """The newest snapshot and the rows of the batches after it, with ``batch_id``."""
        log = spark.read.parquet(self.path)
        if self.sums:
            written = spark.read.parquet(f"{self.path}.written").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
            log = log.join(F.broadcast(written), ["batch_id", "attempt"], "left_semi")
        log = log.drop("attempt")
        through = self._newest_snapshot(spark)
        if through is not None:
            snapshot = spark.read.parquet(self._snapshots()).where(F.col("through") == through)
            base = snapshot.drop("attempt", "through").withColumn("batch_id", F.lit(through).cast(log.schema["batch_id"].dataType))
            log = base.unionByName(log.where(F.col("batch_id") > through))
        return log

    def _table(self, rows: DataFrame) -> DataFrame:
        if self.sums:
            return rows.groupBy(*self.keys).agg(*(F.sum(c).alias(c) for c in self.sums))
        latest = Window.partitionBy(*self.keys).orderBy(F.desc("batch_id"))
        return rows.withColumn("__rank", F.row_number().over(latest)).where("__rank = 1").drop("__rank", "batch_id")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: per key the latest written row, or the sums over all batches."""
        return self._table(self._rows(spark))

    def compact(self, spark: SparkSession) -> int:
        """Write the current table as a snapshot through the newest batch; returns that batch id."""
        rows = self._rows(spark)
        through = rows.agg(F.max("batch_id")).first()[0]
        self._table(rows).write.parquet(f"{self._snapshots()}/through={through}/attempt={uuid.uuid4().hex}")
        return through

    def foreach_batch(self):
        """A ``foreachBatch`` function writing each micro-batch's changed rows."""

        def write(df: DataFrame, batch_id: int) -> None:
            self.write_batch(df, batch_id)

        return write
