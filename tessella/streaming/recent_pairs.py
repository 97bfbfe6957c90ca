"""The most frequent pair of the last days, kept current while transaction lines arrive.

The window ends at the latest ``written_at`` of any line so far. A watermark as long as the window
makes Spark forget the ids of lines that have left it, and turns away lines that are too late for it.
Each batch writes the pairs of its new lines as counts per hour, and the lines themselves. The window
is then the sum of its whole hours and of those lines of its first, partly covered hour that still belong to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessella.operators import baskets as bsk
from tessella.streaming.counts import read_landing

HOUR = 3_600_000_000
_LINES = "written long, line_id long, value string"
_COUNTS = "hour long, item_a string, item_b string, pair_count long"
_RECORD = "latest long, pair string, pair_count long, batches array<struct<latest: long, folder: string>>, batch_id long, attempt string"


class RecentPairs:
    """Counts of the last ``days`` under ``path``; times are microseconds since 1970.

    Every batch leaves a record with the top pair and the folders that the window still needs. Folders that the newest
    record doesn't name are never read again, so their owner may remove them. A batch that is
    repeated after a failure writes new folders, and only those of one attempt are named by later records.
    """

    def __init__(self, path: str, days: int = 7) -> None:
        self.path, self.span = path.rstrip("/"), days * 24 * HOUR

    def _record(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """The record of one batch, by default the newest."""
        records = spark.read.schema(_RECORD).parquet(f"{self.path}/records")
        if batch_id is not None:
            records = records.where(F.col("batch_id") == batch_id)
        return records.orderBy(F.desc("batch_id"), F.desc("attempt")).limit(1)

    def write_batch(self, arrivals: DataFrame, batch_id: int) -> None:
        """Add lines ``[line_id, value, written_at]`` that no earlier batch had, and store the new top pair."""
        spark, attempt = arrivals.sparkSession, uuid.uuid4().hex
        folder = f"{self.path}/batches/{batch_id}-{attempt}"
        arrivals.select(F.unix_micros("written_at").alias("written"), "line_id", "value").write.parquet(f"{folder}/lines")
        lines = spark.read.schema(_LINES).parquet(f"{folder}/lines")
        hourly = bsk.parse_transactions(lines.withColumn("hour", F.floor(F.col("written") / HOUR)), keep=("hour",))
        bsk.pair_counts(hourly, by=["hour"]).write.parquet(f"{folder}/counts")

        before = self._record(spark, batch_id - 1).first() if batch_id else None
        latest = max((t for t in (before and before.latest, lines.agg(F.max("written")).first()[0]) if t is not None), default=None)
        start = (latest or 0) - self.span
        batches = [(b.latest, b.folder) for b in (before.batches if before else []) if b.latest > start]
        if latest is not None:
            batches.append((latest, folder))
        top = bsk.most_frequent_pair(self._counts(spark, [f for _, f in batches], start)).first() if batches else None
        record = spark.createDataFrame([(latest, top and top.pair, top and top.pair_count, batches)], _RECORD.rsplit(", batch_id", 1)[0])
        record.coalesce(1).write.parquet(f"{self.path}/records/batch_id={batch_id}/attempt={attempt}")

    def _counts(self, spark: SparkSession, folders: list[str], start: int) -> DataFrame:
        """Pair counts of the lines written after ``start``."""
        whole = spark.read.schema(_COUNTS).parquet(*[f"{f}/counts" for f in folders]).where(F.col("hour") > start // HOUR)
        lines = spark.read.schema(_LINES).parquet(*[f"{f}/lines" for f in folders])
        partly = lines.where((F.col("written") > start) & (F.col("written") < (start // HOUR + 1) * HOUR))
        edge = bsk.pair_counts(bsk.parse_transactions(partly, keep=()))
        return whole.select("item_a", "item_b", "pair_count").unionByName(edge).groupBy("item_a", "item_b").agg(F.sum("pair_count").alias("pair_count"))

    def read(self, spark: SparkSession) -> DataFrame:
        """``[pair, pair_count]`` after the newest batch; ties go to the greatest pair, no pairs give no row."""
        return self._record(spark).where("pair is not null").select("pair", "pair_count")


def start_recent_top_pair(
    spark: SparkSession, landing: str, checkpoint: str, result: str, days: int = 7, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep the top pair of the last ``days`` of ``basket_lines`` files under ``landing`` current in ``result``.

    A line counts once, however often it is delivered. Every batch adds up the window's hourly counts anew, so the trigger
    is ten minutes, which keeps the window to about a thousand batches.
    """
    lines = read_landing(spark, "basket_lines", landing, files_per_batch).select("line_id", "value", "written_at")
    first = lines.withWatermark("written_at", f"{days} days").dropDuplicates(["line_id", "written_at"])
    writer = first.writeStream.option("checkpointLocation", checkpoint).foreachBatch(RecentPairs(result, days).write_batch)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")).start()


#: The pair that the stream holds once all of ``basket_lines`` has arrived, for a window of seven days.
WEEKLY_TOP_PAIR_SQL = r"""
WITH recent AS (
  SELECT line_id, any_value(value) AS value FROM basket_lines
  WHERE written_at > (SELECT max(written_at) FROM basket_lines) - INTERVAL 7 DAY GROUP BY line_id),
baskets AS (
  SELECT line_id, string_split(regexp_replace(string_split(value, chr(9))[2],
      '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ') AS items
  FROM recent WHERE length(value) - length(replace(value, chr(9), '')) = 1
    AND NOT regexp_full_match(value, '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')),
singles AS (SELECT line_id, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM baskets)
SELECT least(a.item, b.item) || ' ' || greatest(a.item, b.item) AS pair, count(*) AS pair_count
FROM singles a JOIN singles b ON a.line_id = b.line_id AND a.pos < b.pos
GROUP BY least(a.item, b.item), greatest(a.item, b.item)
ORDER BY pair_count DESC, least(a.item, b.item) DESC, greatest(a.item, b.item) DESC LIMIT 1
"""
