"""Continuously maintained counts with Structured Streaming.

Sources are folders where Parquet files of the input tables land (a file per
delivery, picked up in arrival order). Each job:

* drops copies of an id seen in any earlier batch (stateful ``dropDuplicates``
  on the id, with no watermark because a copy may arrive arbitrarily late; use
  the RocksDB state store provider when the id set is large),
* keeps running totals in streaming aggregation state, and
* upserts the totals that changed in each micro-batch into an ``UpsertLog``
  result table (``update`` output mode + ``foreachBatch``).

Item pairs are far more numerous than lines, so their totals aren't kept in state: each
micro-batch upserts its own counts, which the result table adds up. Tosses
are more numerous than coins, so the tosses seen are kept as one bit each, by coin.

The checkpoint folder records offsets and state, so a stopped job resumes where
it left off without double counting or losing input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessella.functions.keys import utc_day
from tessella.functions.text import COUNTED_LETTERS, token_initials, tokens
from tessella.operators import baskets as bsk
from tessella.sources.tables import SCHEMAS
from tessella.streaming.upsert import UpsertLog


def read_landing(spark: SparkSession, table: str, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landing under ``landing`` (one folder per delivery), oldest first.

    ``files_per_batch`` bounds how many new files one micro-batch takes (by
    default, all files that have landed since the last batch).
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _pair_table(result: str) -> UpsertLog:
    return UpsertLog(result, ["item_a", "item_b"], sums=["pair_count"])


def _daily_pair_table(result: str) -> UpsertLog:
    return UpsertLog(result, ["day", "item_a", "item_b"], sums=["pair_count"])


def _start(counts: DataFrame, table: UpsertLog, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(table.foreach_batch())
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def letter_count_stream(lines: DataFrame) -> DataFrame:
    """Running ``[letter, word_count]`` over first arrivals of each ``line_id``."""
    first = lines.select("line_id", "value").dropDuplicates(["line_id"])
    letters = first.select(F.explode(token_initials("value", COUNTED_LETTERS)).alias("letter"))
    return letters.groupBy("letter").agg(F.count(F.lit(1)).alias("word_count"))


def daily_letter_count_stream(lines: DataFrame) -> DataFrame:
    """Running ``[day, letter, word_count]`` by the UTC day each line was written (late lines still
    count in their own day), over first arrivals of each ``line_id``."""
    first = lines.select("line_id", "value", "written_at").dropDuplicates(["line_id"])
    letters = first.select(utc_day("written_at").alias("day"), F.explode(token_initials("value", COUNTED_LETTERS)).alias("letter"))
    return letters.groupBy("day", "letter").agg(F.count(F.lit(1)).alias("word_count"))


def _start_pair_counts(lines: DataFrame, table: UpsertLog, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Upsert the pair counts of each micro-batch's first arrivals of a ``line_id``, by the table's keys other than the items."""
    by = [k for k in table.keys if k not in ("item_a", "item_b")]
    first = lines.select("line_id", "value", *by).dropDuplicates(["line_id"])

    def write(new: DataFrame, batch_id: int) -> None:
        table.write_batch(bsk.pair_counts(bsk.parse_transactions(new, keep=("line_id", *by)), by=by), batch_id)

    writer = first.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def word_count_stream(lines: DataFrame) -> DataFrame:
    """Running ``[word, word_count]`` (lower-cased) over first arrivals of each ``line_id``."""
    first = lines.select("line_id", "value").dropDuplicates(["line_id"])
    words = first.select(F.explode(F.transform(tokens("value"), F.lower)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def rejected_line_stream(lines: DataFrame) -> DataFrame:
    """First arrivals of rejected transaction lines, for an append-only quarantine."""
    first = lines.select("line_id", "file_name", "line_no", "value").dropDuplicates(["line_id"])
    return bsk.rejected_transactions(first)


def coin_rate_stream(tosses: DataFrame) -> DataFrame:
    """Running ``[coin_id, block, experiment_id, seen, heads]``: the tosses of a coin with a known outcome, 64 to a block.

    Each toss has its own bit in ``seen`` and ``heads``, so a copy of it changes nothing.
    """
    number = F.col("toss_no").cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(number, F.lit(64)).cast("int"))
    known = tosses.where(F.col("heads").isNotNull()).select(
        "coin_id", F.floor(number / 64).alias("block"), "experiment_id", bit.alias("bit"), F.when(F.col("heads"), bit).otherwise(F.lit(0)).alias("head")
    )
    return known.groupBy("coin_id", "block").agg(
        F.max("experiment_id").alias("experiment_id"), F.bit_or("bit").alias("seen"), F.bit_or("head").alias("heads")
    )


def start_letter_counts(
    spark: SparkSession, landing: str, checkpoint: str, result: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    counts = letter_count_stream(read_landing(spark, "text_lines", landing, files_per_batch))
    return _start(counts, UpsertLog(result, ["letter"]), checkpoint, available_now)


def start_daily_letter_counts(
    spark: SparkSession, landing: str, checkpoint: str, result: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    counts = daily_letter_count_stream(read_landing(spark, "text_lines", landing, files_per_batch))
    return _start(counts, UpsertLog(result, ["day", "letter"]), checkpoint, available_now)


def start_daily_pair_counts(
    spark: SparkSession, landing: str, checkpoint: str, result: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    lines = read_landing(spark, "basket_lines", landing, files_per_batch).withColumn("day", utc_day("written_at"))
    return _start_pair_counts(lines, _daily_pair_table(result), checkpoint, available_now)


def start_word_counts(
    spark: SparkSession, landing: str, checkpoint: str, result: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    counts = word_count_stream(read_landing(spark, "text_lines", landing, files_per_batch))
    return _start(counts, UpsertLog(result, ["word"]), checkpoint, available_now)


def start_pair_counts(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    result: str,
    quarantine: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the pair-count query and the quarantine query (rejected lines, append-only file sink)."""
    source = read_landing(spark, "basket_lines", landing, files_per_batch)
    counts = _start_pair_counts(source, _pair_table(result), f"{checkpoint}/pairs", available_now)
    writer = (
        rejected_line_stream(source).writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", f"{checkpoint}/rejects").option("path", quarantine)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return counts, writer.start()


def start_coin_rates(
    spark: SparkSession, landing: str, checkpoint: str, result: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    counts = coin_rate_stream(read_landing(spark, "coin_tosses", landing, files_per_batch))
    return _start(counts, UpsertLog(result, ["coin_id", "block"]), checkpoint, available_now)


def read_letter_counts(spark: SparkSession, result: str) -> DataFrame:
    return UpsertLog(result, ["letter"]).read(spark).select("letter", "word_count")


def read_word_counts(spark: SparkSession, result: str) -> DataFrame:
    return UpsertLog(result, ["word"]).read(spark).select("word", "word_count")


def read_pair_counts(spark: SparkSession, result: str) -> DataFrame:
    return _pair_table(result).read(spark).select("item_a", "item_b", "pair_count")


def read_coin_rates(spark: SparkSession, result: str) -> DataFrame:
    blocks = UpsertLog(result, ["coin_id", "block"]).read(spark)
    table = blocks.groupBy("coin_id").agg(
        F.max("experiment_id").alias("experiment_id"),
        F.sum(F.bit_count("seen")).alias("n_tosses"),
        F.sum(F.bit_count("heads")).alias("n_heads"),
    )
    return table.select("experiment_id", "coin_id", "n_tosses", "n_heads", (F.col("n_heads") / F.col("n_tosses")).alias("rate"))


def read_daily_letter_counts(spark: SparkSession, result: str) -> DataFrame:
    return UpsertLog(result, ["day", "letter"]).read(spark).select("day", "letter", "word_count")


def read_daily_top_pair(spark: SparkSession, result: str) -> DataFrame:
    """The most frequent pair of each day from the streamed daily pair counts (ties to the greatest pair)."""
    counts = _daily_pair_table(result).read(spark)
    return bsk.top_pair_per_group(counts, ["day"]).select("day", "item_a", "item_b", "pair_count")


def read_top_pair(spark: SparkSession, result: str) -> DataFrame:
    """The single most frequent pair of the streamed pair counts as ``[pair, pair_count]``
    (ties to the greatest pair), the same answer as the batch pair job after the last batch."""
    return bsk.most_frequent_pair(read_pair_counts(spark, result))
