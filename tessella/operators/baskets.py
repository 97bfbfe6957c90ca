"""Market-basket operators: parse transaction lines, expand item pairs, count and rank them.

A transaction line is ``<id><TAB><items>``. Lines that are null, empty or only
white space are skipped; other lines that do not split into exactly two
tab-separated fields are rejected (kept in a quarantine table, never failing
the job). The item field is stripped of white space at both ends and split on
every single space, so double spaces give empty items; items are never
de-duplicated, and a pair of positions ``i < j`` gives one occurrence of the
pair ``(min, max)`` in code-point order.

Scale notes
-----------
* Parsing and classification are per-row expressions that run before the
  de-duplicating shuffle, so skipped and rejected lines never travel.
* Pair expansion is two ``posexplode`` generators (no self-join, no array of
  all pairs is built). A basket of n items emits n(n-1)/2 rows in one task.
* Pair counts are partial + final hash aggregates; a hot item that appears in
  a tenth of all baskets is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.functions.text import is_blank, json_quoted, strip_whitespace
from tessella.operators.joins import attach_global, join_bounded
from tessella.session import checkpoint_root

SKIPPED, REJECTED, BASKET = "skipped", "rejected", "basket"


def _fields(value: Column) -> Column:
    return F.split(value, "\t", -1)


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status`` (skipped / rejected / basket) and ``n_fields`` (tab-separated fields)."""
    v = F.col(value)
    n_fields = F.size(_fields(v)).cast("int")
    status = (
        F.when(v.isNull() | is_blank(v), F.lit(SKIPPED))
        .when(n_fields != 2, F.lit(REJECTED))
        .otherwise(F.lit(BASKET))
    )
    return lines.withColumn("n_fields", F.when(v.isNotNull(), n_fields)).withColumn("status", status)


def parse_items(value: Column) -> Column:
    """Items of an accepted line: second field stripped, split on every single space."""
    return F.split(strip_whitespace(F.get(_fields(value), 1)), " ", -1)


def parse_transactions(lines: DataFrame, value: str = "value", keep: Sequence[str] = ("line_id", "file_name")) -> DataFrame:
    """Accepted lines as ``[*keep, transaction_id, items]``; the id is the first field exactly as given."""
    v = F.col(value)
    return (
        classify_lines(lines, value)
        .where(F.col("status") == BASKET)
        .select(*keep, F.get(_fields(v), 0).alias("transaction_id"), parse_items(v).alias("items"))
    )


def rejected_transactions(lines: DataFrame, value: str = "value") -> DataFrame:
    """Non-blank lines without exactly one tab: ``[line_id, file_name, line_no, value, n_fields]``."""
    return (
        classify_lines(lines, value)
        .where(F.col("status") == REJECTED)
        .select("line_id", "file_name", "line_no", value, "n_fields")
    )


def distinct_baskets(lines: DataFrame, keep: Sequence[str | tuple[str, Column]] = ()) -> DataFrame:
    """One accepted basket per ``line_id``: ``[line_id, *keep, items]``.

    Skipped and rejected lines are filtered before the shuffle. Copies are
    exact, so grouping on ``(line_id, value, *keep)`` keeps one per line with a
    hash aggregate; the items are parsed after it.
    """
    extra = [(k, F.col(k)) if isinstance(k, str) else k for k in keep]
    accepted = classify_lines(lines).where(F.col("status") == BASKET)
    one_per_line = accepted.select("line_id", *[c.alias(n) for n, c in extra], "value").distinct()
    return one_per_line.select("line_id", *[n for n, _ in extra], parse_items(F.col("value")).alias("items"))


def item_pairs(baskets: DataFrame, items: str = "items", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Every pair of item positions ``pos_a < pos_b``: ``[*keep, pos_a, pos_b, item_a, item_b]``
    with ``item_a <= item_b`` in code-point order."""
    first = baskets.select(*keep, F.col(items).alias("__items"), F.posexplode(items).alias("pos_a", "__x"))
    rest = F.slice(F.col("__items"), F.col("pos_a") + 2, F.size("__items") - F.col("pos_a") - 1)
    second = first.select(*keep, "pos_a", "__x", F.posexplode(rest).alias("__k", "__y"))
    return second.select(
        *keep,
        F.col("pos_a").cast("int").alias("pos_a"),
        (F.col("pos_a") + F.col("__k") + 1).cast("int").alias("pos_b"),
        F.least("__x", "__y").alias("item_a"),
        F.greatest("__x", "__y").alias("item_b"),
    )


def pair_counts(baskets: DataFrame, items: str = "items", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each unordered pair (per ``by`` group): ``[*by, item_a, item_b, pair_count]``."""
    pairs = item_pairs(baskets, items, keep=tuple(by))
    return pairs.groupBy(*by, "item_a", "item_b").agg(F.count(F.lit(1)).alias("pair_count"))


def association_rules(baskets: DataFrame, items: str = "items") -> DataFrame:
    """Support, confidence both ways and lift of every two different items that share a basket:
    ``[item_a, item_b, n_both, n_a, n_b, support, confidence_ab, confidence_ba, lift]``.

    An item repeated in a basket counts once; baskets without items don't count. An item's own baskets are
    counted as its pair with itself, and all baskets by their first items, so one pass and one shuffle give every count.
    """
    sets = baskets.select(F.array_sort(F.array_distinct(items)).alias("items"))
    first = sets.select("items", F.posexplode("items").alias("at", "item_a"))
    both = first.select("at", "item_a", F.explode(F.slice("items", F.col("at") + 1, F.size("items") - F.col("at"))).alias("item_b"))
    checkpoint_root(baskets.sparkSession)
    counts = both.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_both"), F.count_if(F.col("at") == 0).alias("n_first")).checkpoint()
    single = counts.where("item_a = item_b")
    pairs = counts.where("item_a != item_b")
    for side in "ab":
        own = single.select(F.col("item_a").alias(f"item_{side}"), F.col("n_both").alias(f"n_{side}"))
        pairs = join_bounded(pairs, own, [f"item_{side}"], materialise=False)
    n_both, n_a, n_b, n = F.col("n_both"), F.col("n_a"), F.col("n_b"), F.col("n_baskets")
    return attach_global(pairs, single.agg(F.sum("n_first").alias("n_baskets"))).select(
        "item_a", "item_b", "n_both", "n_a", "n_b",
        (n_both / n).alias("support"), (n_both / n_a).alias("confidence_ab"), (n_both / n_b).alias("confidence_ba"),
        (n_both.cast("double") * n / (n_a.cast("double") * n_b)).alias("lift"),
    )


def top_pairs(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent pairs, count descending then the greater pair first: ``[rank, item_a, item_b, pair_count]``.

    The ordering matches the single-pair job's tie-break, so rank 1 is its answer.
    """
    order = [F.desc("pair_count"), F.desc("item_a"), F.desc("item_b")]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "item_a", "item_b", "pair_count")


def top_pair_per_group(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group, the pair with the highest count; ties go to the greatest ``(item_a, item_b)``.

    ``max(struct(count, item_a, item_b))`` is a partial + final aggregate, so
    the winner of a large group is found without gathering its pairs in one task.
    """
    best = counts.groupBy(*by).agg(F.max(F.struct("pair_count", "item_a", "item_b")).alias("m"))
    return best.select(*by, "m.item_a", "m.item_b", "m.pair_count")


def most_frequent_pair(counts: DataFrame) -> DataFrame:
    """The single top pair as ``[pair, pair_count]`` with ``pair = "item_a item_b"``; no pairs gives no row."""
    top = counts.orderBy(F.desc("pair_count"), F.desc("item_a"), F.desc("item_b")).limit(1)
    return top.select(F.concat_ws(" ", "item_a", "item_b").alias("pair"), "pair_count")


def pair_key(item_a: str = "item_a", item_b: str = "item_b") -> Column:
    """The pair job's output key: ``item_a``, one space, ``item_b``, as a JSON string."""
    return json_quoted(F.concat_ws(" ", F.col(item_a), F.col(item_b)))


def _pairs_in(n: Column) -> Column:
    """``n (n - 1) / 2`` in exact integer arithmetic (``n (n - 1)`` is never negative, so a shift halves it)."""
    return F.shiftright(n.cast("long") * (n.cast("long") - F.lit(1)), 1)


def basket_quality_report(lines: DataFrame) -> DataFrame:
    """Per file: rows, lines, skipped / rejected / accepted lines, empty items, repeated ids, sizes, pairs.

    Per-line facts are computed before the shuffle on ``line_id``, which carries
    only small columns; two further partial aggregates give the per-id and the
    per-file totals.
    """
    classified = classify_lines(lines)
    items = parse_items(F.col("value"))
    per_row = classified.select(
        "line_id",
        "file_name",
        "status",
        F.when(F.col("status") == BASKET, F.get(_fields(F.col("value")), 0)).alias("transaction_id"),
        F.when(F.col("status") == BASKET, F.size(items)).alias("n_items"),
        F.when(F.col("status") == BASKET, F.size(F.filter(items, lambda x: x == F.lit("")))).alias("n_empty"),
    )
    per_line = per_row.groupBy("line_id", "file_name", "status", "transaction_id", "n_items", "n_empty").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    # One chain of aggregates, so the lines are read and shuffled once: per (file, status, id) first,
    # which also tells how many baskets open with each id, then per file.
    n = F.col("n_items").cast("long")
    per_id = per_line.groupBy("file_name", "status", "transaction_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("n_empty").alias("n_empty"),
        F.max("n_items").alias("max_items"),
        F.sum(_pairs_in(n)).alias("n_pairs"),
    )
    is_basket = F.col("status") == BASKET
    return per_id.groupBy("file_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_lines").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("status") == SKIPPED, F.col("n_lines"))), F.lit(0).cast("long")).alias("n_skipped"),
        F.coalesce(F.sum(F.when(F.col("status") == REJECTED, F.col("n_lines"))), F.lit(0).cast("long")).alias("n_rejected"),
        F.coalesce(F.sum(F.when(is_basket, F.col("n_lines"))), F.lit(0).cast("long")).alias("n_baskets"),
        F.coalesce(F.sum("n_empty").cast("long"), F.lit(0).cast("long")).alias("n_empty_items"),
        F.coalesce(F.sum(F.when(is_basket & (F.col("n_lines") > 1), F.col("n_lines"))), F.lit(0).cast("long")).alias("n_repeated_ids"),
        F.max("max_items").cast("int").alias("max_items"),
        F.coalesce(F.sum("n_pairs"), F.lit(0).cast("long")).alias("n_pairs"),
    )


# --------------------------------------------------------------------------- sketches

def distinct_pair_estimate(baskets: DataFrame, items: str = "items", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct pairs, exact pair occurrences and exact basket count, in one pass.

    The pair expansion keeps one row for baskets without pairs (outer generators),
    so baskets, occurrences and the sketch come from a single aggregate.
    """
    first = baskets.select(F.col(items).alias("__items"), F.posexplode_outer(items).alias("pos_a", "__x"))
    rest = F.slice(F.col("__items"), F.col("pos_a") + 2, F.size("__items") - F.col("pos_a") - 1)
    rows = first.select("pos_a", "__x", F.posexplode_outer(rest).alias("__k", "__y"))
    is_pair = F.col("__k").isNotNull()
    pair = F.when(is_pair, F.struct(F.least("__x", "__y").alias("a"), F.greatest("__x", "__y").alias("b")))
    # Each basket has exactly one row at (first position, first partner), empty baskets included.
    first_row = (F.coalesce(F.col("pos_a"), F.lit(0)) == 0) & (F.coalesce(F.col("__k"), F.lit(0)) == 0)
    return rows.agg(
        F.approx_count_distinct(pair, rsd).cast("double").alias("distinct_pairs_estimate"),
        F.count_if(is_pair).alias("n_occurrences"),
        F.count_if(first_row).alias("n_baskets"),
    )


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("pair", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("is_total", T.BooleanType()),
])


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary with at most ``capacity`` counters.

    Each Arrow batch of pair keys is counted in Arrow's C++ kernels, merged into
    the running summary, and the summary is cut back to ``capacity`` counters by
    subtracting the (capacity+1)-th largest count (mergeable-summary rule). The
    under-count of any pair is at most (pairs seen) / (capacity + 1). Memory is
    bounded by ``capacity`` plus one batch. A last row carries the exact number
    of pairs the partition saw.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary: pd.Series | None = None
        seen = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            seen += batch.num_rows
            counted = pc.value_counts(batch.column(0))
            counts = pd.Series(
                counted.field("counts").to_numpy(zero_copy_only=False).astype("int64"),
                index=counted.field("values").to_pandas(),
            )
            summary = counts if summary is None else summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        keys = [] if summary is None else list(summary.index)
        values = [] if summary is None else [int(v) for v in summary.to_numpy()]
        yield pa.RecordBatch.from_pydict(
            {"pair": keys + [None], "count": values + [seen], "is_total": [False] * len(keys) + [True]},
            schema=pa.schema([("pair", pa.string()), ("count", pa.int64()), ("is_total", pa.bool_())]),
        )

    return run


def frequent_pairs(
    baskets: DataFrame,
    items: str = "items",
    support: float = 0.0005,
    buckets: int = 1 << 20,
) -> DataFrame:
    """Pairs holding at least ``support`` of all pair occurrences, with exact counts, in bounded memory:
    ``[item_a, item_b, approx_count, n_occurrences]``.

    Two passes over the pair occurrences, both in the JVM (the bucket-count
    filter of Park, Chen and Yu, 1995):

    1. Count occurrences per hash bucket of the pair (at most ``buckets``
       counters per task, combined map-side). A pair with count >= s·N lies in a
       bucket with count >= s·N, and at most 1/s buckets can reach that, so the
       set of heavy buckets has a proven size bound and is broadcast.
    2. Count exactly the pairs that fall in heavy buckets; keep those >= s·N.

    The reported counts are exact (no error), and no pair is missed.
    """
    pairs = item_pairs(baskets, items, keep=()).select("item_a", "item_b")
    bucket = F.pmod(F.xxhash64("item_a", "item_b"), F.lit(buckets))
    per_bucket = pairs.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    checkpoint_root(baskets.sparkSession)
    per_bucket = per_bucket.checkpoint(eager=True)
    total = per_bucket.agg(F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("n_occurrences"))
    # At most 1/support buckets can hold support·N occurrences each.
    heavy = attach_global(per_bucket, total).where(F.col("n") >= F.lit(support) * F.col("n_occurrences")).select("bucket")
    candidates = pairs.withColumn("bucket", bucket).join(F.broadcast(heavy), "bucket", "left_semi")
    counts = candidates.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("approx_count"))
    return (
        attach_global(counts, total)
        .where(F.col("approx_count") >= F.lit(support) * F.col("n_occurrences"))
        .select("item_a", "item_b", "approx_count", "n_occurrences")
    )


def frequent_pairs_one_pass(
    baskets: DataFrame,
    items: str = "items",
    support: float = 0.0005,
    error: float = 0.0001,
) -> DataFrame:
    """One-pass alternative to ``frequent_pairs``: Misra-Gries summaries per partition.

    Each partition keeps ``ceil(1/error)`` counters; summaries are merged by
    addition, so an estimate is never above the true count and at most
    ``error * N`` below it. Every pair with true count >= ``support * N`` is
    reported, and none below ``(support - error) * N``. Pair keys pass through
    Python workers as Arrow batches, so this costs more CPU than the two-pass
    filter but reads the pairs once.
    """
    capacity = int(-(-1 // error))
    # Items never contain a space (they come from splitting on spaces), so
    # "item_a item_b" is an unambiguous single key for the pair.
    pairs = item_pairs(baskets, items, keep=()).select(F.concat_ws(" ", "item_a", "item_b").alias("pair"))
    summaries = pairs.mapInArrow(_misra_gries(capacity), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("is_total", "pair").agg(F.sum("count").alias("count"))
    total = merged.where("is_total").agg(F.sum("count").alias("n_occurrences"))
    heavy = merged.where(~F.col("is_total"))
    return (
        attach_global(heavy, total)
        .where(F.col("count") >= F.lit(support - error) * F.col("n_occurrences"))
        .select(
            F.substring_index("pair", " ", 1).alias("item_a"),
            F.expr("substring(pair, length(substring_index(pair, ' ', 1)) + 2)").alias("item_b"),
            F.col("count").alias("approx_count"),
            "n_occurrences",
        )
    )
