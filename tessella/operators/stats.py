"""Grouped rates and their distributions: per-coin heads rates, per-experiment
series (first, lowest, hash-chosen coin), moments, density histograms, fitted
normal curves, approximate quantiles and toss-log validation.

A toss table is ``[experiment_id, coin_id, toss_no, heads, tossed_at]`` in which
rows sharing ``(coin_id, toss_no)`` are copies.

Scale notes
-----------
* Tosses are hash-partitioned by ``coin_id`` once; de-duplication by
  ``(coin_id, toss_no)``, the per-coin aggregate and the per-coin window of the
  validation all reuse that partitioning, so the raw rows cross the network once.
  The experiment holding a tenth of all tosses is spread over its many coins.
  The number of partitions follows the number of rows, so a task's memory doesn't
  grow with the table.
* Per-experiment figures are partial + final aggregates over coin rates.
* Histograms join each value to its group's range; the range table is one row
  per group and is broadcast only after its size is checked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.functions.keys import order_key
from tessella.operators.joins import join_bounded
from tessella.session import checkpoint_root

#: Tosses that one task de-duplicates; its hash tables take some 450 bytes a toss.
TOSSES_PER_TASK = 250_000


def success_rates(df: DataFrame, success: str, by: Sequence[str]) -> DataFrame:
    """Share of true ``success`` values per group over observed (non-null) outcomes: ``[*by, n_trials, n_successes, rate]``."""
    observed = df.where(F.col(success).isNotNull())
    return observed.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_trials"), F.count_if(success).alias("n_successes")
    ).withColumn("rate", F.col("n_successes") / F.col("n_trials"))


def first_per_group(df: DataFrame, value: str, order: str, by: Sequence[str]) -> DataFrame:
    """``value`` of the row with the smallest ``order`` in each group (``order`` should be unique)."""
    return df.groupBy(*by).agg(F.min_by(value, order).alias(value))


def min_per_group(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Smallest ``value`` per group."""
    return df.groupBy(*by).agg(F.min(value).alias(value))


def sample_per_group(df: DataFrame, value: str, id_col: str, by: Sequence[str], seed: int = 42) -> DataFrame:
    """One row per group chosen uniformly but repeatably: the smallest MD5 hex of ``seed:id`` (ties by id).

    The choice depends only on the ids, never on partitioning or row order.
    """
    keyed = df.withColumn("__key", order_key(seed, id_col))
    pick = F.min_by(F.struct(F.col(id_col), F.col(value)), F.struct(F.col("__key"), F.col(id_col)))
    return keyed.groupBy(*by).agg(pick.alias("__pick")).select(
        *by, F.col(f"__pick.{id_col}").alias(id_col), F.col(f"__pick.{value}").alias(value)
    )


def distinct_tosses(tosses: DataFrame) -> DataFrame:
    """One row per ``(coin_id, toss_no)`` with ``n_rows`` (copies included), partitioned by ``coin_id``.

    The rows of ``tosses`` are counted first, to choose the number of partitions.
    """
    return (
        tosses.select("experiment_id", "coin_id", "toss_no", "heads", "tossed_at")
        .repartition(1 + tosses.count() // TOSSES_PER_TASK, "coin_id")
        .groupBy("coin_id", "toss_no")
        .agg(
            F.any_value("experiment_id").alias("experiment_id"),
            F.any_value("heads").alias("heads"),
            F.any_value("tossed_at").alias("tossed_at"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def coin_rates(tosses: DataFrame) -> DataFrame:
    """``[experiment_id, coin_id, n_tosses, n_heads, rate]`` over distinct tosses with an outcome."""
    per_coin = (
        distinct_tosses(tosses)
        .where(F.col("heads").isNotNull())
        .groupBy("coin_id")
        .agg(
            F.any_value("experiment_id").alias("experiment_id"),
            F.count(F.lit(1)).alias("n_tosses"),
            F.count_if("heads").alias("n_heads"),
        )
    )
    return per_coin.select("experiment_id", "coin_id", "n_tosses", "n_heads", (F.col("n_heads") / F.col("n_tosses")).alias("rate"))


def lowest_rates(rates: DataFrame) -> DataFrame:
    """Per experiment: ``n_coins``, ``min_rate`` and ``n_at_min`` (coins sharing the lowest rate).

    Coins are first counted per ``(experiment, rate)`` (rates take few distinct
    values), then the smallest rate's count is picked: two partial aggregates
    and no join back to the coins.
    """
    return (
        rates.groupBy("experiment_id", "rate")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("experiment_id")
        .agg(F.min("rate").alias("min_rate"), F.sum("n").alias("n_coins"), F.min_by("n", "rate").alias("n_at_min"))
    )


def rate_series(rates: DataFrame, seed: int = 42) -> DataFrame:
    """Per experiment: ``n_coins``, first coin (smallest id), lowest rate, the hash-chosen coin
    (smallest MD5 hex of ``seed:coin_id``, ties by id), and the rate moments."""
    keyed = rates.withColumn("__key", order_key(seed, "coin_id"))
    per_exp = keyed.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n_coins"),
        F.min("coin_id").alias("first_coin_id"),
        F.min_by("rate", "coin_id").alias("first_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.min_by(F.struct(F.col("coin_id"), F.col("rate")), F.struct(F.col("__key"), F.col("coin_id"))).alias("__pick"),
        F.avg("rate").alias("mean_rate"),
        F.stddev_pop("rate").alias("std_rate"),
    )
    return per_exp.select(
        "experiment_id",
        "n_coins",
        "first_coin_id",
        "first_rate",
        "min_rate",
        F.col("__pick.coin_id").alias("random_coin_id"),
        F.col("__pick.rate").alias("random_rate"),
        "mean_rate",
        "std_rate",
        "max_rate",
    )


SERIES = ("first", "min", "random")


def series_values(series: DataFrame) -> DataFrame:
    """Long form ``[series, experiment_id, value]`` of the three per-experiment series."""
    cols = {"first": "first_rate", "min": "min_rate", "random": "random_rate"}
    stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("series"), F.col(c).alias("value")) for name, c in cols.items()]))
    return series.select("experiment_id", stacked.alias("s")).select("s.series", "experiment_id", "s.value")


def poisson_weight(key: Column) -> Column:
    """A whole number with a Poisson(1) distribution, drawn by the first 32 bits of a hex key."""
    uniform = F.conv(F.substring(key, 1, 8), 16, 10).cast("double") / 2**32
    # Beyond 12 the distribution function is 1 at this resolution.
    reached = [sum(1 / math.factorial(j) for j in range(k + 1)) / math.e for k in range(13)]
    return sum((F.when(uniform >= at, 1).otherwise(0) for at in reached[1:]), F.when(uniform >= reached[0], 1).otherwise(0))


def bootstrap_means(values: DataFrame, unit: str, by: str, value: str, resamples: int = 1000, percent: float = 95, seed: int = 42) -> DataFrame:
    """``[by, n, mean, low, high]``: each group's mean over its units and the bootstrap interval that holds ``percent`` of the resampled means.

    ``values`` has one row per group and unit. A resample counts each unit as often as a hash of its id says, so one pass over
    the units serves all resamples, and any partitioning gives the same ones. Those that count nothing are left out.
    """
    drawn = values.withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1)))).withColumn("weight", poisson_weight(order_key(seed, "resample", unit)))
    means = drawn.groupBy(by, "resample").agg((F.sum(F.col("weight") * F.col(value)) / F.nullif(F.sum("weight"), F.lit(0))).alias("m"))
    # One number per resample meets in a row, whatever the number of units.
    spread = means.where("m is not null").groupBy(by).agg(F.array_sort(F.collect_list("m")).alias("means"))
    tail = (100 - percent) / 200
    at = lambda share: F.col("means")[F.greatest(F.ceil(F.round(F.size("means") * share, 6)) - 1, F.lit(0)).cast("int")]
    whole = values.groupBy(by).agg(F.count("*").alias("n"), F.avg(value).alias("mean"))
    return whole.join(spread, by, "left").select(by, "n", "mean", at(tail).alias("low"), at(1 - tail).alias("high"))


def hoeffding_report(rates: DataFrame, margins_pct: Sequence[int], tosses: int, seed: int = 42) -> DataFrame:
    """How often a series' coin lies further than a margin from one half:
    ``[series, epsilon_pct, n_experiments, n_outside, outside_share, bound, holds]``.

    ``bound`` is Hoeffding's ``2 exp(-2 epsilon² tosses)``. Rates are compared as fractions of whole
    numbers, so a coin exactly on the margin isn't outside. The margins are exploded after the coins
    have been picked: only three rows per experiment are multiplied.
    """
    coin = F.struct("n_heads", "n_tosses")
    picked = rates.withColumn("__key", order_key(seed, "coin_id")).groupBy("experiment_id").agg(
        F.min_by(coin, "coin_id").alias("first"),
        F.min_by(coin, "rate").alias("min"),
        F.min_by(coin, F.struct("__key", "coin_id")).alias("random"),
    )
    series = F.explode(F.array(*[F.struct(F.lit(name).alias("series"), F.col(name).alias("coin")) for name in SERIES]))
    margins = F.explode(F.array(*map(F.lit, margins_pct))).alias("epsilon_pct")
    rows = picked.select(series.alias("s")).select("s.series", "s.coin.*", margins)
    outside = F.abs(100 * F.col("n_heads") - 50 * F.col("n_tosses")) > F.col("epsilon_pct") * F.col("n_tosses")
    counted = rows.groupBy("series", "epsilon_pct").agg(F.count(F.lit(1)).alias("n_experiments"), F.count_if(outside).alias("n_outside"))
    share, epsilon = F.col("n_outside") / F.col("n_experiments"), F.col("epsilon_pct") / 100
    return counted.withColumns({"outside_share": share, "bound": 2 * F.exp(-2 * epsilon * epsilon * tosses)}).withColumn(
        "holds", F.col("outside_share") <= F.col("bound")
    )


def moments(values: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """``[*by, n, mean, std]`` with the population standard deviation (divide by n)."""
    return values.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("std")
    )


def _ranges(values: DataFrame, value: str, by: Sequence[str], bins: int) -> DataFrame:
    lo, hi = F.min(value), F.max(value)
    r = values.groupBy(*by).agg(lo.alias("lo0"), hi.alias("hi0"), F.count(F.lit(1)).alias("n"))
    same = F.col("lo0") == F.col("hi0")
    r = r.select(
        *by,
        "n",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    return r.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))


def density_histogram(
    values: DataFrame,
    value: str,
    by: Sequence[str],
    bins: int = 11,
    count_name: str = "n_values",
) -> DataFrame:
    """Equal-width density histogram per group over the observed range, empty bins included.

    ``[*by, bin, bin_start, bin_end, <count_name>, density]``; a value falls in bin
    ``min(bins, floor((v - lo) / width) + 1)`` so the maximum lands in the last
    bin, and a constant group is widened to ``[v - 0.5, v + 0.5]``. Densities
    times the width sum to 1 per group.
    """
    by = list(by)
    # The values feed both the ranges and the binning; materialise them once instead of computing twice.
    checkpoint_root(values.sparkSession)
    values = values.select(*by, value).checkpoint(eager=True)
    ranges = _ranges(values, value, by, bins)
    binned = join_bounded(values.select(*by, value), ranges, by).select(
        *by, F.least(F.floor((F.col(value) - F.col("lo")) / F.col("width")) + 1, F.lit(bins)).cast("int").alias("bin")
    )
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias(count_name))
    all_bins = ranges.select(*by, "lo", "width", "n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return all_bins.join(counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_start"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_end"),
        F.coalesce(F.col(count_name), F.lit(0).cast("long")).alias(count_name),
        (F.coalesce(F.col(count_name), F.lit(0).cast("long")) / (F.col("n") * F.col("width"))).alias("density"),
    )


def normal_curve(values: DataFrame, value: str, by: Sequence[str], points: int = 100) -> DataFrame:
    """Normal density fitted per group (mean, population deviation) on an even grid over the observed range.

    ``[*by, point_no, x, density]``; the density is null when the deviation is 0.
    """
    stats = values.groupBy(*by).agg(
        F.avg(value).alias("m"), F.stddev_pop(value).alias("s"), F.min(value).alias("lo"), F.max(value).alias("hi")
    )
    grid = stats.select(*by, "m", "s", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_no"))
    x = F.col("lo") + F.col("point_no") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    z = (F.col("x") - F.col("m"))
    dens = F.exp(-(z * z) / (F.lit(2.0) * F.col("s") * F.col("s"))) / (F.col("s") * F.lit(math.sqrt(2 * math.pi)))
    return grid.withColumn("x", x).select(
        *by, F.col("point_no").cast("int").alias("point_no"), "x", F.when(F.col("s") > 0, dens).alias("density")
    )


def fair_tail_probabilities(n_tosses: int) -> list[float]:
    """``P(heads >= k)`` for k = 0..n_tosses when a fair coin is tossed ``n_tosses`` times (binomial tails)."""
    total = 2 ** n_tosses
    return [sum(math.comb(n_tosses, j) for j in range(k, n_tosses + 1)) / total for k in range(n_tosses + 1)]


def expected_min_rate(n_coins: Column, n_tosses: int = 10) -> Column:
    """Expected lowest heads rate among ``n_coins`` fair coins of ``n_tosses`` tosses each.

    With X the lowest heads count, ``E[X] = sum_k P(X >= k) = sum_k P(heads >= k) ** n_coins``
    for k = 1..n_tosses, and the rate is ``E[X] / n_tosses``. Evaluated as column arithmetic
    over the binomial tail probabilities, so it costs nothing per coin.
    """
    tails = fair_tail_probabilities(n_tosses)
    total = F.lit(0.0)
    for k in range(1, n_tosses + 1):
        total = total + F.pow(F.lit(tails[k]), n_coins.cast("double"))
    return total / F.lit(float(n_tosses))


def approx_quantiles(rates: DataFrame, by: Sequence[str], value: str = "rate", accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile per group from a mergeable quantile sketch (rank error <= n / accuracy)."""
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return rates.groupBy(*by).agg(q.alias("q"), F.count(F.lit(1)).alias("n_coins")).select(
        *by, F.col("q").getItem(0).alias("median_rate"), F.col("q").getItem(1).alias("p90_rate"), "n_coins"
    )


def toss_validation(tosses: DataFrame, n_tosses: int = 10) -> DataFrame:
    """Per experiment: rows, distinct tosses, copies, lost outcomes, coins, incomplete coins,
    tosses recorded before a smaller toss number of the same coin, and out-of-range toss numbers."""
    distinct = distinct_tosses(tosses)
    earlier = Window.partitionBy("coin_id").orderBy("toss_no").rowsBetween(Window.unboundedPreceding, -1)
    flagged = distinct.withColumn("__latest_before", F.max("tossed_at").over(earlier)).withColumn(
        "__valid", F.col("toss_no").between(1, n_tosses)
    )
    per_coin = flagged.groupBy("coin_id").agg(
        F.any_value("experiment_id").alias("experiment_id"),
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_tosses"),
        F.count_if(F.col("heads").isNull()).alias("n_null"),
        F.count_if(F.col("__valid") & F.col("heads").isNotNull()).alias("n_complete"),
        F.count_if(F.col("tossed_at") < F.col("__latest_before")).alias("n_out_of_order"),
        F.count_if(~F.col("__valid")).alias("n_bad"),
    )
    return per_coin.groupBy("experiment_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_tosses").alias("n_tosses"),
        (F.sum("n_rows") - F.sum("n_tosses")).alias("n_copies"),
        F.sum("n_null").alias("n_null"),
        F.count(F.lit(1)).alias("n_coins"),
        F.count_if(F.col("n_complete") < n_tosses).alias("n_incomplete"),
        F.sum("n_out_of_order").alias("n_out_of_order"),
        F.sum("n_bad").alias("n_bad_toss_no"),
    )
