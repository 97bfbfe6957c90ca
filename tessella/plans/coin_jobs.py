"""Coin-toss jobs over ``coin_tosses``: per-coin rates, per-experiment series and summaries.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators import stats as ops
from tessella.operators.running import strongest_change
from tessella.session import checkpoint_root, fresh_folder
from tessella.sources.tables import read_table

SEED = 42


def _tosses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "coin_tosses")


def _rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.coin_rates(_tosses(spark, base_dir))


def _series(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.rate_series(_rates(spark, base_dir), seed=SEED)


_RATES_CTE = """
WITH d AS (SELECT coin_id, toss_no, any_value(experiment_id) AS experiment_id, any_value(heads) AS heads
           FROM coin_tosses GROUP BY coin_id, toss_no),
r AS (SELECT any_value(experiment_id) AS experiment_id, coin_id, CAST(count(*) AS BIGINT) AS n_tosses,
             CAST(count(*) FILTER (WHERE heads) AS BIGINT) AS n_heads,
             count(*) FILTER (WHERE heads) / count(*) AS rate
      FROM d WHERE heads IS NOT NULL GROUP BY coin_id),
s AS (SELECT experiment_id, CAST(count(*) AS BIGINT) AS n_coins, min(coin_id) AS first_coin_id,
             arg_min(rate, coin_id) AS first_rate, min(rate) AS min_rate,
             arg_min(coin_id, (md5('42:' || coin_id), coin_id)) AS random_coin_id,
             arg_min(rate, (md5('42:' || coin_id), coin_id)) AS random_rate
      FROM r GROUP BY experiment_id),
v AS (SELECT 'first' AS series, first_rate AS value FROM s UNION ALL
      SELECT 'min', min_rate FROM s UNION ALL SELECT 'random', random_rate FROM s)
"""


def coin_heads_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coin, its share of heads over distinct observed tosses."""
    return _rates(spark, base_dir)


COIN_HEADS_RATES_SQL = _RATES_CTE + "SELECT experiment_id, coin_id, n_tosses, n_heads, rate FROM r"


def first_coin_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment, the rate of its rated coin with the smallest id."""
    return _series(spark, base_dir).select("experiment_id", F.col("first_coin_id").alias("coin_id"), "first_rate")


FIRST_COIN_RATE_SQL = _RATES_CTE + "SELECT experiment_id, first_coin_id AS coin_id, first_rate FROM s"


def min_coin_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment, the lowest coin rate and how many coins share it."""
    return ops.lowest_rates(_rates(spark, base_dir)).select("experiment_id", "min_rate", "n_coins", "n_at_min")


MIN_COIN_RATE_SQL = _RATES_CTE + """
SELECT s.experiment_id, s.min_rate, s.n_coins, CAST(count(*) AS BIGINT) AS n_at_min
FROM s JOIN r ON r.experiment_id = s.experiment_id AND r.rate = s.min_rate GROUP BY ALL
"""


def random_coin_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment, the rate of a coin chosen by a seeded hash of its id."""
    return _series(spark, base_dir).select("experiment_id", F.col("random_coin_id").alias("coin_id"), "random_rate")


RANDOM_COIN_RATE_SQL = _RATES_CTE + "SELECT experiment_id, random_coin_id AS coin_id, random_rate FROM s"


def coin_rate_series_per_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment, the first, lowest and hash-chosen coin rates."""
    return _series(spark, base_dir).select("experiment_id", "n_coins", "first_rate", "min_rate", "random_rate")


COIN_RATE_SERIES_PER_EXPERIMENT_SQL = _RATES_CTE + "SELECT experiment_id, n_coins, first_rate, min_rate, random_rate FROM s"


def experiment_rate_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment, count, mean, population deviation, minimum and maximum of coin rates."""
    return _series(spark, base_dir).select("experiment_id", "n_coins", "mean_rate", "std_rate", "min_rate", "max_rate")


EXPERIMENT_RATE_MOMENTS_SQL = _RATES_CTE + """
SELECT experiment_id, CAST(count(*) AS BIGINT) AS n_coins, avg(rate) AS mean_rate, stddev_pop(rate) AS std_rate,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM r GROUP BY experiment_id
"""


def rate_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """11-bin density histograms of the first, lowest and hash-chosen rate series."""
    values = ops.series_values(_series(spark, base_dir))
    return ops.density_histogram(values, "value", ["series"], bins=11, count_name="n_values")


_HIST_TAIL = """,
g0 AS (SELECT {key}, min({val}) AS lo0, max({val}) AS hi0, count(*) AS n FROM {src} GROUP BY {key}),
g AS (SELECT {key}, n, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM g0),
gw AS (SELECT *, (hi - lo) / 11.0 AS width FROM g),
b AS (SELECT {src}.{key}, least(CAST(floor(({val} - lo) / width) AS BIGINT) + 1, 11) AS bin
      FROM {src} JOIN gw USING ({key})),
c AS (SELECT {key}, bin, count(*) AS k FROM b GROUP BY ALL)
SELECT gw.{key}, CAST(bins.bin AS INTEGER) AS bin, lo + (bins.bin - 1) * width AS bin_start, lo + bins.bin * width AS bin_end,
       CAST(coalesce(k, 0) AS BIGINT) AS {count_name}, coalesce(k, 0) / (n * width) AS density
FROM gw CROSS JOIN range(1, 12) AS bins(bin) LEFT JOIN c ON c.{key} = gw.{key} AND c.bin = bins.bin
"""

RATE_HISTOGRAMS_SQL = _RATES_CTE + _HIST_TAIL.format(key="series", val="value", src="v", count_name="n_values")


def experiment_rate_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment, an 11-bin density histogram of its coin rates."""
    return ops.density_histogram(_rates(spark, base_dir), "rate", ["experiment_id"], bins=11, count_name="n_coins")


EXPERIMENT_RATE_HISTOGRAMS_SQL = _RATES_CTE + _HIST_TAIL.format(key="experiment_id", val="rate", src="r", count_name="n_coins")


def rate_normal_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal densities fitted to each rate series, on 100 grid points over its range."""
    values = ops.series_values(_series(spark, base_dir))
    return ops.normal_curve(values, "value", ["series"], points=100)


RATE_NORMAL_CURVES_SQL = _RATES_CTE + """,
m AS (SELECT series, avg(value) AS mu, stddev_pop(value) AS s, min(value) AS lo, max(value) AS hi FROM v GROUP BY series),
x AS (SELECT series, mu, s, CAST(k AS INTEGER) AS point_no, lo + k * (hi - lo) / 99.0 AS x FROM m CROSS JOIN range(0, 100) AS g(k))
SELECT series, point_no, x, CASE WHEN s > 0 THEN exp(-((x - mu) * (x - mu)) / (2.0 * s * s)) / (s * sqrt(2 * pi())) END AS density
FROM x
"""


def coin_min_rate_expectation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment, the observed lowest coin rate next to the lowest rate expected if every coin
    were fair and tossed ten times; a large gap flags biased coins or missing tosses."""
    lowest = ops.lowest_rates(_rates(spark, base_dir))
    return lowest.select(
        "experiment_id",
        "n_coins",
        "min_rate",
        ops.expected_min_rate(F.col("n_coins"), 10).alias("expected_min_rate"),
    )


COIN_MIN_RATE_EXPECTATION_SQL = _RATES_CTE + """,
tails AS (SELECT k, (SELECT sum(factorial(10::INTEGER) / (factorial(j::INTEGER) * factorial((10 - j)::INTEGER))) FROM range(k, 11) AS t(j)) / 1024.0 AS p
          FROM range(1, 11) AS g(k)),
lowest AS (SELECT experiment_id, CAST(count(*) AS BIGINT) AS n_coins, min(rate) AS min_rate FROM r GROUP BY experiment_id)
SELECT experiment_id, n_coins, min_rate,
       (SELECT sum(pow(p, CAST(n_coins AS DOUBLE))) FROM tails) / 10.0 AS expected_min_rate
FROM lowest
"""


def hoeffding_bound_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rate series, how often a coin strays from one half by more than each margin, next to the Hoeffding
    bound for ten tosses of a fair coin. The lowest rate breaks the bound, because that coin was picked for its result."""
    return ops.hoeffding_report(_rates(spark, base_dir), margins_pct=(5, 15, 25, 35, 45), tosses=10, seed=SEED)


HOEFFDING_BOUND_REPORT_SQL = _RATES_CTE + """,
picked AS (SELECT 'first' AS series, n_heads, n_tosses FROM s JOIN r ON r.coin_id = s.first_coin_id UNION ALL
           SELECT 'random', n_heads, n_tosses FROM s JOIN r ON r.coin_id = s.random_coin_id UNION ALL
           SELECT 'min', arg_min(n_heads, rate), arg_min(n_tosses, rate) FROM r GROUP BY experiment_id),
o AS (SELECT series, CAST(e AS INTEGER) AS epsilon_pct, CAST(count(*) AS BIGINT) AS n_experiments,
             CAST(count(*) FILTER (WHERE abs(100 * n_heads - 50 * n_tosses) > e * n_tosses) AS BIGINT) AS n_outside
      FROM picked CROSS JOIN (VALUES (5), (15), (25), (35), (45)) AS margins(e) GROUP BY ALL)
SELECT series, epsilon_pct, n_experiments, n_outside, n_outside / n_experiments AS outside_share,
       2 * exp(-20 * pow(epsilon_pct / 100.0, 2)) AS bound, n_outside / n_experiments <= 2 * exp(-20 * pow(epsilon_pct / 100.0, 2)) AS holds
FROM o
"""


def approx_rate_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment, median and 90th percentile of coin rates from a quantile sketch."""
    return ops.approx_quantiles(_rates(spark, base_dir), ["experiment_id"])


def coin_toss_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the toss log per experiment and write the validation table; return it read back."""
    out = fresh_folder(spark, "toss_validation")
    ops.toss_validation(_tosses(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out)


COIN_TOSS_VALIDATION_SQL = """
WITH d AS (SELECT coin_id, toss_no, any_value(experiment_id) AS experiment_id, any_value(heads) AS heads,
                  any_value(tossed_at) AS tossed_at, count(*) AS n_rows FROM coin_tosses GROUP BY coin_id, toss_no),
o AS (SELECT *, max(tossed_at) OVER (PARTITION BY coin_id ORDER BY toss_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM d),
c AS (SELECT coin_id, any_value(experiment_id) AS experiment_id, sum(n_rows) AS n_rows, count(*) AS n_tosses,
             count(*) FILTER (WHERE heads IS NULL) AS n_null,
             count(*) FILTER (WHERE toss_no BETWEEN 1 AND 10 AND heads IS NOT NULL) AS n_complete,
             count(*) FILTER (WHERE tossed_at < before) AS n_ooo,
             count(*) FILTER (WHERE toss_no NOT BETWEEN 1 AND 10) AS n_bad
      FROM o GROUP BY coin_id)
SELECT experiment_id, CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(n_tosses) AS BIGINT) AS n_tosses,
       CAST(sum(n_rows) - sum(n_tosses) AS BIGINT) AS n_copies, CAST(sum(n_null) AS BIGINT) AS n_null,
       CAST(count(*) AS BIGINT) AS n_coins, CAST(count(*) FILTER (WHERE n_complete < 10) AS BIGINT) AS n_incomplete,
       CAST(sum(n_ooo) AS BIGINT) AS n_out_of_order, CAST(sum(n_bad) AS BIGINT) AS n_bad_toss_no
FROM c GROUP BY experiment_id
"""


def run_coin_flip_experiment(tosses: DataFrame, out_path: str, seed: int = SEED) -> DataFrame:
    """The coin experiment: per-experiment first / lowest / hash-chosen rates, summarised per series.

    Writes ``<out_path>/histograms`` (11-bin densities per series) and
    ``<out_path>/normal_curves`` (100-point fitted normal densities per series),
    and returns ``[series, n_experiments, mean_rate, std_rate]``.
    """
    checkpoint_series = ops.rate_series(ops.coin_rates(tosses), seed=seed).checkpoint(eager=True)
    values = ops.series_values(checkpoint_series)
    ops.density_histogram(values, "value", ["series"], 11).write.parquet(f"{out_path}/histograms")
    ops.normal_curve(values, "value", ["series"], 100).write.parquet(f"{out_path}/normal_curves")
    summary = ops.moments(values, "value", ["series"]).select(
        "series", F.col("n").alias("n_experiments"), F.col("mean").alias("mean_rate"), F.col("std").alias("std_rate")
    )
    summary.write.parquet(f"{out_path}/summary")
    return tosses.sparkSession.read.parquet(f"{out_path}/summary")


def coin_flip_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The coin experiment: first / lowest / hash-chosen rate series summarised, with histogram and normal-curve tables written."""
    checkpoint_root(spark)
    return run_coin_flip_experiment(_tosses(spark, base_dir), fresh_folder(spark, "coin_flip"))


COIN_FLIP_EXPERIMENT_SQL = _RATES_CTE + """
SELECT series, CAST(count(*) AS BIGINT) AS n_experiments, avg(value) AS mean_rate, stddev_pop(value) AS std_rate
FROM v GROUP BY series
"""


def toss_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment, the toss after which the heads rate changes most."""
    tosses = ops.distinct_tosses(_tosses(spark, base_dir)).where("heads is not null")
    return strongest_change(tosses, ["experiment_id"], ["coin_id", "toss_no"], F.col("heads")).withColumnRenamed("n", "n_tosses")


TOSS_DRIFT_REPORT_SQL = """
WITH d AS (SELECT coin_id, toss_no, any_value(experiment_id) AS experiment_id, any_value(heads) AS heads FROM coin_tosses GROUP BY coin_id, toss_no),
r AS (SELECT *, row_number() OVER w AS k, count(*) FILTER (WHERE heads) OVER w AS h,
             count(*) OVER (PARTITION BY experiment_id) AS n, count(*) FILTER (WHERE heads) OVER (PARTITION BY experiment_id) AS hh
      FROM d WHERE heads IS NOT NULL WINDOW w AS (PARTITION BY experiment_id ORDER BY coin_id, toss_no ROWS UNBOUNDED PRECEDING))
SELECT experiment_id, n AS n_tosses, coin_id, toss_no, h / k AS rate_before, (hh - h) / (n - k) AS rate_after,
       CASE WHEN hh IN (0, n) THEN 0.0 ELSE abs(h - k * hh / n) / sqrt(hh * (n - hh) / n) END AS strength
FROM r WHERE k < n QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY abs(n * h - k * hh) DESC, k) = 1
"""


def coin_rate_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """95 % bootstrap intervals around the mean first, lowest and hash-chosen coin rates."""
    values = ops.series_values(_series(spark, base_dir))
    return ops.bootstrap_means(values, "experiment_id", "series", "value", seed=SEED).withColumnRenamed("n", "n_experiments").withColumnRenamed("mean", "mean_rate").withColumnsRenamed({"low": "rate_low", "high": "rate_high"})
