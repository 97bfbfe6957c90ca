"""Coin statistics: hand-checked values, partition independence and SQL statements."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from tessella.operators import stats as ops
from tessella.plans import coin_jobs as jobs

# Rates made up for the test, with hand-computed moments and histogram counts.
VALUES = [0.0, 0.1, 0.1, 0.5, 1.0]


def _values(spark, values, group="g"):
    return spark.createDataFrame([(group, v) for v in values], "series string, value double")


def test_moments_population(spark):
    m = ops.moments(_values(spark, VALUES), "value", ["series"]).first()
    assert abs(m.mean - 0.34) < 1e-12 and abs(m.std - 0.372022) < 1e-6


def test_histogram_counts_and_density(spark):
    h = ops.density_histogram(_values(spark, VALUES), "value", ["series"]).orderBy("bin").collect()
    assert [r.n_values for r in h] == [1, 2, 0, 0, 0, 1, 0, 0, 0, 0, 1]
    assert all(abs(r.density - 2.2 * r.n_values) < 1e-9 for r in h)
    const = ops.density_histogram(_values(spark, [2.0, 2.0]), "value", ["series"]).orderBy("bin").collect()
    assert abs(const[0].bin_start - 1.5) < 1e-12 and abs(const[-1].bin_end - 2.5) < 1e-12
    assert [r.n_values for r in const].index(2) == 5


def test_normal_curve(spark):
    rows = ops.normal_curve(_values(spark, VALUES), "value", ["series"]).orderBy("point_no").collect()
    assert len(rows) == 100 and rows[0].x == 0.0 and abs(rows[-1].x - 1.0) < 1e-12
    peak = 1 / (0.3720215047 * math.sqrt(2 * math.pi))
    assert abs(peak - 1.072363) < 1e-6
    assert max(r.density for r in rows) <= peak + 1e-12
    flat = ops.normal_curve(_values(spark, [0.3, 0.3]), "value", ["series"]).collect()
    assert all(r.density is None for r in flat)


def test_rates_count_each_toss_once(spark):
    # Made-up tosses: ten for coin 10 (one delivered twice) and one lost outcome for coin 11.
    rows = [(1, 10, t, t <= 3, None) for t in range(1, 11)] + [(1, 10, 1, True, None), (1, 11, 1, None, None)]
    df = spark.createDataFrame(rows, "experiment_id long, coin_id long, toss_no int, heads boolean, tossed_at timestamp")
    got = ops.coin_rates(df).collect()
    assert [(r.coin_id, r.n_tosses, r.n_heads, r.rate) for r in got] == [(10, 10, 3, 0.3)]


def test_random_pick_ignores_partitioning(spark, mid_dir):
    a = {r.experiment_id: r.coin_id for r in jobs.random_coin_rate(spark, mid_dir).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.experiment_id: r.coin_id for r in jobs.random_coin_rate(spark, mid_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


@pytest.mark.parametrize(
    "name",
    [
        "coin_heads_rates",
        "hoeffding_bound_report",
        "first_coin_rate",
        "min_coin_rate",
        "random_coin_rate",
        "coin_rate_series_per_experiment",
        "experiment_rate_moments",
        "rate_histograms",
        "experiment_rate_histograms",
        "rate_normal_curves",
        "coin_toss_validation",
        "coin_flip_experiment",
        "coin_min_rate_expectation",
    ],
)
def test_job_matches_its_sql(spark, mid_dir, name):
    assert_same(getattr(jobs, name)(spark, mid_dir), duck(mid_dir), getattr(jobs, f"{name.upper()}_SQL"))


def test_quantiles_within_rank_bound(spark, mid_dir):
    con = duck(mid_dir)
    rates = {}
    for e, r in con.execute(jobs._RATES_CTE + "SELECT experiment_id, rate FROM r").fetchall():
        rates.setdefault(e, []).append(r)
    for row in jobs.approx_rate_quantiles(spark, mid_dir).collect():
        vals = sorted(rates[row.experiment_id])
        n = len(vals)
        assert row.n_coins == n
        for q, got in ((0.5, row.median_rate), (0.9, row.p90_rate)):
            target = math.ceil(q * n)
            lo = vals.index(got) + 1
            hi = n - vals[::-1].index(got)
            assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1)


def test_generic_group_statistics(spark):
    # Made-up trials and units.
    trials = spark.createDataFrame([("g", True)] * 3 + [("g", False)] * 7 + [("g", None)], "grp string, ok boolean")
    assert ops.success_rates(trials, "ok", ["grp"]).first().rate == 0.3
    units = spark.createDataFrame([("g", 0, 0.5), ("g", 1, 0.2), ("g", 2, 0.7)], "grp string, unit long, rate double")
    assert ops.first_per_group(units, "rate", "unit", ["grp"]).first().rate == 0.5
    assert ops.min_per_group(units, "rate", ["grp"]).first().rate == 0.2
    pick = ops.sample_per_group(units, "rate", "unit", ["grp"]).first()
    assert pick.rate in (0.5, 0.2, 0.7)
    assert ops.sample_per_group(units.repartition(3), "rate", "unit", ["grp"]).first().unit == pick.unit


def test_expected_min_rate_matches_direct_sum(spark, mid_dir):
    from math import comb

    def direct(n, tosses=10):
        # exact E[min heads] by summing over the distribution of the minimum
        cdf = [sum(comb(tosses, j) for j in range(0, k + 1)) / 2 ** tosses for k in range(tosses + 1)]
        p_min_ge = [1.0] + [(1 - cdf[k - 1]) ** n for k in range(1, tosses + 1)]
        return sum(k * (p_min_ge[k] - (p_min_ge[k + 1] if k < tosses else 0.0)) for k in range(tosses + 1)) / tosses

    df = spark.createDataFrame([(1,), (2,), (1000,)], "n long")
    got = [r.e for r in df.select(ops.expected_min_rate(F.col("n")).alias("e")).orderBy("n").collect()]
    assert all(abs(g - direct(n)) < 1e-12 for g, n in zip(got, (1, 2, 1000)))
    assert abs(got[0] - 0.5) < 1e-12 and abs(got[2] - 0.0376) < 5e-4
    rows = jobs.coin_min_rate_expectation(spark, mid_dir).collect()
    assert rows and all(0 <= r.expected_min_rate <= 0.5 and r.min_rate <= 1 for r in rows)


BOUNDED_JOBS = [
    "coin_toss_validation",
    "approx_rate_quantiles",
    "coin_heads_rates",
    "experiment_rate_histograms",
    "experiment_rate_moments",
    "first_coin_rate",
    "toss_drift_report",
    "coin_flip_experiment",
    "coin_rate_intervals",
    "coin_rate_series_per_experiment",
    "hoeffding_bound_report",
    "random_coin_rate",
    "rate_histograms",
    "rate_normal_curves",
    "coin_min_rate_expectation",
    "min_coin_rate",
]


@pytest.mark.parametrize("job", BOUNDED_JOBS)
def test_a_larger_toss_table_gets_more_tasks(spark, tmp_path, monkeypatch, job):
    # Tosses made up for the test: 500 coins in 5 experiments.
    tosses = spark.range(5000).selectExpr("id % 5 as experiment_id", "id % 500 as coin_id", "cast(id div 500 + 1 as int) as toss_no", "id % 3 = 0 as heads", "timestamp_seconds(id) as tossed_at")
    tosses.write.parquet(str(tmp_path / "coin_tosses.parquet"))
    monkeypatch.setattr(ops, "TOSSES_PER_TASK", 200)
    seen, distinct_tosses = [], ops.distinct_tosses
    monkeypatch.setattr(ops, "distinct_tosses", lambda rows: seen.append(distinct_tosses(rows)) or seen[-1])
    getattr(jobs, job)(spark, str(tmp_path))
    sizes = [r["count"] for r in seen[0].groupBy(F.spark_partition_id().alias("part")).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 600
