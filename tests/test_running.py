"""Running totals, exact quantiles, change points and bootstrap intervals against SQL and plain versions."""

from __future__ import annotations

import math
import random
from hashlib import md5

import pytest
from conftest import assert_same, duck
from tessella.operators.stats import bootstrap_means
from tessella.plans import coin_jobs


def test_drift_equals_sql(spark, mid_dir):
    assert_same(coin_jobs.toss_drift_report(spark, mid_dir), duck(mid_dir), coin_jobs.TOSS_DRIFT_REPORT_SQL)


def plain_interval(values: dict[int, float]) -> tuple:
    means = []
    for b in range(1000):
        total = counted = 0
        for unit, value in values.items():
            u, k, below = int(md5(f"42:{b}:{unit}".encode()).hexdigest()[:8], 16) / 2**32, 0, 1 / math.e
            while u >= below:
                k += 1
                below += 1 / math.factorial(k) / math.e
            total, counted = total + k * value, counted + k
        if counted:
            means.append(total / counted)
    means.sort()
    low, high = (next(m for i, m in enumerate(means, 1) if 1000 * i >= share * len(means)) for share in (25, 975))
    return len(values), sum(values.values()) / len(values), low, high


def test_intervals_equal_plain_bootstrap(spark, mid_dir):
    series = {"first": {}, "min": {}, "random": {}}
    for r in coin_jobs.coin_rate_series_per_experiment(spark, mid_dir).collect():
        for name in series:
            series[name][r.experiment_id] = r[f"{name}_rate"]
    found = {r.series: (r.n_experiments, r.mean_rate, r.rate_low, r.rate_high) for r in coin_jobs.coin_rate_intervals(spark, mid_dir).collect()}
    assert found == {name: pytest.approx(plain_interval(values)) for name, values in series.items()}


def test_interval_of_one_unit(spark):
    one = spark.createDataFrame([("a", 3, 0.5)], "s string, u long, v double")
    assert [tuple(r) for r in bootstrap_means(one, "u", "s", "v").collect()] == [("a", 1, 0.5, 0.5, 0.5)]
    assert bootstrap_means(one.limit(0), "u", "s", "v").collect() == []
