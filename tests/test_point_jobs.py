"""Point jobs: feature arithmetic, label noise and least squares against SQL and NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import assert_same, duck
from tessella.operators import features as fea
from tessella.operators import models as mod
from tessella.plans import point_jobs as jobs

POINT_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("x1", T.DoubleType()),
    T.StructField("x2", T.DoubleType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("is_train", T.BooleanType()),
])


def test_feature_vectors(spark):
    # Points in these unit tests are made up for the test.
    df = spark.createDataFrame([(1, 1, 2.0, 3.0, 1.0, True)], POINT_SCHEMA)
    assert fea.with_features(df, "raw").first().features == [1.0, 2.0, 3.0]
    assert fea.with_features(df, "quadratic").first().features == [1.0, 2.0, 3.0, 6.0, 4.0, 9.0]


def test_line_through_points(spark):
    runs = spark.createDataFrame([(1, "line_10", 0.0, 1.0, 1.0, 0.0)], "run_id long, experiment string, anchor_p_x double, anchor_p_y double, anchor_q_x double, anchor_q_y double")
    assert fea.target_weights(runs).first().weights == [1.0, -1.0, -1.0]


def test_radial_and_scores(spark):
    df = spark.createDataFrame([(1, 1, 0.0, 0.0, 1.0, True), (2, 1, 0.5, 0.5, -1.0, True), (3, 1, 1.0, 0.0, 1.0, True)], POINT_SCHEMA)
    got = {r.point_id: r.radial_label for r in fea.radial_labels(df).collect()}
    assert got == {1: -1, 2: -1, 3: 1}
    scored = mod.score(fea.with_features(df, "raw").withColumn("weights", F.array(F.lit(1.0), F.lit(-1.0), F.lit(-1.0))))
    assert {r.point_id: r.prediction for r in scored.collect()} == {1: 1, 2: 0, 3: 0}


def test_exact_noise_count(spark):
    rows = [(i, 1, 0.1, 0.1, 1.0, True) for i in range(25)] + [(100 + i, 2, 0.9, 0.9, 1.0, True) for i in range(9)]
    out = fea.noisy_radial_labels(spark.createDataFrame(rows, POINT_SCHEMA)).collect()
    flipped = sorted(r.point_id for r in out if r.flipped)
    assert flipped == [8, 19]
    assert all(r.noisy_label == -r.clean_label for r in out if r.flipped)


def test_exact_noise_with_tiny_buckets(spark):
    # One bucket digit forces ranks to cross buckets.
    import hashlib
    rows = [(i, 1, 0.1, 0.1, 1.0, True) for i in range(1000)]
    df = spark.createDataFrame(rows, POINT_SCHEMA)
    got = {r.point_id for r in fea.flag_first_fraction(df, ["run_id"], "point_id", prefix_len=1).where("flipped").collect()}
    want = set(sorted(range(1000), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))[:100])
    assert got == want


def test_least_squares_full_and_rank_deficient(spark):
    # Made-up runs: a full-rank square and a rank-deficient line of points.
    rows = [(1, -1.0, -1.0, -1.0), (1, -1.0, 1.0, -1.0), (1, 1.0, -1.0, -1.0), (1, 1.0, 1.0, 1.0),
            (2, -1.0, -2.0, -1.0), (2, 0.0, 0.0, -1.0), (2, 1.0, 2.0, 1.0), (2, 2.0, 4.0, 1.0)]
    df = spark.createDataFrame(rows, "run_id long, x1 double, x2 double, label double")
    fits = {r.run_id: r for r in mod.fit_least_squares(fea.with_features(df, "raw")).collect()}
    assert np.allclose(fits[1].weights, [-0.5, 0.5, 0.5]) and fits[1].rank == 3
    assert np.allclose(fits[2].weights, [-0.4, 0.16, 0.32]) and fits[2].rank == 2
    means = {r.position: r.mean_weight for r in mod.mean_weights(mod.fit_least_squares(fea.with_features(df, "raw"))).collect()}
    assert np.allclose([means[i] for i in range(3)], [-0.45, 0.33, 0.41])


def test_least_squares_matches_pinv(spark, mid_dir):
    con = duck(mid_dir)
    rows = con.execute("""
        SELECT run_id, x1, x2, label FROM (
          SELECT point_id, any_value(run_id) run_id, any_value(x1) x1, any_value(x2) x2, any_value(label) label,
                 any_value(is_train) is_train FROM labeled_points GROUP BY point_id)
        WHERE is_train AND x1 IS NOT NULL AND x2 IS NOT NULL AND NOT isnan(x1) AND NOT isnan(x2) AND label IN (1.0, -1.0)
    """).fetchall()
    by_run = {}
    for run, x1, x2, y in rows:
        by_run.setdefault(run, []).append((x1, x2, y))
    got = {r.run_id: r for r in jobs.least_squares_fit_per_run(spark, mid_dir).collect()}
    assert set(got) == set(by_run)
    for run, pts in by_run.items():
        a = np.array([[1.0, x1, x2] for x1, x2, _ in pts])
        y = np.array([p[2] for p in pts])
        assert np.allclose(got[run].weights, np.linalg.pinv(a) @ y, atol=1e-9)
        assert got[run].n_train == len(pts)
        assert got[run].rank == np.linalg.matrix_rank(a)


@pytest.mark.parametrize(
    "name",
    [
        "points_with_bias",
        "quadratic_features",
        "target_line_weights",
        "target_line_labels",
        "label_consistency_check",
        "radial_labels",
        "noisy_radial_labels",
        "validate_labeled_points",
    ],
)
def test_job_matches_its_sql(spark, mid_dir, name):
    df = getattr(jobs, name)(spark, mid_dir)
    assert_same(df, duck(mid_dir), getattr(jobs, f"{name.upper()}_SQL"))


def test_reports_are_in_expected_ranges(spark, mid_dir):
    raw = jobs.radial_raw_least_squares_report(spark, mid_dir).first()
    quad = jobs.radial_quadratic_least_squares_report(spark, mid_dir).first()
    assert raw.n_runs >= 1 and 0.3 < raw.mean_train_error < 0.7
    assert 0.05 < quad.mean_train_error < 0.25
    built = jobs.built_noisy_radial_quadratic_report(spark, mid_dir).first()
    assert 0.05 < built.mean_test_error < 0.25
    weights = {r.feature: r.mean_weight for r in jobs.radial_quadratic_mean_weights(spark, mid_dir).collect()}
    assert weights["bias"] < -0.5 and weights["x1^2"] > 1.0 and weights["x2^2"] > 1.0
    lines = {r.experiment: r for r in jobs.least_squares_experiment_report(spark, mid_dir).collect()}
    assert set(lines) <= {"line_10", "line_100", "line_big"}
    assert all(r.mean_train_error < 0.2 for r in lines.values())
    pooled = jobs.pooled_quadratic_model(spark, mid_dir).first()
    assert len(pooled.weights) == 6 and pooled.train_error < 0.25
    by_set = jobs.least_squares_report_by_feature_set(spark, mid_dir).collect()
    assert {r.feature_set for r in by_set} == {"raw", "quadratic"}


def test_errors_and_scores_agree(spark, mid_dir):
    errors = {r.run_id: r for r in jobs.least_squares_errors_per_run(spark, mid_dir).collect()}
    scores = jobs.score_points_with_run_models(spark, mid_dir)
    per_run = scores.where(F.col("label").isin(1.0, -1.0)).groupBy("run_id").agg(F.avg((~F.col("correct")).cast("double")).alias("e")).collect()
    assert per_run
    for r in per_run:
        # train and test errors pool into the scored error share
        e = errors[r.run_id]
        pooled = ((e.train_error or 0) * e.n_train + (e.test_error or 0) * e.n_test) / (e.n_train + e.n_test)
        assert abs(pooled - r.e) < 1e-9


def test_report_averages_groups_not_rows(spark):
    # Two made-up groups: one with 1 error in 2 held-out rows, one with 0 errors in 8.
    rows = [(1, 0, True, 1.0, 0.0, 1.0), (1, 1, True, 2.0, 0.0, 1.0), (1, 2, False, 1.0, 0.0, 1.0), (1, 3, False, -1.0, 0.0, -1.0)]
    rows += [(2, 10 + i, True, 1.0 + i, 0.0, 1.0) for i in range(2)] + [(2, 20 + i, False, 1.0 + i, 0.0, 1.0) for i in range(8)]
    df = spark.createDataFrame(rows, "run_id long, point_id long, is_train boolean, x1 double, x2 double, label double")
    report = mod.least_squares_report(fea.with_features(df, "raw"), 3).first()
    assert report.n_runs == 2 and abs(report.mean_test_error - 0.25) < 1e-12
    perc = mod.perceptron_report(fea.with_features(df, "raw")).first()
    assert perc.n_runs == 2 and perc.converged_runs == 2


def test_join_above_the_broadcast_bound_gives_the_same_rows(spark, small_dir):
    from tessella.operators.joins import join_bounded
    from tessella.sources.tables import read_table

    rows = fea.with_features(fea.clean_points(read_table(spark, small_dir, "labeled_points")), "raw")
    models = mod.fit_least_squares(rows.where("is_train")).select("run_id", "weights")
    small = join_bounded(rows, models, ["run_id"]).select("point_id", "weights").collect()
    large = join_bounded(rows, models, ["run_id"], max_rows=0).select("point_id", "weights").collect()
    assert sorted(map(tuple, small)) == sorted(map(tuple, large)) and small
