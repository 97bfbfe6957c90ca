"""Least-squares and perceptron queries against NumPy / plain-Python restatements on whole tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from conftest import duck
from tessella.plans import point_jobs

CLEAN_SQL = """
WITH p AS (SELECT point_id, any_value(run_id) AS run_id, any_value(x1) AS x1, any_value(x2) AS x2,
                  any_value(label) AS label, any_value(is_train) AS is_train FROM labeled_points GROUP BY point_id)
SELECT p.point_id, p.run_id, r.experiment, x1, x2, label, is_train
FROM p LEFT JOIN experiment_runs r USING (run_id)
WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND NOT isnan(x1) AND NOT isnan(x2) AND label IN (1.0, -1.0)
"""


def _features(kind, x1, x2):
    if kind == "raw":
        return np.array([1.0, x1, x2])
    return np.array([1.0, x1, x2, x1 * x2, x1 * x1, x2 * x2])


@pytest.fixture(scope="module")
def runs(mid_dir):
    by_run = {}
    for pid, run, exp, x1, x2, y, tr in duck(mid_dir).execute(CLEAN_SQL).fetchall():
        by_run.setdefault(run, {"experiment": exp, "rows": []})["rows"].append((pid, x1, x2, y, tr))
    return by_run


def _fit(rows, kind):
    train = [r for r in rows if r[4]]
    a = np.array([_features(kind, r[1], r[2]) for r in train])
    return np.linalg.pinv(a) @ np.array([r[3] for r in train])


def _errors(rows, w, kind):
    def err(subset):
        if not subset:
            return None
        return float(np.mean([np.sign(_features(kind, r[1], r[2]) @ w) != r[3] for r in subset]))

    return err([r for r in rows if r[4]]), err([r for r in rows if not r[4]])


def test_errors_per_run(spark, mid_dir, runs):
    got = {r.run_id: r for r in point_jobs.least_squares_errors_per_run(spark, mid_dir).collect()}
    fitted = {k: v for k, v in runs.items() if any(r[4] for r in v["rows"])}
    assert set(got) == set(fitted)
    for run, v in fitted.items():
        tr, te = _errors(v["rows"], _fit(v["rows"], "raw"), "raw")
        assert got[run].experiment == v["experiment"]
        assert abs(got[run].train_error - tr) < 1e-9
        assert (got[run].test_error is None and te is None) or abs(got[run].test_error - te) < 1e-9


@pytest.mark.parametrize("kind", ["raw", "quadratic"])
def test_reports_by_feature_set(spark, mid_dir, runs, kind):
    per_exp = {}
    for v in runs.values():
        if v["experiment"] is None or not any(r[4] for r in v["rows"]) or all(r[4] for r in v["rows"]):
            continue
        per_exp.setdefault(v["experiment"], []).append(_errors(v["rows"], _fit(v["rows"], kind), kind))
    got = {r.experiment: r for r in point_jobs.least_squares_report_by_feature_set(spark, mid_dir).collect() if r.feature_set == kind}
    assert set(got) == set(per_exp)
    for exp, errs in per_exp.items():
        assert got[exp].n_runs == len(errs)
        assert abs(got[exp].mean_train_error - np.mean([e[0] for e in errs])) < 1e-9
        assert abs(got[exp].mean_test_error - np.mean([e[1] for e in errs])) < 1e-9
    if kind == "quadratic" and "radial_1000" in per_exp:
        r = point_jobs.radial_quadratic_least_squares_report(spark, mid_dir).first()
        assert abs(r.mean_test_error - got["radial_1000"].mean_test_error) < 1e-12


def test_mean_weights_and_pooled_model(spark, mid_dir, runs):
    radial = [v for v in runs.values() if v["experiment"] == "radial_1000"]
    fits = [_fit(v["rows"], "quadratic") for v in radial if any(r[4] for r in v["rows"])]
    got = {r.position: r for r in point_jobs.radial_quadratic_mean_weights(spark, mid_dir).collect()}
    assert np.allclose([got[i].mean_weight for i in range(6)], np.mean(fits, axis=0), atol=1e-9)
    pooled_rows = [r for v in radial for r in v["rows"]]
    w = _fit(pooled_rows, "quadratic")
    pooled = point_jobs.pooled_quadratic_model(spark, mid_dir).first()
    assert np.allclose(pooled.weights, w, atol=1e-9)
    tr, te = _errors(pooled_rows, w, "quadratic")
    assert abs(pooled.train_error - tr) < 1e-9 and abs(pooled.test_error - te) < 1e-9


def test_circle_reports(spark, mid_dir, runs):
    noise = {r.run_id: r for r in point_jobs.label_noise_error_report(spark, mid_dir).collect()}
    check = {r.run_id: r for r in point_jobs.published_hypothesis_check(spark, mid_dir).collect()}
    radial = {k: v["rows"] for k, v in runs.items() if v["experiment"] == "radial_1000" and {r[4] for r in v["rows"]} == {True, False}}
    assert radial and set(noise) == set(check) == set(radial)
    for run, rows in radial.items():
        w, held = _fit(rows, "quadratic"), [r for r in rows if not r[4]]
        z, y = np.array([_features("quadratic", r[1], r[2]) for r in held]), np.array([r[3] for r in held])
        own, circle = np.sign(z @ w), np.sign(z[:, 4] + z[:, 5] - 0.6)
        published = np.sign(z @ [-1, -0.05, 0.08, 0.13, 1.5, 1.5])
        model, right = np.mean(own != circle), np.mean(y == circle)
        assert np.allclose(noise[run][1:], [len(held), model, right, model * right + (1 - model) * (1 - right), np.mean(own != y)])
        assert np.allclose(check[run][1:], [len(held), np.mean(published == own), np.mean(published != y), np.mean(own != y)])


def _perceptron(rows, w, seed=42, max_epochs=1000):
    w, total = list(w), 0
    for e in range(max_epochs):
        order = sorted(rows, key=lambda r: (hashlib.md5(f"{seed}:{e}:{r[0]}".encode()).hexdigest(), r[0]))
        upd = 0
        for pid, z, y in order:
            s = w[0] * z[0] + w[1] * z[1] + w[2] * z[2]
            if (s > 0) - (s < 0) != y:
                w = [w[i] + y * z[i] for i in range(3)]
                upd += 1
        total += upd
        if upd == 0:
            return w, total, e + 1, True
    return w, total, max_epochs, False


def _linear(runs):
    return {k: v for k, v in runs.items() if v["experiment"] in ("line_10", "line_100") and any(r[4] for r in v["rows"])}


def _train(rows):
    return [(pid, [1.0, x1, x2], int(y)) for pid, x1, x2, y, tr in rows if tr]


def test_condition_numbers(spark, mid_dir, runs):
    got = {r.run_id: r for r in point_jobs.least_squares_condition_report(spark, mid_dir).collect()}
    for run, v in runs.items():
        train = [r for r in v["rows"] if r[4]]
        if not train:
            continue
        a = np.array([[1.0, r[1], r[2]] for r in train])
        assert got[run].rank == np.linalg.matrix_rank(a)
        if got[run].rank == 3:
            assert abs(got[run].condition_number - np.linalg.cond(a)) <= 1e-6 * np.linalg.cond(a)
        else:
            assert got[run].condition_number is None
