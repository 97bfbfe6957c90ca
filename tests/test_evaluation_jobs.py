"""Model evaluation and consensus labels against plain NumPy on whole tables."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tessella.operators.consensus import consensus
from tessella.operators.logistic import fit_logistic

ROWS = "run_id long, is_train boolean, features array<double>, label double"


def runs_of(spark, folder) -> dict:
    """``{run: (experiment, features, labels, is_train)}`` of clean points."""
    points = spark.read.parquet(f"{folder}/labeled_points.parquet").toPandas().drop_duplicates("point_id")
    points = points[np.isfinite(points.x1) & np.isfinite(points.x2) & points.label.abs().eq(1)]
    names = {r.run_id: r.experiment for r in spark.read.parquet(f"{folder}/experiment_runs.parquet").collect()}
    found = {}
    for run, p in points.groupby("run_id"):
        if run in names:
            x, y = p.x1.to_numpy(), p.x2.to_numpy()
            columns = [np.ones(len(p)), x, y] + ([x * y, x * x, y * y] if names[run] == "radial_1000" else [])
            found[run] = names[run], np.column_stack(columns), p.label.to_numpy(), p.is_train.to_numpy()
    return found


def refitted(z, y) -> float:
    wrong = [z[i] @ (np.linalg.pinv(np.delete(z, i, 0), rcond=1e-9) @ np.delete(y, i)) * y[i] <= 1e-9 for i in range(len(y))]
    return float(np.mean(wrong))


def test_logistic_with_far_points_and_no_rows(spark):
    rows = spark.createDataFrame([(1, True, [1.0, 1e3 * i, -5.0 * i], 1.0 if i > 2 else -1.0) for i in range(6)], ROWS)
    w = np.array(fit_logistic(rows, 3).first().weights)
    z, y = np.array([[1, 1e3 * i, -5.0 * i] for i in range(6)]), np.array([1.0 if i > 2 else -1.0 for i in range(6)])
    assert np.abs(w - (z * (y / (1 + np.exp(y * (z @ w))))[:, None]).sum(0)).max() < 1e-6
    assert fit_logistic(rows.limit(0), 3).collect() == []


def plain_consensus(rows) -> tuple[dict, dict]:
    said = {(t, i): label for t, i, label in rows if label in (0, 1)}
    by_target, by_item = defaultdict(dict), defaultdict(dict)
    for (t, i), label in said.items():
        by_target[t][i] = by_item[i][t] = label
    p = {i: np.mean(list(labels.values())) for i, labels in by_item.items()}
    for _ in range(50):
        a = {t: (1 + sum(p[i] * v for i, v in own.items())) / (2 + sum(p[i] for i in own)) for t, own in by_target.items()}
        b = {t: (1 + sum((1 - p[i]) * v for i, v in own.items())) / (2 + sum(1 - p[i] for i in own)) for t, own in by_target.items()}
        c = (1 + sum(p.values())) / (2 + len(p))
        for i, own in by_item.items():
            odds = np.log(c / (1 - c)) + sum(np.log(a[t] / b[t]) if v else np.log((1 - a[t]) / (1 - b[t])) for t, v in own.items())
            p[i] = 1 / (1 + np.exp(-odds))
    return {i: (len(by_item[i]), 0.0 if p[i] < 1e-12 else p[i], int(p[i] > 0.5)) for i in p}, {t: (a[t], b[t]) for t in by_target}


@pytest.mark.filterwarnings("ignore:overflow")
def test_consensus_equals_plain_version(spark, small_dir, tmp_path):
    labels = spark.read.parquet(f"{small_dir}/target_labels.parquet")
    items, reliabilities = plain_consensus([(r.target_id, r.item_id, r.label) for r in labels.collect()])
    found = consensus(labels, str(tmp_path / "reliability")).collect()
    assert {r.item_id: (r.n_labels, pytest.approx(r.probability, abs=1e-7), r.label) for r in found} == items
    written = spark.read.parquet(str(tmp_path / "reliability")).collect()
    assert {r.labeller: (pytest.approx(r.says_one_if_one), pytest.approx(r.says_one_if_zero)) for r in written} == reliabilities
    assert consensus(labels.where("label > 7"), str(tmp_path / "none")).collect() == []
