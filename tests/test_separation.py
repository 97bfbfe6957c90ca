"""Separability against exact checks: every verdict carries its own proof."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest
from tessella.plans.point_jobs import separability_report

POINTS = "run_id long, point_id long, x1 double, x2 double, label double"


def above(w, p) -> Fraction:
    return Fraction(w[0]) + Fraction(w[1]) * Fraction(p[0]) + Fraction(w[2]) * Fraction(p[1])


def meet(plus, minus) -> bool:
    """Whether the hulls of two small sets meet, tried on all lines through two of the points, shifted to either side."""
    points = [tuple(map(Fraction, p[:2])) for p in plus + minus]
    for (ax, ay), (bx, by) in combinations(sorted({*points}), 2):
        for nx, ny in ((ay - by, bx - ax), (bx - ax, by - ay)):
            for tilt in (0, Fraction(1, 10**40), -Fraction(1, 10**40)):
                mx, my = nx + tilt * (bx - ax), ny + tilt * (by - ay)
                p, m = ([Fraction(q[0]) * mx + Fraction(q[1]) * my for q in s] for s in (plus, minus))
                if min(p) > max(m) or max(p) < min(m):
                    return False
    return True


def check(rows, found):
    """``rows``: {run: [(id, x, y, label)]}."""
    assert {f.run_id: f.n_train for f in found} == {run: len(points) for run, points in rows.items()}
    for f in found:
        at = {i: (x, y, label) for i, x, y, label in rows[f.run_id]}
        if f.separable:
            assert f.conflict is None and all(label * above(f.weights, (x, y)) > 0 for x, y, label in at.values())
        else:
            chosen = [at[i] for i in f.conflict]
            assert f.weights is None and 2 <= len(chosen) <= 4
            assert meet([p for p in chosen if p[2] > 0], [p for p in chosen if p[2] < 0])


def test_whole_table(spark, mid_dir):
    clean = spark.read.parquet(f"{mid_dir}/labeled_points.parquet").where("is_train and x1 is not null and not isnan(x1) and x2 is not null and not isnan(x2) and abs(label) = 1").dropDuplicates(["point_id"])
    rows = {}
    for r in clean.collect():
        rows.setdefault(r.run_id, []).append((r.point_id, r.x1, r.x2, r.label))
    found = separability_report(spark, mid_dir).collect()
    check(rows, found)
    assert {f.separable for f in found} == {True, False}
