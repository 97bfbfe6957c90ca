"""Agreement scores: the eight-target truth table, and whole-table agreement with its SQL statement."""

from __future__ import annotations

import itertools

import pytest

from conftest import assert_same, duck
from tessella.operators import agreement as ops
from tessella.plans import agreement_jobs as jobs

# Candidate labellings made up for the test: the four of the three-item truth-table exercise.
CANDIDATES = {"a": (1, 1, 1), "b": (0, 0, 0), "c": (0, 0, 1), "d": (1, 1, 0)}


def _frames(spark, targets):
    cand = [(name, i, v) for name, bits in CANDIDATES.items() for i, v in enumerate(bits)]
    tgt = [(t, i, v) for t, bits in enumerate(targets) for i, v in enumerate(bits)]
    return (
        spark.createDataFrame(cand, "candidate string, item_id long, label int"),
        spark.createDataFrame(tgt, "target_id long, item_id long, label int"),
    )


def test_all_eight_targets_score_twelve(spark):
    c, t = _frames(spark, list(itertools.product((0, 1), repeat=3)))
    scores = {r.candidate: r.score for r in ops.candidate_scores(c, t).collect()}
    assert scores == {"a": 12, "b": 12, "c": 12, "d": 12}
    tally = {(r.candidate, r.matches): r.n_targets for r in ops.agreement_tally(c, t).collect()}
    assert [tally[("a", k)] for k in (3, 2, 1, 0)] == [1, 3, 3, 1]
    best = ops.best_candidates(ops.candidate_scores(c, t)).collect()
    assert len(best) == 4 and all(r.n_tied == 4 for r in best)


def test_single_target(spark):
    c, t = _frames(spark, [(1, 1, 1)])
    assert {r.candidate: r.score for r in ops.candidate_scores(c, t).collect()} == {"a": 3, "b": 0, "c": 1, "d": 2}
    assert [(r.candidate, r.score, r.n_tied) for r in ops.best_candidates(ops.candidate_scores(c, t)).collect()] == [("a", 3, 1)]


def test_missing_and_null_labels_do_not_match(spark):
    c, _ = _frames(spark, [])
    t = spark.createDataFrame([(7, 0, None), (7, 1, 1), (7, 1, 1), (8, 5, 1)], "target_id long, item_id long, label int")
    rows = {(r.candidate, r.target_id): (r.matches, r.n_items) for r in ops.match_counts(c, t).collect()}
    assert rows[("a", 7)] == (1, 1) and rows[("b", 7)] == (0, 1)
    assert rows[("a", 8)] == (0, 0)
    assert len(rows) == 8


@pytest.mark.parametrize("name", ["agreement_match_counts", "agreement_tally", "hypothesis_agreement_report", "best_candidates"])
def test_job_matches_its_sql(spark, mid_dir, name):
    assert_same(getattr(jobs, name)(spark, mid_dir), duck(mid_dir), getattr(jobs, f"{name.upper()}_SQL"))
