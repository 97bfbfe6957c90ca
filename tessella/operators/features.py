"""Feature and label projections over labelled points, plus point validation.

A point table is ``[point_id, run_id, x1, x2, label, is_train, ...]`` in which
rows sharing a ``point_id`` are exact copies. A run table
``experiment_runs`` describes each run, with two anchor points for linear runs.

Scale notes
-----------
* Everything here is a projection or a join on ``run_id`` with the run table,
  which holds one row per run; Spark's adaptive planner broadcasts it when its
  measured size allows and otherwise splits the large run's partition (skew join).
* The exact-count label noise avoids a window over a whole run: rows are
  bucketed by the first hex digits of their hash key, bucket sizes are counted
  and prefix-summed (a small table), and only rows inside one bucket are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.functions.keys import order_key
from tessella.functions.linalg import bias_features, dot, is_finite, is_sign_label, line_through_points, quadratic_features, sign
from tessella.session import checkpoint_root

POINT_COLUMNS = ("point_id", "run_id", "x1", "x2", "label", "is_train")
ANCHORS = ("anchor_p_x", "anchor_p_y", "anchor_q_x", "anchor_q_y")


def distinct_points(points: DataFrame, columns: Sequence[str] = POINT_COLUMNS) -> DataFrame:
    """One row per ``point_id`` (copies are exact)."""
    return points.select(*columns).dropDuplicates(["point_id"])


def usable_points(points: DataFrame) -> DataFrame:
    """Distinct points whose ``x1`` and ``x2`` are present and not NaN."""
    return distinct_points(points.where(is_finite("x1", "x2")))


def clean_points(points: DataFrame) -> DataFrame:
    """Usable points with a ±1 label: the rows models are fitted and scored on."""
    return distinct_points(points.where(is_finite("x1", "x2") & is_sign_label("label")))


def with_features(points: DataFrame, kind: str = "raw") -> DataFrame:
    """Add ``features``: ``[1, x1, x2]`` (raw) or ``[1, x1, x2, x1*x2, x1², x2²]`` (quadratic)."""
    if kind == "raw":
        return points.withColumn("features", bias_features("x1", "x2"))
    if kind == "quadratic":
        return points.withColumn("features", quadratic_features("x1", "x2"))
    raise ValueError(f"unknown feature set {kind!r}")


FEATURE_WIDTH = {"raw": 3, "quadratic": 6}


def target_weights(runs: DataFrame) -> DataFrame:
    """``[run_id, experiment, weights]`` for runs with all four anchors: the line through p and q."""
    has_all = F.lit(True)
    for a in ANCHORS:
        has_all = has_all & F.col(a).isNotNull()
    return runs.where(has_all).select("run_id", "experiment", line_through_points(*ANCHORS).alias("weights"))


def target_labels(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Usable points of runs with anchors, labelled ``sign(t · [1, x1, x2])`` as -1, 0 or 1."""
    targets = target_weights(runs).select("run_id", F.col("weights").alias("target"))
    pts = usable_points(points).join(targets, "run_id")
    return pts.withColumn("target_label", sign(dot("target", bias_features("x1", "x2"), 3)))


def radial_labels(points: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Add ``radial_label = sign(x1² + x2² - threshold)``: +1 outside the circle, -1 inside, 0 on it."""
    x1, x2 = F.col("x1"), F.col("x2")
    return points.withColumn("radial_label", sign(x1 * x1 + x2 * x2 - F.lit(float(threshold))))


def flag_first_fraction(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    seed: int = 42,
    one_in: int = 10,
    prefix_len: int = 5,
    flag: str = "flipped",
) -> DataFrame:
    """Flag exactly ``floor(n / one_in)`` rows per group: the first by ``(order_key(seed, id), id)``.

    Rows are bucketed by the first ``prefix_len`` hex digits of the key (ordering
    by key orders buckets first). Bucket sizes are counted and prefix-summed per
    group, which is a table of at most ``16**prefix_len`` rows per group. Each
    row then needs only its rank inside its bucket, a window over a tiny
    partition, so a group holding a third of all rows is spread over up to a
    million buckets instead of one task.
    """
    group_cols = list(group_cols)
    keyed = df.withColumn("__key", order_key(seed, id_col)).withColumn("__bucket", F.substring("__key", 1, prefix_len))
    # The keyed rows feed both the bucket sizes and the ranking; materialise them once.
    checkpoint_root(df.sparkSession)
    keyed = keyed.checkpoint(eager=True)
    sizes = keyed.groupBy(*group_cols, "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    by_group = Window.partitionBy(*group_cols)
    running = by_group.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *group_cols,
        "__bucket",
        F.coalesce(F.sum("__size").over(running), F.lit(0)).alias("__before"),
        F.floor(F.sum("__size").over(by_group) / F.lit(one_in)).alias("__quota"),
    )
    in_bucket = Window.partitionBy(*group_cols, "__bucket").orderBy("__key", id_col)
    return (
        keyed.join(sizes, [*group_cols, "__bucket"])
        .withColumn(flag, (F.col("__before") + F.row_number().over(in_bucket)) <= F.col("__quota"))
        .drop("__key", "__bucket", "__before", "__quota")
    )


def noisy_radial_labels(points: DataFrame, threshold: float = 0.6, seed: int = 42, one_in: int = 10) -> DataFrame:
    """Circle labels with exactly one in ``one_in`` flipped per ``(run_id, is_train)`` group.

    Returns usable distinct points with ``clean_label``, ``noisy_label`` and ``flipped``.
    """
    labelled = radial_labels(usable_points(points), threshold).withColumnRenamed("radial_label", "clean_label")
    flagged = flag_first_fraction(labelled, ["run_id", "is_train"], "point_id", seed=seed, one_in=one_in)
    return flagged.withColumn("noisy_label", F.when(F.col("flipped"), -F.col("clean_label")).otherwise(F.col("clean_label")))


def quarantine_reason(known_run: Column) -> Column:
    """The first reason a point is unusable, or null when it is clean."""
    x1, x2, label = F.col("x1"), F.col("x2"), F.col("label")
    return (
        F.when(~known_run, F.lit("unknown_run"))
        .when(x1.isNull() | x2.isNull(), F.lit("null_feature"))
        .when(F.isnan(x1) | F.isnan(x2), F.lit("nan_feature"))
        .when(~F.coalesce(is_sign_label("label"), F.lit(False)), F.lit("bad_label"))
    )


def validate_points(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct points with ``reason`` (null for clean points) against the run table."""
    known = runs.select("run_id").distinct().withColumn("__known", F.lit(True))
    pts = distinct_points(points, (*POINT_COLUMNS, "loaded_at"))
    return pts.join(known, "run_id", "left").withColumn("reason", quarantine_reason(F.col("__known").isNotNull())).drop("__known")


def label_consistency(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Per linear run: distinct points, unusable rows, labels off the target line's side, copies."""
    targets = target_weights(runs).select("run_id", "experiment", F.col("weights").alias("target"))
    per_point = points.groupBy("point_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.any_value(c).alias(c) for c in ("run_id", "x1", "x2", "label", "is_train")],
    )
    usable = is_finite("x1", "x2") & F.coalesce(is_sign_label("label"), F.lit(False))
    scored = per_point.join(targets, "run_id").select(
        "run_id",
        "experiment",
        "n_rows",
        "is_train",
        usable.alias("usable"),
        F.when(usable, sign(dot("target", bias_features("x1", "x2"), 3)).cast("double") != F.col("label")).alias("mismatch"),
    )
    return scored.groupBy("run_id", "experiment").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(~F.col("usable")).alias("n_unusable"),
        F.count_if(F.coalesce("mismatch", F.lit(False))).alias("n_mismatch"),
        F.count_if(F.col("usable") & F.col("is_train")).alias("n_train"),
        F.count_if(F.col("usable") & ~F.col("is_train")).alias("n_test"),
        (F.sum("n_rows") - F.count(F.lit(1))).alias("n_copies"),
    )
