"""Point and least-squares jobs over ``labeled_points`` and ``experiment_runs``.

Each job takes a session and the folder holding the input tables. The
``*_SQL`` constants state the same results in DuckDB SQL over views named like
the tables, for the jobs whose results are plain arithmetic; fitted weights are
checked against NumPy in the tests instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.functions.linalg import QUADRATIC_FEATURE_NAMES, dot, sign
from tessella.operators import features as fea
from tessella.operators import models as mod
from tessella.operators.joins import attach_global
from tessella.operators.separation import separability
from tessella.session import checkpoint_root, fresh_folder
from tessella.sources.tables import read_table

LINEAR_EXPERIMENTS = ("line_10", "line_100")
LINE_REPORT_EXPERIMENTS = ("line_10", "line_100", "line_big")
RADIAL_EXPERIMENT = "radial_1000"
# The published hypothesis for circle-labelled points, in the order of the quadratic features.
PUBLISHED_WEIGHTS = (-1.0, -0.05, 0.08, 0.13, 1.5, 1.5)


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labeled_points")


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "experiment_runs")


def points_of(points: DataFrame, runs: DataFrame, experiments: Sequence[str]) -> DataFrame:
    """Points of runs whose experiment is one of ``experiments`` (a semi-join on ``run_id``)."""
    chosen = runs.where(F.col("experiment").isin(*experiments)).select("run_id")
    return points.join(chosen, "run_id", "left_semi")


# --------------------------------------------------------------------------- features and labels

_USABLE_CTE = """
WITH p AS (SELECT point_id, any_value(run_id) AS run_id, any_value(x1) AS x1, any_value(x2) AS x2,
                  any_value(label) AS label, any_value(is_train) AS is_train, count(*) AS n_rows
           FROM labeled_points GROUP BY point_id),
u AS (SELECT * FROM p WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND NOT isnan(x1) AND NOT isnan(x2)),
t AS (SELECT run_id, experiment, anchor_p_y * anchor_q_x - anchor_p_x * anchor_q_y AS w0,
             anchor_q_y - anchor_p_y AS w1, anchor_p_x - anchor_q_x AS w2
      FROM experiment_runs
      WHERE anchor_p_x IS NOT NULL AND anchor_p_y IS NOT NULL AND anchor_q_x IS NOT NULL AND anchor_q_y IS NOT NULL)
"""


def points_with_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable points as feature vectors ``[1, x1, x2]``."""
    pts = fea.with_features(fea.usable_points(_points(spark, base_dir)), "raw")
    return pts.select("point_id", "run_id", "is_train", "label", "features")


POINTS_WITH_BIAS_SQL = _USABLE_CTE + "SELECT point_id, run_id, is_train, label, [1.0, x1, x2] AS features FROM u"


def quadratic_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable points as quadratic feature vectors ``[1, x1, x2, x1*x2, x1^2, x2^2]``."""
    pts = fea.with_features(fea.usable_points(_points(spark, base_dir)), "quadratic")
    return pts.select("point_id", "run_id", "is_train", "label", "features")


QUADRATIC_FEATURES_SQL = _USABLE_CTE + """
SELECT point_id, run_id, is_train, label, [1.0, x1, x2, x1 * x2, x1 * x1, x2 * x2] AS features FROM u
"""


def target_line_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per linear run, the weights of the line through its two anchor points."""
    return fea.target_weights(_runs(spark, base_dir))


TARGET_LINE_WEIGHTS_SQL = _USABLE_CTE + "SELECT run_id, experiment, [w0, w1, w2] AS weights FROM t"


def target_line_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable points of linear runs labelled by the side of their run's target line."""
    labelled = fea.target_labels(_points(spark, base_dir), _runs(spark, base_dir))
    return labelled.select("point_id", "run_id", "is_train", "target_label")


TARGET_LINE_LABELS_SQL = _USABLE_CTE + """
SELECT point_id, u.run_id, is_train, CAST(sign(w0 * 1.0 + w1 * x1 + w2 * x2) AS INTEGER) AS target_label
FROM u JOIN t USING (run_id)
"""


def label_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per linear run: given labels checked against the side of its target line, with unusable rows and copies."""
    return fea.label_consistency(_points(spark, base_dir), _runs(spark, base_dir))


LABEL_CONSISTENCY_CHECK_SQL = _USABLE_CTE + """,
s AS (SELECT p.*, t.experiment,
             (x1 IS NOT NULL AND x2 IS NOT NULL AND NOT isnan(x1) AND NOT isnan(x2) AND label IN (1.0, -1.0)) AS usable,
             sign(w0 * 1.0 + w1 * x1 + w2 * x2) AS target_sign
      FROM p JOIN t USING (run_id))
SELECT run_id, experiment, CAST(count(*) AS BIGINT) AS n_points,
       CAST(count(*) FILTER (WHERE NOT coalesce(usable, false)) AS BIGINT) AS n_unusable,
       CAST(count(*) FILTER (WHERE coalesce(usable, false) AND target_sign <> label) AS BIGINT) AS n_mismatch,
       CAST(count(*) FILTER (WHERE coalesce(usable, false) AND is_train) AS BIGINT) AS n_train,
       CAST(count(*) FILTER (WHERE coalesce(usable, false) AND NOT is_train) AS BIGINT) AS n_test,
       CAST(sum(n_rows) - count(*) AS BIGINT) AS n_copies
FROM s GROUP BY run_id, experiment
"""


def radial_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable points labelled by the circle ``x1^2 + x2^2 = 0.6`` (+1 outside, -1 inside, 0 on it)."""
    labelled = fea.radial_labels(fea.usable_points(_points(spark, base_dir)), 0.6)
    return labelled.select("point_id", "run_id", "is_train", "radial_label")


RADIAL_LABELS_SQL = _USABLE_CTE + """
SELECT point_id, run_id, is_train, CAST(sign(x1 * x1 + x2 * x2 - 0.6::DOUBLE) AS INTEGER) AS radial_label FROM u
"""


def noisy_radial_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Circle labels with exactly one tenth flipped per run and split, chosen by a repeatable hash order."""
    labelled = fea.noisy_radial_labels(_points(spark, base_dir), threshold=0.6, seed=42, one_in=10)
    return labelled.select("point_id", "run_id", "is_train", "clean_label", "noisy_label", "flipped")


NOISY_RADIAL_LABELS_SQL = _USABLE_CTE + """,
r AS (SELECT point_id, run_id, is_train, CAST(sign(x1 * x1 + x2 * x2 - 0.6::DOUBLE) AS INTEGER) AS clean_label,
             row_number() OVER (PARTITION BY run_id, is_train ORDER BY md5('42:' || point_id), point_id) AS rk,
             count(*) OVER (PARTITION BY run_id, is_train) AS n
      FROM u)
SELECT point_id, run_id, is_train, clean_label,
       CASE WHEN rk <= n // 10 THEN -clean_label ELSE clean_label END AS noisy_label, rk <= n // 10 AS flipped
FROM r
"""


def split_points(points: DataFrame, runs: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean point table (no copies) and the quarantine with reasons; return the quarantine."""
    checkpoint_root(points.sparkSession)
    checked = fea.validate_points(points, runs).checkpoint(eager=True)
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).select("point_id", "run_id", "reason").write.parquet(quarantine_path)
    schema = T.StructType([T.StructField("point_id", T.LongType()), T.StructField("run_id", T.LongType()), T.StructField("reason", T.StringType())])
    return points.sparkSession.read.schema(schema).parquet(quarantine_path)


def validate_labeled_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean point table and a quarantine of unusable points with the first failing reason; returns the quarantine."""
    out = fresh_folder(spark, "points")
    return split_points(_points(spark, base_dir), _runs(spark, base_dir), out + "/clean", out + "/quarantine")


VALIDATE_LABELED_POINTS_SQL = _USABLE_CTE + """
SELECT point_id, run_id,
       CASE WHEN run_id NOT IN (SELECT run_id FROM experiment_runs WHERE run_id IS NOT NULL) OR run_id IS NULL THEN 'unknown_run'
            WHEN x1 IS NULL OR x2 IS NULL THEN 'null_feature'
            WHEN isnan(x1) OR isnan(x2) THEN 'nan_feature'
            WHEN label IS NULL OR label NOT IN (1.0, -1.0) THEN 'bad_label' END AS reason
FROM p
WHERE run_id IS NULL OR run_id NOT IN (SELECT run_id FROM experiment_runs WHERE run_id IS NOT NULL)
   OR x1 IS NULL OR x2 IS NULL OR isnan(x1) OR isnan(x2) OR label IS NULL OR label NOT IN (1.0, -1.0)
"""


# --------------------------------------------------------------------------- least squares

def _clean_with(points: DataFrame, kind: str) -> DataFrame:
    return fea.with_features(fea.clean_points(points), kind)


def fit_runs(points: DataFrame, kind: str = "raw") -> DataFrame:
    """Least-squares model per run on its clean training rows: ``[run_id, weights, n_train, rank]``."""
    train = _clean_with(points, kind).where("is_train")
    return mod.fit_least_squares(train, by=["run_id"], width=fea.FEATURE_WIDTH[kind])


MODEL_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("n_train", T.LongType()),
    T.StructField("rank", T.IntegerType()),
])


def least_squares_fit_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and write the model table keyed by ``run_id``; return it read back."""
    out = fresh_folder(spark, "least_squares_models")
    fit_runs(_points(spark, base_dir)).write.parquet(out)
    return spark.read.schema(MODEL_SCHEMA).parquet(out)


def least_squares_condition_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, the rank and condition number of its clean training design matrix ``[1, x1, x2]``
    (null when rank-deficient), to flag runs whose minimum-norm fit is unstable."""
    train = _clean_with(_points(spark, base_dir), "raw").where("is_train")
    fits = mod.fit_least_squares(train, by=["run_id"], width=3, with_condition=True)
    runs = _runs(spark, base_dir).select("run_id", "experiment")
    return fits.join(runs, "run_id", "left").select(
        "run_id", "experiment", "n_train", "rank", F.col("condition").alias("condition_number")
    )


def _stored(rows: DataFrame) -> DataFrame:
    """``rows``, stored in the shared checkpoint folder because both the fit and the scoring read them."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def run_errors(clean: DataFrame, kind: str = "raw") -> DataFrame:
    """Per run with a training row, from stored clean points: ``[run_id, n_train, n_test, train_error, test_error]``."""
    return mod.least_squares_errors(fea.with_features(clean, kind), fea.FEATURE_WIDTH[kind], by=["run_id"])


def least_squares_errors_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: least-squares fit on clean training rows, with training and held-out error shares."""
    errors = run_errors(_stored(fea.clean_points(_points(spark, base_dir))), "raw")
    runs = _runs(spark, base_dir).select("run_id", "experiment")
    return errors.join(runs, "run_id", "left").select(
        "run_id", "experiment", "n_train", "n_test", "train_error", "test_error"
    )


def score_points_with_run_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every usable point (any label) with its run's model."""
    points = _points(spark, base_dir)
    models = fit_runs(points).select("run_id", "weights")
    rows = fea.with_features(fea.usable_points(points), "raw")
    scored = mod.score(mod.join_models(rows, models, ["run_id"]), width=3)
    return scored.select(
        "point_id",
        "run_id",
        "score",
        "prediction",
        "label",
        F.when(F.col("label").isNotNull(), F.col("prediction").cast("double") == F.col("label")).alias("correct"),
    )


def mean_model_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment: position-wise mean of the per-run least-squares weights."""
    models = fit_runs(_points(spark, base_dir))
    runs = _runs(spark, base_dir).select("run_id", "experiment")
    return mod.mean_weights(models.join(runs, "run_id"), by=["experiment"])


def least_squares_experiment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per linear experiment: mean per-run training and held-out error of least squares."""
    runs = _runs(spark, base_dir)
    points = points_of(_points(spark, base_dir), runs, LINE_REPORT_EXPERIMENTS)
    errors = run_errors(_stored(fea.clean_points(points)), "raw").join(runs.select("run_id", "experiment"), "run_id")
    return mod.mean_errors(errors, ["experiment"])


def least_squares_report_by_feature_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment and feature set (raw, quadratic): mean per-run training and held-out error."""
    runs = _runs(spark, base_dir).select("run_id", "experiment")
    clean = _stored(fea.clean_points(_points(spark, base_dir).join(runs.select("run_id"), "run_id", "left_semi")))
    raw, quadratic = (run_errors(clean, kind).withColumn("feature_set", F.lit(kind)) for kind in ("raw", "quadratic"))
    return mod.mean_errors(raw.unionByName(quadratic).join(runs, "run_id"), ["experiment", "feature_set"])


def _radial_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean points of the circle-labelled runs, stored."""
    return _stored(fea.clean_points(points_of(_points(spark, base_dir), _runs(spark, base_dir), [RADIAL_EXPERIMENT])))


def _radial_report(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    rows = fea.with_features(_radial_points(spark, base_dir), kind)
    return mod.least_squares_report(rows, fea.FEATURE_WIDTH[kind])


def radial_raw_least_squares_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Circle-labelled runs: mean per-run error of least squares on raw features (a line cannot fit a circle)."""
    return _radial_report(spark, base_dir, "raw")


def radial_quadratic_least_squares_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Circle-labelled runs: mean per-run error of least squares on quadratic features."""
    return _radial_report(spark, base_dir, "quadratic")


def radial_quadratic_mean_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Circle-labelled runs: position-wise mean of the quadratic least-squares weights, with feature names."""
    points = points_of(_points(spark, base_dir), _runs(spark, base_dir), [RADIAL_EXPERIMENT])
    means = mod.mean_weights(fit_runs(points, "quadratic"))
    names = F.element_at(F.array(*[F.lit(n) for n in QUADRATIC_FEATURE_NAMES]), F.col("position") + 1)
    return means.select("position", names.alias("feature"), "mean_weight", "n_runs")


def pooled_quadratic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """One quadratic least-squares model over all radial runs' clean training rows, with pooled errors."""
    rows = fea.with_features(_radial_points(spark, base_dir), "quadratic").withColumn("pool", F.lit(0))
    models = _stored(mod.fit_least_squares(rows.where("is_train"), by=["pool"], width=6).select("pool", "weights"))
    errors = mod.error_rates(mod.score(attach_global(rows.drop("pool"), models), width=6), by=["pool"])
    return attach_global(errors.drop("pool"), models).select("weights", "n_train", "n_test", "train_error", "test_error")


def _scored_circle_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out points of the circle-labelled runs with the ``prediction`` of their run's quadratic fit."""
    rows = fea.with_features(_radial_points(spark, base_dir), "quadratic")
    models = mod.fit_least_squares(rows.where("is_train"), width=6)
    return mod.predict(rows.where("not is_train"), models, ["run_id"], width=6)


def _share(condition: Column) -> Column:
    return F.avg(condition.cast("double"))


def label_noise_error_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per circle-labelled run, the held-out error split into the model's own (against the noiseless circle) and
    the labels' noise, and the error that both predict together if they are independent."""
    rows = fea.radial_labels(_scored_circle_tests(spark, base_dir))
    circle, given, guess = F.col("radial_label"), F.col("label"), F.col("prediction")
    shares = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_test"), _share(guess != circle).alias("model_error"), _share(given == circle).alias("label_accuracy"), _share(guess != given).alias("observed_error")
    )
    model, right = F.col("model_error"), F.col("label_accuracy")
    return shares.select("run_id", "n_test", "model_error", "label_accuracy", (model * right + (1 - model) * (1 - right)).alias("expected_error"), "observed_error")


def published_hypothesis_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per circle-labelled run, how the published quadratic hypothesis and the run's own fit do on held-out
    points, and how often they agree."""
    published = sign(dot(F.array(*map(F.lit, PUBLISHED_WEIGHTS)), "features", 6))
    rows = _scored_circle_tests(spark, base_dir).withColumn("published", published)
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_test"), _share(F.col("published") == F.col("prediction")).alias("agreement"),
        _share(F.col("published") != F.col("label")).alias("published_error"), _share(mod.is_error()).alias("fitted_error"),
    )


def separability_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every run whether a line separates its training points, so whether a perceptron can ever finish on it."""
    clean = _stored(fea.clean_points(_points(spark, base_dir)).where("is_train").select("run_id", "point_id", "x1", "x2", "label"))
    return separability(clean)


def built_noisy_radial_quadratic_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relabel radial runs by the circle with exact 10% noise, fit quadratic least squares, report errors."""
    points = points_of(_points(spark, base_dir), _runs(spark, base_dir), [RADIAL_EXPERIMENT])
    built = fea.noisy_radial_labels(points, threshold=0.6, seed=42, one_in=10)
    rows = fea.with_features(_stored(built.withColumn("built_label", F.col("noisy_label").cast("double"))), "quadratic")
    return mod.least_squares_report(rows, 6, label="built_label")
