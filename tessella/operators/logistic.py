"""Logistic models of many groups at once, by Newton steps that each take one aggregate over all rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.functions.linalg import dot
from tessella.operators.joins import join_bounded
from tessella.session import checkpoint_root

#: Weights that a full step changes by less than this are final.
TOLERANCE = 1e-11


def log_loss(margin: Column) -> Column:
    """``ln(1 + exp(-margin))`` without overflow."""
    return F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def fit_logistic(rows: DataFrame, width: int, by: Sequence[str] = ("run_id",), features: str = "features", label: str = "label", penalty: float = 1.0, most_steps: int = 100) -> DataFrame:
    """``[*by, weights, n_train]``: the weights that minimise the summed log loss plus ``penalty / 2`` times all squared weights.

    ``rows`` is a stored table of training rows, labels +1 or -1. A step that
    doesn't lower the loss is halved, so that the steps always arrive. A group that
    hasn't after ``most_steps`` raises a RuntimeError; finished groups are left alone meanwhile.
    """
    state = "weights array<double>, best array<double>, best_loss double, done boolean"

    @F.pandas_udf(state)
    def step(weights: pd.Series, best: pd.Series, best_loss: pd.Series, loss: pd.Series, slope: pd.Series, curve: pd.Series) -> pd.DataFrame:
        moved = []
        for w, old, old_loss, data_loss, g, h in zip(weights, best, best_loss, loss, slope, curve):
            w, old = np.asarray(w, float), np.asarray(old, float)
            now = data_loss + penalty / 2 * (w @ w)
            if now > old_loss + 1e-12 * abs(old_loss) and np.abs(w - old).max() > TOLERANCE:
                moved.append(((old + (w - old) / 2).tolist(), old.tolist(), old_loss, False))
                continue
            change = np.linalg.solve(np.asarray(h, float).reshape(width, width) + penalty * np.eye(width), np.asarray(g, float) + penalty * w)
            moved.append(((w - change).tolist(), w.tolist(), now, bool(np.abs(change).max() <= TOLERANCE * max(1.0, np.abs(w).max()))))
        return pd.DataFrame(moved, columns=["weights", "best", "best_loss", "done"])

    checkpoint_root(rows.sparkSession)
    start = F.array(*[F.lit(0.0)] * width)
    models = rows.groupBy(*by).agg(F.count("*").alias("n_train")).select(*by, "n_train", start.alias("weights"), start.alias("best"), F.lit(float("inf")).alias("best_loss"), F.lit(False).alias("done")).checkpoint()
    finished = models.where("done")
    z, y = F.col(features), F.col(label)
    for _ in range(most_steps):
        scored = join_bounded(rows, models, by, materialise=False).withColumn("margin", y * dot("weights", features, width))
        doubt = 1 / (1 + F.exp(F.col("margin")))
        sums = scored.withColumn("doubt", doubt).groupBy(*by).agg(
            F.sum(log_loss(F.col("margin"))).alias("loss"),
            F.array(*[F.sum(-y * z[i] * F.col("doubt")) for i in range(width)]).alias("slope"),
            F.array(*[F.sum(z[i] * z[j] * F.col("doubt") * (1 - F.col("doubt"))) for i in range(width) for j in range(width)]).alias("curve"),
        )
        moved = models.join(sums, list(by)).select(*by, "n_train", step("weights", "best", "best_loss", "loss", "slope", "curve").alias("s")).select(*by, "n_train", "s.*").checkpoint()
        finished, models = finished.unionByName(moved.where("done")), moved.where("not done")
        if models.isEmpty():
            return finished.select(*by, "weights", "n_train")
    raise RuntimeError(f"some groups have no final weights after {most_steps} steps")
