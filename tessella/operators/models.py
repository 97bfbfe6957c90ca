"""Linear classifiers: minimum-norm least squares, the perceptron, scoring and error reports.

Inputs carry ``features: array<double>`` of a known width ``d`` (bias first),
a ``label`` and grouping columns ``by`` (e.g. ``run_id``): one model per group.

Scale notes
-----------
* Least squares never moves rows: each group reduces to its Gram matrix XᵀX
  and Xᵀy (d(d+1)/2 + d sums) in a partial + final hash aggregate; only those
  O(d²) numbers reach a Python worker, which solves the d×d system with a
  pseudo-inverse. A run holding a third of all rows costs one combined row per
  map task.
* The perceptron is sequential within a group. ``fit_perceptron_by`` runs one
  exact serial fit per group (groups are bounded by the experiment design);
  ``fit_perceptron_sharded`` fits one group too large for a task by iterative
  parameter mixing over hash shards, one Spark job per epoch.
* Models are joined back to rows through ``join_models``, which broadcasts the
  model table only when its counted size is under a bound and otherwise lets
  the adaptive planner split a hot group's partition (skew join).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.functions.linalg import dot, sign
from tessella.operators.joins import join_bounded
from tessella.session import checkpoint_root

# Largest model table broadcast to every task when scoring rows (a key and d weights per row).
MAX_BROADCAST_MODELS = 250_000


# --------------------------------------------------------------------------- least squares

def _gram_terms(features: str, label: str, width: int) -> list[Column]:
    z = F.col(features)
    terms = []
    for i in range(width):
        for j in range(i, width):
            terms.append(F.sum(z.getItem(i) * z.getItem(j)).alias(f"g_{i}_{j}"))
    for i in range(width):
        terms.append(F.sum(z.getItem(i) * F.col(label)).alias(f"b_{i}"))
    return terms


def _solver(width: int, rcond: float):
    out_type = T.StructType([
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("rank", T.IntegerType()),
        T.StructField("condition", T.DoubleType()),
    ])

    @F.pandas_udf(out_type)
    def solve(gram: pd.Series, rhs: pd.Series) -> pd.DataFrame:
        weights, ranks, conditions = [], [], []
        for g, b in zip(gram, rhs):
            m = np.zeros((width, width))
            k = 0
            for i in range(width):
                for j in range(i, width):
                    m[i, j] = m[j, i] = g[k]
                    k += 1
            # Whether the columns are independent doesn't depend on their units, so it is judged at unit length.
            size = np.sqrt(np.where(np.diag(m) > 0, np.diag(m), 1.0))
            even = m / np.outer(size, size)
            unit = np.linalg.eigvalsh(even)
            vals, vecs = np.linalg.eigh(m)
            if unit.min() > rcond * unit.max():
                weights.append((np.linalg.solve(even, np.asarray(b, dtype=float) / size) / size).tolist())
                ranks.append(width)
                conditions.append(float(np.sqrt(vals.max() / vals.min())) if vals.min() > 0 else None)
                continue
            top = max(vals.max(), 0.0)
            keep = vals > rcond * top if top > 0 else np.zeros_like(vals, dtype=bool)
            inv = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
            weights.append((inv @ np.asarray(b, dtype=float)).tolist())
            ranks.append(int(keep.sum()))
            # cond(X) = sqrt(largest / smallest eigenvalue of XᵀX); undefined when X is rank-deficient
            conditions.append(float(np.sqrt(top / vals.min())) if keep.all() and keep.size else None)
        return pd.DataFrame({"weights": weights, "rank": ranks, "condition": conditions})

    return solve


def fit_least_squares(
    df: DataFrame,
    features: str = "features",
    label: str = "label",
    by: Sequence[str] = ("run_id",),
    width: int = 3,
    rcond: float = 1e-12,
    with_condition: bool = False,
) -> DataFrame:
    """Minimum-norm least-squares weights per group: ``[*by, weights, n_train, rank]``
    (and ``condition``, the design matrix's condition number, with ``with_condition``).

    ``weights = pinv(XᵀX) Xᵀy``, which equals ``pinv(X) y`` and is unique even
    for rank-deficient X. Eigenvalues of XᵀX below ``rcond`` times the largest
    are treated as zero; ``rank`` is the number kept.
    """
    by = list(by)
    sums = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_train"), *_gram_terms(features, label, width))
    gram_cols = [f"g_{i}_{j}" for i in range(width) for j in range(i, width)]
    rhs_cols = [f"b_{i}" for i in range(width)]
    solved = sums.select(*by, "n_train", _solver(width, rcond)(F.array(*gram_cols), F.array(*rhs_cols)).alias("fit"))
    return solved.select(*by, "fit.weights", "n_train", "fit.rank", *(["fit.condition"] if with_condition else []))


def join_models(rows: DataFrame, models: DataFrame, by: Sequence[str], max_broadcast: int = MAX_BROADCAST_MODELS) -> DataFrame:
    """Attach each group's model to its rows.

    The model table is materialised in the shared checkpoint folder (it is
    reused and its lineage holds the fit), counted, and broadcast only when it
    has at most ``max_broadcast`` rows; otherwise the join shuffles.
    """
    return join_bounded(rows, models, by, max_rows=max_broadcast)


def score(rows: DataFrame, weights: str = "weights", features: str = "features", width: int = 3) -> DataFrame:
    """Add ``score = weights · features`` (summed left to right) and ``prediction = sign(score)``."""
    s = dot(weights, features, width)
    return rows.withColumn("score", s).withColumn("prediction", sign(F.col("score")))


def predict(rows: DataFrame, models: DataFrame, by: Sequence[str], width: int, features: str = "features") -> DataFrame:
    """Attach each group's model (``[*by, weights]``) to its rows and add ``score`` and ``prediction``."""
    return score(join_models(rows, models.select(*by, "weights"), by), features=features, width=width)


def is_error(prediction: str = "prediction", label: str = "label") -> Column:
    """A row is misclassified when its sign differs from the label; a 0 score is always an error."""
    return F.col(prediction).cast("double") != F.col(label)


def error_rates(scored: DataFrame, by: Sequence[str] = ("run_id",), label: str = "label") -> DataFrame:
    """Per group: ``n_train``, ``n_test``, ``train_error``, ``test_error`` (null without rows of that kind)."""
    err = is_error(label=label).cast("double")
    return scored.groupBy(*by).agg(
        F.count_if(F.col("is_train")).alias("n_train"),
        F.count_if(~F.col("is_train")).alias("n_test"),
        F.avg(F.when(F.col("is_train"), err)).alias("train_error"),
        F.avg(F.when(~F.col("is_train"), err)).alias("test_error"),
    )


def least_squares_errors(
    rows: DataFrame,
    width: int,
    by: Sequence[str] = ("run_id",),
    label: str = "label",
) -> DataFrame:
    """Fit on each group's training rows, score all its rows; ``[*by, n_train, n_test, train_error, test_error]``.

    ``rows`` is read twice, for the fit and for the scoring: pass a stored table, with features computed on the fly.
    """
    models = fit_least_squares(rows.where("is_train"), label=label, by=by, width=width).select(*by, "weights")
    scored = score(join_models(rows, models, by), width=width)
    return error_rates(scored, by, label)


def classification_error(rows: DataFrame, models: DataFrame, by: Sequence[str], width: int, label: str = "label") -> DataFrame:
    """Per group, the share of rows whose predicted sign differs from ``label``: ``[*by, n, error]``."""
    scored = score(join_models(rows, models.select(*by, "weights"), by), width=width)
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(is_error(label=label).cast("double")).alias("error"))


def mean_errors(errors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted means over fitted groups with both kinds of rows: ``[*by, n_runs, mean_train_error, mean_test_error]``."""
    usable = errors.where((F.col("n_train") > 0) & (F.col("n_test") > 0))
    return usable.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("train_error").alias("mean_train_error"),
        F.avg("test_error").alias("mean_test_error"),
    )


def least_squares_report(rows: DataFrame, width: int, by: Sequence[str] = ("run_id",), label: str = "label") -> DataFrame:
    """Fit per group on training rows and average the groups' errors: ``[n_runs, mean_train_error, mean_test_error]``."""
    return mean_errors(least_squares_errors(rows, width, by, label))


def mean_weights(models: DataFrame, by: Sequence[str] = (), weights: str = "weights") -> DataFrame:
    """Position-wise unweighted mean of weight vectors: ``[*by, position, mean_weight, n_runs]``."""
    exploded = models.select(*by, F.posexplode(weights).alias("position", "w"))
    return exploded.groupBy(*by, "position").agg(F.avg("w").alias("mean_weight"), F.count(F.lit(1)).alias("n_runs")).select(
        *by, F.col("position").cast("int").alias("position"), "mean_weight", "n_runs"
    )


# --------------------------------------------------------------------------- perceptron

PERCEPTRON_SCHEMA = "weights array<double>, n_updates long, n_epochs int, converged boolean"


def _epoch_order(ids: Sequence[int], seed: int, epoch: int) -> list[int]:
    """Visiting order of one epoch: ascending MD5 hex of ``seed:epoch:id``, ties by id."""
    prefix = f"{seed}:{epoch}:"
    keys = [(hashlib.md5(f"{prefix}{i}".encode()).hexdigest(), i, k) for k, i in enumerate(ids)]
    keys.sort()
    return [k for _, _, k in keys]


def _sign(v: float) -> int:
    return 1 if v > 0 else (-1 if v < 0 else 0)


def perceptron_pass(w: list[float], z: Sequence[Sequence[float]], y: Sequence[int], order: Sequence[int]) -> tuple[list[float], int]:
    """One epoch: visit rows in ``order``; on each mistake add ``y·z`` to ``w``. Returns (w, updates).

    The score is summed left to right (w0·z0 + w1·z1 + ...), so results are
    reproducible bit for bit.
    """
    w = list(w)
    width = len(w)
    updates = 0
    for k in order:
        row = z[k]
        s = w[0] * row[0]
        for i in range(1, width):
            s = s + w[i] * row[i]
        label = y[k]
        if _sign(s) != label:
            for i in range(width):
                w[i] = w[i] + label * row[i]
            updates += 1
    return w, updates


def perceptron_fit(ids, z, y, w0: list[float], seed: int, max_epochs: int) -> tuple[list[float], int, int, bool]:
    """Serial perceptron from ``w0``: reshuffled epochs until one makes no update, or ``max_epochs``.

    ``ids``, ``z`` (rows of features) and ``y`` (±1 labels) may be arrays or lists;
    they are turned into plain Python lists, which the sequential loop reads fastest.
    """
    ids = [int(i) for i in ids]
    z = [list(map(float, row)) for row in z]
    y = [int(v) for v in y]
    w, total = [float(v) for v in w0], 0
    for epoch in range(max_epochs):
        w, updates = perceptron_pass(w, z, y, _epoch_order(ids, seed, epoch))
        total += updates
        if updates == 0:
            return w, total, epoch + 1, True
    return w, total, max_epochs, False


def fit_perceptron_by(
    df: DataFrame,
    by: Sequence[str] = ("run_id",),
    features: str = "features",
    label: str = "label",
    id_col: str = "point_id",
    start: str | None = None,
    seed: int = 42,
    max_epochs: int = 1000,
    width: int = 3,
) -> DataFrame:
    """One exact perceptron per group: ``[*by, weights, n_updates, n_epochs, converged]``.

    Rows labelled other than ±1 are left out (a 0 label adds nothing to the
    weights yet always counts as a mistake, so it could never converge). ``start`` names an
    array column holding each group's starting weights (equal on all its rows);
    without it the fit starts from zeros. Each group's rows are sent to one
    Python worker as an Arrow batch, so a group must fit in a task; use
    ``fit_perceptron_sharded`` for one very large group.
    """
    by = list(by)
    cols = [*by, id_col, features, label] + ([start] if start else [])
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*by).schema.fields)
    schema = f"{schema}, {PERCEPTRON_SCHEMA}"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        w0 = list(pdf[start].iloc[0]) if start else [0.0] * width
        w, updates, epochs, converged = perceptron_fit(pdf[id_col], pdf[features], pdf[label], w0, seed, max_epochs)
        out = {b: [pdf[b].iloc[0]] for b in by}
        out.update({"weights": [w], "n_updates": [updates], "n_epochs": [epochs], "converged": [converged]})
        return pd.DataFrame(out)

    usable = df.where(F.col(label).isin(1.0, -1.0))
    return usable.select(*cols).groupBy(*by).applyInPandas(fit, schema)


def refine_perceptron(
    rows: DataFrame,
    models: DataFrame,
    by: Sequence[str] = ("run_id",),
    seed: int = 42,
    max_epochs: int = 1000,
    width: int = 3,
) -> DataFrame:
    """Continue each group's perceptron from the weights in ``models`` (``[*by, weights]``, e.g. least
    squares); ``n_updates`` counts only new updates, so an already separating start gives 0."""
    start = models.select(*by, F.col("weights").alias("__start"))
    fits = fit_perceptron_by(join_models(rows, start, by), by=by, start="__start", seed=seed, max_epochs=max_epochs, width=width)
    return fits.join(start.withColumnRenamed("__start", "start_weights"), list(by))


def perceptron_report(
    rows: DataFrame,
    by: Sequence[str] = ("run_id",),
    start: str | None = None,
    seed: int = 42,
    max_epochs: int = 1000,
    width: int = 3,
) -> DataFrame:
    """Fit per group on training rows (from zeros, or from the ``start`` weights column), score the
    held-out rows, and report ``[n_runs, mean_updates, mean_test_error, converged_runs]`` over
    groups that have both kinds of rows."""
    train = rows.where("is_train")
    fits = fit_perceptron_by(train, by=by, start=start, seed=seed, max_epochs=max_epochs, width=width)
    checkpoint_root(rows.sparkSession)
    fits = fits.checkpoint(eager=True)
    errors = classification_error(rows.where(~F.col("is_train")), fits, by, width)
    per_run = fits.join(errors.select(*by, "error"), list(by))
    return per_run.agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("n_updates").alias("mean_updates"),
        F.avg("error").alias("mean_test_error"),
        F.count_if("converged").alias("converged_runs"),
    )


def perceptron_block_pass(w: np.ndarray, z: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, int]:
    """The same epoch as :func:`perceptron_pass` over rows already in order, for many rows with few mistakes.

    Blocks of rows are scored at once up to the next mistake; they grow while there is none.
    """
    updates, at, size = 0, 0, 32
    while at < len(y):
        block = z[at : at + size]
        scores = w[0] * block[:, 0]
        for i in range(1, len(w)):
            scores = scores + w[i] * block[:, i]
        wrong = np.sign(scores) != y[at : at + size]
        if wrong.any():
            at += int(wrong.argmax())
            w = w + y[at] * z[at]
            updates, at, size = updates + 1, at + 1, 32
        else:
            at, size = at + size, 2 * size
    return w, updates


def _blocks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The rows of all batches in blocks of ``size``; only the last may be smaller."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= size:
            rows = pd.concat(held)
            whole = len(rows) - len(rows) % size
            yield from (rows[at : at + size] for at in range(0, whole, size))
            held = [rows[whole:]]
    if any(map(len, held)):
        yield pd.concat(held)


def fit_perceptron_sharded(
    df: DataFrame,
    shards: int,
    features: str = "features",
    label: str = "label",
    id_col: str = "point_id",
    start: list[float] | None = None,
    seed: int = 42,
    max_epochs: int = 1000,
    width: int = 3,
    passes: int = 1,
    block_rows: int = 100_000,
) -> dict:
    """Perceptron for one table too large for a task, by iterative parameter mixing.

    Rows are hash-sharded by id and written to the shared checkpoint folder once.
    Every epoch all shards start from the same weights and train on one block of ``block_rows`` rows after
    another: up to ``passes`` passes in their own hash order (``seed:pass:id``), until one has no mistake.
    The new weights are the mean of the shard results (McDonald, Hall and Mann, 2010). Training stops after an epoch
    in which no shard updates. With one shard of one block the weights and updates are exactly those of the serial fit.
    More passes need fewer epochs, each of which is a Spark job. A task holds one block, however large its shard is;
    the model depends on ``shards`` and ``block_rows``, not on the machines.
    Only the weight vector (d numbers) travels between the driver and tasks.
    """
    checkpoint_root(df.sparkSession)
    sharded = (
        df.select(F.col(id_col).alias("id"), F.col(features).alias("z"), F.col(label).cast("int").alias("y"))
        .repartitionById(shards, F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
        .sortWithinPartitions(F.xxhash64("id", F.lit(seed)), "id")  # the same blocks in every run
        .checkpoint(eager=True)
    )
    w = list(start) if start else [0.0] * width
    total, epochs, converged = 0, 0, False
    for epoch in range(max_epochs):
        w_now, first = list(w), epoch * passes

        def local_passes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            w_new, made, seen = np.array(w_now, np.float64), 0, False
            for block in _blocks(batches, block_rows):
                ids, seen = [int(i) for i in block["id"]], True
                z, y = np.array(block["z"].tolist(), np.float64), block["y"].to_numpy()
                for number in range(first, first + passes):
                    order = _epoch_order(ids, seed, number)
                    w_new, updates = perceptron_block_pass(w_new, z[order], y[order])
                    made += updates
                    if not updates:
                        break
            if seen:
                yield pd.DataFrame({"weights": [w_new.tolist()], "updates": [made]})

        # One row per shard, in the shards' order, so that the mean is the same in every run.
        results = sharded.mapInPandas(local_passes, "weights array<double>, updates long").collect()
        epochs, updates = epoch + 1, sum(r["updates"] for r in results)
        total += updates
        if updates == 0:
            converged = True
            break
        w = np.mean([r["weights"] for r in results], axis=0).tolist()
    return {"weights": w, "n_updates": total, "n_epochs": epochs, "converged": converged, "n_shards": shards}
