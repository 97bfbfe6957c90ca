"""Agreement between candidate labellings and observed target labellings.

``candidates``: ``[candidate, item_id, label]`` (a bounded set of labellings).
``targets``: ``[target_id, item_id, label]`` (grows with the data); rows sharing
``(target_id, item_id)`` are copies. An item matches when both sides have a
non-null, equal label for it.

Scale notes
-----------
* Scores never pair candidates with individual targets: targets are reduced to
  per-(item, label) counts in a partial + final aggregate (a table of at most
  items × 2 rows), which is then joined to the candidate rows.
* Match counts come from an equi-join on ``item_id`` against the candidate table, which is
  broadcast only after its row count is checked. Pairs without a common item are only
  built where they are the requested output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.operators.joins import attach_global, join_bounded
from tessella.session import checkpoint_root

# Candidate tables up to this many rows are broadcast.
MAX_CANDIDATE_ROWS = 250_000
# Candidates that a target is paired with at a time.
NAMES_PER_PART = 1000


def distinct_targets(targets: DataFrame) -> DataFrame:
    return targets.select("target_id", "item_id", "label").dropDuplicates(["target_id", "item_id"])


def distinct_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.select("candidate", "item_id", "label").dropDuplicates(["candidate", "item_id"])


def candidate_scores(candidates: DataFrame, targets: DataFrame) -> DataFrame:
    """Per candidate: ``score`` (matches over all targets and items) and ``n_targets``.

    Every candidate appears, with score 0 when nothing matches.
    """
    # The distinct targets feed both the per-label counts and the target count; materialise them once.
    checkpoint_root(targets.sparkSession)
    t = distinct_targets(targets).checkpoint(eager=True)
    per_label = t.where(F.col("label").isNotNull()).groupBy("item_id", "label").agg(F.count(F.lit(1)).alias("n"))
    c = distinct_candidates(candidates)
    matched = c.where(F.col("label").isNotNull()).join(per_label, ["item_id", "label"])
    scores = matched.groupBy("candidate").agg(F.sum("n").alias("score"))
    n_targets = t.agg(F.countDistinct("target_id").alias("n_targets"))
    names = c.select("candidate").distinct()
    return attach_global(names.join(scores, "candidate", "left"), n_targets).select(
        "candidate", F.coalesce("score", F.lit(0).cast("long")).alias("score"), "n_targets"
    )


def best_candidates(scores: DataFrame) -> DataFrame:
    """Every candidate whose score equals the highest: ``[candidate, score, n_tied]``."""
    # One row per candidate, read three times below: materialise it once.
    checkpoint_root(scores.sparkSession)
    scores = scores.checkpoint(eager=True)
    top = scores.agg(F.max("score").alias("top"))
    tied = attach_global(scores, top).where(F.col("score") == F.col("top"))
    n_tied = tied.agg(F.count(F.lit(1)).alias("n_tied"))
    return attach_global(tied, n_tied).select("candidate", "score", "n_tied")


def _shared_items(candidates: DataFrame, distinct: DataFrame, max_candidate_rows: int) -> DataFrame:
    """``[target_id, candidate, matches, n_items]`` of the pairs that have a labelled item in common."""
    c = distinct_candidates(candidates).where("label is not null and candidate is not null")
    paired = join_bounded(
        distinct.where("label is not null and target_id is not null"),
        c.select("candidate", "item_id", F.col("label").alias("c_label")),
        ["item_id"],
        max_rows=max_candidate_rows,
    )
    return paired.groupBy("target_id", "candidate").agg(
        F.count_if(F.col("label") == F.col("c_label")).alias("matches"),
        F.count(F.lit(1)).alias("n_items"),
    )


def match_counts(candidates: DataFrame, targets: DataFrame, max_candidate_rows: int = MAX_CANDIDATE_ROWS) -> DataFrame:
    """``[candidate, target_id, matches, n_items]`` for every candidate and every target.

    Pairs that share no labelled item get ``matches = n_items = 0``. Each target meets the
    candidates' names in parts of about ``NAMES_PER_PART``, so no row or task holds them all.
    """
    # The distinct targets feed both the item join and the grid of target ids; materialise them once.
    checkpoint_root(targets.sparkSession)
    t = distinct_targets(targets).checkpoint(eager=True)
    counts = _shared_items(candidates, t, max_candidate_rows)
    names = candidates.select("candidate").distinct().checkpoint(eager=True)
    parts = names.count() // NAMES_PER_PART + 1
    names = names.withColumn("part", F.pmod(F.xxhash64("candidate"), F.lit(parts)).cast("int"))
    ids = t.select("target_id").distinct().withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    grid = join_bounded(ids, names, ["part"], max_rows=max_candidate_rows, materialise=False)
    return grid.join(counts, ["target_id", "candidate"], "left").select(
        "candidate",
        "target_id",
        F.coalesce("matches", F.lit(0).cast("long")).alias("matches"),
        F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
    )


def agreement_tally(candidates: DataFrame, targets: DataFrame, max_candidate_rows: int = MAX_CANDIDATE_ROWS) -> DataFrame:
    """``[candidate, matches, n_targets]``: how many targets each candidate matches on exactly k items.

    Only pairs with a match are formed; all other targets count as zero matches.
    """
    checkpoint_root(targets.sparkSession)
    t = distinct_targets(targets).checkpoint(eager=True)
    matched = _shared_items(candidates, t, max_candidate_rows).where("matches > 0")
    tally = matched.groupBy("candidate", "matches").agg(F.count(F.lit(1)).alias("n_targets")).checkpoint(eager=True)
    names = candidates.select("candidate").distinct().join(tally.groupBy("candidate").agg(F.sum("n_targets").alias("matched")), "candidate", "left")
    rest = F.col("n_all") - F.coalesce("matched", F.lit(0))
    none = attach_global(names, t.agg(F.count_distinct(F.struct("target_id")).alias("n_all")))
    return tally.unionByName(none.select("candidate", F.lit(0).cast("long").alias("matches"), rest.alias("n_targets")).where("n_targets > 0"))
