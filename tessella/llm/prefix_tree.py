"""The tree of shared beginnings of conversations, with totals of every subtree.

A node stands for the first ``depth`` turns that some conversations have in
common. It is named by the smallest id among these conversations and its depth.
Totals are rolled up by centroid decomposition: in every component, the deepest node
below which at least half of the weight lies is its centroid. What hangs below it is
summed and credited to all nodes from there up to the component's top; then the
centroid goes and the component falls apart. Weights halve each time, so that a
long conversation takes few passes. Components that fit in a task are taken
apart there, by the same steps.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessella.operators.joins import join_bounded
from tessella.session import checkpoint_root, fresh_folder

#: A component of more nodes is split by Spark before a task takes it.
PIECE_NODES = 2_000
_NODE = "struct<conv_id:long,depth:long>"


def _stored(frame: DataFrame, purpose: str) -> DataFrame:
    path = fresh_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def paths(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """One row per turn: its place ``at``, the ``node`` it belongs to, that node's ``parent`` and ``top`` (depth 1), and measures of the node.

    Only digests of the texts are moved. The turns of one conversation are read in order by one task, which needn't hold them.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("said"), F.octet_length(text).cast("long").alias("n_bytes")
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "said")
    rows = turns.withColumn("depth", F.row_number().over(order).cast("long")).withColumn("here", F.md5(F.concat_ws(":", "depth", "said")))
    # The sum of the turns' hashes, each with its depth, names a beginning: 120 bits in three parts that can't overflow.
    sums = [F.sum(F.conv(F.substring("here", i, 10), 16, 10).cast("long")).over(order).cast("string") for i in (1, 11, 21)]
    rows = rows.select("conv_id", "depth", "n_bytes", F.count("*").over(Window.partitionBy("conv_id")).alias("n_turns"), F.concat_ws(":", "depth", *sums).alias("prefix"))
    rows = _stored(rows, "turns")
    nodes = _stored(
        rows.groupBy("prefix").agg(
            F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
            F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight"), (F.max("n_turns") == F.max("depth")).alias("childless"),
        ),
        "prefixes",
    )
    along = Window.partitionBy("conv_id").orderBy("depth")
    return _stored(
        rows.drop("n_bytes").join(nodes, "prefix").select(
            F.struct("conv_id", "depth").cast(_NODE).alias("at"), F.struct("first", "depth").cast(_NODE).alias("node"),
            F.when(F.col("depth") > 1, F.struct(F.lag("first").over(along), F.col("depth") - 1)).cast(_NODE).alias("parent"),
            F.struct(F.first("first").over(along), F.lit(1)).cast(_NODE).alias("top"), "n_turns", "n_convs", "n_bytes", "weight", "childless",
        ),
        "paths",
    )


def _take_apart(piece: pd.DataFrame, values: Sequence[str]) -> pd.DataFrame:
    """Totals of every node of some whole components."""
    place = pd.MultiIndex.from_arrays([piece["conv_id"], piece["depth"]])
    at = lambda name: place.get_indexer(pd.MultiIndex.from_arrays([piece[f"{name}_conv_id"].fillna(-1).astype("int64"), piece[f"{name}_depth"].fillna(-1).astype("int64")]))
    me, top, parent = np.arange(len(piece)), at("top"), at("parent")
    parent[top == me] = -1
    weight, own, by_depth = piece["weight"].to_numpy(np.int64).copy(), piece[list(values)].to_numpy(np.int64), np.argsort(piece["depth"].to_numpy(), kind="stable")
    totals, left = np.zeros_like(own), np.ones(len(piece), bool)
    while left.any():
        spine = left & (2 * weight >= weight[top])  # from each component's top down to its centroid
        centroid = np.full(len(piece), -1)
        deeper = by_depth[spine[by_depth]]
        centroid[top[deeper]] = deeper  # the last one written is the deepest
        central = np.zeros(len(piece), bool)
        central[centroid[centroid >= 0]] = True

        cut_off = left & (parent >= 0) & central[parent]
        above = np.where(cut_off | (top == me) | ~left, me, parent)
        while (above != above[above]).any():
            above = above[above]
        below = left & cut_off[above]
        hanging = own * central[:, None]
        np.add.at(hanging, parent[above[below]], own[below])

        totals[spine] += hanging[centroid[top[spine]]]
        shortened = spine & ~central
        weight[shortened] -= weight[centroid[top[shortened]]]
        top = np.where(below, above, top)
        parent[cut_off] = -1
        left &= ~central
    return pd.DataFrame({"conv_id": piece["conv_id"], "depth": piece["depth"]} | {v: totals[:, i] for i, v in enumerate(values)})


def subtree_totals(nodes: DataFrame, ways: DataFrame, values: Sequence[str], piece_nodes: int = PIECE_NODES) -> DataFrame:
    """``node`` and the sum of each of ``values`` over its subtree.

    ``nodes`` holds ``node``, ``parent``, ``top``, ``weight`` (over its subtree) and the values; ``ways`` is what :func:`paths` returns.
    """
    spark, credits = nodes.sparkSession, []
    nodes = nodes.select("node", "parent", "top", "weight", *values)
    steps = ways.select("at", F.col("node").alias("branch"), F.col("parent").alias("fork"))
    while True:
        large = nodes.groupBy("top").agg(F.count("*").alias("size"), F.max("weight").alias("total")).where(F.col("size") > piece_nodes).checkpoint()
        if large.isEmpty():
            break
        inside = join_bounded(nodes, large, ["top"], materialise=False)
        centre = inside.where("2 * weight >= total").groupBy("top").agg(F.max(F.struct("node.depth", "node", "weight")).alias("c"))
        centre = centre.select("top", F.col("c.node").alias("centroid"), F.col("c.weight").alias("cut")).checkpoint()
        inside = join_bounded(inside, centre, ["top"], materialise=False)
        # The branch that a node hangs on is where one of its conversations goes on from the centroid.
        split = inside.withColumn("at", F.expr(f"cast(struct(node.conv_id, centroid.depth + 1) as {_NODE})")).join(steps, "at", "left")
        split = _stored(split.withColumn("below", F.expr("coalesce(node.depth > centroid.depth and fork = centroid, false)")).drop("at", "fork", "size"), "components")
        hanging = split.where("below or node = centroid").groupBy("top").agg(*[F.sum(v).alias(v) for v in values])
        credits.append(join_bounded(split.where("2 * weight >= total and not below").select("top", "node"), hanging, ["top"]).select("node", *values))
        rest = split.where("node != centroid").select(
            "node", F.expr("if(below and node = branch, null, parent)").alias("parent"), F.expr("if(below, branch, top)").alias("top"),
            F.expr("if(not below and 2 * weight >= total, weight - cut, weight)").alias("weight"), *values,
        )
        nodes = _stored(join_bounded(nodes, large, ["top"], "left_anti", materialise=False).unionByName(rest), "components")

    groups = max(1, nodes.count() // piece_nodes)
    flat = nodes.select("node.*", "weight", *values, *(F.col(f"{n}.{c}").alias(f"{n}_{c}") for n in ("parent", "top") for c in ("conv_id", "depth")))
    pieces = flat.groupBy(F.pmod(F.xxhash64("top_conv_id", "top_depth"), F.lit(groups))).applyInPandas(
        lambda piece: _take_apart(piece, values), "conv_id long, depth long, " + ", ".join(f"{v} long" for v in values)
    )
    totals = pieces.select(F.struct("conv_id", "depth").cast(_NODE).alias("node"), *values)
    for credit in credits:
        totals = totals.unionByName(credit)
    return totals.groupBy("node").agg(*[F.sum(v).alias(v) for v in values])


def prefix_tree(turns: DataFrame, members: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", piece_nodes: int = PIECE_NODES) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends.

    Nodes have ``conv_id`` and ``depth`` (the node's turn is the one at that place of
    that conversation; the root has depth 0 and no turn), ``parent_conv_id``, ``n_convs`` that begin so, ``n_children``, ``n_leaves``
    of the subtree and ``saved_bytes``, what the subtree's texts would take up more if each conversation kept its own.
    The second table has ``conv_id``, ``node_conv_id`` and ``depth`` of the last turn.

    Turns go by ``turn_col``, null first; equal numbers in a fixed order. A null
    role or text counts as empty; rows without an id are left out. ``members`` may list more ids, of conversations without
    turns, which end at the root. Without any conversation both tables are empty.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    ways = paths(turns, id_col, turn_col)
    nodes = ways.where("at = node").withColumns({"n_leaves": F.col("childless").cast("long"), "saved_bytes": (F.col("n_convs") - 1) * F.col("n_bytes")})
    values = ["n_leaves", "saved_bytes"]
    totals = _stored(subtree_totals(nodes, ways, values, piece_nodes), "totals")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    below = nodes.select("node", "parent", "n_convs").join(children, "node", "left").join(totals, "node")

    ends = ways.where("at.depth = n_turns").select("at.conv_id", F.col("node.conv_id").alias("node_conv_id"), "at.depth")
    if members is not None:
        silent = members.select(F.col(id_col).cast("long").alias("conv_id")).dropna().distinct().join(ends.select("conv_id"), "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", F.lit(None).cast("long").alias("node_conv_id"), F.lit(0).cast("long").alias("depth")))
    ends = _stored(ends, "ends")
    tops = totals.where("node.depth = 1").agg(F.count("*").alias("n_children"), *[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in values])
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").join(F.broadcast(tops))
    root = root.selectExpr("conv_id", "0L as depth", "cast(null as long) as parent_conv_id", "n_convs", "n_children", "greatest(n_leaves, 1L) as n_leaves", "saved_bytes")
    first = F.broadcast(root.select(F.col("conv_id").alias("root_id")))
    tree = below.join(first).selectExpr("node.conv_id", "node.depth", "coalesce(parent.conv_id, root_id) as parent_conv_id", "n_convs", "coalesce(n_children, 0L) as n_children", *values)
    ends = ends.join(first).select("conv_id", F.coalesce("node_conv_id", "root_id").alias("node_conv_id"), "depth")
    return tree.unionByName(root), ends
