"""Connected components of a link table by alternating star contractions, each a pair of Spark aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.session import checkpoint_root


def _contract(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours of every node on the smallest one around it.

    With ``larger_only`` a node re-hangs its larger neighbours, else its smaller ones and itself.
    """
    if larger_only:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links
    lowest = sides.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = sides.join(lowest, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``[node, component]`` for every node that has a link; the component is its smallest node.

    ``links`` holds two columns of ids; direction, repeats and self-links do not
    matter. Only one row of totals comes to the driver in each pass, and each
    pass is checkpointed, so a lost executor costs no more than one pass. An
    empty link table gives an empty result.
    """
    checkpoint_root(links.sparkSession)
    links = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        totals = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if totals == before or not totals[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = totals
        links = _contract(_contract(links, True), False).checkpoint()
