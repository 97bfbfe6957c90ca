"""Mix documents to target shares by iterative proportional fitting.

Tokens are counted per cell of source, language and topic. The cells' weights are
scaled to each marginal's targets in turn until all hold. A document is then drawn with
the ratio of its cell's weight to its tokens: a ratio of 1.3 gives one copy, and a second one with probability 0.3.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.llm.topics import with_topics
from tessella.operators.joins import join_bounded
from tessella.session import checkpoint_root, fresh_folder


def tempered_shares(dimension: str, tokens: str = "tokens", power: float = 0.7) -> Column:
    """Target of a cell's value in one dimension: its tokens to a power below 1, which lifts rare values."""
    return F.pow(F.sum(tokens).over(Window.partitionBy(dimension)), F.lit(power))


def rake(cells: DataFrame, targets: dict[str, str], weight: str = "weight", tolerance: float = 1e-3, most_sweeps: int = 30) -> DataFrame:
    """Scale ``weight`` until its sum over every value of each dimension equals the target.

    ``targets`` maps each dimension to the column that holds the target of a row's value; the targets of all
    dimensions must have the same total. A sweep scales all dimensions once. It stops when no factor is further
    than ``tolerance`` from 1, or after ``most_sweeps`` if the targets contradict each other.
    """
    checkpoint_root(cells.sparkSession)
    for _ in range(most_sweeps):
        cells = cells.withColumn("off", F.lit(0.0))
        for dimension, target in targets.items():
            factor = F.col(target) / F.sum(weight).over(Window.partitionBy(dimension))
            cells = cells.withColumn("factor", factor).withColumns({weight: F.col(weight) * F.col("factor"), "off": F.greatest("off", F.abs(F.col("factor") - 1))})
        cells = cells.checkpoint()
        if (cells.agg(F.max("off")).first()[0] or 0) <= tolerance:
            break
    return cells.drop("off", "factor")


def mix_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang",
    topics: int = 8, power: float = 0.7, budget: float = 0.5, seed: int = 0,
) -> DataFrame:
    """``[<id_col>, source, lang, topic, tokens, rate, copies]`` of the documents drawn.

    Each marginal's target is its token share to the ``power``, rescaled. ``budget`` is the size of the mix as a share of all
    tokens. Topics are found on all documents. Null sources and languages are values of their own. Documents
    without words are never drawn. The draw depends on id and ``seed`` alone. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "mixing")
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(source_col).alias("source"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    placed = with_topics(rows, topics, f"{folder}/points")
    placed.withColumn("cell", F.to_json(F.struct("source", "lang", "topic"))).write.parquet(f"{folder}/topics")
    counted = spark.read.parquet(f"{folder}/topics").where("tokens > 0")

    dimensions = ("source", "lang", "topic")
    cells = counted.groupBy("cell", *dimensions).agg(F.sum("tokens").alias("tokens"))
    cells = cells.withColumns({f"{d}_target": tempered_shares(d, power=power) for d in dimensions})
    first = {d: F.row_number().over(Window.partitionBy(d).orderBy("cell")) == 1 for d in dimensions}
    cells = cells.withColumns({f"{d}_first": x for d, x in first.items()}).checkpoint()
    totals = cells.agg(F.sum("tokens").alias("all"), *(F.sum(F.when(F.col(f"{d}_first"), F.col(f"{d}_target"))).alias(d) for d in dimensions)).first()
    scaled = cells.select("cell", *dimensions, "tokens", F.col("tokens").cast("double").alias("weight"), *((F.col(f"{d}_target") * F.lit(budget * (totals["all"] or 0) / (totals[d] or 1))).alias(f"{d}_target") for d in dimensions))
    rates = rake(scaled, {d: f"{d}_target" for d in dimensions}).select("cell", (F.col("weight") / F.col("tokens")).alias("rate"))

    chance = F.pmod(F.xxhash64("doc", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    drawn = join_bounded(counted, rates, ["cell"]).withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))
    return drawn.where("copies > 0").select(F.col("doc").alias(id_col), *dimensions, "tokens", "rate", "copies")
