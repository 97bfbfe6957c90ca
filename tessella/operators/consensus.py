"""The most credible label of every item from many unreliable labellings.

Labellers' reliabilities and the items' probabilities are estimated in turns
(expectation maximisation): labellers count by how often they agree with what is
probable, and items are judged by the labellers' records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.session import fresh_folder

_RELIABILITY = "labeller long, says_one_if_one double, says_one_if_zero double"


def _rates(batch: pd.DataFrame, ids: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, ...]:
    """Places and labels of all items of a batch, the labeller of each, and the labellers' two rates."""
    at = np.searchsorted(ids, np.concatenate(batch["items"].to_numpy()))
    label, owner = np.concatenate(batch["labels"].to_numpy()).astype(float), np.repeat(np.arange(len(batch)), batch["items"].map(len))
    total = lambda values: np.bincount(owner, values, len(batch))
    return at, label, owner, (1 + total(p[at] * label)) / (2 + total(p[at])), (1 + total((1 - p[at]) * label)) / (2 + total(1 - p[at]))


def consensus(labels: DataFrame, reliability_path: str, rounds: int = 50, labeller: str = "target_id", item: str = "item_id", label: str = "label") -> DataFrame:
    """``[item, n_labels, probability, label]``, one row per item with a label 0 or 1.

    Rows with equal labeller and item are copies and count once. The labellers' rates of the last round, of
    saying 1 when that is true and when it isn't, are written to ``reliability_path`` (``[labeller, says_one_if_one,
    says_one_if_zero]``). The labels stay on the executors, one row per labeller; one number per item passes through the driver in
    each round. Probabilities below 1e-12 are given as 0.
    """
    spark = labels.sparkSession
    rows = labels.where(F.col(label).isin(0, 1)).select(F.col(labeller).alias("labeller"), F.col(item).alias("item"), F.col(label).alias("label")).dropDuplicates(["labeller", "item"])
    path = fresh_folder(spark, "labellings")
    rows.groupBy("labeller").agg(F.collect_list(F.struct("item", "label")).alias("said")).select("labeller", F.col("said.item").alias("items"), F.col("said.label").alias("labels")).write.parquet(path)
    said = spark.read.parquet(path)
    items = said.select(F.explode(F.arrays_zip("items", "labels")).alias("s")).groupBy("s.items").agg(F.count("*").alias("n"), F.avg("s.labels").alias("p")).orderBy("items").toPandas()
    ids, p, used = items["items"].to_numpy(np.int64), items["p"].to_numpy(float), items["p"].to_numpy(float)
    for _ in range(rounds if len(ids) else 0):

        def weigh(batches: Iterator[pd.DataFrame], p: np.ndarray = p) -> Iterator[pd.DataFrame]:
            evidence = np.zeros(len(ids))
            for batch in batches:
                if len(batch):
                    at, label, owner, a, b = _rates(batch, ids, p)
                    evidence += np.bincount(at, np.where(label == 1, np.log(a / b)[owner], np.log((1 - a) / (1 - b))[owner]), len(ids))
            yield pd.DataFrame({"place": np.arange(len(ids)), "evidence": evidence})

        parts = said.mapInPandas(weigh, "place long, evidence double").toPandas()
        prior = (1 + p.sum()) / (2 + len(p))
        odds = np.log(prior / (1 - prior)) + np.bincount(parts["place"], parts["evidence"], len(ids))
        used, p = p, np.where(odds >= 0, 1 / (1 + np.exp(-np.abs(odds))), np.exp(-np.abs(odds)) / (1 + np.exp(-np.abs(odds))))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = _rates(batch, ids, used)[3:]
                yield pd.DataFrame({"labeller": batch["labeller"], "says_one_if_one": a, "says_one_if_zero": b})

    said.mapInPandas(judge, _RELIABILITY).write.parquet(reliability_path)
    result = pd.DataFrame({item: ids, "n_labels": items["n"].astype("int64"), "probability": np.where(p < 1e-12, 0.0, p), "label": (p > 0.5).astype("int32")})
    return spark.createDataFrame(result, f"{item} long, n_labels long, probability double, label int")
