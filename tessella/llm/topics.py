"""Topics of documents, found by k-means over the whole table.

A document is the share of its words in each of ``BUCKETS`` hash buckets, less the mean of its language and with rare
buckets weighing more. These vectors are projected to ``AXES`` random directions and stored, so that each step of
k-means reads a few hundred bytes per document. All sums are taken by Spark over whole numbers: their order doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.llm.textscan import Block, Hasher, as_bytes, blocks

BUCKETS = 1 << 12
AXES = 64
SCALE = 1 << 24


def _shares(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of rows with their numbers of words, and for each bucket of a row: the row, the bucket and its share of the words."""
    hasher = Hasher()
    for batch in batches:
        texts = as_bytes(batch["text"])
        for part in blocks([len(t) for t in texts]):
            block = Block(texts[part])
            starts, ends = block.words()
            words = (hasher.ranges(block.data, starts, ends, fold_case=True) >> np.uint64(52)).astype(np.int64)
            found, counts = np.unique(block.owners(starts) * BUCKETS + words, return_counts=True)
            sizes = block.per_text(starts)
            yield batch.iloc[part].drop(columns="text"), sizes, found // BUCKETS, found % BUCKETS, counts / sizes[found // BUCKETS]


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums per language and bucket; bucket ``BUCKETS`` counts the documents that have words."""
    totals: dict[str | None, np.ndarray] = {}
    for rows, sizes, owners, buckets, shares in _shares(batches):
        names, languages = pd.factorize(rows["lang"], use_na_sentinel=False)
        for i, name in enumerate(languages):
            own = names[owners] == i
            total = totals.setdefault(name if isinstance(name, str) else None, np.zeros((2, BUCKETS + 1), np.int64))
            total[0] += np.bincount(buckets[own], np.rint(shares[own] * SCALE), BUCKETS + 1).astype(np.int64)
            total[1] += np.bincount(buckets[own], minlength=BUCKETS + 1)
            total[1, BUCKETS] += ((names == i) & (sizes > 0)).sum()
    for name, (share, docs) in totals.items():
        used = np.flatnonzero(docs)
        yield pd.DataFrame({"lang": pd.Series([name] * len(used), dtype=object), "bucket": used, "share": share[used], "docs": docs[used]})


def word_statistics(docs: DataFrame) -> tuple[dict[str | None, np.ndarray], np.ndarray]:
    """The mean shares of every language in ``[lang, text]``, and the rarity of each bucket over all documents.

    The driver holds one vector per language, whatever the number of documents.
    """
    sums = docs.select("lang", "text").mapInPandas(_add_up, "lang string, bucket int, share long, docs long").groupBy("lang", "bucket").agg(F.sum("share").alias("share"), F.sum("docs").alias("docs")).toPandas()
    holders, means = np.zeros(BUCKETS + 1), {}
    for name, own in sums.groupby("lang", dropna=False):
        share, count = np.zeros((2, BUCKETS + 1))
        share[own["bucket"]], count[own["bucket"]] = own["share"], own["docs"]
        holders += count
        means[name if isinstance(name, str) else None] = share[:BUCKETS] / SCALE / count[BUCKETS]
    return means, np.log((holders[BUCKETS] + 1) / (holders[:BUCKETS] + 1))


def _place(means: dict[str | None, np.ndarray], rarity: np.ndarray):
    """Number of words and direction of every document; ``point`` is null if it has no words or equals its language's mean."""
    axes = (np.random.default_rng(0).choice([-1.0, 1.0], (BUCKETS, AXES)) * rarity[:, None]).astype(np.float32)
    middles = {name: mean @ axes for name, mean in means.items()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, sizes, owners, buckets, shares in _shares(batches):
            places, some = np.zeros((len(rows), AXES)), np.flatnonzero(sizes)
            if len(some):
                places[some] = np.add.reduceat(axes[buckets] * shares.astype(np.float32)[:, None], np.searchsorted(owners, some), axis=0)
                places[some] -= [middles[x if isinstance(x, str) else None] for x in rows["lang"].iloc[some]]
            length = np.linalg.norm(places, axis=1)
            units = (places / np.maximum(length, 1e-9)[:, None]).astype(np.float32)
            yield rows.assign(tokens=sizes, point=[u.tobytes() if far else None for u, far in zip(units, length > 1e-4)])

    return run


def _vectors(points: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(p or bytes(4 * AXES) for p in points), np.float32).reshape(-1, AXES)


def _nearest(centres: np.ndarray, point: str = "point") -> Column:
    """``struct<topic, closeness>`` of the centre in whose direction a point lies most."""

    @F.pandas_udf("topic int, closeness double")
    def find(points: pd.Series) -> pd.DataFrame:
        scores = _vectors(points) @ centres.T
        return pd.DataFrame({"topic": scores.argmax(axis=1), "closeness": scores.max(axis=1)})

    return find(point)


def _sums(centres: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(centres), AXES), np.int64)
        for batch in batches:
            vectors = _vectors(batch["point"])
            np.add.at(total, (vectors @ centres.T).argmax(axis=1), np.rint(vectors * SCALE).astype(np.int64))
        yield pd.DataFrame({"topic": np.repeat(np.arange(len(centres)), AXES), "axis": np.tile(np.arange(AXES), len(centres)), "total": total.ravel()})

    return run


def find_centres(placed: DataFrame, count: int, most_rounds: int = 10) -> np.ndarray:
    """Up to ``count`` unit vectors, by k-means over all rows of the stored table ``[doc, point]``.

    Each start is drawn with a chance in proportion to its distance from those before it, so copies of
    one text never give two; fewer different texts give fewer centres. The draw depends on ``doc`` alone.
    """
    points = placed.where("point is not null").select("doc", "point")
    centres = np.zeros((1, AXES), np.float32)
    for i in range(count):
        chance = (F.pmod(F.xxhash64("doc", F.lit(i)), F.lit(1 << 53)) + 1) / float(1 << 53)
        away = points.select("doc", "point", (1 - _nearest(centres)["closeness"]).alias("away")).where("away > 1e-5")
        start = away.agg(F.min_by("point", F.struct(-F.ln(chance) / F.col("away"), "doc"))).first()[0]
        if start is None:
            break
        centres = np.vstack((centres[i == 0 :], _vectors([bytes(start)])))
    for _ in range(most_rounds):
        sums = points.select("point").mapInPandas(_sums(centres), "topic int, axis int, total long").groupBy("topic", "axis").agg(F.sum("total").alias("total")).toPandas()
        moved = np.zeros(centres.shape)
        moved[sums["topic"], sums["axis"]] = sums["total"]
        length = np.linalg.norm(moved, axis=1, keepdims=True)
        moved = np.where(length > 0, moved / np.maximum(length, 1), centres).astype(np.float32)
        if np.abs(moved - centres).max() < 1e-3:
            break
        centres = moved
    return centres


def with_topics(docs: DataFrame, count: int, folder: str) -> DataFrame:
    """``[doc, source, lang, text]`` with ``tokens`` and ``topic`` in place of the text.

    Documents without words, and those that equal the mean of their language, have topic 0. ``folder`` is a new one for the stored points.
    """
    spark = docs.sparkSession
    docs.mapInPandas(_place(*word_statistics(docs)), "doc long, source string, lang string, tokens long, point binary").write.parquet(folder)
    placed = spark.read.parquet(folder)
    topic = F.when(F.col("point").isNotNull(), _nearest(find_centres(placed, count))["topic"]).otherwise(0)
    return placed.withColumn("topic", topic).drop("point")
