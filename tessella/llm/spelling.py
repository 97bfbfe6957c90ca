"""Group spelling variants of a vocabulary by one-edit neighbourhoods over a reduced alphabet.

Letters are hashed to a few symbols, so that a word's neighbourhood holds some
tens of reduced words instead of hundreds. Two words that differ by one letter
have reduced words that are equal or differ by one symbol. So a join of the
neighbourhoods with the reduced vocabulary finds all of them, and comparing the
words themselves turns down the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.llm.textscan import mixed
from tessella.session import checkpoint_root, fresh_folder

#: Runs of these characters are words.
LETTERS = r"[A-Za-z\x{00C0}-\x{00FF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Symbols of the reduced alphabet. More of them make neighbourhoods larger and chance meetings rarer.
SYMBOLS = 5
BASE = 0x9E3779B97F4A7C15


def words_of(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, one row per word occurrence in ``word``; only A-Z are lower-cased. Null texts have none."""
    words = docs.withColumn("word", F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))))
    plain = F.octet_length("word") == F.length("word")
    return words.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER))).drop(text_col)


def neighbour_keys(words: list[str], symbols: int = SYMBOLS) -> list[np.ndarray]:
    """Hashes of each word's reduced word (first) and of its one-edit neighbours.

    Of any two neighbours only one lists the other: the longer one, or at equal
    length the one with the higher symbol. Together the lists are the full neighbourhoods.
    """
    found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
    sizes = np.array([len(w) for w in words], np.int64)
    values = mixed(np.arange(1, symbols + 1, dtype=np.uint64))
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        letters = np.frombuffer("".join([words[r] for r in rows]).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(rows), size)
        reduced = (mixed(letters) % np.uint64(symbols)).astype(np.int64)
        powers = np.cumprod(np.full(size, BASE, np.uint64))
        parts = values[reduced] * powers
        before = np.cumsum(parts, axis=1) - parts
        whole = parts.sum(axis=1, keepdims=True)
        shorter = before + (whole - before - parts) * np.uint64(pow(BASE, -1, 1 << 64))
        last_of_run = np.ones(reduced.shape, bool)
        last_of_run[:, :-1] = reduced[:, 1:] != reduced[:, :-1]
        keys, used = [whole, shorter], [np.ones((len(rows), 1), bool), last_of_run]
        for symbol in range(symbols - 1):
            keys.append(whole - parts + values[symbol] * powers)
            used.append(reduced > symbol)
        chosen = np.concatenate(used, axis=1)
        for row, own in zip(rows, np.split(np.concatenate(keys, axis=1)[chosen].view(np.int64), np.cumsum(chosen.sum(axis=1))[:-1])):
            found[row] = own
    return found


@F.pandas_udf(T.ArrayType(T.LongType()))
def _neighbours(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for words in batches:
        yield pd.Series(neighbour_keys(words.tolist()), dtype=object)


@F.pandas_udf(T.LongType())
def _reduced(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for words in batches:
        yield pd.Series([int(keys[0]) for keys in neighbour_keys(words.tolist())], dtype="int64")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``[word, n, near, near_n]``: every pair of words one inserted, deleted or replaced code point apart, both ways round.

    ``vocabulary`` is a stored table of distinct words, ``[word, n]``.
    """
    left = vocabulary.select("word", "n", F.posexplode(_neighbours("word")).alias("edit", "key"))
    right = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"), _reduced("word").alias("key"))
    pairs = left.join(right, "key").where("(edit > 0 or word < near) and levenshtein(word, near, 1) = 1")
    return pairs.select(F.inline(F.expr("array(struct(word, n, near, near_n), struct(near as word, near_n as n, word as near, n as near_n))")))


def _follow(links: DataFrame) -> DataFrame:
    """``[word, root]`` from ``[word, root]`` links that form no circle: each pass doubles the steps taken."""
    links = links.checkpoint()
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = links.join(ahead, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")).checkpoint()
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_forms(words: DataFrame, word_col: str = "word", least_length: int = 5, least_count: int = 3, dominance: int = 2) -> DataFrame:
    """One row per distinct word of at least ``least_length`` code points and ``least_count`` occurrences.

    ``words`` has a row for each occurrence; other columns are ignored. Returns ``word``; ``form``, the most frequent
    near word (of equal ones the first in code-point order) if it is at least
    ``dominance`` times as frequent, else null; ``root``, where following the forms ends; ``n``;
    ``n_near``, the number of near words; and ``form_n``. Null words are left out. An empty table gives an empty result.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2, so that forms never lead in a circle")
    spark = words.sparkSession
    checkpoint_root(spark)
    folder = fresh_folder(spark, "vocabulary")
    counts = words.select(F.col(word_col).alias("word")).where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counts.where(F.col("n") >= least_count).write.parquet(folder)
    vocabulary = spark.read.parquet(folder)

    best = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    formed = (
        vocabulary.join(best, "word", "left")
        .withColumn("good", -F.col("best.less") >= dominance * F.col("n"))
        .selectExpr("word", "if(good, best.near, null) as form", "n", "coalesce(n_near, 0L) as n_near", "if(good, -best.less, null) as form_n")
        .checkpoint()
    )
    roots = _follow(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
