"""A positional inverted index, and exact and near matches of phrases in it.

The index is a table of postings: word, document and position. A phrase is
looked up from its rarest words: their postings give the places where it could
stand, the second-rarest word's postings, shifted by its offset, leave few of
them, and only there are the remaining words checked.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.operators.joins import join_bounded
from tessella.session import fresh_folder


def words_of(text: str) -> Column:
    """Runs of ASCII letters and digits and of all non-ASCII characters, with A-Z lower-cased; null gives none."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def read_phrases(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``[item, <id_col>, n, at, word]``: every word of every distinct item, stored so that the numbers in ``item`` stay."""
    path = fresh_folder(items.sparkSession, "phrases")
    rows = items.select(F.col(id_col).cast("string"), words_of(text_col).alias("words")).distinct().withColumn("item", F.monotonically_increasing_id())
    rows.select("item", id_col, F.size("words").alias("n"), F.posexplode("words").alias("at", "word")).write.parquet(path)
    return items.sparkSession.read.parquet(path)


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", vocabulary: DataFrame | None = None) -> DataFrame:
    """Write the postings ``[word, doc, at]`` of ``docs`` to a new folder and return them.

    With ``vocabulary`` (a table with a column ``word``), only its words are
    stored. Documents aren't shuffled: each file indexes the documents that its task has read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.posexplode(words_of(text_col)).alias("at", "word"))
    if vocabulary is not None:
        rows = join_bounded(rows, vocabulary.select("word").distinct(), ["word"])
    rows.select("word", "doc", "at").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Phrase words with ``found``, the number of their postings."""
    counts = index.groupBy("word").agg(F.count("*").alias("found"))
    return phrases.join(counts, "word", "left").withColumn("found", F.coalesce("found", F.lit(0)))


def exact_matches(index: DataFrame, phrases: DataFrame, window: int = 10) -> DataFrame:
    """``[doc, item, first, last]``: stretches of a document that equal ``window`` words or more of an item in a row.

    An item of fewer words must occur whole.
    """
    ranked = _by_rarity(index, phrases)
    length = F.least("n", F.lit(window))
    windows = ranked.withColumn("start", F.explode(F.sequence(F.greatest(F.lit(0), F.col("at") - length + 1), F.least("at", F.col("n") - length))))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("found", "at", "word"))), 1, 2)
    anchors = (
        windows.groupBy("item", "start").agg(rarest.alias("r")).select("item", F.col("r")[0].alias("a"), F.element_at("r", -1).alias("b"))
        .where("a.found > 0").select("item", F.col("a.word").alias("word"), F.col("a.at").alias("at_a"), F.col("b.word").alias("word_b"), F.col("b.at").alias("at_b")).distinct()
    )
    anchors = anchors.checkpoint()
    first = join_bounded(index, anchors, ["word"], materialise=False).select("item", "doc", (F.col("at") - F.col("at_a")).alias("shift"), "word_b", "at_b")
    first = first.withColumn("at", F.col("shift") + F.col("at_b")).withColumn("word", F.col("word_b"))
    second = join_bounded(index, anchors.select(F.col("word_b").alias("word")).distinct(), ["word"])
    places = first.join(second, ["doc", "at", "word"]).select("doc", "item", "shift").distinct().checkpoint()

    due = places.join(phrases.select("item", "n", "at", "word"), "item").withColumn("place", F.col("shift") + F.col("at"))
    there = join_bounded(index, places.select("doc").distinct(), ["doc"]).withColumnRenamed("at", "place")
    met = due.join(there, ["doc", "place", "word"]).select("doc", "item", "shift", "n", "place").distinct()
    in_order = Window.partitionBy("doc", "item", "shift").orderBy("place")
    runs = met.withColumn("run", F.col("place") - F.row_number().over(in_order)).groupBy("doc", "item", "shift", "n", "run")
    return runs.agg(F.min("place").alias("first"), F.max("place").alias("last")).where(F.col("last") - F.col("first") + 1 >= length).select("doc", "item", "first", "last")


def near_matches(index: DataFrame, phrases: DataFrame, within: int = 20) -> DataFrame:
    """``[doc, item, at]``: places of an item's rarest word that have all its other words at most ``within`` words away, in any order."""
    words = _by_rarity(index, phrases).groupBy("item", "word").agg(F.min("found").alias("found"))
    rare = words.groupBy("item").agg(F.min(F.struct("found", "word")).alias("r"), F.count("*").alias("needed")).select("item", "needed", F.col("r.word").alias("word"))
    places = index.join(rare, "word").select("item", "needed", "doc", F.col("at").alias("place"))
    around = places.join(words.select("item", "word"), "item").join(index, ["doc", "word"]).where(F.abs(F.col("at") - F.col("place")) <= within)
    met = around.groupBy("doc", "item", "place", "needed").agg(F.count_distinct("word").alias("n")).where("n = needed")
    return met.select("doc", "item", F.col("place").alias("at"))


def covered_words(stretches: DataFrame) -> DataFrame:
    """``[doc, n_hit]``: how many positions of a document lie in one stretch ``first..last`` or more."""
    before = Window.partitionBy("doc").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("last").over(before), F.lit(-1))
    return stretches.withColumn("new", F.greatest(F.lit(0), F.col("last") - F.greatest(F.col("first") - 1, reached))).groupBy("doc").agg(F.sum("new").alias("n_hit"))


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", window: int = 10) -> DataFrame:
    """``[<id_col>, n_words, n_hit, item_ids]`` per document: its words, those that lie in a benchmark passage, and the items met.

    A passage is ``window`` words of an item in a row, or the whole of a shorter
    item. Items without words match nothing; an item without an id counts for ``n_hit`` alone.
    Null and empty documents have no words. Ids are long and name one text each. An empty table on either side gives no hits.
    """
    spark = docs.sparkSession
    phrases = read_phrases(items, item_col)
    index = build_index(docs, fresh_folder(spark, "postings"), id_col, text_col, phrases)
    stretches = exact_matches(index, phrases, window).checkpoint()
    met = stretches.join(phrases.select("item", item_col).distinct(), "item").groupBy("doc").agg(F.array_sort(F.collect_set(item_col)).alias("item_ids"))
    hits = covered_words(stretches).join(met, "doc")
    sizes = docs.select(F.col(id_col).cast("long").alias("doc"), F.size(words_of(text_col)).cast("long").alias("n_words"))
    return join_bounded(sizes, hits, ["doc"], "left").select(
        F.col("doc").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )
