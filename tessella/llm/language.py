"""Language of web pages from several kinds of evidence, combined by Bayes' rule.

The text gives a likelihood under letter-triple models, which are learned from all pages
that declare their language. The declaration itself is evidence that is right most of the
time. The prior of a host comes from its own pages, smoothed towards its address
suffix, which is smoothed towards the whole table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.llm.html_tree import Page
from tessella.operators.joins import attach_global, join_bounded
from tessella.session import fresh_folder

BUCKETS = 1 << 13


def triple_counts(text: str) -> np.ndarray:
    """How often each hash bucket of three letters in a row occurs; digits and signs count as spaces."""
    data = np.frombuffer(re.sub(r"[\W\d_]+", " ", f" {text.lower()} ").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    triples = (data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761)
    return np.bincount(triples >> np.uint32(19), minlength=BUCKETS)


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Declared language (null if it isn't a code of two or three letters) and visible text."""
    for batch in batches:
        pages = [Page(h or "") for h in batch["html"]]
        declared = [re.split("[-_]", (p.lang or "").strip().lower())[0] for p in pages]
        yield batch.drop(columns="html").assign(declared=[d if re.fullmatch("[a-z]{2,3}", d) else None for d in declared], text=[" ".join(t for _, t in p.blocks) for p in pages])


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch["declared"], batch["text"]):
            totals[language] = totals.get(language, 0) + triple_counts(text)
    for language, counts in totals.items():
        yield pd.DataFrame({"declared": language, "bucket": np.arange(BUCKETS), "n": counts})


def _likelihood(model: np.ndarray, most_triples: int):
    """Log-likelihood of the text in every language; neighbouring triples overlap, so long texts count as ``most_triples``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = []
            for text in batch["text"]:
                counts = triple_counts(text)
                scores.append(model @ counts * min(1.0, most_triples / max(1, counts.sum())))
            yield batch.drop(columns="text").assign(fit=scores)

    return run


def _posterior(languages: Sequence[str], prior: str | None, declared_right: float) -> Column:
    """``array<struct<score, language>>``: log-scores of all languages."""
    wrong = (1 - declared_right) / max(1, len(languages) - 1)
    return F.array(*(
        F.struct(
            (F.col("fit")[i] + F.coalesce(F.when(F.col("declared") == x, np.log(declared_right)).when(F.col("declared").isNotNull(), np.log(wrong)), F.lit(0.0)) + (F.log(F.col(prior)[i]) if prior else 0)).alias("score"),
            F.lit(x).alias("language"),
        )
        for i, x in enumerate(languages)
    ))


def identify_languages(
    pages: DataFrame, languages: Sequence[str] | None = None, least_pages: int = 3, declared_right: float = 0.9, smoothing: float = 10.0, most_triples: int = 100
) -> DataFrame:
    """``[page_id, url, declared, language, probability]`` for every row of ``[page_id, url, html]``.

    The languages to choose from are those that ``least_pages`` pages or more declare, unless ``languages`` names them; if there are
    none, all pages are ``und`` (undetermined). A page without text is judged by the other evidence. A page itself doesn't count towards the prior that its host gives it. Pages without an address share one
    host. Ties go to the language that comes last in the alphabet. Repeated rows are repeated; an
    empty table gives an empty result.
    """
    spark = pages.sparkSession
    folder = fresh_folder(spark, "languages")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    rows = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"), "html")
    known = "page_id long, url string, host string, suffix string, declared string"
    rows.mapInPandas(_read, f"{known}, text string").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    if languages is None:
        often = texts.where("declared is not null").groupBy("declared").count().where(F.col("count") >= least_pages)
        languages = sorted(r.declared for r in often.collect()) or ["und"]
    texts = texts.withColumn("declared", F.when(F.col("declared").isin(*languages), F.col("declared")))

    # The model has a row for each language and bucket, whatever the number of pages.
    counts = texts.where("declared is not null").select("declared", "text").mapInPandas(_count, "declared string, bucket int, n long").groupBy("declared", "bucket").agg(F.sum("n").alias("n")).toPandas()
    model = np.full((len(languages), BUCKETS), 0.5)
    model[[list(languages).index(x) for x in counts["declared"]], counts["bucket"]] += counts["n"]
    model = np.log(model / model.sum(axis=1, keepdims=True))

    first = texts.mapInPandas(_likelihood(model, most_triples), f"{known}, fit array<double>")
    first.withColumn("guess", F.array_max(_posterior(languages, None, declared_right))["language"]).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")

    tally = [F.count_if(F.col("guess") == x).alias(f"n{i}") for i, x in enumerate(languages)]
    sums = [F.sum(f"n{i}").alias(f"n{i}") for i in range(len(languages))]

    def smoothed(above: str | None, but: str | None = None) -> Column:
        """Shares of the languages, drawn towards those ``above``; a page that is guessed to be ``but`` isn't counted."""
        counts = [F.col(f"n{i}") - ((F.col(but) == x).cast("int") if but else 0) for i, x in enumerate(languages)]
        total = F.aggregate(F.array(*counts), F.lit(0).cast("long"), lambda a, b: a + b)
        return F.array(*((n + smoothing * (F.col(above)[i] if above else F.lit(1 / len(languages)))) / (total + smoothing) for i, n in enumerate(counts)))

    hosts = first.groupBy("suffix", "host").agg(*tally)
    whole = hosts.agg(*(F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"n{i}") for i in range(len(languages)))).select(smoothed(None).alias("all_pages"))
    suffixes = attach_global(hosts.groupBy("suffix").agg(*sums), whole).select("suffix", smoothed("all_pages").alias("of_suffix"))
    priors = hosts.join(suffixes, "suffix").drop("suffix")
    judged = join_bounded(first, priors, ["host"]).withColumn("prior", smoothed("of_suffix", but="guess")).withColumn("scores", _posterior(languages, "prior", declared_right)).withColumn("best", F.array_max("scores"))
    weight = F.aggregate("scores", F.lit(0.0), lambda total, x: total + F.exp(x["score"] - F.col("best.score")))
    return judged.select("page_id", "url", "declared", F.col("best.language").alias("language"), (1 / weight).alias("probability"))
