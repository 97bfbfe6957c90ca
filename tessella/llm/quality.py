"""Quality rules judged per document and per host.

Each document is measured once. The share of documents that break a rule is
then estimated per host, shrunk towards the overall share by a beta prior whose
strength comes from the spread between hosts, so that a host with three bad
pages isn't condemned like one with three thousand. Documents of a condemned
host must also meet the soft rules.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.textscan import WHITE_SPACE, Block, Hasher, as_bytes, blocks, by_owner, windows
from tessella.operators.joins import attach_global, join_bounded
from tessella.session import fresh_folder

SYMBOLS = b"#*$%&|<>"
#: A document that breaks one of these goes, whatever its host.
HARD_RULES = {"short": "n_words < 50", "repetitive": "100 * n_repeat_words > 50 * n_words"}
#: These count towards a host's verdict, and decide only on condemned hosts.
SOFT_RULES = {"symbols": "10 * n_symbols > n_words", "duplicate_lines": "10 * n_dup_lines > 3 * n_lines", "odd_words": "word_chars > 12 * n_words"}

_MEASURES = "doc long, host string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def _repeats(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item whether its owner has an equal one at all, and whether it has one earlier."""
    order = by_owner(owners, hashes)
    o, h = owners[order], hashes[order]
    as_before = np.zeros(len(order) + 1, bool)
    as_before[1:-1] = (h[1:] == h[:-1]) & (o[1:] == o[:-1])
    anywhere, earlier = np.zeros(len(order), bool), np.zeros(len(order), bool)
    anywhere[order] = as_before[:-1] | as_before[1:]
    earlier[order] = as_before[:-1]
    return anywhere, earlier


def measure_block(block: Block, hasher: Hasher) -> dict[str, np.ndarray]:
    """The measures of every text of a block."""

    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[block.bounds])

    space, symbol = np.zeros(256, bool), np.zeros(256, bool)
    space[list(WHITE_SPACE)] = True
    symbol[list(SYMBOLS)] = True
    starts, ends = block.words()
    owners = block.owners(starts)

    hashes, whole = windows(hasher.ranges(block.data, starts, ends), owners, 3)
    repeated = np.zeros(len(hashes), bool)
    repeated[whole] = _repeats(owners[: len(hashes)][whole], hashes[whole])[0]
    covered = np.zeros(len(starts), bool)
    for j in range(3):
        covered[j : j + len(repeated)] |= repeated

    line_starts, line_ends = block.lines()
    wordy = np.diff(np.searchsorted(starts, np.append(line_starts, len(block.data)))) > 0
    line_owners = block.owners(line_starts)
    again = _repeats(line_owners[wordy], hasher.ranges(block.data, line_starts[wordy], line_ends[wordy]))[1]
    return {
        "n_words": block.per_text(starts),
        "word_chars": count(~space[block.data] & (block.data & 0xC0 != 0x80)),
        "n_symbols": count(symbol[block.data]),
        "n_lines": np.bincount(line_owners[wordy], minlength=block.count),
        "n_dup_lines": np.bincount(line_owners[wordy][again], minlength=block.count),
        "n_repeat_words": np.bincount(owners[covered], minlength=block.count),
    }


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = Hasher()
    for batch in batches:
        texts = as_bytes(batch["text"])
        for part in blocks([len(t) for t in texts]):
            yield batch.iloc[part][["doc", "host"]].reset_index(drop=True).assign(**measure_block(Block(texts[part]), hasher))


def host_rates(judged: DataFrame, host: str = "host", failed: str = "failed", least_strength: float = 5.0) -> DataFrame:
    """``[host, n_docs, n_failed, rate]``: failure rates with an empirical beta prior.

    The prior's mean is the overall rate and its strength follows from the
    variance of the rates between hosts (method of moments, less what chance
    alone gives), but counts as ``least_strength`` documents at least, so that one
    page never condemns a host. Hosts that don't differ get the overall rate. Rows without a host are left out.
    """
    hosts = judged.where(F.col(host).isNotNull()).groupBy(host).agg(F.count("*").alias("n_docs"), F.count_if(failed).alias("n_failed"))
    total = hosts.agg(F.sum("n_docs").alias("docs"), F.sum("n_failed").alias("fails"), F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")).alias("squares"), F.count("*").alias("hosts"))
    prior = total.selectExpr(
        "fails / docs as mean",
        "greatest(squares - fails * fails / docs - (hosts - 1) * (fails / docs) * (1 - fails / docs), 0) / docs as spread",
    ).selectExpr("mean", f"if(spread > 0, greatest(mean * (1 - mean) / spread - 1, {least_strength}), 1e12) as strength")
    return attach_global(hosts, prior).select(host, "n_docs", "n_failed", ((F.col("n_failed") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength"))).alias("rate"))


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", host_limit: float = 0.5,
    hard: Mapping[str, str] = HARD_RULES, soft: Mapping[str, str] = SOFT_RULES,
) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``host_rate`` and ``kept``.

    Rules are SQL conditions over the measures that are true for a bad document.
    ``kept`` is false if a hard rule is broken, or if a soft rule is broken on a
    host whose shrunk failure rate exceeds ``host_limit``. Null, empty and blank texts
    have no words and fail. Documents without a host are judged by the hard
    rules alone (``host_rate`` is null). An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(host_col).cast("string").alias("host"), F.col(text_col).alias("text"))
    folder = fresh_folder(spark, "quality")
    broken = {"base_failed": hard, "soft_failed": soft}
    rows.mapInPandas(_measure, _MEASURES).withColumns({k: F.expr(" or ".join(f"({r})" for r in rules.values()) or "false") for k, rules in broken.items()}).write.parquet(folder)
    measured = spark.read.parquet(folder)
    hosts = host_rates(measured.withColumn("failed", F.expr("base_failed or soft_failed"))).select("host", F.col("rate").alias("host_rate"))
    kept = ~F.col("base_failed") & ~(F.col("soft_failed") & (F.coalesce("host_rate", F.lit(0.0)) > host_limit))
    return join_bounded(measured, hosts, ["host"], "left").withColumn("kept", kept).withColumnRenamed("doc", id_col)


def keep_good(docs: DataFrame, id_col: str = "doc_id", **rules) -> DataFrame:
    """The rows of ``docs`` whose document :func:`judge_documents` keeps, with their columns as they are."""
    rejected = judge_documents(docs, id_col, **rules).where("not kept").select(id_col).distinct()
    return join_bounded(docs, rejected, [id_col], "left_anti").select(docs.columns)
