"""Line-oriented files: scanning text, writing count files in the job format.

The count format is one line per key: the key as a JSON string (double-quoted,
quotes and backslashes escaped, non-ASCII kept), a tab, the count in decimal; no
header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.text import json_quoted


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``).

    Lines end at LF, CRLF or a lone CR, Spark's default for the text source.
    """
    return spark.read.text(path)


def count_lines(df: DataFrame, key: str | Column, count: str | Column) -> DataFrame:
    """Render ``"key"<TAB>count``; returns ``key`` (the quoted text), ``count`` and ``line``."""
    quoted = json_quoted(_c(key))
    n = _c(count).cast("long")
    return df.select(quoted.alias("key"), n.alias("count"), F.concat_ws("\t", quoted, n.cast("string")).alias("line"))


def write_count_file(df: DataFrame, out: str, key: str | Column, count: str | Column, single_file: bool = False) -> str:
    """Write ``"key"<TAB>count`` lines, no header, to the new folder ``out``; returns ``out``.

    An existing folder is an error: nothing that was there before is touched. To
    replace old output, write the ``line`` column of :func:`count_lines` with the mode you want.

    ``single_file=True`` merges the output into one part file with lines in key
    order; it routes every row through one task, so use it for small results
    such as per-letter counts. Without it each partition writes its own part
    file in parallel.
    """
    staged = df.select(_c(key).alias("__k"), _c(count).cast("long").alias("__n"))
    quoted = json_quoted(F.col("__k"))
    lines = staged.select(F.col("__k"), F.concat_ws("\t", quoted, F.col("__n").cast("string")).alias("value"))
    if single_file:
        lines = lines.repartition(1).sortWithinPartitions("__k")
    lines.select("value").write.text(out)
    return out
