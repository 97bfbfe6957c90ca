"""Helpers for the tests of the corpus operators: table folders, and awkward rows made up for the tests."""

from __future__ import annotations

import pandas as pd

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def read(spark, folder: str, name: str) -> pd.DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").toPandas()


def documents(spark, texts: dict, source: str | None = "s"):
    """A documents table from ``{doc_id: text}``."""
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in texts.items()], DOCS)


def odd_texts() -> dict:
    """Made-up texts: null, empty, blank, one word, repeats, upper case, accents, a very long line and a very long text."""
    return {
        0: None, 1: "", 2: " \n\t ", 3: "word", 4: "word", 5: "WORD", 6: "É é É é É é", 7: "a b c", 8: "a b c d e f g h i j k l", 9: "A B C D E F G H I J K L",
        10: "x" * 200_000, 11: "one two three four five\n" * 8_000, 12: "\r\n\r\n", 13: "ends without\x0bfeed\x0c", 14: "naïve café bar   baz", 15: "one two three four five\n" * 8_000,
    }
