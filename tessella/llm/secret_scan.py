"""Secret scanning that never reads the same content twice.

Every version of a file is addressed by the hash of its content. A ledger keeps
the findings of each content and rule version; a run scans only pairs that the
ledger lacks, appends them, and joins the findings back to every path that holds
the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.spans import SPANS, ordered

#: Kind, pattern, group whose length counts, and the least length.
RULES = (
    ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
KINDS = tuple(kind for kind, *_ in RULES)
#: Lower-case texts that hold none of these have no assignment.
_NAMES = ("passw", "secret", "token", "api")
_LEDGER = f"blob binary, rules string, spans {SPANS}"


def rules_version(rules: tuple = RULES) -> str:
    """A name that changes whenever a rule does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets in a text."""
    found = []
    lower = text.lower()
    for kind, pattern, group, least in RULES:
        if kind == "assign" and not any(name in lower for name in _NAMES):
            continue
        found += [(kind, *m.span()) for m in re.finditer(pattern, text) if m.end(group) - m.start(group) >= least]
    return found


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"blob": batch["blob"], "rules": batch["rules"], "spans": [ordered(find_secrets(t), KINDS) for t in batch["text"]]})


def scan_versions(versions: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """``versions`` without its text, plus ``blob`` (SHA-256 of the content) and ``spans``.

    ``ledger`` is a folder that every executor reaches; it is made if missing
    and only ever appended to. A null text counts as empty and has no secrets.
    Equal texts are scanned once, whatever their number. All rows stay,
    repeated ones too. An empty table gives an empty result.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], _LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(_LEDGER).parquet(ledger).where(F.col("rules") == rules_version())
    content = F.coalesce(text_col, F.lit(""))
    blob = F.unhex(F.sha2(content, 256))
    unseen = versions.select(blob.alias("blob"), content.alias("text")).join(known.select("blob"), "blob", "left_anti").dropDuplicates(["blob"])
    unseen.withColumn("rules", F.lit(rules_version())).mapInPandas(_scan, _LEDGER).write.mode("append").parquet(ledger)

    findings = spark.read.schema(_LEDGER).parquet(ledger).where(F.col("rules") == rules_version()).where("size(spans) > 0").select("blob", "spans").dropDuplicates(["blob"])
    paths = versions.withColumn("blob", blob).drop(text_col, "spans")
    return paths.join(findings, "blob", "left").withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))
