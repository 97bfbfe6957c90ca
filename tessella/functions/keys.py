"""Repeatable order keys and calendar keys.

``order_key(seed, id)`` is the lower-case hex MD5 of ``"<seed>:<id>"``: a stand-in
for a random permutation that every engine, partitioning and rerun reproduces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_key(seed: int, *parts: Column | str) -> Column:
    """MD5 hex of ``seed:part1:part2...`` with parts rendered in decimal."""
    cols = [F.lit(str(seed))] + [(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]
    return F.md5(F.concat_ws(":", *cols))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
