"""Marked spans of texts, held as ``array<struct<kind, start, end>>`` with code-point offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"


def ordered(spans: list[tuple[str, int, int]], kinds: Sequence[str]) -> list[dict]:
    """Spans by start, then by the place of their kind in ``kinds``."""
    return [{"kind": k, "start": s, "end": e} for k, s, e in sorted(spans, key=lambda x: (x[1], kinds.index(x[0]), x[2]))]


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def as_text(spans: str) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
