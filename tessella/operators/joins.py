"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.session import checkpoint_root

# Largest small side (in rows) that is broadcast to every task; model and range tables hold a key
# and a few numbers per row, so this keeps a broadcast to some tens of megabytes.
DEFAULT_MAX_BROADCAST_ROWS = 250_000


def join_bounded(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    materialise: bool = True,
) -> DataFrame:
    """Join ``big`` to a side that is small in practice, broadcasting it only after counting it.

    With ``materialise`` the small side is first written to the shared
    checkpoint folder, so counting it does not recompute it and its lineage is
    cut. At most ``max_rows`` rows are broadcast; above that the join is a
    shuffle join, where the adaptive planner splits a hot key's partition.
    """
    if materialise:
        checkpoint_root(small.sparkSession)
        small = small.checkpoint(eager=True)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), list(on), how)
    return big.join(small, list(on), how)


def attach_global(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a global aggregate (exactly one row) to every row of ``df``.

    The one-row side is broadcast; its size is one row by construction.
    """
    return df.join(F.broadcast(one_row), how="inner")
