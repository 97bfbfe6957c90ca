"""Small fixed-width vector expressions: feature arrays, dot products, signs.

Dot products are unrolled into plain arithmetic when the width is known, so they
stay in generated code (higher-order ``aggregate`` would be interpreted).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_FEATURE_NAMES = ("bias", "x1", "x2")
QUADRATIC_FEATURE_NAMES = ("bias", "x1", "x2", "x1*x2", "x1^2", "x2^2")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bias_features(*cols: Column | str) -> Column:
    """``[1.0, x1, ..., xd]`` as array<double>."""
    return F.array(F.lit(1.0), *[_c(c).cast("double") for c in cols])


def quadratic_features(x1: Column | str, x2: Column | str) -> Column:
    """``[1, x1, x2, x1*x2, x1*x1, x2*x2]`` in that fixed order."""
    a, b = _c(x1).cast("double"), _c(x2).cast("double")
    return F.array(F.lit(1.0), a, b, a * b, a * a, b * b)


def line_through_points(px: Column | str, py: Column | str, qx: Column | str, qy: Column | str) -> Column:
    """Weights ``[py*qx - px*qy, qy - py, px - qx]`` of the line through p and q (not normalised)."""
    px, py, qx, qy = (_c(v).cast("double") for v in (px, py, qx, qy))
    return F.array(py * qx - px * qy, qy - py, px - qx)


def dot(weights: Column | str, features: Column | str, width: int) -> Column:
    """``sum_i w[i] * z[i]`` summed left to right, for arrays of known ``width``."""
    w, z = _c(weights), _c(features)
    total = w.getItem(0) * z.getItem(0)
    for i in range(1, width):
        total = total + w.getItem(i) * z.getItem(i)
    return total


def sign(value: Column) -> Column:
    """-1, 0 or 1 as int; a zero score is its own class, never a match for a ±1 label."""
    return F.when(value > 0, F.lit(1)).when(value < 0, F.lit(-1)).when(value == 0, F.lit(0))


def is_finite(*cols: Column | str) -> Column:
    """True when every column is non-null and not NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & _c(c).isNotNull() & ~F.isnan(_c(c))
    return cond


def is_sign_label(label: Column | str) -> Column:
    """True for labels exactly +1 or -1 (null, 0 and NaN are unusable)."""
    lab = _c(label)
    return lab.isNotNull() & lab.isin(1.0, -1.0)
