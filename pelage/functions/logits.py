"""Column expressions over class-logit arrays.

Two-class arrays (the classifier's case) take plain arithmetic on the two
entries, which whole-stage code generation compiles; arrays of other lengths
fall back to higher-order functions, which Spark evaluates row by row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pair(logits: Column) -> tuple[Column, Column]:
    return logits.getItem(0), logits.getItem(1)


def any_nan(logits: Column) -> Column:
    """True when an entry is null or NaN."""
    z0, z1 = _pair(logits)
    two = z0.isNull() | z1.isNull() | F.isnan(z0) | F.isnan(z1)
    return F.when(F.size(logits) == 2, two).otherwise(
        F.exists(logits, lambda z: z.isNull() | F.isnan(z)))


def argmax_first(logits: Column) -> Column:
    """0-based position of the largest logit; the lower position wins ties.

    Null when an entry is null or NaN.
    """
    pos = F.array_position(logits, F.array_max(logits)) - 1
    return F.when(any_nan(logits), F.lit(None)).otherwise(pos.cast("int"))


def cross_entropy(logits: Column, label: Column) -> Column:
    """ln(sum_j exp(z_j)) - z[label], shifted by the maximum for stability.

    Null when the label is null or out of range, or an entry is null or NaN.
    """
    z0, z1 = _pair(logits)
    m2 = F.greatest(z0, z1)
    lse2 = m2 + F.log(F.exp(z0 - m2) + F.exp(z1 - m2))
    two = lse2 - F.when(label == 0, z0).otherwise(z1)
    zmax = F.array_max(logits)
    lse = zmax + F.log(F.aggregate(logits, F.lit(0.0).cast("double"),
                                   lambda acc, z: acc + F.exp(z - zmax)))
    general = lse - F.try_element_at(logits, label + 1)
    ok = label.isNotNull() & (label >= 0) & (label < F.size(logits)) & ~any_nan(logits)
    return F.when(ok, F.when(F.size(logits) == 2, two).otherwise(general))
