"""Jaccard distances: exact from set sizes, estimated from signatures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def jaccard_distance(n_common: Column, n_union: Column) -> Column:
    """``1 - common / union`` in DOUBLE, in that order of operations.

    ``(union - common) / union`` rounds differently (9/47 is one case), so the
    subtraction comes last. An empty union gives null rather than NaN.
    """
    return F.lit(1.0) - F.try_divide(n_common.cast("double"), n_union.cast("double"))


def equal_slots(a: Column, b: Column) -> Column:
    """Number of positions where two signatures hold the same value."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda eq: F.coalesce(eq, F.lit(False))))


def signature_distance(a: Column, b: Column, n_slots: int) -> Column:
    """Estimated distance ``1 - equal_slots / n_slots`` in DOUBLE."""
    return F.lit(1.0) - equal_slots(a, b).cast("double") / F.lit(float(n_slots))


def literal_signature(values) -> Column:
    """A signature fetched to the driver, as an ARRAY<BIGINT> literal."""
    return F.array(*[F.lit(int(v)).cast("bigint") for v in values])
