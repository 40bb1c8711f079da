"""Conditions and checks that operators on vectors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector has entries and none is null, NaN or infinite; null for a null vector."""
    return (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))


def dimensions(vectors: DataFrame, column: str) -> int:
    """The length that all vectors of ``column`` have, 0 if there are none.

    Raises ValueError where lengths differ."""
    least, most = vectors.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if least != most:
        raise ValueError(f"vectors in {column} have from {least} to {most} entries")
    return most or 0
