"""Column expressions for embedding vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, transform, when


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and contains no null, NaN or infinite values."""
    return forall(vector, lambda x: F.abs(x) < float("inf")).eqNullSafe(True)


def quantize(vector: Column, scale: float = 256.0) -> Column:
    """Quantize each component x to floor(`scale` * x). Return null if the vector isn't finite."""
    doubles = vector.cast("array<double>")
    return when(is_finite(doubles), transform(doubles, lambda x: floor(x * scale)))
