"""Small column helpers: NaN handling, sentinels and null-safe keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The text that the marketing data uses for a missing category.
UNKNOWN = "unknown"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """The value as a double, with NaN turned into NULL."""
    x = col_of(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def is_unknown(c: str | Column) -> Column:
    """True where the value is exactly the ``unknown`` sentinel (case and spaces matter)."""
    return col_of(c) == F.lit(UNKNOWN)


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition that treats NULL keys as equal, so a NULL group keeps its rows."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a bigint that is 0 rather than NULL."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")
