"""Feature preparation: sentinels, deletion of incomplete rows, median imputation, logs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import UNKNOWN, nan_to_null
from .quantiles import exact_medians


def unknown_to_null(df: DataFrame, columns: Sequence[str], sentinel: str = UNKNOWN) -> DataFrame:
    """Values exactly equal to the sentinel become NULL in ``columns``; nothing else changes."""
    return df.select(*[
        F.when(F.col(c) == sentinel, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c)
        for c in df.columns
    ])


def standard_value(value: Column, legal: Sequence[str]) -> Column:
    """The legal value that ``value`` spells when case and outer white space of any kind don't count, else NULL."""
    plain = F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+\z", ""))
    # most values are legal as they are and need no pattern
    return F.when(value.isin(list(legal)), value).when(plain.isin(list(legal)), plain)


def standardised(df: DataFrame, legal: Mapping[str, Sequence[str]]) -> DataFrame:
    """``df`` with every column named in ``legal`` brought to its legal values; nothing else changes."""
    return df.withColumns({c: standard_value(F.col(c), values) for c, values in legal.items()})


def drop_incomplete(df: DataFrame, columns: Sequence[str], sentinel: str = UNKNOWN) -> DataFrame:
    """Keep rows where none of ``columns`` is NULL or exactly the sentinel."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != sentinel)
    return df.where(cond)


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column (NULL and NaN left out), one small row per column.

    The medians are computed on the cluster; only one number per column reaches the
    driver, where it becomes a literal in the fill expression.
    """
    rows = exact_medians(df, columns).select("col_name", "median").collect()
    found = {r["col_name"]: r["median"] for r in rows}
    return {c: found.get(c) for c in columns}


def fill_with(columns: Sequence[str], medians: dict[str, float | None]):
    """Fill expressions: each column as a double with NULL/NaN replaced by its median."""
    return [F.coalesce(nan_to_null(c), F.lit(medians.get(c)).cast("double")).alias(c) for c in columns]


def impute_median(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus each of ``columns`` as a double, missing values set to the median."""
    medians = column_medians(df, columns)
    return df.select(*keep, *fill_with(columns, medians))


def log10_plus_one(c: str) -> F.Column:
    """log10(x + 1), NULL where x is NULL or x + 1 is not positive."""
    x = F.col(c).cast("double") + 1.0
    return F.when(x > 0, F.log10(x))
