"""Exact and approximate quantiles.

Exact medians are taken from value counts rather than from raw rows: rows are first
collapsed to (group, value, count) with map-side combining, then a distributed
running total (:func:`running_totals`) finds the values at the middle positions.
No task ever holds a whole column, even when the column is nearly unique.
Approximate quantiles use Spark's mergeable ``percentile_approx`` sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from .ranking import running_totals


def long_numeric(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, column): ``data_id``, ``col_name``, ``value`` as double (NaN as NULL)."""
    items = [
        F.struct(
            F.lit(i).cast("bigint").alias("data_id"),
            F.lit(c).alias("col_name"),
            nan_to_null(c).alias("value"),
        )
        for i, c in enumerate(columns)
    ]
    return df.select(*extra, F.explode(F.array(*items)).alias("_item")).select(*extra, "_item.*")


def medians_from_counts(counts: DataFrame, groups: Sequence[str], value: str = "value",
                        weight: str = "n") -> DataFrame:
    """Exact median per group from (groups, value, weight) rows; the middle pair is averaged.

    Returns (groups..., ``n_values``, ``median``); groups with no non-NULL value have no row.
    """
    present = counts.where(F.col(value).isNotNull() & (F.col(weight) > 0))
    ranked = running_totals(present, groups, [F.col(value).asc()], weight, total="_total").withColumnsRenamed(
        {f"{weight}_before": "_before", f"{weight}_total": "n_values"})
    k1 = F.floor((F.col("n_values") + 1) / 2)
    k2 = F.floor(F.col("n_values") / 2) + 1

    def covers(k):
        return (F.col("_before") < k) & (k <= F.col("_before") + F.col(weight))

    first, second = (F.max(F.when(covers(k), F.col(value))) for k in (k1, k2))
    return ranked.where(covers(k1) | covers(k2)).groupBy(*groups).agg(
        F.max("n_values").cast("bigint").alias("n_values"), ((first + second) / 2.0).alias("median"))


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact median of each listed numeric column (NaN as NULL): (data_id, col_name, n_values, median)."""
    long = long_numeric(df, columns)
    counts = long.groupBy("data_id", "col_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return medians_from_counts(counts, ["data_id", "col_name"])


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     rank_error: float, groups: Sequence[str] = ()) -> DataFrame:
    """``percentile_approx`` per column (and group) with accuracy chosen from ``rank_error``.

    Spark's sketch guarantees a rank error of at most n / accuracy; the accuracy is
    set to twice 1 / rank_error.  Returns (groups..., data_id, col_name, n, p, approx_value).
    """
    accuracy = int(max(2.0 / rank_error, 100))
    long = long_numeric(df, columns, extra=groups)
    agg = long.groupBy(*groups, "data_id", "col_name").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", list(probs), accuracy).alias("_qs"),
    )
    no_values = F.array_repeat(F.lit(None).cast("double"), len(probs))
    return agg.select(
        *groups, "data_id", "col_name", "n",
        F.posexplode(F.coalesce(F.col("_qs"), no_values)).alias("_i", "approx_value"),
    ).withColumn("p", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1)).drop("_i")
