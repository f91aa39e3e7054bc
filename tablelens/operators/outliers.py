"""Outliers by z-score and by median absolute deviation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .quantiles import long_numeric, medians_from_counts


def zscore_outlier_rows(df: DataFrame, columns: Sequence[str], keep: Sequence[str],
                        threshold: float = 3.0) -> DataFrame:
    """One row per (input row, column) whose |z| exceeds ``threshold``.

    Mean and sample deviation are one row per column, broadcast to the scan; the rows
    are never shuffled.  Returns (keep..., col_name, value, z).
    """
    long = long_numeric(df, columns, extra=keep)
    stats = long.groupBy("data_id").agg(F.avg("value").alias("_m"), F.stddev_samp("value").alias("_s"))
    z = F.try_divide(F.col("value") - F.col("_m"), F.col("_s"))
    return (
        long.join(F.broadcast(stats), "data_id")  # one row per listed column
        .where((F.col("_s") > 0) & F.col("value").isNotNull())
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > threshold)
        .select(*keep, "col_name", "value", "z")
    )


def mad_outliers(df: DataFrame, columns: Sequence[str], threshold: float = 3.5,
                 scale: float = 0.6745) -> DataFrame:
    """Median, median absolute deviation and the count of |scale (x - median) / MAD| > threshold.

    Both medians are exact and come from value counts (see :mod:`quantiles`).
    """
    long = long_numeric(df, columns)
    counts = checkpointed(long.where(F.col("value").isNotNull()).groupBy("data_id", "col_name", "value").agg(
        F.count(F.lit(1)).alias("n")))
    med = medians_from_counts(counts, ["data_id", "col_name"]).select("data_id", F.col("median").alias("_med"))
    dev = counts.join(F.broadcast(med), "data_id").select(
        "data_id", "col_name", F.abs(F.col("value") - F.col("_med")).alias("value"), "n")
    dev_counts = dev.groupBy("data_id", "col_name", "value").agg(F.sum("n").alias("n"))
    mad = medians_from_counts(dev_counts, ["data_id", "col_name"]).select("data_id", F.col("median").alias("_mad"))
    stats = med.join(mad, "data_id")
    score = F.try_divide(F.lit(scale) * (F.col("value") - F.col("_med")), F.col("_mad"))
    outl = counts.join(F.broadcast(stats), "data_id").groupBy("data_id").agg(
        F.coalesce(F.sum(F.when((F.col("_mad") > 0) & (F.abs(score) > threshold), F.col("n"))), F.lit(0))
        .cast("bigint").alias("outliers"))
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "data_id bigint, col_name string")
    return (
        names.join(stats, "data_id", "left").join(outl, "data_id", "left")
        .select("col_name", F.col("_med").alias("median_val"), F.col("_mad").alias("mad"),
                F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))
    )
