"""Audit jobs over the marketing contacts table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from ..operators import audit
from ..sources.store import publish
from ..sources.tables import (CONTACT_CATEGORICAL, CONTACT_MISSING_RULES, CONTACT_NUMERIC,
                              CONTACT_TARGET, read_table)
from .contact_rows import current_contacts


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_contacts")


def contact_numeric_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric audit of the ten contact measures against the outcome, published as a report."""
    report = audit.numeric_audit(contacts(spark, data_dir), CONTACT_NUMERIC, CONTACT_TARGET,
                                 CONTACT_MISSING_RULES, default_rule="negative")
    return publish(report, "contact_numeric_audit", partitions=1, source=data_dir)


def utc_day(at: str) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / 86_400_000_000).cast("int"))


def contact_numeric_audit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric audit of each calendar month of the calls by itself, published as a report."""
    rows = contacts(spark, data_dir).withColumn("contact_month", F.trunc(utc_day("contact_ts"), "month"))
    report = audit.numeric_audit(rows, CONTACT_NUMERIC, CONTACT_TARGET, CONTACT_MISSING_RULES, default_rule="negative",
                                 by=["contact_month"])
    return publish(report, "contact_numeric_audit_by_month", partitions=1, source=data_dir)


def contact_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the contacts with a pending outcome differ from the others in each model input."""
    from ..sources.tables import CONTACT_INPUTS

    current = current_contacts(contacts(spark, data_dir))
    gaps = audit.distribution_gaps(current, CONTACT_INPUTS, F.col(CONTACT_TARGET).isNull())
    return gaps.withColumnsRenamed({"n_first": "n_known", "n_second": "n_pending"})


def contact_categorical_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical audit of the eleven contact categories, the outcome included."""
    report = audit.categorical_audit(contacts(spark, data_dir), CONTACT_CATEGORICAL)
    return publish(report, "contact_categorical_audit", partitions=1, source=data_dir)


def contact_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of all rows for every stored value of the contact categories."""
    return audit.value_frequencies(contacts(spark, data_dir), CONTACT_CATEGORICAL)


def contact_frequency_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most and least frequent value of each contact category."""
    return audit.frequency_extremes(contacts(spark, data_dir), CONTACT_CATEGORICAL)


def contact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN, sentinel and distinct counts for every contact column."""
    return audit.column_profile(contacts(spark, data_dir))


def contact_exploration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks made before auditing: counts of marital values, non-positive counts, age range."""
    from ..operators.quantiles import exact_medians

    df = contacts(spark, data_dir).select("marital", "duration", "previous", "age")
    counts = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count("marital").cast("bigint").alias("n_marital"),
        F.count(F.when(F.col("marital") == "married", 1)).cast("bigint").alias("n_married"),
        F.count(F.when(F.col("marital") == "unknown", 1)).cast("bigint").alias("n_marital_unknown"),
        F.count_distinct("marital").cast("bigint").alias("distinct_marital"),
        F.max("marital").alias("max_marital"),
        F.count(F.when(F.col("duration") <= 0, 1)).cast("bigint").alias("n_duration_nonpositive"),
        F.count(F.when(F.col("previous") <= 0, 1)).cast("bigint").alias("n_previous_nonpositive"),
        F.max("age").alias("max_age"),
        F.min("age").alias("min_age"),
        F.lit(0).alias("_k"),
    )
    med = exact_medians(df, ["age"]).select(F.lit(0).alias("_k"), F.col("median").alias("median_age"))
    # both sides hold exactly one row
    return counts.join(med, "_k", "left").drop("_k")


def contact_approx_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each contact measure from a mergeable sketch, within 1% of rank."""
    from ..operators.quantiles import approx_quantiles

    q = approx_quantiles(contacts(spark, data_dir), CONTACT_NUMERIC, [0.5], rank_error=0.002)
    return q.select("col_name", F.col("n").cast("bigint").alias("n"), F.col("approx_value").alias("approx_median"))


def contact_approx_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of each contact measure from a mergeable sketch, within 0.5% of rank."""
    from ..operators.quantiles import approx_quantiles

    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    q = approx_quantiles(contacts(spark, data_dir), CONTACT_NUMERIC, probs, rank_error=0.001)
    return q.select("col_name", "p", "approx_value")


def contact_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct values of every contact column."""
    df = contacts(spark, data_dir)
    return audit.approx_distinct_counts(df, df.columns, rsd=0.01).select("col_name", "approx_distinct")


def contact_approx_numeric_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric audit with a sketch median and a HyperLogLog distinct count.

    The sketches are mergeable, so only sketches travel through the shuffle.
    """
    df = contacts(spark, data_dir)
    medians = df.agg(*[F.percentile_approx(nan_to_null(c), 0.5, 1000).alias(f"_m{i}")
                       for i, c in enumerate(CONTACT_NUMERIC)])
    med = medians.select(F.explode(F.array(*[
        F.struct(F.lit(i).cast("bigint").alias("data_id"), F.col(f"_m{i}").alias("median_val"))
        for i in range(len(CONTACT_NUMERIC))])).alias("_i")).select("_i.*")
    uniq = audit.approx_distinct_counts(df, CONTACT_NUMERIC, rsd=0.01, nan_as_null=True).select(
        "data_id", F.col("approx_distinct").cast("bigint").alias("unique_val"))
    report = audit.numeric_audit(df, CONTACT_NUMERIC, CONTACT_TARGET, CONTACT_MISSING_RULES,
                                 default_rule="negative", median_frame=med, unique_frame=uniq)
    return publish(report, "contact_approx_numeric_audit", partitions=1, source=data_dir)


def contact_zscore_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact rows whose duration, campaign or age lies beyond three standard deviations."""
    from ..operators.outliers import zscore_outlier_rows

    df = contacts(spark, data_dir)
    return zscore_outlier_rows(df, ["duration", "campaign", "age"], keep=["contact_id", "loaded_ts"])


def contact_mad_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outliers of each contact measure by median absolute deviation."""
    from ..operators.outliers import mad_outliers

    return mad_outliers(contacts(spark, data_dir), CONTACT_NUMERIC)


def contact_chi_square_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square of each contact measure, cut into ten equal-width bins, against the outcome."""
    from ..operators.selection import binned_chi_square_screen

    return binned_chi_square_screen(contacts(spark, data_dir), CONTACT_NUMERIC, CONTACT_TARGET, bins=10)


def contact_significance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square of every contact input against the outcome, labelled at 0.001."""
    from ..operators.selection import value_chi_square_screen
    from ..sources.tables import CONTACT_INPUTS

    return value_chi_square_screen(contacts(spark, data_dir), CONTACT_INPUTS, CONTACT_TARGET)


def contact_r_squared_selection(spark: SparkSession, data_dir: str, min_r2: float = 0.01) -> DataFrame:
    """Share of outcome variance each contact input explains; inputs at or above min_r2 are selected."""
    from ..operators.selection import r_squared_screen
    from ..sources.tables import CONTACT_INPUTS

    return r_squared_screen(contacts(spark, data_dir), CONTACT_INPUTS, CONTACT_TARGET, "yes", "no", min_r2)


def contact_split_logworth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best binary cut of each contact measure against the outcome, ranked by logworth."""
    from ..operators.selection import split_logworth

    return split_logworth(contacts(spark, data_dir), CONTACT_NUMERIC, CONTACT_TARGET)


def contact_logworth_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A depth-three outcome tree grown by the highest-logworth cut on the contact measures."""
    from ..operators.selection import logworth_tree

    return logworth_tree(contacts(spark, data_dir), CONTACT_NUMERIC, CONTACT_TARGET, "yes", "no", max_depth=3)
