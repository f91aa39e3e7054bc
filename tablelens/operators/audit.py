"""Data-quality audits: one report row per audited column.

Every report reads its source once, however many columns it audits.  Rows are
unpivoted to (column, value[, target]) and collapsed to counts with map-side
combining; every statistic is then derived from those counts.  The counts are
checkpointed, so the source is not rescanned for each statistic, and they are
bounded by the number of distinct values rather than by the row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import UNKNOWN, nan_to_null
from ..session import checkpointed
from .quantiles import medians_from_counts
from .ranking import running_totals
from .stattests import chi_square_from_cells, significance_label

NUMERIC_AUDIT_SCHEMA = T.StructType([
    T.StructField("data_id", T.LongType()),
    T.StructField("col_name", T.StringType()),
    T.StructField("min_val", T.DoubleType()),
    T.StructField("max_val", T.DoubleType()),
    T.StructField("mean_val", T.DoubleType()),
    T.StructField("median_val", T.DoubleType()),
    T.StructField("unique_val", T.LongType()),
    T.StructField("outliers", T.LongType()),
    T.StructField("null_values", T.LongType()),
    T.StructField("chi_square_val", T.DoubleType()),
    T.StructField("z_score_max", T.DoubleType()),
    T.StructField("z_score_min", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("stat_significant", T.StringType()),
])

# Missing-value rules for numbers: a NULL always counts, and so does a value that
# breaks the column's rule.
MISSING_RULES = {
    "negative": lambda v: v < 0,
    "nonpositive": lambda v: v <= 0,
    "none": lambda v: F.lit(False),
}


def column_list(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """(data_id, col_name) for a list of audited columns, data_id being the 0-based position."""
    rows = [(i, c) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "data_id bigint, col_name string")


def numeric_cells(df: DataFrame, columns: Sequence[str], target: str,
                  rules: Mapping[str, str], default_rule: str, by: Sequence[str] = ()) -> DataFrame:
    """Counts per (by..., column, value, target value), with the column's missing flag, checkpointed."""
    items = []
    for i, c in enumerate(columns):
        v = nan_to_null(c)
        rule = MISSING_RULES[rules.get(c, default_rule)]
        items.append(F.struct(
            F.lit(i).cast("bigint").alias("data_id"),
            F.lit(c).alias("col_name"),
            v.alias("value"),
            (v.isNull() | F.coalesce(rule(v), F.lit(False))).alias("miss"),
        ))
    long = df.select(*by, F.col(target).alias("_y"), F.explode(F.array(*items)).alias("_i")).select(*by, "_y", "_i.*")
    cells = long.groupBy(*by, "data_id", "col_name", "value", "miss", "_y").agg(F.count(F.lit(1)).alias("n"))
    return checkpointed(cells)


def numeric_audit(df: DataFrame, columns: Sequence[str], target: str,
                  missing_rules: Mapping[str, str] | None = None,
                  default_rule: str = "negative", median_frame: DataFrame | None = None,
                  unique_frame: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Numeric audit report: range, centre, distinct and missing counts, z-scores, chi-square.

    ``missing_rules`` maps a column to ``negative`` (values below 0 are missing),
    ``nonpositive`` (values at most 0) or ``none``; other columns use ``default_rule``.
    ``median_frame`` / ``unique_frame`` (data_id, median_val / unique_val) replace
    the exact median and distinct count, e.g. with approximate ones.

    With ``by``, columns that are never NULL, every distinct combination of them gets a report of
    its own, computed from its own rows only.
    """
    keys = [*by, "data_id"]
    rules = dict(missing_rules or {})
    cells = numeric_cells(df, columns, target, rules, default_rule, by)
    vcounts = cells.groupBy(*keys, "value", "miss").agg(F.sum("n").alias("n"))
    base = vcounts.groupBy(*keys).agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("_nv"),
        F.min("value").alias("min_val"),
        F.max("value").alias("max_val"),
        F.try_divide(F.sum(F.col("value") * F.col("n")),
                     F.sum(F.when(F.col("value").isNotNull(), F.col("n")))).alias("mean_val"),
        F.count("value").cast("bigint").alias("unique_val"),
        F.coalesce(F.sum(F.when(F.col("miss"), F.col("n"))), F.lit(0)).cast("bigint").alias("null_values"),
    )
    # one row per audited column is small by construction; with groups Spark decides
    small = (lambda frame: frame) if by else F.broadcast
    m2 = vcounts.join(small(base.select(*keys, "mean_val", "_nv")), keys).groupBy(*keys).agg(
        F.sum(F.col("n") * (F.col("value") - F.col("mean_val")) ** 2).alias("_m2"))
    sd = base.join(m2, keys, "left").select(
        *keys, "mean_val",
        # rounding must not give a constant column a deviation
        F.when((F.col("_nv") >= 2) & (F.col("min_val") == F.col("max_val")), F.lit(0.0)).when(F.col("_nv") >= 2, F.sqrt(F.try_divide(F.col("_m2"), F.col("_nv") - 1))).alias("_sd"))
    z = F.try_divide(F.col("value") - F.col("mean_val"), F.col("_sd"))
    outl = vcounts.join(small(sd), keys).groupBy(*keys).agg(
        F.coalesce(F.sum(F.when((F.col("_sd") > 0) & (F.abs(z) > 3), F.col("n"))), F.lit(0))
        .cast("bigint").alias("outliers"))
    if median_frame is None:
        med = medians_from_counts(vcounts, keys).select(*keys, F.col("median").alias("median_val"))
    else:
        med = median_frame
    chi = chi_square_from_cells(cells, keys, "value", "_y").select(
        *keys, F.col("chi_square").alias("chi_square_val"), "p_value")
    listed = cells.select(*keys, "col_name").distinct() if by else column_list(df.sparkSession, columns)
    report = (
        listed
        .join(base.drop("mean_val", "_nv") if unique_frame is None
              else base.drop("mean_val", "_nv", "unique_val").join(unique_frame, keys, "left"),
              keys, "left")
        .join(sd, keys, "left")
        .join(outl, keys, "left")
        .join(med, keys, "left")
        .join(chi, keys, "left")
    )
    sd_ok = F.col("_sd") > 0
    report = report.select(
        *keys, "col_name", "min_val", "max_val", "mean_val", "median_val",
        F.coalesce(F.col("unique_val"), F.lit(0)).cast("bigint").alias("unique_val"),
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
        F.coalesce(F.col("null_values"), F.lit(0)).cast("bigint").alias("null_values"),
        "chi_square_val",
        F.when(sd_ok, F.try_divide(F.col("max_val") - F.col("mean_val"), F.col("_sd"))).alias("z_score_max"),
        F.when(sd_ok, F.try_divide(F.col("min_val") - F.col("mean_val"), F.col("_sd"))).alias("z_score_min"),
        "p_value",
        significance_label(F.col("p_value")).alias("stat_significant"),
    )
    return report


def string_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, stored value) for string columns: (data_id, col_name, value, n)."""
    items = [
        F.struct(F.lit(i).cast("bigint").alias("data_id"), F.lit(c).alias("col_name"),
                 F.col(c).cast("string").alias("value"))
        for i, c in enumerate(columns)
    ]
    long = df.select(F.explode(F.array(*items)).alias("_i")).select("_i.*")
    return long.groupBy("data_id", "col_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def categorical_audit(df: DataFrame, columns: Sequence[str], sentinel: str = UNKNOWN) -> DataFrame:
    """Categorical audit: distinct values, most frequent value and missing count per column.

    Values compare exactly as stored.  The mode breaks ties towards the smallest value
    in binary order; the sentinel counts as missing but stays a value.
    """
    counts = string_counts(df, columns)
    present = counts.where(F.col("value").isNotNull())
    per = present.groupBy("data_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("unique_val"),
        F.min_by("value", F.struct((-F.col("n")).alias("a"), F.col("value").alias("b"))).alias("mode_val"),
    )
    missing = counts.groupBy("data_id").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull() | (F.col("value") == sentinel), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("null_val"))
    return (
        column_list(df.sparkSession, columns)
        .join(per, "data_id", "left")
        .join(missing, "data_id", "left")
        .select("data_id", "col_name",
                F.coalesce("unique_val", F.lit(0)).cast("bigint").alias("unique_val"),
                "mode_val",
                F.coalesce("null_val", F.lit(0)).cast("bigint").alias("null_val"))
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per stored value of each column (NULL a value) and the value's share of all rows."""
    counts = string_counts(df, columns)
    totals = counts.groupBy("data_id").agg(F.sum("n").alias("_total"))
    return counts.join(F.broadcast(totals), "data_id").select(  # one row per listed column
        "col_name", "value", F.col("n").alias("n_rows"), F.try_divide(F.col("n"), F.col("_total")).alias("share"))


def distribution_gaps(df: DataFrame, columns: Sequence[str], in_second: Column) -> DataFrame:
    """How far each column's values differ between the rows where ``in_second`` is false and true.

    Returns (col_name, n_first, n_second, distance).  NULL and NaN are left out.  For numbers the
    distance is the largest gap between the two cumulative distributions, for strings half the sum
    of the gaps between the shares of each value; NULL when a side has no values.  The source is
    read once, and both distances come from running totals over distinct values.
    """
    types = dict(df.dtypes)
    items = [F.struct(F.lit(c).alias("col_name"), F.lit(types[c] == "string").alias("is_text"),
                      (F.lit(None).cast("double") if types[c] == "string" else nan_to_null(c)).alias("number"),
                      (F.col(c) if types[c] == "string" else F.lit(None).cast("string")).alias("text")) for c in columns]
    long = df.select(in_second.alias("_second"), F.explode(F.array(*items)).alias("_i")).select("_second", "_i.*")
    counts = long.where("number is not null or text is not null").groupBy("col_name", "is_text", "number", "text").agg(
        F.count(F.when(~F.col("_second"), 1)).alias("first"), F.count(F.when(F.col("_second"), 1)).alias("second"))
    run = running_totals(counts, ["col_name"], ["number", "text"], ["first", "second"], total="_total")
    share = lambda side, value: F.try_divide(value, F.col(f"{side}_total"))
    up_to = F.abs(share("first", F.col("first_before") + F.col("first")) - share("second", F.col("second_before") + F.col("second")))
    each = F.abs(share("first", F.col("first")) - share("second", F.col("second")))
    per = run.groupBy("col_name").agg(F.sum("first").alias("n_first"), F.sum("second").alias("n_second"),
                                      F.when(F.first("is_text"), F.sum(each) / 2).otherwise(F.max(up_to)).alias("distance"))
    return column_list(df.sparkSession, columns).join(per, "col_name", "left").select(
        "col_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_first", "n_second")], "distance")


def frequency_extremes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most and least frequent non-NULL value per column, ties to the smallest value."""
    counts = string_counts(df, columns).where(F.col("value").isNotNull())
    per = counts.groupBy("data_id").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("a"), F.col("value").alias("b"))).alias("most_value"),
        F.max("n").alias("most_rows"),
        F.min_by("value", F.struct(F.col("n").alias("a"), F.col("value").alias("b"))).alias("least_value"),
        F.min("n").alias("least_rows"),
    )
    return column_list(df.sparkSession, columns).join(per, "data_id", "left").select(
        "col_name", "most_value",
        F.coalesce("most_rows", F.lit(0)).cast("bigint").alias("most_rows"),
        "least_value",
        F.coalesce("least_rows", F.lit(0)).cast("bigint").alias("least_rows"),
    )


def _profile_text(field: T.StructField) -> Column:
    """A text form of a value that keeps distinct values distinct (NaN one value, 0.0 = -0.0)."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def _profile_number(field: T.StructField) -> Column | None:
    """A whole number that stands for a value, for types in which every value is one; None for others."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(c)
    return c.cast("bigint") if isinstance(field.dataType, T.IntegralType) else None


def column_profile(df: DataFrame, sentinel: str = UNKNOWN) -> DataFrame:
    """Per-column NULL, NaN, sentinel and distinct counts for every column, from one scan.

    Tasks hold the distinct values of their rows.  Ids and times are most of these, so they are kept
    as numbers, which take less room than text.
    """
    fields = df.schema.fields
    items = []
    for i, f in enumerate(fields):
        number = _profile_number(f)
        items.append(F.struct(
            F.lit(i).alias("position"),
            (F.lit(None).cast("bigint") if number is None else number).alias("number"),
            (_profile_text(f) if number is None else F.lit(None).cast("string")).alias("text"),
        ))
    long = df.select(F.explode(F.array(*items)).alias("_i")).select("_i.*")
    of_type = lambda *types: F.col("position").isin([i for i, f in enumerate(fields) if isinstance(f.dataType, types)])
    counts = long.groupBy("position", "number", "text").agg(F.count(F.lit(1)).alias("n")).select(
        "position", "n", (F.col("number").isNotNull() | F.col("text").isNotNull()).alias("present"),
        (of_type(T.DoubleType, T.FloatType) & (F.col("text") == "NaN")).alias("nan"),
        (of_type(T.StringType) & (F.col("text") == sentinel)).alias("unknown"))
    per = counts.groupBy("position").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(~F.col("present"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("nan"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_nan"),
        F.coalesce(F.sum(F.when(F.col("unknown"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_unknown"),
        F.count(F.when(F.col("present"), 1)).cast("bigint").alias("n_distinct"),
    )
    names = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(fields)],
        "position bigint, col_name string, data_type string")
    return names.join(per, "position", "left").select(
        "position", "col_name", "data_type",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ["n_rows", "n_null", "n_nan", "n_unknown", "n_distinct"]],
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], rsd: float = 0.01,
                           nan_as_null: bool = False) -> DataFrame:
    """HyperLogLog++ distinct-count estimate per column: (data_id, col_name, approx_distinct).

    Values are unpivoted to a distinct-preserving text form (one NaN, one zero, full
    timestamp precision) and sketched per column.  One sketch per group keeps the
    aggregation buffer small enough for generated code, and the sketches are merged
    map-side, so the estimate does not depend on row order or partitioning.
    """
    fields = {f.name: f for f in df.schema.fields}
    items = []
    for i, c in enumerate(columns):
        text = _profile_text(fields[c])
        if nan_as_null and isinstance(fields[c].dataType, (T.DoubleType, T.FloatType)):
            text = F.when(F.isnan(F.col(c)), F.lit(None).cast("string")).otherwise(text)
        items.append(F.struct(F.lit(i).cast("bigint").alias("data_id"), text.alias("value")))
    long = df.select(F.explode(F.array(*items)).alias("_i")).select("_i.*")
    per = long.groupBy("data_id").agg(F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"))
    return column_list(df.sparkSession, columns).join(per, "data_id", "left").select(
        "data_id", "col_name", F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"))
