"""Statistical tests as distributed aggregations: one-sample t, one-way ANOVA, chi-square.

Each test is reduced to small sufficient statistics with map-side combining
(counts, means, within-level variances, contingency cells), so the shuffle carries
one row per level or cell, never the input rows.  Tail probabilities come from
:mod:`tablelens.functions.distributions`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import null_safe_on
from ..functions.distributions import chi2_upper_tail, f_upper_tail, t_two_sided


def one_sample_t_test(df: DataFrame, value: str, mu: float) -> DataFrame:
    """Mean of ``value`` against ``mu``: n, group_mean, t_observed, two_sided_p_value.

    t and p are NULL when there are fewer than two values or they do not vary.
    """
    s = df.agg(
        F.count(value).cast("bigint").alias("n"),
        F.avg(F.col(value).cast("double")).alias("group_mean"),
        F.stddev_samp(F.col(value).cast("double")).alias("_s"),
    )
    ok = (F.col("n") >= 2) & (F.col("_s") > 0)
    t = F.try_divide(F.col("group_mean") - F.lit(float(mu)), F.col("_s") / F.sqrt(F.col("n").cast("double")))
    s = s.withColumn("t_observed", F.when(ok, t))
    return s.select(
        "n", "group_mean", "t_observed",
        t_two_sided(F.col("t_observed"), (F.col("n") - 1).cast("double")).alias("two_sided_p_value"),
    )


def one_way_anova(df: DataFrame, factor: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """One-way analysis of variance of ``value`` across levels of ``factor``, per ``by`` group.

    Returns (by..., n, k, df_between, df_within, f_ratio, p_value).  f_ratio and p_value
    are NULL when a degree of freedom is below 1 or the within-level sum of squares is 0.
    """
    if not by:
        # one group for the whole table, so every join below is an equi-join on it
        res = one_way_anova(df.withColumn("_all", F.lit(0)), factor, value, ["_all"])
        return res.drop("_all")
    used = df.where(F.col(factor).isNotNull() & F.col(value).isNotNull())
    x = F.col(value).cast("double")
    levels = used.groupBy(*by, factor).agg(
        F.count(F.lit(1)).alias("_ni"), F.avg(x).alias("_mi"), F.var_pop(x).alias("_vi")
    )
    grand = levels.groupBy(*by).agg(
        F.sum("_ni").cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("k"),
        F.try_divide(F.sum(F.col("_ni") * F.col("_mi")), F.sum("_ni")).alias("_grand"),
        F.sum(F.col("_ni") * F.col("_vi")).alias("_ssw"),
    )
    lj = levels.alias("l").join(grand.alias("g"), null_safe_on(levels, grand, by)).select("l.*", "g._grand")
    ssb = lj.groupBy(*by).agg(F.sum(F.col("_ni") * (F.col("_mi") - F.col("_grand")) ** 2).alias("_ssb"))
    res = grand.alias("g").join(ssb.alias("s"), null_safe_on(grand, ssb, by)).select("g.*", "s._ssb")
    res = res.withColumn("df_between", (F.col("k") - 1).cast("bigint")).withColumn(
        "df_within", (F.col("n") - F.col("k")).cast("bigint"))
    ok = (F.col("df_between") >= 1) & (F.col("df_within") >= 1) & (F.col("_ssw") > 0)
    f = F.try_divide(F.try_divide(F.col("_ssb"), F.col("df_between")),
                     F.try_divide(F.col("_ssw"), F.col("df_within")))
    res = res.withColumn("f_ratio", F.when(ok, f))
    res = res.withColumn(
        "p_value",
        F.when(ok, f_upper_tail(F.col("f_ratio"), F.col("df_between").cast("double"),
                                F.col("df_within").cast("double"))),
    )
    return res.select(*by, "n", "k", "df_between", "df_within", "f_ratio", "p_value")


def chi_square_from_cells(cells: DataFrame, groups: Sequence[str], row_key: str, col_key: str,
                          weight: str = "n") -> DataFrame:
    """Pearson's uncorrected chi-square per group from contingency cells (groups, row, col, weight).

    Uses chi2 = N * (sum O^2 / (R C) - 1), which counts the empty cells without
    materialising them.  Cells with a NULL row or column key are ignored.
    Returns (groups..., n_used, n_rows_levels, n_col_levels, chi_square, df, p_value);
    chi_square and p_value are NULL when df is 0.
    """
    if not groups:
        res = chi_square_from_cells(cells.withColumn("_all", F.lit(0)), ["_all"], row_key, col_key, weight)
        return res.drop("_all")
    used = cells.where(F.col(row_key).isNotNull() & F.col(col_key).isNotNull() & (F.col(weight) > 0))
    row_win = Window.partitionBy(*groups, row_key)
    with_r = used.withColumn("_R", F.sum(weight).over(row_win)).withColumn(
        "_first", F.row_number().over(row_win.orderBy(col_key)) == 1)
    col_m = used.groupBy(*groups, col_key).agg(F.sum(weight).alias("_C"))
    cond = null_safe_on(with_r, col_m, groups) & (with_r[col_key] == col_m[col_key])
    j = with_r.alias("a").join(col_m.alias("b"), cond).select("a.*", "b._C")
    o = F.col(weight).cast("double")
    per = j.groupBy(*groups).agg(
        F.sum(weight).cast("bigint").alias("n_used"),
        F.sum(o * o / (F.col("_R").cast("double") * F.col("_C").cast("double"))).alias("_s"),
        F.sum(F.col("_first").cast("int")).cast("bigint").alias("n_row_levels"),
    )
    ncol = col_m.groupBy(*groups).agg(F.count(F.lit(1)).cast("bigint").alias("n_col_levels"))
    per = per.alias("p").join(ncol.alias("c"), null_safe_on(per, ncol, groups)).select(
        "p.*", "c.n_col_levels")
    dof = ((F.col("n_row_levels") - 1) * (F.col("n_col_levels") - 1)).cast("bigint")
    per = per.withColumn("df", dof)
    stat = F.greatest(F.col("n_used").cast("double") * (F.col("_s") - 1.0), F.lit(0.0))
    per = per.withColumn("chi_square", F.when(F.col("df") > 0, stat))
    per = per.withColumn("p_value", chi2_upper_tail(F.col("chi_square"), F.col("df").cast("double")))
    return per.drop("_s")


def significance_label(p) -> "F.Column":
    """'Statistically Significant' below 0.001, 'NOT Statistically Significant' otherwise, NULL with p."""
    return (F.when(p < 0.001, F.lit("Statistically Significant"))
            .when(p >= 0.001, F.lit("NOT Statistically Significant")))
