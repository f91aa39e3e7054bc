"""Variable selection: R-squared against a binary outcome, chi-square screens, logworth cuts.

Every screen reads the table once through an unpivot to (column, value, outcome)
counts.  Candidate cuts of a numeric column are scored from running class totals
over its sorted distinct values (:func:`running_totals`), so no task holds a whole
column and no pair of rows is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from ..functions.distributions import chi2_logworth
from ..session import checkpointed
from .ranking import running_totals
from .stattests import chi_square_from_cells, significance_label

# Largest number of outcome classes a screen accepts; an outcome is a label, not an id.
MAX_CLASSES = 1000


def outcome_classes(df: DataFrame, target: str) -> list[str]:
    """The distinct non-NULL outcome values, after checking that there are few of them."""
    rows = df.select(target).where(F.col(target).isNotNull()).distinct().limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"{target!r} has more than {MAX_CLASSES} values; it is not a class label")
    return sorted(r[0] for r in rows)


def typed_long(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = (), text: bool | str = True) -> DataFrame:
    """(extra..., data_id, col_name, is_text, num[, text]) per row and column.

    Numbers become doubles with NaN as NULL; ``text`` is the stored string, or for a
    number a text form that keeps distinct values distinct.  Pass ``text=False`` when
    only numbers are needed, or ``text="strings"`` to keep text for string columns only.
    """
    types = dict(df.dtypes)
    items = []
    for i, c in enumerate(columns):
        is_text = types[c] == "string"
        num = F.lit(None).cast("double") if is_text else nan_to_null(c)
        fields = [F.lit(i).cast("bigint").alias("data_id"), F.lit(c).alias("col_name"),
                  F.lit(is_text).alias("is_text"), num.alias("num")]
        if text == "strings":
            fields.append((F.col(c) if is_text else F.lit(None).cast("string")).alias("text"))
        elif text:
            shown = F.col(c) if is_text else F.when(num == 0, F.lit(0.0)).otherwise(num).cast("string")
            fields.append(shown.alias("text"))
        items.append(F.struct(*fields))
    return df.select(*extra, F.explode(F.array(*items)).alias("_i")).select(*extra, "_i.*")


def names_frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame(list(enumerate(columns)), "data_id bigint, col_name string")


def r_squared_screen(df: DataFrame, columns: Sequence[str], target: str, positive: str, negative: str,
                     min_r2: float) -> DataFrame:
    """Share of the 0/1 outcome's variance explained by each column.

    Numbers: squared correlation.  Strings: between-group over total sum of squares,
    each stored value a group.  Returns (col_name, n_used, r_squared, selected).
    """
    labelled = df.where(F.col(target).isin(positive, negative)).withColumn(
        "_label", (F.col(target) == positive).cast("double"))
    types = dict(df.dtypes)
    numeric = [(i, c) for i, c in enumerate(columns) if types[c] != "string"]
    strings = [c for c in columns if types[c] == "string"]
    # numbers: moments of (value, label) in one pass; the covariance form is stable
    aggs = []
    for i, c in numeric:
        v = nan_to_null(c)
        lab = F.when(v.isNotNull(), F.col("_label"))
        aggs += [F.count(v).alias(f"_n{i}"), F.covar_samp(v, lab).alias(f"_c{i}"),
                 F.var_samp(v).alias(f"_vx{i}"), F.var_samp(lab).alias(f"_vy{i}")]
    wide = labelled.agg(*aggs) if aggs else None
    num_items = [F.struct(F.lit(i).cast("bigint").alias("data_id"), F.col(f"_n{i}").cast("bigint").alias("_nu"),
                          F.when((F.col(f"_vx{i}") > 0) & (F.col(f"_vy{i}") > 0),
                                 F.try_divide(F.col(f"_c{i}") * F.col(f"_c{i}"),
                                              F.col(f"_vx{i}") * F.col(f"_vy{i}"))).alias("_r2"))
                 for i, _ in numeric]
    num = wide.select(F.explode(F.array(*num_items)).alias("_i")).select("_i.*") if numeric else None
    positions = {c: i for i, c in enumerate(columns)}
    txt = None
    if strings:
        long = typed_long(labelled, strings, extra=["_label"]).where(F.col("text").isNotNull()).withColumn(
            "data_id", F.element_at(F.array(*[F.lit(positions[c]).cast("bigint") for c in strings]),
                                    (F.col("data_id") + 1).cast("int")))
        cells = long.groupBy("data_id", "text").agg(F.count(F.lit(1)).alias("_n"), F.sum("_label").alias("_yes"))
        # strings: SSB / SST from per-value counts
        tot = cells.groupBy("data_id").agg(F.sum("_n").alias("_all_n"), F.sum("_yes").alias("_all_yes"))
        tj = cells.join(F.broadcast(tot), "data_id")  # one row per screened column
        p = F.col("_all_yes") / F.col("_all_n")
        ssb = tj.groupBy("data_id").agg(
            F.sum(F.col("_n") * (F.col("_yes") / F.col("_n") - p) ** 2).alias("_ssb"),
            F.first("_all_n").alias("_all_n"), F.first("_all_yes").alias("_all_yes"))
        sst = F.col("_all_n") * p * (1 - p)
        txt = ssb.select("data_id", F.col("_all_n").cast("bigint").alias("_nu"),
                         F.when(sst > 0, F.try_divide(F.col("_ssb"), sst)).alias("_r2"))
    parts = [x for x in (num, txt) if x is not None]
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return names_frame(df, columns).join(both, "data_id", "left").select(
        "col_name",
        F.coalesce("_nu", F.lit(0)).cast("bigint").alias("n_used"),
        F.col("_r2").alias("r_squared"),
        F.coalesce(F.col("_r2") >= F.lit(min_r2), F.lit(False)).alias("selected"),
    )


def value_chi_square_screen(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Chi-square of each column (each stored value a category) against the outcome."""
    long = typed_long(df.withColumn("_y", F.col(target)), columns, extra=["_y"], text="strings")
    # a category is a stored string or a number; NULL when the row has neither
    category = F.when(F.col("num").isNotNull() | F.col("text").isNotNull(), F.struct("num", "text"))
    cells = checkpointed(long.groupBy("data_id", category.alias("category"), "_y").agg(
        F.count(F.lit(1)).alias("n")))
    chi = chi_square_from_cells(cells, ["data_id"], "category", "_y")
    return names_frame(df, columns).join(chi, "data_id", "left").select(
        "col_name",
        F.coalesce("n_used", F.lit(0)).cast("bigint").alias("n_used"),
        "chi_square", F.col("df").cast("bigint").alias("df"), "p_value",
        significance_label(F.col("p_value")).alias("label"),
    )


def binned_chi_square_screen(df: DataFrame, columns: Sequence[str], target: str, bins: int = 10) -> DataFrame:
    """Chi-square of each numeric column cut into equal-width bins against the outcome."""
    used = df.where(F.col(target).isNotNull())
    ranges = used.agg(*[F.min(nan_to_null(c)).alias(f"_lo{i}") for i, c in enumerate(columns)],
                      *[F.max(nan_to_null(c)).alias(f"_hi{i}") for i, c in enumerate(columns)])
    rng = ranges.select(F.explode(F.array(*[
        F.struct(F.lit(i).cast("bigint").alias("data_id"), F.col(f"_lo{i}").alias("_lo"), F.col(f"_hi{i}").alias("_hi"))
        for i in range(len(columns))])).alias("_r")).select("_r.*")
    long = typed_long(used.withColumn("_y", F.col(target)), columns, extra=["_y"], text=False).where(
        F.col("num").isNotNull())
    width = F.col("_hi") - F.col("_lo")
    raw = F.floor(F.try_divide(F.lit(float(bins)) * (F.col("num") - F.col("_lo")), width))
    b = F.when(width > 0, F.least(raw, F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")
    # one row per screened column
    cells = checkpointed(long.join(F.broadcast(rng), "data_id").withColumn("_bin", b).groupBy(
        "data_id", "_bin", "_y").agg(F.count(F.lit(1)).alias("n")))
    chi = chi_square_from_cells(cells, ["data_id"], "_bin", "_y")
    return names_frame(df, columns).join(chi, "data_id", "left").select(
        "col_name", F.col("n_row_levels").cast("bigint").alias("n_bins"), "chi_square",
        F.col("df").cast("bigint").alias("df"), "p_value")


def cut_scores(cells: DataFrame, groups: Sequence[str], classes: Sequence[str], class_col: str = "_y",
               weight: str = "n") -> DataFrame:
    """Chi-square of every binary cut ``value <= c`` per group, from (groups, value, class, weight) cells.

    Candidates are each distinct value but the largest.  Returns (groups..., value,
    n_left, n_right, chi_square, n_classes); chi_square is NULL with fewer than two classes.
    """
    class_cols = [f"_c{i}" for i in range(len(classes))]
    wide = cells.groupBy(*groups, "value").agg(*[
        F.sum(F.when(F.col(class_col) == c, F.col(weight)).otherwise(F.lit(0))).alias(k)
        for c, k in zip(classes, class_cols)])
    ranked = running_totals(wide, groups, [F.col("value").asc()], class_cols, total="_total")
    left = {k: F.col(f"{k}_before") + F.col(k) for k in class_cols}
    n_left = sum((left[k] for k in class_cols), F.lit(0))
    n_all = sum((F.col(f"{k}_total") for k in class_cols), F.lit(0))
    n_right = n_all - n_left
    terms = F.lit(0.0)
    n_classes = F.lit(0)
    for k in class_cols:
        t = F.col(f"{k}_total").cast("double")
        lk = left[k].cast("double")
        rk = t - lk
        terms = terms + F.when(t > 0, lk * lk / (n_left * t) + rk * rk / (n_right * t)).otherwise(0.0)
        n_classes = n_classes + F.when(t > 0, 1).otherwise(0)
    chi = F.greatest(n_all.cast("double") * (terms - 1.0), F.lit(0.0))
    return ranked.where(n_right > 0).select(
        *groups, "value", n_left.cast("bigint").alias("n_left"), n_right.cast("bigint").alias("n_right"),
        F.when(n_classes >= 2, chi).alias("chi_square"), n_classes.alias("n_classes"))


def best_cuts(scores: DataFrame, groups: Sequence[str], tie_keys: Sequence[Column] = ()) -> DataFrame:
    """The cut with the largest chi-square per group; ties to ``tie_keys`` then the smaller value."""
    best = F.max_by(
        F.struct("value", "n_left", "n_right", "chi_square", "n_classes", *[k for k in tie_keys]),
        F.struct(F.col("chi_square"), *[-k for k in tie_keys], -F.col("value")))
    return scores.where(F.col("chi_square").isNotNull()).groupBy(*groups).agg(best.alias("_b")).select(
        *groups, "_b.*")


def split_logworth(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Best binary cut of each numeric column against the outcome, ranked by chi-square."""
    used = df.where(F.col(target).isNotNull())
    classes = outcome_classes(used, target)
    long = typed_long(used.withColumn("_y", F.col(target)), columns, extra=["_y"], text=False).where(
        F.col("num").isNotNull())
    cells = checkpointed(long.groupBy("data_id", F.col("num").alias("value"), "_y").agg(
        F.count(F.lit(1)).alias("n")))
    best = best_cuts(cut_scores(cells, ["data_id"], classes), ["data_id"])
    res = names_frame(df, columns).join(best, "data_id", "left")
    rank = F.row_number().over(Window.orderBy(F.col("chi_square").desc_nulls_last(), F.col("col_name")))
    # the ranking window sees one row per screened column
    return res.select(
        "col_name", F.col("value").alias("cut_value"), "n_left", "n_right", "chi_square",
        chi2_logworth(F.col("chi_square"), (F.col("n_classes") - 1).cast("double")).alias("logworth"),
    ).withColumn("rank", rank.cast("int"))


def _value_of(columns: Sequence[str], id_col: str) -> Column:
    """The row's value of the column whose position is in ``id_col``."""
    expr = None
    for i, c in enumerate(columns):
        expr = (F.when(F.col(id_col) == i, F.col(c).cast("double")) if expr is None
                else expr.when(F.col(id_col) == i, F.col(c).cast("double")))
    return expr


def logworth_tree(df: DataFrame, columns: Sequence[str], target: str, positive: str, negative: str,
                  max_depth: int = 3) -> DataFrame:
    """Grow a binary tree by the highest chi-square cut per node, level by level.

    Each level is one aggregation over the rows of the open nodes; rows carry their
    node id and are checkpointed per level, so lineage stays short.  Returns
    (node_id, depth, n_rows, n_yes, col_name, cut_value, chi_square).
    """
    spark = df.sparkSession
    ok = F.col(target).isin(positive, negative)
    for c in columns:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    rows = checkpointed(df.where(ok).select(
        F.lit(1).cast("bigint").alias("node_id"),
        F.when(F.col(target) == positive, F.lit(positive)).otherwise(F.lit(negative)).alias("_y"),
        *[F.col(c).cast("double").alias(c) for c in columns],
    ))
    levels = []
    for depth in range(max_depth + 1):
        stats = rows.groupBy("node_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count(F.when(F.col("_y") == positive, 1)).cast("bigint").alias("n_yes"),
        ).withColumn("depth", F.lit(depth).cast("int"))
        if depth == max_depth:
            levels.append(stats.select("node_id", "depth", "n_rows", "n_yes",
                                       F.lit(None).cast("string").alias("col_name"),
                                       F.lit(None).cast("double").alias("cut_value"),
                                       F.lit(None).cast("double").alias("chi_square")))
            break
        long = typed_long(rows, columns, extra=["node_id", "_y"], text=False)
        cells = long.groupBy("node_id", "data_id", F.col("num").alias("value"), "_y").agg(
            F.count(F.lit(1)).alias("n"))
        scores = cut_scores(cells, ["node_id", "data_id"], [negative, positive])
        best = best_cuts(scores, ["node_id"], tie_keys=[F.col("data_id")])
        best = checkpointed(best.where(F.col("chi_square") > 0))
        names = names_frame(df, columns)
        split = best.join(F.broadcast(names), "data_id").select(
            "node_id", "col_name", F.col("value").alias("cut_value"), "chi_square", "data_id")
        levels.append(stats.join(split.drop("data_id"), "node_id", "left").select(
            "node_id", "depth", "n_rows", "n_yes", "col_name", "cut_value", "chi_square"))
        # at most 2^depth open nodes: a small table
        routed = rows.join(F.broadcast(split.select("node_id", "data_id", "cut_value")), "node_id")
        child = F.when(_value_of(columns, "data_id") <= F.col("cut_value"), F.col("node_id") * 2).otherwise(
            F.col("node_id") * 2 + 1)
        rows = checkpointed(routed.withColumn("node_id", child.cast("bigint")).drop("data_id", "cut_value"))
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out
