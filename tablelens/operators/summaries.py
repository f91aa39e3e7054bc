"""Grouped summaries: rollups with a level column, pivots, ordered lists, rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_with_level(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                      level_col: str = "level") -> DataFrame:
    """``ROLLUP(keys)`` plus ``grouping_id`` as ``level``, so a subtotal is told from a NULL key."""
    return df.rollup(*keys).agg(*aggs, F.grouping_id(*keys).cast("int").alias(level_col))


def pivot_aggregate(df: DataFrame, group: str, pivot: str, values: Mapping[str, str],
                    agg: Column) -> DataFrame:
    """One row per ``group`` value and one column per listed ``pivot`` value.

    ``values`` maps stored pivot values to output column names; values not listed
    get no column, but their rows still give their group a row.  Passing the values
    avoids a separate job to discover them.
    """
    out = df.groupBy(group).pivot(pivot, list(values)).agg(agg)
    return out.select(group, *[F.col(f"`{v}`").alias(name) for v, name in values.items()])


def yes_rate(target: str, positive: str) -> Column:
    """Share of rows with ``target`` equal to ``positive`` among rows where it is not NULL."""
    return F.avg(F.when(F.col(target).isNotNull(), (F.col(target) == positive).cast("double")))


def sorted_list(df: DataFrame, group: str, item: str, sep: str = ",") -> DataFrame:
    """Per group, every non-NULL ``item`` joined with ``sep`` in binary order, repeats kept.

    Rows are first counted per (group, item), so only distinct items travel to the
    group's task; the text is rebuilt from the counts.
    """
    counts = df.where(F.col(item).isNotNull()).groupBy(group, item).agg(F.count(F.lit(1)).alias("_n"))
    lists = counts.groupBy(group).agg(F.sort_array(F.collect_list(F.struct(item, "_n"))).alias("_items"))
    text = F.array_join(
        F.flatten(F.transform("_items", lambda s: F.array_repeat(s[item], s["_n"].cast("int")))), sep)
    groups = df.select(group).distinct()
    return groups.join(lists.select(group, text.alias("_text")), groups[group].eqNullSafe(lists[group]), "left") \
        .select(groups[group], F.col("_text"))
