"""Keys and repeated rows: latest version per key, primary-key checks, duplicates, ids.

All of these are aggregations with map-side combining, so a key or a repeated row
that holds a large share of the table is pre-aggregated before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from .ranking import global_positions

# A task sorts its whole partition, so partitions must not grow with the table.
PARTITION_ROWS = 1_000_000


def parts_for(df: DataFrame, rows: int = PARTITION_ROWS) -> int:
    """How many partitions ``df`` needs to hold about ``rows`` rows in each, at least the session's number."""
    return max(shuffle_partitions(df.sparkSession), math.ceil(df.count() / rows))


def dealt_by_key(df: DataFrame, key: str, rows: int = PARTITION_ROWS) -> DataFrame:
    """``df`` with the rows of a ``key`` together, in partitions of about ``rows`` rows.

    Windows and groups over ``key`` then need no shuffle of their own.  The rows are counted first,
    which is cheap for a stored table.  A table that fits one such partition is left for Spark to deal.
    A larger one is dealt here even if the session has partitions enough: ahead of a shuffle of its own,
    a window that keeps first rows sorts each piece of the input, which can hold millions of rows.
    """
    n_rows = df.count()
    if n_rows <= rows:
        return df
    parts = math.ceil(n_rows / rows)
    return df.repartition(parts, key) if parts > shuffle_partitions(df.sparkSession) else df.repartition(key)


def latest_per_key(df: DataFrame, key: str, arrival: str, prefer_present: str | None = None) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``arrival``.

    Among rows tied on arrival, one whose ``prefer_present`` column is not NULL wins;
    remaining ties go to the smallest row by the other columns in table order, NULLs
    first.  The winner is a total order over rows, so merging batches in any grouping
    gives the same result and re-applying a batch changes nothing.

    A key holds only its few versions, so the window over it is small; one shuffle on
    the key and one sort pick the winners.
    """
    versions = Window.partitionBy(key).orderBy(F.col(arrival).desc(), *_preference(df, key, arrival, prefer_present))
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_version", F.row_number().over(versions))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def _preference(df: DataFrame, key: str, arrival: str, prefer_present: str | None) -> list[Column]:
    """The order of rows that are tied on arrival, the winner first."""
    others = [F.col(c).asc_nulls_first() for c in df.columns if c not in (key, arrival)]
    return ([F.col(prefer_present).isNull().asc()] if prefer_present else []) + others


def versions_per_key(df: DataFrame, key: str, arrival: str, prefer_present: str | None = None,
                     until: str = "until") -> DataFrame:
    """Everything that :func:`latest_per_key` has returned over time: one row per non-NULL ``key`` and arrival.

    ``until`` is the arrival that replaced the row, NULL if it is still the latest.
    """
    tied = Window.partitionBy(key, arrival).orderBy(*_preference(df, key, arrival, prefer_present))
    return (
        df.where(F.col(key).isNotNull())
        .repartition(parts_for(df), key)
        .withColumn("_version", F.row_number().over(tied))
        .where(F.col("_version") == 1)
        .drop("_version")
        .withColumn(until, F.lead(arrival).over(Window.partitionBy(key).orderBy(arrival)))
    )


def latest_per_key_sql(relation: str, columns: Sequence[str], key: str, arrival: str, prefer_present: str, parts: int) -> str:
    """The rule of :func:`latest_per_key` as a SELECT over ``relation`` (SQL text), for use in views.

    The rows are dealt into ``parts`` partitions (see :func:`parts_for`).
    """
    rest = ", ".join(f"`{c}` ASC NULLS FIRST" for c in columns if c not in (key, arrival))
    return (f"SELECT * EXCEPT (_version) FROM (SELECT *, row_number() OVER (PARTITION BY `{key}` ORDER BY `{arrival}` DESC, "
            f"`{prefer_present}` IS NULL, {rest}) AS _version FROM "
            f"(SELECT /*+ REPARTITION({parts}, `{key}`) */ * FROM {relation} WHERE `{key}` IS NOT NULL)) WHERE _version = 1")


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values held by two or more rows, plus the NULL key if present.

    Returns (key, n_rows, n_distinct_rows, is_null); distinct rows treat NULL as equal
    to NULL and NaN as equal to NaN, as grouping does.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
    )
    return per_key.where((F.col("n_rows") >= 2) | F.col(key).isNull()).select(
        key, "n_rows", "n_distinct_rows", F.col(key).isNull().alias("is_null"))


def repeated_rows(df: DataFrame, count_col: str = "n_copies") -> DataFrame:
    """Each complete row that occurs two or more times, with its number of copies."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
        .where(F.col(count_col) >= 2)
    )


def add_sequence_ids(df: DataFrame, order: Sequence[str | Column], id_col: str = "id",
                     start: int = 1, step: int = 1) -> DataFrame:
    """Number rows ``start, start + step, ...`` in ``order`` over the whole table, in parallel."""
    ranked = global_positions(df, order, "_pos")
    ids = (F.lit(start) + F.lit(step) * (F.col("_pos") - 1)).cast("bigint")
    return ranked.select(ids.alias(id_col), *df.columns)


def check_key(df: DataFrame, key: str) -> None:
    """Raise unless ``key`` is never NULL and never repeated."""
    bad = key_violations(df.select(key), key).limit(1).count()
    if bad:
        raise ValueError(f"column {key!r} is not a valid key: it has NULL or repeated values")
