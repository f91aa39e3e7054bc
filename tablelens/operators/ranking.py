"""Distributed ranking: global positions, positions within groups, running totals, top-k.

Spark's window functions put a whole window partition in one task, and a window
with no ``partitionBy`` puts the whole table in one task.  The operators here keep
every step parallel whatever the group sizes:

1. Range-partition on the groups and order keys and sort within partitions.  A group
   that holds a third of the table still spreads over many partitions, because the
   range boundaries are taken inside it.
2. Checkpoint that frame to the shared checkpoint folder.  Range boundaries are
   sampled; the checkpoint fixes them so that every later branch sees the same
   partitions, and it cuts the lineage so a lost executor does not re-sample.
3. Take plain windows inside (partition, group).  Only the first and the last group of
   a partition can reach into others, so what they carry over is a table of at most two
   rows per partition, which is broadcast whatever the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ..functions.columns import col_of
from ..session import checkpointed, shuffle_partitions


def _in_order(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """``df`` sorted by ``keys`` over range partitions: ``_pid`` numbers these, ``_mid`` orders the rows."""
    return checkpointed(
        df.repartitionByRange(shuffle_partitions(df.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )


def global_positions(df: DataFrame, order: Sequence[str | Column], pos_col: str = "_pos",
                     total_col: str | None = None) -> DataFrame:
    """Add ``pos_col`` = 1..N over the whole table in ``order``, without a single-partition step.

    Rows tied on every order key get consecutive positions in an unspecified order.
    With ``total_col`` the row count N is added as well.
    """
    ranged = _in_order(df, [col_of(c) for c in order])
    per_part = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_part.select(
        "_pid", "_m0",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(everything).alias("_all_rows"),
    )
    # one row per range partition: bounded by the partition count, not by the data
    out = (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(pos_col, (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_m0", "_off")
    )
    if total_col:
        return out.withColumn(total_col, F.col("_all_rows").cast("bigint")).drop("_all_rows")
    return out.drop("_all_rows")


def ntile_from_position(pos: Column, n: Column, k: int) -> Column:
    """Band 1..k for position ``pos`` of ``n`` rows; the first ``n % k`` bands hold one more row."""
    q = F.floor(n / k)
    m = n - q * k
    big = m * (q + 1)
    band = F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1).otherwise(
        m + F.floor((pos - 1 - big) / F.greatest(q, F.lit(1))) + 1
    )
    return band.cast("int")


def global_ntile(df: DataFrame, order: Sequence[str | Column], k: int, out_col: str) -> DataFrame:
    """``ntile(k)`` over the whole table, computed without moving the table into one task."""
    ranked = global_positions(df, order, "_pos", total_col="_total")
    return (
        ranked.withColumn(out_col, ntile_from_position(F.col("_pos"), F.col("_total"), k))
        .drop("_pos", "_total")
    )


def _along_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column],
                  weights: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """``df`` with what each row's group holds around it, NULL being a group.

    Per weight w, ``_before_<w>`` sums the earlier rows of the group and ``_all_<w>`` all of them;
    ``_next`` is a struct of the ``carry`` columns of the following row, NULL on the last.
    """
    rows = _in_order(df, [F.col(g).asc_nulls_first() for g in groups] + [col_of(c) for c in order])
    held = F.struct(F.lit(True).alias("_row"), *carry)

    def total(column: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    parts = rows.groupBy("_pid", *groups).agg(*[F.sum(w).alias(w) for w in weights], F.min_by(held, "_mid").alias("_first"))
    across = Window.partitionBy(*groups)
    earlier = across.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # Groups that reach over a partition's edge: at most two per partition.
    reaching = parts.select(
        F.col("_pid").alias("_at"), *[F.col(g).alias(f"_of_{g}") for g in groups],
        *[total(w, earlier).alias(f"_earlier_{w}") for w in weights],
        *[total(w, across).alias(f"_whole_{w}") for w in weights],
        F.lead("_first").over(across.orderBy("_pid")).alias("_later"),
        F.count(F.lit(1)).over(across).alias("_parts")).where("_parts > 1")

    inside = Window.partitionBy("_pid", *groups)
    before = inside.orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.select(
        "*", *[total(w, before).alias(f"_before_{w}") for w in weights],
        *[total(w, inside).alias(f"_all_{w}") for w in weights],
        F.lead(held).over(inside.orderBy("_mid")).alias("_next"))
    same = F.col("_pid") == F.col("_at")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return local.join(F.broadcast(reaching), same, "left").select(
        *df.columns,
        *[(F.col(f"_before_{w}") + F.coalesce(f"_earlier_{w}", F.lit(0))).alias(f"_before_{w}") for w in weights],
        *[F.coalesce(f"_whole_{w}", f"_all_{w}").alias(f"_all_{w}") for w in weights],
        F.coalesce("_next", "_later").alias("_next"))


def positions_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column],
                            pos_col: str = "_gpos", size_col: str | None = None) -> DataFrame:
    """Row number 1.. within each group (NULL is a group), in ``order``; ``size_col`` counts its rows."""
    return next_within_groups(df, groups, order, [], pos_col=pos_col, size_col=size_col)


def next_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column],
                       carry: Sequence[str], prefix: str = "next_",
                       pos_col: str | None = None, size_col: str | None = None) -> DataFrame:
    """For each row, the ``carry`` columns of the following row of its group (NULL on the last)."""
    rows = _along_groups(df.withColumn("_one", F.lit(1).cast("bigint")), groups, order, ["_one"], carry)
    out = [F.col(f"_next.{c}").alias(f"{prefix}{c}") for c in carry]
    if pos_col:
        out.append((F.col("_before__one") + 1).alias(pos_col))
    if size_col:
        out.append(F.col("_all__one").alias(size_col))
    return rows.select(*df.columns, *out)


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column],
                   weights: str | Sequence[str], before: str = "_before", total: str | None = None) -> DataFrame:
    """Add ``<weight><before>``, the sum of each weight over earlier rows of the same group.

    With ``total``, ``<weight><total>`` is the sum over the whole group.
    """
    weights = [weights] if isinstance(weights, str) else list(weights)
    rows = _along_groups(df, groups, order, weights)
    return rows.select(*df.columns, *[F.col(f"_before_{w}").alias(f"{w}{before}") for w in weights],
                       *[F.col(f"_all_{w}").alias(f"{w}{total}") for w in weights if total])


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], k: int,
                    rank_col: str, salt_buckets: int | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, exactly, with no single hot task.

    Rows are first ranked inside (group, salt) buckets and only each bucket's top k
    survive; the final ranking then sees at most k rows per bucket.  A row in the
    group's top k is always in its bucket's top k, so nothing is lost.
    """
    buckets = salt_buckets or shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(buckets)))
    order_cols = [col_of(c) for c in order]
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order_cols)
    firsts = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*groups).orderBy(*order_cols)
    return (
        firsts.withColumn(rank_col, F.row_number().over(w2).cast("int"))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_r1")
    )
