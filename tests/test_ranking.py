"""Distributed ranking operators against Spark's plain windows, under several partitionings."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablelens.operators import ranking


@pytest.fixture(scope="module")
def skewed(spark):
    """1,200 rows; group 0 holds a third of them, scores repeat so ties occur."""
    df = spark.range(1200).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 17 + 1).alias("grp"),
        (F.col("id") * 7919 % 101).alias("score"),
    )
    return df


@pytest.mark.parametrize("parts", [1, 7, 23])
def test_global_positions_equal_row_number(spark, skewed, parts):
    order = [F.col("score").desc(), F.col("id").asc()]
    got = ranking.global_positions(skewed.repartition(parts), order, "pos").select("id", "pos")
    want = skewed.select("id", F.row_number().over(Window.orderBy(*order)).alias("pos"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 13, 1200])
def test_ntile_matches_builtin(spark, skewed, n):
    df = skewed.limit(n)
    order = [F.col("score").desc(), F.col("id").asc()]
    got = ranking.global_ntile(df, order, 4, "q").select("id", "q")
    want = df.select("id", F.ntile(4).over(Window.orderBy(*order)).alias("q"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_positions_and_next_within_hot_group(spark, skewed):
    order = [F.col("score").asc(), F.col("id").asc()]
    got = ranking.next_within_groups(skewed.repartition(9), ["grp"], order, carry=["id"], prefix="next_",
                                     pos_col="seq", size_col="size").select("id", "seq", "size", "next_id")
    w = Window.partitionBy("grp").orderBy(*order)
    want = skewed.select("id", F.row_number().over(w).cast("bigint").alias("seq"),
                         F.count(F.lit(1)).over(Window.partitionBy("grp")).cast("bigint").alias("size"),
                         F.lead("id").over(w).alias("next_id"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_totals(spark, skewed):
    df = skewed.withColumn("w", F.col("score") + 1)
    got = ranking.running_totals(df.repartition(5), ["grp"], [F.col("score").asc(), F.col("id").asc()], ["w"])
    before = Window.partitionBy("grp").orderBy("score", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("id", F.coalesce(F.sum("w").over(before), F.lit(0)).alias("w_before"))
    assert sorted(got.select("id", "w_before").collect()) == sorted(want.collect())


def test_top_k_per_group(spark, skewed):
    order = [F.col("score").desc(), F.col("id").asc()]
    got = ranking.top_k_per_group(skewed, ["grp"], order, 3, "r").select("grp", "r", "id")
    w = Window.partitionBy("grp").orderBy(*order)
    want = skewed.select("grp", F.row_number().over(w).alias("r"), "id").where("r <= 3")
    assert sorted(got.collect()) == sorted(want.collect())


def test_exact_median(spark):
    from tablelens.operators.quantiles import exact_medians

    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 10.0, None, float("nan")]], "x double")
    row = exact_medians(df, ["x"]).first()
    assert (row.n_values, row.median) == (4, 2.5)


def test_positions_within_groups(spark, skewed):
    order = [F.col("score").desc(), F.col("id").asc()]
    got = ranking.positions_within_groups(skewed.repartition(6), ["grp"], order, pos_col="r", size_col="n")
    w = Window.partitionBy("grp").orderBy(*order)
    want = skewed.select("id", "grp", "score", F.row_number().over(w).cast("bigint").alias("r"),
                         F.count(F.lit(1)).over(Window.partitionBy("grp")).cast("bigint").alias("n"))
    assert sorted(got.select("id", "grp", "score", "r", "n").collect()) == sorted(want.collect())


def test_null_groups_and_rows_carry_over_partition_edges(spark):
    """One group in many partitions: a following row whose values are NULL is still the following row."""
    df = spark.range(200).select(F.when(F.col("id") >= 190, 1).alias("grp"), "id",
                                 F.when(F.col("id") % 2 == 0, F.col("id")).alias("even"))
    got = {r.id: r for r in ranking.next_within_groups(df, ["grp"], ["id"], ["id", "even"], "next_", "seq", "size").collect()}
    assert [got[i].seq for i in range(200)] == [*range(1, 191), *range(1, 11)]
    assert [got[i].next_id for i in range(200)] == [*range(1, 190), None, *range(191, 200), None]
    assert (got[0].next_even, got[1].next_even, got[0].size, got[195].size) == (None, 2, 190, 10)
