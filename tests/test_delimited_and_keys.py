"""Delimited round trip, latest-version merges, key checks and seeded splits."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tablelens.operators import keys
from tablelens.sources.delimited import read_delimited, write_delimited
from tablelens.plans import contact_rows

from .helpers import assert_same_rows

SCHEMA = "id bigint, txt string, x double, ts timestamp"

# made-up values for the test: separators, quotes, line breaks, padding, Unicode
ROWS = [
    (1, 'a;b', 1.5, dt.datetime(2009, 3, 1, 8, 0, 0, 123456)),
    (2, 'say "hi"', float("nan"), dt.datetime(2010, 11, 30, 19, 59, 59, 999999)),
    (3, "two\nlines", None, None),
    (4, "  padded  ", -0.0, dt.datetime(2008, 5, 5, 8, 0)),
    (5, "Ünïcödé ✓", 1e-300, dt.datetime(2009, 1, 1)),
    (6, None, 3.0, dt.datetime(2009, 1, 1)),
    (7, "back\\slash", 2.0, dt.datetime(2009, 1, 1)),
]


def test_delimited_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "out")
    write_delimited(df, path)
    back = read_delimited(spark, path, df.schema)
    assert_same_rows(back.collect(), df.collect())
    first_lines = [open(os.path.join(path, f)).readline().strip()
                   for f in os.listdir(path) if f.endswith(".csv")]
    assert first_lines and all(line == "id;txt;x;ts" for line in first_lines)


def test_latest_version_is_order_free_and_idempotent(spark, medium_dir):
    raw = spark.read.parquet(os.path.join(medium_dir, "bank_contacts.parquet"))
    whole = contact_rows.current_contacts(raw)
    cut = raw.agg(F.percentile_approx("loaded_ts", 0.5)).first()[0]
    early = contact_rows.current_contacts(raw.where(F.col("loaded_ts") <= cut))
    merged = contact_rows.current_contacts(early.unionByName(raw.where(F.col("loaded_ts") > cut)))
    again = contact_rows.current_contacts(merged.unionByName(raw))
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
    assert again.exceptAll(whole).count() == 0 and whole.count() == again.count()


def test_key_violations(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "d"), (None, "e")], "k bigint, v string")
    got = {r.k: (r.n_rows, r.n_distinct_rows, r.is_null) for r in keys.key_violations(df, "k").collect()}
    assert got == {1: (2, 1, False), 3: (2, 2, False), None: (1, 1, True)}


def test_exported_files_stay_small(spark, tmp_path):
    path = str(tmp_path / "small_files")
    write_delimited(spark.range(10).coalesce(1), path, file_rows=3)
    back = read_delimited(spark, path, spark.range(1).schema)
    assert len(back.inputFiles()) == 4
    assert sorted(row.id for row in back.collect()) == list(range(10))


def test_large_tables_are_dealt_into_partitions_of_bounded_size(spark):
    rows = spark.range(30_000).selectExpr("id % 10000 AS id", "id AS arrival")
    dealt = keys.dealt_by_key(rows, "id", rows=1_000)
    sizes = dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert sizes < 2_000
    newest = keys.latest_per_key(dealt, "id", "arrival")
    assert newest.rdd.getNumPartitions() == 30  # no further shuffle
    assert newest.agg(F.count("id"), F.min("arrival")).first() == (10_000, 20_000)


def test_rows_are_not_sorted_before_they_are_dealt_by_key(spark):
    rows = spark.range(30_000).selectExpr("id % 10000 AS id", "id AS arrival")
    newest = keys.latest_per_key(keys.dealt_by_key(rows, "id", rows=20_000), "id", "arrival")
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" not in plan[plan.index("Exchange hashpartitioning"):]
