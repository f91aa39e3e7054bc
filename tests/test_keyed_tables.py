"""Keyed stream tables: replays, later batches and compaction, on rows made up for the test."""

from pyspark.sql import functions as F

from tablelens.plans import contact_rows
from tablelens.sources.keyed import KeyedStore

SCHEMA = "name string, n bigint"


def rows(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_upserts_of_any_batches_give_the_same_contacts(spark, odd_dir, tmp_path):
    raw = contact_rows.contacts(spark, odd_dir)
    want = contact_rows.current_contacts(raw)
    table = contact_rows.contact_table(spark, str(tmp_path / "contacts"), raw.schema)
    assert table.read().count() == 0
    part = F.pmod(F.xxhash64("loaded_ts", "contact_id"), F.lit(3))
    for number in (2, 0, 1, 1):  # out of order, and one batch twice
        table.upsert(raw.where(part == number))
    assert table.read().exceptAll(want).count() == want.exceptAll(table.read()).count() == 0


def test_an_upsert_rewrites_only_its_buckets(spark, odd_dir, tmp_path):
    raw = contact_rows.contacts(spark, odd_dir)
    table = contact_rows.contact_table(spark, str(tmp_path / "contacts"), raw.schema)
    table.upsert(raw)
    before, files = table.read(), set(table.read().inputFiles())
    one = raw.where("contact_id is not null").orderBy("contact_id").limit(1)
    table.upsert(one.withColumn("loaded_ts", F.lit("2031-01-01").cast("timestamp")).withColumn("age", F.lit(77)))
    assert len(files - set(table.read().inputFiles())) == 1
    assert table.read().where("age = 77 and year(loaded_ts) = 2031").count() == 1
    assert before.where("year(loaded_ts) = 2031").count() == 0  # an earlier frame still reads the earlier table


def test_an_upsert_deals_rows_once(spark, odd_dir, tmp_path):
    raw, plans = contact_rows.contacts(spark, odd_dir), []
    table = contact_rows.contact_table(spark, str(tmp_path / "contacts"), raw.schema)

    def latest(rows):
        merged = contact_rows.current_contacts(rows)
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return merged

    table.latest = latest
    table.upsert(raw)
    assert "REPARTITION_BY_NUM" in plans[0] and "ENSURE_REQUIREMENTS" not in plans[0]


def test_a_large_batch_is_read_once(spark, tmp_path):
    table = KeyedStore(spark, str(tmp_path / "ids"), spark.createDataFrame([], "id bigint").schema, "id", lambda rows: rows.dropDuplicates(["id"]))
    bucket = F.pmod(F.hash("id"), F.lit(table.buckets)).cast("int")
    late = F.raise_error(F.lit("a late row was read")).cast("bigint")
    rows = spark.range(0, 400_000, 1, 4).select(F.when(F.col("id") < 300_000, F.col("id")).otherwise(late).alias("id"))
    assert table._touched(rows, bucket) == set(range(64))


def test_rare_keys_behind_a_common_one_are_stored(spark, tmp_path):
    table = KeyedStore(spark, str(tmp_path / "ids"), spark.createDataFrame([], "id bigint").schema, "id", lambda rows: rows.dropDuplicates(["id"]))
    ids = F.when(F.col("id") < 3_000, F.lit(7)).when(F.col("id") % 2 == 0, F.col("id"))  # the others have no key
    table.upsert(spark.range(0, 3_010, 1, 2).select(ids.cast("bigint").alias("id")))
    table.upsert(spark.range(0).select("id"))
    table.upsert(spark.range(1).select(F.lit(None).cast("bigint").alias("id")))
    assert sorted(row.id for row in table.read().collect()) == [7, 3_000, 3_002, 3_004, 3_006, 3_008]
