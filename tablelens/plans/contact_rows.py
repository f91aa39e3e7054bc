"""Row-level jobs over the marketing contacts: current versions, keys, ids, bands, rates, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import history, keys, prepare, ranking, sampling, summaries
from ..operators.stattests import one_way_anova
from ..session import checkpointed, workspace
from ..sources.keyed import KeyedStore
from ..sources.store import new_version, publish
from ..sources.tables import CONTACT_CATEGORIES, CONTACT_NUMERIC, read_table

# Seed and share of the repeatable training / test split.
SPLIT_SEED = 124
TRAIN_FRACTION = 0.5

# The client id shared by all callers who could not be identified.
UNIDENTIFIED_CLIENT = 700_000_000_001

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_contacts")


def current_contacts(raw: DataFrame) -> DataFrame:
    """The latest-arriving version of each contact of a stored table (see :func:`keys.latest_per_key`)."""
    return latest_version(keys.dealt_by_key(raw, "contact_id"))


def latest_version(rows: DataFrame) -> DataFrame:
    """The rule of :func:`current_contacts` for rows that lie in partitions of bounded size."""
    return keys.latest_per_key(rows, "contact_id", "loaded_ts", prefer_present="y")


def contact_table(spark: SparkSession, root: str, schema: StructType) -> KeyedStore:
    """The stored table of current contacts at ``root``, to which deliveries are upserted as they come."""
    return KeyedStore(spark, root, schema, "contact_id", latest_version)


def contact_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into a new keyed contact table and return its one current row per contact.

    The merge rule is a total order, so the table is the same whether the records are
    merged at once or batch by batch, and merging the same input again changes nothing.
    """
    delivered = contacts(spark, data_dir)
    table = contact_table(spark, new_version(workspace(spark, "keyed", "contacts_current")), delivered.schema)
    table.upsert(delivered)
    return table.read()


def contact_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """contact_id values that are NULL or carried by more than one row."""
    return keys.key_violations(contacts(spark, data_dir), "contact_id")


def contact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete contact rows that occur more than once, with their number of copies."""
    return keys.repeated_rows(contacts(spark, data_dir), "n_copies")


def contact_table_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number every contact row 1..N by arrival and publish the table once the id holds as a key."""
    raw = contacts(spark, data_dir)
    rest = [c for c in raw.columns if c not in ("loaded_ts", "contact_id")]
    order = [F.col("loaded_ts").asc_nulls_first(), F.col("contact_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in rest]
    with_ids = keys.add_sequence_ids(raw, order, "id")
    keys.check_key(with_ids, "id")
    return publish(with_ids, "contacts_with_ids", source=data_dir)


def contact_duration_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four equal-sized bands of all contact rows by call duration, 1 the longest."""
    df = contacts(spark, data_dir).select("contact_id", "loaded_ts", "duration")
    order = [F.col("duration").desc_nulls_last(), F.col("contact_id").asc_nulls_first(),
             F.col("loaded_ts").asc_nulls_first()]
    return ranking.global_ntile(df, order, 4, "quartile")


def contact_rollup_subscription_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription rate per month and weekday, with month subtotals and a grand total."""
    df = contacts(spark, data_dir).select("month", "day_of_week", "y")
    out = summaries.rollup_with_level(df, ["month", "day_of_week"], [
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count("y").cast("bigint").alias("n_known"),
        F.count(F.when(F.col("y") == "yes", 1)).cast("bigint").alias("n_yes"),
    ])
    return out.select("month", "day_of_week", "level", "n_rows", "n_known", "n_yes",
                      F.try_divide(F.col("n_yes").cast("double"), F.col("n_known")).alias("yes_rate"))


def contact_month_pivot_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription rate per job, one column per calendar month."""
    df = contacts(spark, data_dir).select("job", "month", "y")
    return summaries.pivot_aggregate(df, "job", "month", {m: m for m in MONTHS}, summaries.yes_rate("y", "yes"))


def contact_duration_anova_by_poutcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of call duration across previous-campaign outcomes."""
    return one_way_anova(contacts(spark, data_dir).select("poutcome", "duration"), "poutcome", "duration")


def client_contact_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's contacts in time order: position, count, next contact and the gap to it."""
    cur = current_contacts(contacts(spark, data_dir)).select("client_id", "contact_id", "contact_ts")
    seq = ranking.next_within_groups(
        cur, ["client_id"], [F.col("contact_ts").asc_nulls_first(), F.col("contact_id").asc_nulls_first()],
        carry=["contact_id", "contact_ts"], prefix="next_", pos_col="contact_seq", size_col="n_client_contacts")
    gap = (F.unix_micros("next_contact_ts") - F.unix_micros("contact_ts")).cast("double") / 86_400_000_000.0
    return seq.select("client_id", "contact_id", "contact_ts", "contact_seq", "n_client_contacts",
                      "next_contact_id", "next_contact_ts", gap.alias("gap_days"))


def contact_unknown_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact table with the 'unknown' sentinel blanked in the ten categories."""
    return prepare.unknown_to_null(contacts(spark, data_dir), CONTACT_CATEGORIES)


def contact_drop_unknown_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact rows with no missing category."""
    return prepare.drop_incomplete(contacts(spark, data_dir), CONTACT_CATEGORIES)


def contact_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten contact measures as doubles with missing values set to each column's median."""
    return prepare.impute_median(contacts(spark, data_dir), CONTACT_NUMERIC, keep=["contact_id", "loaded_ts"])


def contact_log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10(duration + 1) for every contact row."""
    return contacts(spark, data_dir).select(
        "contact_id", "loaded_ts", "duration", prepare.log10_plus_one("duration").alias("log_duration"))


def train_test_split(current: DataFrame) -> DataFrame:
    """Current contacts with a known outcome, each labelled 'train' or 'test' by seed and contact_id."""
    return sampling.seeded_split(current.where(F.col("y").isNotNull()), "contact_id", SPLIT_SEED, TRAIN_FRACTION)


def published_split(spark: SparkSession, data_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Write all labelled contacts with their side of the split, one folder per side, and return them.

    A reader of one side opens that side's files only.  ``current`` holds the current contacts, if at hand.
    """
    if current is None:
        current = current_contacts(contacts(spark, data_dir))
    return publish(train_test_split(current), "contacts_split", partition_by=["split"], source=data_dir)


def contact_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write disjoint, repeatable training and test tables and return each contact's side."""
    return published_split(spark, data_dir).select("contact_id", "split")


def contact_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table: labelled current contacts, medians filled, duration logged, sentinels blanked."""
    cur = current_contacts(contacts(spark, data_dir)).where(F.col("y").isin("yes", "no"))
    cur = checkpointed(cur.withColumn("label", (F.col("y") == "yes").cast("double")))
    medians = prepare.column_medians(cur, CONTACT_NUMERIC)
    filled = cur.select("contact_id", "label", *prepare.fill_with(CONTACT_NUMERIC, medians),
                        *CONTACT_CATEGORIES)
    table = prepare.unknown_to_null(filled, CONTACT_CATEGORIES).select(
        "contact_id", "label", *CONTACT_NUMERIC, prepare.log10_plus_one("duration").alias("log_duration"),
        *CONTACT_CATEGORIES)
    return publish(table, "contact_features", source=data_dir)


def client_contact_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: current contacts, known outcomes, subscriptions, rate and contact span.

    One aggregation with map-side combining, so the placeholder client that holds a
    large share of the contacts is pre-aggregated in every task before the shuffle.
    """
    cur = current_contacts(contacts(spark, data_dir))
    return cur.groupBy("client_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_contacts"),
        F.count("y").cast("bigint").alias("n_known"),
        F.count(F.when(F.col("y") == "yes", 1)).cast("bigint").alias("n_yes"),
        F.min("contact_ts").alias("first_contact_ts"),
        F.max("contact_ts").alias("last_contact_ts"),
    ).withColumn("yes_rate", F.try_divide(F.col("n_yes").cast("double"), F.col("n_known")))


def client_history_before_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current contact, what was known of the client's other contacts when the call began.

    Known is what had arrived by then: an outcome that was delivered after the call doesn't count,
    and a later correction doesn't change what the bank went by.  Contacts under the placeholder
    number for unknown clients have no history; they keep their rows.
    """
    versions = checkpointed(keys.versions_per_key(contacts(spark, data_dir), "contact_id", "loaded_ts", prefer_present="y")
                            .select("contact_id", "client_id", "contact_ts", "loaded_ts", "until",
                                    F.lit(1).cast("long").alias("n_earlier"),
                                    F.coalesce(F.col("y") == "yes", F.lit(False)).cast("long").alias("n_earlier_yes"),
                                    F.coalesce(F.col("y") == "no", F.lit(False)).cast("long").alias("n_earlier_no")))
    calls = versions.where("until is null").select("contact_id", "client_id", "contact_ts")
    nobody = F.col("client_id") == UNIDENTIFIED_CLIENT
    counts = ["n_earlier", "n_earlier_yes", "n_earlier_no"]
    known = history.known_at(calls.where(~nobody), versions.where(~nobody).withColumnRenamed("contact_ts", "last_ts"),
                             "client_id", "contact_id", "contact_ts", "loaded_ts", "until", counts, ["last_ts"])
    days = (F.unix_micros("contact_ts") - F.unix_micros("last_ts")).cast("double") / 86_400_000_000.0
    columns = ["contact_id", "client_id", "contact_ts", *counts]
    return known.select(*columns, days.alias("days_since_last")).unionByName(calls.where(nobody), allowMissingColumns=True)
