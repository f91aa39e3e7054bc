"""Checks of contacts against the data dictionary, of landed files, agents and client segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from ..functions.distributions import chi2_upper_tail
from ..operators import prepare
from ..operators.audit import string_counts
from ..operators.stattests import significance_label
from ..sources import landed
from ..sources.store import publish, stored
from ..sources.tables import CATEGORY_VALUES, read_table
from .contact_audit import utc_day
from .contact_rows import contacts, current_contacts

# Client characteristics that segments are built from.
SEGMENT_COLUMNS = ["job", "marital", "education", "credit_default", "housing", "loan"]
SEGMENT_SIZE = 3

# Indicators that are the same for all contacts of a day or a month.
DAILY_INDICATORS = ["euribor3m"]
MONTHLY_INDICATORS = ["emp_var_rate", "cons_price_idx", "cons_conf_idx", "nr_employed"]

OUTLIER_DEVIATIONS = 3
SMALLEST_DEVIATION = 1e-6


def contact_category_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """All contact rows with their categories brought to the documented values, others blanked.

    ``contact_category_changes`` lists every value that was replaced or rejected, with its rows.
    """
    raw = contacts(spark, data_dir)
    # stored, so that spellings are judged once per value and not in every row
    counts = stored(string_counts(raw, list(CATEGORY_VALUES)).where("value is not null"))
    became = F.lit(None).cast("string")
    for c, legal in CATEGORY_VALUES.items():
        became = F.when(F.col("col_name") == c, prepare.standard_value(F.col("value"), legal)).otherwise(became)
    changes = counts.select("col_name", "value", became.alias("new_value"), F.col("n").alias("n_rows")).where("not value <=> new_value")
    publish(changes, "contact_category_changes", partitions=1, source=data_dir)
    return publish(prepare.standardised(raw, CATEGORY_VALUES), "contacts_standardised", source=data_dir)


def standard_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of each contact, with documented category values only."""
    return prepare.standardised(current_contacts(contacts(spark, data_dir)), CATEGORY_VALUES)


def _tested(n: Column, yes: Column, all_n: Column, all_yes: Column) -> list[Column]:
    """Chi-square of being among ``n`` contacts or not by outcome, with its p-value and label."""
    n, yes, all_n, all_yes = (c.cast("double") for c in (n, yes, all_n, all_yes))
    gap = yes * all_n - n * all_yes
    stat = F.try_divide(gap * gap * all_n, n * (all_n - n) * all_yes * (all_n - all_yes))
    p = chi2_upper_tail(stat, F.lit(1.0))
    return [stat.alias("chi_square"), p.alias("p_value"), significance_label(p).alias("label")]


def client_segment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of up to three client characteristics, and whether it subscribes unlike all others.

    Contacts are first counted per full combination, so the search works on these counts only.
    """
    rows = standard_contacts(spark, data_dir).where("y is not null")
    cells = stored(rows.groupBy(*SEGMENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("y") == "yes", 1)).alias("yes")))
    total, total_yes = cells.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("yes"), F.lit(0))).first()
    segments = cells.cube(*SEGMENT_COLUMNS).agg(
        F.sum("n").alias("n_contacts"), F.sum("yes").alias("n_yes"), *[F.grouping(c).alias(f"without_{c}") for c in SEGMENT_COLUMNS])
    used = sum((1 - F.col(f"without_{c}") for c in SEGMENT_COLUMNS), F.lit(0))
    for c in SEGMENT_COLUMNS:  # a missing value makes no segment
        segments = segments.where((F.col(f"without_{c}") == 1) | F.col(c).isNotNull())
    return segments.where(used.between(1, SEGMENT_SIZE)).select(
        *SEGMENT_COLUMNS, "n_contacts", "n_yes", (F.col("n_yes") / F.col("n_contacts")).alias("subscription_rate"),
        *_tested(F.col("n_contacts"), F.col("n_yes"), F.lit(total), F.lit(total_yes)))


def agent_outcome_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each agent wins more or fewer subscriptions than all calls of the same months suggest.

    Agents are compared month by month, as outcomes change over time, and the months are added up.
    """
    agents = read_table(spark, data_dir, "contact_agents").where("agent_id is not null").select("contact_id", "agent_id").distinct()
    outcomes = current_contacts(contacts(spark, data_dir)).where(F.col("y").isin("yes", "no")).select(
        "contact_id", F.trunc(utc_day("contact_ts"), "month").alias("month"), (F.col("y") == "yes").cast("long").alias("yes"))
    calls = outcomes.join(agents, "contact_id")
    per_month = outcomes.join(agents.select("contact_id").distinct(), "contact_id", "left_semi").groupBy("month").agg(
        F.count(F.lit(1)).cast("double").alias("N"), F.sum("yes").cast("double").alias("M"))
    per_agent = calls.groupBy("agent_id", "month").agg(F.count(F.lit(1)).alias("A"), F.sum("yes").alias("won")).join(per_month, "month")
    a, n, m = F.col("A").cast("double"), F.col("N"), F.col("M")
    variance = F.coalesce(F.try_divide(a * (n - a) * m * (n - m), n * n * (n - 1)), F.lit(0.0))
    summed = per_agent.groupBy("agent_id").agg(
        F.sum("A").alias("n_contacts"), F.sum("won").alias("n_yes"), F.sum(a * m / n).alias("expected_yes"), F.sum(variance).alias("variance"))
    stat = F.try_divide(F.pow(F.col("n_yes") - F.col("expected_yes"), 2), F.col("variance"))
    p = chi2_upper_tail(stat, F.lit(1.0))
    return summed.select("agent_id", "n_contacts", "n_yes", "expected_yes", stat.alias("chi_square"), p.alias("p_value"),
                         significance_label(p).alias("label"))


def _usual_values(rows: DataFrame, period: str, columns: list[str]) -> DataFrame:
    """Per ``period``, the most frequent value of each column, ties to the smaller."""
    items = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), nan_to_null(c).alias("value")) for c in columns])).alias("i")
    counts = rows.select(period, items).select(period, "i.*").where("value is not null").groupBy(period, "name", "value").count()
    return counts.groupBy(period).agg(*[
        F.min_by(F.when(F.col("name") == c, F.col("value")),
                 F.when(F.col("name") == c, F.struct((-F.col("count")).alias("n"), F.col("value").alias("v")))).alias(f"usual_{c}")
        for c in columns])


def contact_dictionary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact whose values contradict each other by the data dictionary, once per rule that it breaks."""
    rows = stored(standard_contacts(spark, data_dir).withColumn("day", utc_day("contact_ts")).withColumn("first_day", F.trunc("day", "month")))
    rows = (rows.join(_usual_values(rows, "day", DAILY_INDICATORS), "day", "left")
            .join(_usual_values(rows, "first_day", MONTHLY_INDICATORS), "first_day", "left"))
    never = [F.col("previous") == 0, F.col("pdays") == 999, F.col("poutcome") == "nonexistent"]
    names = {c: F.element_at(F.array(*map(F.lit, CATEGORY_VALUES["month"])), F.month("day")) if c == "month" else
             F.element_at(F.array(*map(F.lit, [*CATEGORY_VALUES["day_of_week"], "sat", "sun"])), F.weekday("day") + 1)
             for c in ("month", "day_of_week")}
    broken = {
        "duration": (F.col("duration") == 0) & (F.col("y") == "yes"),
        "campaign": F.col("campaign") < 1,
        "history": (never[0] != never[1]) | (never[1] != never[2]),
        **{c: F.col(c) != name for c, name in names.items()},
        **{c: nan_to_null(c) != F.col(f"usual_{c}") for c in DAILY_INDICATORS + MONTHLY_INDICATORS},
    }
    # the history rule needs all three values, the others are NULL without theirs
    broken["history"] = broken["history"] & never[0].isNotNull() & never[1].isNotNull() & never[2].isNotNull()
    rules = F.array_compact(F.array(*[F.when(breaks, F.lit(rule)) for rule, breaks in broken.items()]))
    return rows.select("contact_id", F.explode(rules).alias("rule"))


def landed_file_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's share of rejected lines, means and unknown shares, against those of all files."""
    judged = landed.classify_lines(read_table(spark, data_dir, "contact_lines"))
    is_valid = (F.col("kind") == "data") & F.col("reason").isNull()
    names = [landed.legal_name(h) for h in landed.FILE_HEADER]
    field = lambda name: F.when(is_valid, F.element_at("fields", names.index(name) + 1))
    numbers = [landed.legal_name(h) for h in landed.FILE_HEADER if h in landed.INTEGER_FIELDS | landed.DECIMAL_FIELDS]
    measures = {"rejected": F.avg(F.when(F.col("kind") == "data", F.col("reason").isNotNull().cast("double"))),
                **{c: F.avg(field(c).try_cast("double")) for c in numbers},
                **{c: F.avg((field(c) == "unknown").cast("double")) for c in SEGMENT_COLUMNS}}
    files = judged.groupBy("file_name").agg(*[value.alias(name) for name, value in measures.items()])
    values = stored(files.unpivot("file_name", list(measures), "measure", "value"))
    spread = values.groupBy("measure").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    z = F.when(F.col("sd") >= SMALLEST_DEVIATION, (F.col("value") - F.col("mean")) / F.col("sd"))
    return values.join(F.broadcast(spread), "measure").select(  # one row per measure
        "file_name", "measure", "value", z.alias("z_score"), F.coalesce(F.abs(z) > OUTLIER_DEVIATIONS, F.lit(False)).alias("outlier"))
