"""Descriptive analytics, tests and audits over the exam records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import null_safe_on
from ..operators import audit, ranking, sampling, summaries
from ..operators.quantiles import approx_quantiles
from ..operators.stattests import one_sample_t_test, one_way_anova
from ..sources.store import publish
from ..sources.tables import EDUCATION, EXAM_SCORES, EXAM_TEXT, read_table

# Name under which the exam records with their average are registered.
AVERAGE_VIEW = "exam_average_view"

# Seed and share of the stored sample of the exam view.
SAMPLE_SEED = 124
SAMPLE_FRACTION = 0.5

# The ethnic groups that get a column in the pivot, with their column names.
ETHNIC_GROUPS = {"group A": "group_a", "group B": "group_b", "group C": "group_c",
                 "group D": "group_d", "group E": "group_e"}


def exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_scores")


def with_average(df: DataFrame) -> DataFrame:
    """Add average_score = (math + reading + writing) / 3 as a double; NULL if any is NULL."""
    total = F.col("math_score").cast("double") + F.col("reading_score") + F.col("writing_score")
    return df.withColumn("average_score", total / 3.0)


def exam_average_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exam records with each student's average, registered as a named view."""
    view = with_average(exams(spark, data_dir))
    view.createOrReplaceTempView(AVERAGE_VIEW)
    return spark.table(AVERAGE_VIEW)


def exam_math_average_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean math score per parental education level."""
    return exams(spark, data_dir).groupBy(EDUCATION).agg(F.avg("math_score").alias("avg_math_score"))


def exam_ethnicity_list_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student's ethnicity per education level, sorted and comma-joined."""
    out = summaries.sorted_list(exams(spark, data_dir), EDUCATION, "ethnicity", ",")
    return out.select(EDUCATION, F.col("_text").alias("ethnicity_list"))


def exam_average_pivot_by_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average score per education level, one column per ethnic group A to E."""
    df = with_average(exams(spark, data_dir)).select(EDUCATION, "ethnicity", "average_score")
    return summaries.pivot_aggregate(df, EDUCATION, "ethnicity", ETHNIC_GROUPS, F.avg("average_score"))


def exam_math_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean math score per education and ethnicity, with education subtotals and a grand total."""
    df = exams(spark, data_dir).select(EDUCATION, "ethnicity", "math_score")
    out = summaries.rollup_with_level(df, [EDUCATION, "ethnicity"], [
        F.avg("math_score").alias("avg_math_score"), F.count(F.lit(1)).cast("bigint").alias("n_rows")])
    return out.select(EDUCATION, "ethnicity", "level", "avg_math_score", "n_rows")


def exam_math_rank_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students numbered within each education level by math score, best first, in that order."""
    df = exams(spark, data_dir).select("student_id", "gender", "ethnicity", EDUCATION, "math_score")
    out = ranking.positions_within_groups(
        df, [EDUCATION], [F.col("math_score").desc_nulls_last(), F.col("student_id").asc_nulls_first()],
        pos_col="score_rank")
    return out.select("student_id", "gender", "ethnicity", EDUCATION, "math_score",
                      F.col("score_rank").cast("int").alias("score_rank")).orderBy(EDUCATION, "score_rank")


def _score_levels(df: DataFrame, score: str) -> DataFrame:
    """Per (education, score): rows, dense rank and number of rows with a better score."""
    levels = df.groupBy(EDUCATION, score).agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    ranked = ranking.running_totals(levels, [EDUCATION], [F.col(score).desc_nulls_last()], ["_one", "_n"],
                                    total="_total")
    return ranked.withColumnRenamed("_n_total", "_group_n")


def _attach_levels(df: DataFrame, levels: DataFrame, score: str) -> DataFrame:
    cond = null_safe_on(df, levels, [EDUCATION, score])
    return df.alias("d").join(levels.alias("l"), cond).select("d.*", "l._one_before", "l._n_before", "l._group_n")


def exam_writing_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of writing score within each education level, best first, ties sharing a rank."""
    df = exams(spark, data_dir).select("student_id", "gender", "ethnicity", EDUCATION, "writing_score")
    out = _attach_levels(df, _score_levels(df, "writing_score"), "writing_score")
    return out.select("student_id", "gender", "ethnicity", EDUCATION, "writing_score",
                      (F.col("_one_before") + 1).cast("int").alias("score_rank"))


def exam_writing_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rank - 1) / (n - 1) of writing score within each education level, 0 the best."""
    df = exams(spark, data_dir).select("student_id", "gender", "ethnicity", EDUCATION, "writing_score")
    out = _attach_levels(df, _score_levels(df, "writing_score"), "writing_score")
    pr = F.when(F.col("_group_n") <= 1, F.lit(0.0)).otherwise(
        F.col("_n_before").cast("double") / (F.col("_group_n") - 1))
    return out.select("student_id", "gender", "ethnicity", EDUCATION, "writing_score", pr.alias("percent_rank"))


def exam_next_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each student, ethnicity and average of the next student up in the same education level."""
    df = with_average(exams(spark, data_dir)).select(
        "student_id", "ethnicity", EDUCATION, "math_score", "writing_score", "average_score")
    out = ranking.next_within_groups(
        df, [EDUCATION], [F.col("average_score").asc_nulls_last(), F.col("student_id").asc_nulls_first()],
        carry=["ethnicity", "average_score"], prefix="lead_")
    return out.select("student_id", "ethnicity", EDUCATION, "math_score", "writing_score", "average_score",
                      "lead_ethnicity", "lead_average_score")


def exam_ordered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four ranking reports as numbered lines, in the order in which they are read.

    Each report is written to its own folder (``report=<name>``), whose files in name order hold
    its lines in order.
    """
    reports = [
        ("math_rank", exam_math_rank_by_education, "math_score", "score_rank"),
        ("writing_dense_rank", exam_writing_dense_rank, "writing_score", "score_rank"),
        ("writing_percent_rank", exam_writing_percent_rank, "writing_score", "percent_rank"),
        ("next_by_average", exam_next_by_average, "average_score", "lead_average_score"),
    ]
    lines = None
    for name, job, score, result in reports:
        rows = job(spark, data_dir).select(F.lit(name).alias("report"), EDUCATION, "student_id", F.col(score).cast("double").alias("score"),
                                           F.col(result).cast("double").alias("result"))
        lines = rows if lines is None else lines.unionByName(rows)
    # the best score first, but for the report of who comes next, which climbs
    level = F.when(F.col("report") == "next_by_average", F.col("result")).otherwise(-F.col("score"))
    order = [F.col(EDUCATION).asc_nulls_last(), level.asc_nulls_last(), F.col("student_id").asc_nulls_last(), F.col("result").asc_nulls_last()]
    numbered = ranking.positions_within_groups(lines, ["report"], order, pos_col="line_no").select("report", "line_no", *lines.columns[1:])
    written = publish(numbered.orderBy("report", "line_no"), "exam_reports", partition_by=["report"], source=data_dir)
    return written.select(*numbered.columns).orderBy("report", "line_no")


def exam_top3_math_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best math results per education level."""
    df = exams(spark, data_dir).where(F.col("math_score").isNotNull()).select(
        EDUCATION, "student_id", "gender", "ethnicity", "math_score")
    top = ranking.top_k_per_group(
        df, [EDUCATION], [F.col("math_score").desc(), F.col("student_id").asc_nulls_first()], 3, "score_rank")
    return top.select(EDUCATION, "score_rank", "student_id", "gender", "ethnicity", "math_score")


def exam_average_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four equal-sized bands of all students by average score, 1 the best."""
    df = with_average(exams(spark, data_dir)).select("student_id", "ethnicity", "average_score")
    order = [F.col("average_score").desc_nulls_last(), F.col("student_id").asc_nulls_first(),
             F.col("ethnicity").asc_nulls_first()]
    return ranking.global_ntile(df, order, 4, "quartile")


def exam_math_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sample t-test of the mean math score against 60."""
    return one_sample_t_test(exams(spark, data_dir).select("math_score"), "math_score", 60.0)


def exam_anova_per_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOVA within each education level of average score across math-score levels."""
    df = with_average(exams(spark, data_dir)).select(EDUCATION, "math_score", "average_score")
    res = one_way_anova(df, "math_score", "average_score", by=[EDUCATION])
    groups = df.select(EDUCATION).distinct()
    return groups.alias("g").join(res.alias("r"), null_safe_on(groups, res, [EDUCATION]), "left").select(
        F.col(f"g.{EDUCATION}").alias(EDUCATION), "r.f_ratio", "r.p_value")


def exam_math_anova_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOVA of math scores across education levels."""
    return one_way_anova(exams(spark, data_dir).select(EDUCATION, "math_score"), EDUCATION, "math_score")


def exam_seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a repeatable half sample of the exam view, chosen by seed and student_id."""
    sample = sampling.seeded_sample(with_average(exams(spark, data_dir)), "student_id", SAMPLE_SEED,
                                    SAMPLE_FRACTION)
    return publish(sample, "exam_sample", source=data_dir)


def exam_numeric_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric audit of the three scores against completion of the preparation course."""
    report = audit.numeric_audit(exams(spark, data_dir), EXAM_SCORES, "test_preparation_course",
                                 default_rule="negative")
    return publish(report, "exam_numeric_audit", partitions=1, source=data_dir)


def exam_categorical_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical audit of the exam record's text columns."""
    return publish(audit.categorical_audit(exams(spark, data_dir), EXAM_TEXT), "exam_categorical_audit",
                   partitions=1, source=data_dir)


def exam_approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of each score per education level from a mergeable sketch, within 1% of rank."""
    q = approx_quantiles(exams(spark, data_dir), EXAM_SCORES, [0.25, 0.5, 0.75], rank_error=0.002,
                         groups=[EDUCATION])
    subject = F.regexp_replace("col_name", "_score$", "")
    return q.where(F.col("n") > 0).select(EDUCATION, subject.alias("subject"), "p", "approx_value")


def exam_import_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep exam rows with an id and three legal scores, collapse repeats, quarantine the rest."""
    df = exams(spark, data_dir)
    legal = {s: F.col(s).isNotNull() & F.col(s).between(0, 100) for s in EXAM_SCORES}
    reason = (F.when(F.col("student_id").isNull(), F.lit("student_id"))
              .when(~legal["math_score"], F.lit("math_score"))
              .when(~legal["reading_score"], F.lit("reading_score"))
              .when(~legal["writing_score"], F.lit("writing_score")))
    judged = df.withColumn("reason", reason)
    publish(judged.where(F.col("reason").isNotNull()), "exam_quarantine", source=data_dir)
    valid = judged.where(F.col("reason").isNull()).drop("reason").distinct()
    return publish(valid, "exam_validated", source=data_dir)
