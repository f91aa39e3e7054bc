"""Hand-checked cases on small tables built by the tests (values from textbook formulas)."""

import math

import pytest

from tablelens.operators import audit, outliers, selection
from tablelens.plans import exam, modelling

EXAM_COLUMNS = ("student_id bigint, gender string, ethnicity string, parental_level_of_education string, "
                "lunch string, test_preparation_course string, math_score int, reading_score int, "
                "writing_score int")

# made-up exam rows for the test: id, education, ethnicity, math, reading, writing
EXAM_ROWS = [
    (1, "hs", "group A", 50, 60, 70),
    (2, "hs", "group B", 70, 70, 70),
    (3, "hs", "group A", 70, 80, 90),
    (4, "hs", "group C", 50, 50, 50),
    (5, "ba", "group A", 90, 90, 90),
    (6, "ba", "group B", 60, 70, 80),
    (7, "ba", "group B", 60, 60, 60),
]


@pytest.fixture(scope="module")
def exam_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exam")
    rows = [(i, "female", eth, edu, "standard", "none", m, r, w) for i, edu, eth, m, r, w in EXAM_ROWS]
    spark.createDataFrame(rows, EXAM_COLUMNS).write.parquet(str(folder / "exam_scores.parquet"))
    return str(folder)


def by_id(df, col):
    return {r["student_id"]: r[col] for r in df.collect()}


def test_row_number_by_math(spark, exam_dir):
    got = by_id(exam.exam_math_rank_by_education(spark, exam_dir), "score_rank")
    assert got == {1: 3, 2: 1, 3: 2, 4: 4, 5: 1, 6: 2, 7: 3}


def test_dense_and_percent_rank_by_writing(spark, exam_dir):
    dense = by_id(exam.exam_writing_dense_rank(spark, exam_dir), "score_rank")
    assert dense == {1: 2, 2: 2, 3: 1, 4: 3, 5: 1, 6: 2, 7: 3}
    pct = by_id(exam.exam_writing_percent_rank(spark, exam_dir), "percent_rank")
    expected = {1: 1 / 3, 2: 1 / 3, 3: 0.0, 4: 1.0, 5: 0.0, 6: 0.5, 7: 1.0}
    assert all(math.isclose(pct[k], v) for k, v in expected.items())


def test_quartile_over_whole_table(spark, exam_dir):
    got = by_id(exam.exam_average_quartile(spark, exam_dir), "quartile")
    assert got == {1: 3, 2: 2, 3: 1, 4: 4, 5: 1, 6: 2, 7: 3}


def test_next_student_by_average(spark, exam_dir):
    got = by_id(exam.exam_next_by_average(spark, exam_dir), "lead_average_score")
    assert got == {1: 70.0, 2: 80.0, 3: None, 4: 60.0, 5: None, 6: 90.0, 7: 70.0}


def test_sorted_ethnicity_list(spark, exam_dir):
    got = {r[0]: r[1] for r in exam.exam_ethnicity_list_by_education(spark, exam_dir).collect()}
    assert got == {"hs": "group A,group A,group B,group C", "ba": "group A,group B,group B"}


def test_rollup_and_pivot(spark, exam_dir):
    roll = exam.exam_math_rollup(spark, exam_dir).collect()
    assert len(roll) == 8
    sub = {(r[0], r[2]): r[3] for r in roll if r[2] != 0}
    assert sub[("hs", 1)] == 60.0 and sub[("ba", 1)] == 70.0
    assert math.isclose(sub[(None, 3)], 450 / 7)
    piv = {r[0]: tuple(r[1:]) for r in exam.exam_average_pivot_by_ethnicity(spark, exam_dir).collect()}
    assert piv["hs"] == (70.0, 70.0, 50.0, None, None)
    assert piv["ba"] == (90.0, 65.0, None, None, None)


def test_t_test(spark, exam_dir):
    row = exam.exam_math_t_test(spark, exam_dir).first()
    assert math.isclose(row["t_observed"], 0.811503, abs_tol=1e-6)
    assert math.isclose(row["two_sided_p_value"], 0.448065, abs_tol=1e-6)


def test_anova_per_education(spark, exam_dir):
    got = {r[0]: (r[1], r[2]) for r in exam.exam_anova_per_education(spark, exam_dir).collect()}
    assert math.isclose(got["hs"][0], 8.0) and math.isclose(got["hs"][1], 0.105573, abs_tol=1e-6)
    assert math.isclose(got["ba"][0], 8.333333, abs_tol=1e-6)
    assert math.isclose(got["ba"][1], 0.212296, abs_tol=1e-6)


# made-up call durations for the test; the last three calls subscribed
DURATIONS = [0, 10, 10, 10, 10, 10, 20, 20, 20, 20, 20, 450]


@pytest.fixture(scope="module")
def durations(spark):
    rows = [(d, "no" if i < 9 else "yes") for i, d in enumerate(DURATIONS)]
    return spark.createDataFrame(rows, "duration int, y string")


def test_numeric_audit_row(spark, durations):
    r = audit.numeric_audit(durations, ["duration"], "y", {"duration": "nonpositive"}).first()
    assert (r.min_val, r.max_val, r.mean_val, r.median_val) == (0.0, 450.0, 50.0, 15.0)
    assert (r.unique_val, r.outliers, r.null_values) == (4, 1, 1)
    assert math.isclose(r.chi_square_val, 5.6)
    assert math.isclose(r.z_score_max, 3.171300, abs_tol=1e-6)
    assert math.isclose(r.z_score_min, -0.396412, abs_tol=1e-6)
    assert math.isclose(r.p_value, 0.132778, abs_tol=1e-6)
    assert r.stat_significant == "NOT Statistically Significant"


def test_mad_and_r_squared(spark, durations):
    m = outliers.mad_outliers(durations, ["duration"]).first()
    assert (m.median_val, m.mad, m.outliers) == (15.0, 5.0, 1)
    r2 = selection.r_squared_screen(durations, ["duration"], "y", "yes", "no", 0.01).first()
    assert math.isclose(r2.r_squared, 0.293587, abs_tol=1e-6) and r2.selected


def test_categorical_audit_tie_goes_to_smaller_value(spark):
    df = spark.createDataFrame([(v,) for v in ["single", "single", "married", "married", "unknown"]],
                               "marital string")
    r = audit.categorical_audit(df, ["marital"]).first()
    assert (r.unique_val, r.mode_val, r.null_val) == (3, "married", 1)


def test_confusion_matrix_and_accuracy(spark, tmp_path):
    # made-up scores and outcomes: id 1 has no outcome row, id 7 no score
    actual = {2: "yes", 3: "yes", 4: "no", 5: "no", 6: "no", 7: "yes"}
    predicted = {1: "yes", 2: "yes", 3: "no", 4: "no", 5: "no", 6: "yes"}
    spark.createDataFrame([(k, v, "2009-01-01 00:00:00") for k, v in actual.items()],
                          "contact_id bigint, y string, loaded_ts string") \
        .selectExpr("contact_id", "y", "CAST(loaded_ts AS TIMESTAMP) AS loaded_ts") \
        .write.parquet(str(tmp_path / "bank_contacts.parquet"))
    spark.createDataFrame([(k, "Bayes_Model", v, 0.8) for k, v in predicted.items()],
                          "contact_id bigint, model_name string, predicted_value string, probability double") \
        .write.parquet(str(tmp_path / "contact_scores.parquet"))
    cm = {(r.actual_value, r.predicted_value): r.n for r in modelling.confusion_matrix(spark, str(tmp_path)).collect()}
    assert cm == {("yes", "yes"): 1, ("yes", "no"): 1, ("no", "no"): 2, ("no", "yes"): 1}
    acc = modelling.model_accuracy(spark, str(tmp_path)).first()
    assert (acc.model_name, acc.n_cases, acc.n_correct, acc.accuracy) == ("bayes_model", 5, 3, 0.6)


def test_constant_column_has_no_z_scores(spark):
    df = spark.createDataFrame([(0.1, "yes"), (0.1, "no"), (0.1, "no")], "v double, y string")
    row = audit.numeric_audit(df, ["v"], "y").first()
    assert (row.z_score_min, row.z_score_max, row.outliers) == (None, None, 0)
