"""The project tables and the column lists the jobs audit and model.

Tables are Parquet folders or files named ``<name>.parquet`` below a data folder
passed by the caller; reads select only the columns a job needs, so Parquet column
pruning and filter pushdown apply.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# Numeric columns of the marketing contacts, in audit order.
CONTACT_NUMERIC = [
    "age", "duration", "campaign", "pdays", "emp_var_rate", "previous",
    "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed",
]

# Categorical columns of the marketing contacts, in audit order; y is the outcome.
CONTACT_CATEGORICAL = [
    "job", "marital", "education", "credit_default", "housing", "loan",
    "contact", "month", "day_of_week", "poutcome", "y",
]

# The documented values of each category.
_ANSWERS = ["no", "yes", "unknown"]
CATEGORY_VALUES = {
    "job": ["admin.", "blue-collar", "entrepreneur", "housemaid", "management", "retired", "self-employed", "services",
            "student", "technician", "unemployed", "unknown"],
    "marital": ["divorced", "married", "single", "unknown"],
    "education": ["basic.4y", "basic.6y", "basic.9y", "high.school", "illiterate", "professional.course",
                  "university.degree", "unknown"],
    "credit_default": _ANSWERS,
    "housing": _ANSWERS,
    "loan": _ANSWERS,
    "contact": ["cellular", "telephone"],
    "month": ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"],
    "day_of_week": ["mon", "tue", "wed", "thu", "fri"],
    "poutcome": ["failure", "nonexistent", "success"],
    "y": ["no", "yes"],
}

# The ten categories that describe a client or a call (the outcome excluded).
CONTACT_CATEGORIES = CONTACT_CATEGORICAL[:-1]

# The twenty model inputs, in the column order of the contact table.
CONTACT_INPUTS = [
    "age", "job", "marital", "education", "credit_default", "housing", "loan",
    "contact", "month", "day_of_week", "duration", "campaign", "pdays", "previous",
    "poutcome", "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed",
]

CONTACT_TARGET = "y"

# Missing-value rule of the numeric audit: durations at most 0 are missing,
# every other number is missing below 0.
CONTACT_MISSING_RULES = {"duration": "nonpositive"}

EXAM_SCORES = ["math_score", "reading_score", "writing_score"]
EXAM_TEXT = ["gender", "ethnicity", "parental_level_of_education", "lunch", "test_preparation_course"]
EDUCATION = "parental_level_of_education"


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
