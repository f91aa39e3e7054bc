"""The profile of every column, on rows made up for the test."""

from tablelens.operators.audit import column_profile

SCHEMA = "id bigint, at timestamp, share double, word string, day date, ok boolean, small int"


def test_profile_of_odd_values(spark):
    nan = float("nan")
    rows = [(1, None, 0.0, "unknown", None, True, 5), (1, None, -0.0, "NaN", None, False, None), (None, None, nan, "", None, None, 5),
            (None, None, nan, None, None, True, -5), (2, None, None, "Unknown", None, True, 6)]
    found = column_profile(spark.createDataFrame(rows, SCHEMA))
    assert dict(found.dtypes)["position"] == "bigint"
    assert {r.col_name: (r.n_rows, r.n_null, r.n_nan, r.n_unknown, r.n_distinct) for r in found.collect()} == {
        "id": (5, 2, 0, 0, 2), "at": (5, 5, 0, 0, 0), "share": (5, 1, 2, 0, 2), "word": (5, 1, 0, 1, 4),
        "day": (5, 5, 0, 0, 0), "ok": (5, 1, 0, 0, 2), "small": (5, 1, 0, 0, 3)}
    assert {(r.n_rows, r.n_distinct) for r in column_profile(spark.createDataFrame([], SCHEMA)).collect()} == {(0, 0)}


def test_times_are_distinct_where_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 01:30 came twice on that day
        times = spark.sql("SELECT explode(array(timestamp '2023-11-05 05:30:00Z', timestamp '2023-11-05 06:30:00Z')) AS at")
        assert column_profile(times).first().n_distinct == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
