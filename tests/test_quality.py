"""Quality reports: table checks, landing audit, NaN profile, validation."""

from pyspark.sql import functions as F

from tastelake.operators import quality
from tastelake.schemas import LANDED_FILES, REVIEW_RAW


def test_table_checks_reports_unreadable_and_empty_tables(spark, tmp_path):
    good, empty, empty_dir = str(tmp_path / "good"), str(tmp_path / "empty"), tmp_path / "nothing"
    spark.range(3).write.parquet(good)
    spark.range(0).write.parquet(empty)
    empty_dir.mkdir()
    rep = quality.table_checks(spark, {"good": good, "empty": empty, "dir": str(empty_dir),
                                       "missing": str(tmp_path / "absent")})
    rows = {r["table_name"]: r for r in rep.collect()}
    assert rows["good"]["status"] == "SUCCESS" and rows["good"]["n_rows"] == 3
    assert [rows[t]["status"] for t in ("empty", "dir", "missing")] == ["FAIL"] * 3
    assert rows["missing"]["n_rows"] is None


def test_source_audit_counts_each_input(spark):
    # A made-up landing listing for the test.
    import datetime as dt
    t = dt.datetime(2020, 1, 1)
    rows = [("raw/2020-01/business/part-0.csv", 10, 5, t), ("raw/2020-01/business/part-0.csv", 10, 5, t),
            ("raw/2020-01/review/part-0.json", 10, None, t), ("raw/2020-01/tip/part-0.csv.tmp", 10, 3, t),
            ("raw/2020-01/_SUCCESS", 0, 0, t), ("raw/2020-01/checkin/part-1.csv", 0, 0, t),
            ("raw/2020-01/user/part-0.csv", 10, 4, t)]
    rep = {(r["batch"], r["input"]): r for r in quality.source_audit(spark.createDataFrame(rows, LANDED_FILES)).collect()}
    assert len(rep) == 5
    assert (rep[("2020-01", "business")]["n_objects"], rep[("2020-01", "business")]["n_lines"]) == (1, 5)
    assert rep[("2020-01", "review")]["status"] == "PRESENT" and rep[("2020-01", "review")]["n_lines"] == 0
    for missing in ("tip", "checkin", "user"):
        assert rep[("2020-01", missing)]["status"] == "MISSING"


def test_nan_profile_counts(spark):
    df = spark.createDataFrame([("NaN",), ("Nan",), ("abc",), ("",), (None,), ("  ",)], "c string")
    r = quality.nan_profile(df).collect()[0]
    assert (r["column_name"], r["nan_count"], r["blank_count"], r["null_count"]) == ("c", 2, 2, 1)


def test_validation_reasons_and_duplicates(spark):
    # Made-up review rows for the test, including deliberately invalid ones.
    base = ("r1", "u", "b", 4.0, 1, 0, 0, "t", "2020-01-01 00:00:00")
    rows = [base, base, base,
            ("r2", None, "b", 4.0, 1, 0, 0, "t", "2020-01-01 00:00:00"),
            ("r3", "u", None, 4.0, 1, 0, 0, "t", "2020-01-01 00:00:00"),
            ("r4", "u", "b", 4.5, 1, 0, 0, "t", "2020-01-01 00:00:00"),
            ("r5", "u", "b", 4.0, 1, 0, 0, "t", "2020-02-30 00:00:00"),
            ("r1", "u", "b", 4.0, 2, 0, 0, "t2", "2020-01-02 00:00:00")]
    df = spark.createDataFrame(rows, REVIEW_RAW).withColumn("_row_id", F.monotonically_increasing_id())
    out = quality.validate_reviews(df).collect()
    reasons = sorted(r["reason"] for r in out if r["reason"])
    assert reasons == ["bad_date", "bad_stars", "duplicate", "duplicate", "null_business", "null_user"]
    assert len(out) == len(rows)
