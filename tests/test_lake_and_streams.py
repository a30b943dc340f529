"""Writes and streams: lake build, CSV round trip, year partitions, merges and
streaming resume, all on small inputs written by the test."""

import shutil
import os

import pytest
from pyspark.sql import functions as F

from tastelake.plans import jobs, lake
from tastelake.schemas import RAW_SCHEMAS, TIP_RAW
from tastelake.streaming import jobs as sj


def test_build_lake_reports_six_tables(spark, sf001, tmp_path):
    rep = {r["table_name"]: r for r in lake.build_lake(spark, sf001, str(tmp_path / "lake")).collect()}
    assert set(rep) == {"business", "business_rest", "review", "user", "tip", "checkin"}
    assert [rep[t]["n_columns"] for t in ("business", "business_rest", "review", "user", "tip", "checkin")] == \
        [16, 16, 10, 15, 5, 6]
    assert all(r["status"] == "SUCCESS" for r in rep.values())
    assert rep["review"]["n_rows"] == jobs.build_review(spark, sf001).count()


def test_build_lake_refuses_missing_inputs(spark, sf001, tmp_path):
    root = tmp_path / "raw"
    root.mkdir()
    for name in ("businesses", "reviews", "reviewers"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(root / f"{name}.parquet"))
    spark.createDataFrame([], TIP_RAW).write.parquet(str(root / "tips.parquet"))
    with pytest.raises(RuntimeError) as err:
        lake.build_lake(spark, str(root), str(tmp_path / "lake"))
    assert "tips (empty)" in str(err.value) and "checkins (missing)" in str(err.value)
    assert not (tmp_path / "lake").exists()


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    root = tmp_path / "raw"
    # Made-up tips with separators, quotes, backslashes, line breaks and outer spaces.
    tips = [("b1", "u1", ' a, "quoted" \\ back\nslash ', "2020-01-01 00:00:00"), ("b2", "u2", " ", None),
            ("b3", "u3", None, "2020-01-01 00:00:00"), ("b4", "u4", "ünïcode ✓" * 500, "x"),
            ("b5", "u5", "carriage\r\nreturn and lone\rreturn", "y"), ("b6", "u6", "\"", "z"),
            ("b7", "u7", "ends with backslash \\", "w"), ("b8", "u8", "", "v")]
    spark.createDataFrame(tips, TIP_RAW).write.parquet(str(root / "tips.parquet"))
    spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "businesses.parquet")) \
        .write.parquet(str(root / "businesses.parquet"))
    spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "checkins.parquet")) \
        .write.parquet(str(root / "checkins.parquet"))
    rep = {r["table_name"]: r for r in lake.export_raw_csv(spark, str(root), str(tmp_path / "csv")).collect()}
    for r in rep.values():
        assert r["rows_in"] == r["rows_out"] and r["rows_changed"] == 0


def test_year_partitions_reload_only_chosen_years(spark, sf001, tmp_path):
    path = str(tmp_path / "by_year")
    full = lake.partitioned_review_write(spark, sf001, path).collect()
    assert len(full) == jobs.build_review(spark, sf001).count()
    years = sorted({r["review_year"] for r in full if r["review_year"] is not None})
    keep = min(years)
    keep_dir = os.path.join(path, f"review_year={keep}")
    before = sorted(os.listdir(keep_dir))
    lake.reload_review_years(spark, sf001, path, [max(years)])
    assert sorted(os.listdir(keep_dir)) == before
    again = lake.read_partitioned_review(spark, path)
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(again.collect(), key=key) == sorted(full, key=key)


def test_reloading_a_year_that_left_the_inputs_empties_it(spark, sf001, tmp_path):
    path, raw = str(tmp_path / "by_year"), tmp_path / "raw"
    lake.partitioned_review_write(spark, sf001, path)
    spark.read.parquet(f"{sf001}/reviews.parquet").where("date NOT LIKE '2021%'").write.parquet(str(raw / "reviews.parquet"))
    spark.read.parquet(f"{sf001}/businesses.parquet").write.parquet(str(raw / "businesses.parquet"))
    before = {r[0]: r[1] for r in lake.read_partitioned_review(spark, path).groupBy("review_year").count().collect()}
    lake.reload_review_years(spark, str(raw), path, [2020, 2021])
    after = {r[0]: r[1] for r in lake.read_partitioned_review(spark, path).groupBy("review_year").count().collect()}
    assert before.pop(2021) > 0 and after == before


def test_review_upsert_is_one_row_per_id(spark, sf001, tmp_path):
    out = lake.review_upsert(spark, sf001, str(tmp_path / "upsert"))
    assert out.count() == out.select("review_id").distinct().count()
    assert out.count() == spark.read.parquet(f"{sf001}/reviews.parquet").select("review_id").distinct().count()


def test_streaming_counts_resume_without_double_counting(spark, sf001, tmp_path):
    src = tmp_path / "src"
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    a, b = reviews.randomSplit([0.5, 0.5], seed=1)
    a.write.parquet(str(src / "part1"))
    out = str(tmp_path / "out")
    sj.review_stream_counts_run(spark, str(src), out).awaitTermination()
    b.write.parquet(str(src / "part2"))
    a.write.parquet(str(src / "part3"))  # a re-delivery of the first half
    sj.review_stream_counts_run(spark, str(src), out).awaitTermination()
    got = {r["business_id"]: r["n_reviews"] for r in sj.latest_rows(spark, f"{out}/sink", ["business_id"], sj.COUNTS_SCHEMA).collect()}
    want = {r[0]: r[1] for r in reviews.where(F.col("business_id").isNotNull()).groupBy("business_id")
            .agg(F.count_distinct("review_id")).collect()}
    assert got == want


def test_streaming_latest_rating_retracts_older_versions(spark, sf001, tmp_path):
    from tastelake.streaming import retraction
    src = tmp_path / "src"
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    # Newest versions arrive first; the older ones arrive later, after a restart.
    newest_first = reviews.orderBy(F.col("date").desc())
    parts = newest_first.randomSplit([0.4, 0.3, 0.3], seed=2)
    out = str(tmp_path / "out")
    for i, part in enumerate(parts):
        part.write.parquet(str(src / f"p{i}"))
        stream = sj.read_stream(spark, str(src), "reviews")
        retraction.run_latest_rating(spark, stream, out)
    got = {r["business_id"]: (r["n_reviews"], round(r["mean_stars"] or 0, 9))
           for r in retraction.current_ratings(spark, out).collect()}
    latest = jobs.latest_reviews(spark, sf001).where(F.col("business_id").isNotNull())
    want = {r[0]: (r[1], round(r[2] or 0, 9)) for r in latest.groupBy("business_id")
            .agg(F.count(F.lit(1)), F.avg("stars")).collect()}
    assert got == want


def test_tip_dedupe_stream_writes_each_tip_once(spark, sf001, tmp_path):
    src = tmp_path / "src"
    tips = spark.read.parquet(f"{sf001}/tips.parquet")
    tips.write.parquet(str(src / "a"))
    out = str(tmp_path / "out")
    sj.tip_stream_dedupe_run(spark, str(src), out).awaitTermination()
    tips.write.parquet(str(src / "b"))
    sj.tip_stream_dedupe_run(spark, str(src), out).awaitTermination()
    got = spark.read.schema(RAW_SCHEMAS["tips"]).parquet(f"{out}/sink")
    assert got.count() == tips.distinct().count()
    assert got.exceptAll(tips.distinct()).count() == 0


def test_sql_over_lake_views(spark, sf001, tmp_path):
    from tastelake.sources import register_lake, sql_over
    lake_root = str(tmp_path / "lake")
    lake.build_lake(spark, sf001, lake_root)
    views = register_lake(spark, lake_root, prefix="t_")
    assert "t_checkin" in views
    days = spark.sql("SELECT day, sum(checkin_count) AS n FROM t_checkin WHERE day IS NOT NULL GROUP BY day")
    assert days.count() <= 7
    rest = sql_over(spark, "SELECT count(*) AS n FROM {b} WHERE category_1 = 'Restaurants'",
                    b=spark.read.parquet(f"{lake_root}/business"))
    assert rest.first()["n"] >= 0


def test_csv_reader_binds_columns_by_name(spark, tmp_path):
    from tastelake.sources import read_csv_by_header
    path = str(tmp_path / "checkins.csv")
    with open(path, "w") as f:
        f.write('date,extra,business_id\n"2020-01-01 10:00:00, 2020-01-02 10:00:00",x,b1\n')
    df = read_csv_by_header(spark, path, RAW_SCHEMAS["checkins"])
    assert df.columns == ["business_id", "date"]
    assert df.first()["business_id"] == "b1"


def test_json_reader_uses_declared_types(spark, tmp_path):
    from tastelake.sources import read_json_lines
    path = str(tmp_path / "reviews.json")
    with open(path, "w") as f:
        f.write('{"review_id": "r", "stars": 4, "useful": 2, "date": "2020-01-01 00:00:00"}\n')
    df = read_json_lines(spark, path, RAW_SCHEMAS["reviews"])
    row = df.first()
    assert row["stars"] == 4.0 and row["useful"] == 2 and row["text"] is None


def test_lake_from_csv_and_json_deliveries_matches_parquet(spark, sf001, tmp_path):
    from tastelake.plans.inputs import DELIVERED_FORMATS
    raw = tmp_path / "landing"
    for name, fmt in DELIVERED_FORMATS.items():
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if fmt == "csv":
            lake.write_csv(df, str(raw / f"{name}.csv"))
        else:
            df.write.json(str(raw / f"{name}.json"))
    a = {r["table_name"]: r["n_rows"] for r in
         lake.build_lake(spark, str(raw), str(tmp_path / "lake_a"), formats=DELIVERED_FORMATS).collect()}
    b = {r["table_name"]: r["n_rows"] for r in lake.build_lake(spark, sf001, str(tmp_path / "lake_b")).collect()}
    assert a == b
    for t in ("business", "review", "user", "checkin"):
        x = spark.read.parquet(str(tmp_path / "lake_a" / t))
        y = spark.read.parquet(str(tmp_path / "lake_b" / t))
        norm = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in y.columns]
        assert x.select(*norm).exceptAll(y.select(*norm)).count() == 0, t


def test_review_merge_touches_only_delivered_buckets(spark, sf001, tmp_path):
    path = str(tmp_path / "reviews")
    raw = spark.read.parquet(f"{sf001}/reviews.parquet")
    lake.merge_review_delivery(spark, path, raw, n_buckets=8)
    before = {b: sorted(os.listdir(os.path.join(path, b))) for b in os.listdir(path) if b.startswith("_bucket=")}
    one = raw.limit(1).collect()[0]
    # A made-up newer version of one review.
    newer = spark.createDataFrame([one.asDict() | {"date": "2099-01-01 00:00:00", "useful": 99}], raw.schema)
    lake.merge_review_delivery(spark, path, newer, n_buckets=8)
    bucket = spark.read.parquet(path).where(F.col("review_id") == one["review_id"]).first()["_bucket"]
    after = {b: sorted(os.listdir(os.path.join(path, b))) for b in os.listdir(path) if b.startswith("_bucket=")}
    for b, files in before.items():
        if b != f"_bucket={bucket}":
            assert after[b] == files
    table = lake.read_review_table(spark, path)
    assert table.where(F.col("review_id") == one["review_id"]).first()["useful"] == 99
    n = table.count()
    lake.merge_review_delivery(spark, path, newer, n_buckets=8)
    assert lake.read_review_table(spark, path).count() == n


def test_watermarked_daily_counts_drop_late_reviews(spark, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "out")

    def review(rid, date):
        return (rid, "u", "b1", 4.0, 0, 0, 0, "t", date)

    def deliver(name, rows):
        spark.createDataFrame(rows, RAW_SCHEMAS["reviews"]).write.parquet(str(src / name))
        sj.review_stream_watermarked_run(spark, str(src), out, lateness="1 day").awaitTermination()

    # Made-up deliveries: day 1 and 2, then day 10 moves the watermark to day 9.
    deliver("a", [review("r1", "2020-01-01 10:00:00"), review("r2", "2020-01-02 10:00:00")])
    deliver("b", [review("r3", "2020-01-10 10:00:00")])
    # Arrives after day 1 closed: dropped. Day 11 moves the watermark past day 10.
    deliver("c", [review("r4", "2020-01-01 12:00:00"), review("r5", "2020-01-11 10:00:00")])
    deliver("d", [review("r6", "2020-01-20 10:00:00")])
    got = {(str(r["day"]), r["n_reviews"]) for r in spark.read.parquet(f"{out}/sink").collect()}
    assert ("2020-01-01", 1) in got and ("2020-01-02", 1) in got and ("2020-01-10", 1) in got
    assert ("2020-01-01", 2) not in got


def test_landed_ingest_takes_each_object_once_across_restarts(spark, tmp_path):
    import datetime as dt
    from tastelake.schemas import LANDED_FILES
    src, out = tmp_path / "src", str(tmp_path / "out")
    t = dt.datetime(2021, 1, 1)
    first = [("raw/2021-01/review/part-0.json", 10, 5, t), ("raw/2021-01/tip/part-0.csv.tmp", 10, 5, t)]
    second = [("raw/2021-01/review/part-0.json", 10, None, t), ("raw/2021-01/tip/part-0.csv", 10, 7, t),
              ("raw/2021-01/user/part-0.json", 0, 0, t)]
    spark.createDataFrame(first, LANDED_FILES).write.parquet(str(src / "a"))
    sj.landed_file_ingest_run(spark, str(src), out).awaitTermination()
    spark.createDataFrame(second, LANDED_FILES).write.parquet(str(src / "b"))
    sj.landed_file_ingest_run(spark, str(src), out).awaitTermination()
    got = sorted(tuple(r) for r in sj.latest_rows(spark, f"{out}/sink", ["object_key"], sj.INGEST_SCHEMA).collect())
    assert got == [("raw/2021-01/review/part-0.json", "2021-01", "review", 5),
                   ("raw/2021-01/tip/part-0.csv", "2021-01", "tip", 7)]


def test_hourly_checkins_stream_matches_batch(spark, sf001, tmp_path):
    from tastelake.operators import tables
    src, out = tmp_path / "src", str(tmp_path / "out")
    checkins = spark.read.parquet(f"{sf001}/checkins.parquet")
    a, b = checkins.randomSplit([0.5, 0.5], seed=3)
    a.write.parquet(str(src / "a"))
    sj.checkin_stream_hourly_run(spark, str(src), out).awaitTermination()
    b.write.parquet(str(src / "b"))
    sj.checkin_stream_hourly_run(spark, str(src), out).awaitTermination()
    got = sorted(tuple(r) for r in sj.latest_rows(spark, f"{out}/sink", ["business_id", "window_start"],
                                                   sj.HOURLY_SCHEMA).collect())
    batch = (tables.explode_checkins(checkins)
             .groupBy("business_id", F.window("checkin_ts", "1 hour")["start"].alias("w")).count())
    assert got == sorted(tuple(r) for r in batch.collect())


def test_a_read_error_never_replaces_stored_reviews(spark, sf001, tmp_path):
    path, raw = str(tmp_path / "table"), spark.read.parquet(f"{sf001}/reviews.parquet")
    lake.merge_review_delivery(spark, path, raw, n_buckets=4)
    rows = lake.read_review_table(spark, path).count()
    broken = next((tmp_path / "table").glob("_bucket=*/*.parquet"))
    content = broken.read_bytes()
    broken.write_bytes(b"damaged on purpose by this test")
    with pytest.raises(Exception):
        lake.merge_review_delivery(spark, path, raw.limit(50), n_buckets=4)
    broken.write_bytes(content)
    (broken.parent / f".{broken.name}.crc").unlink(missing_ok=True)
    assert lake.read_review_table(spark, path).count() == rows


def test_a_stopped_merge_is_finished_by_the_next(spark, sf001, tmp_path, monkeypatch):
    path, raw = str(tmp_path / "table"), spark.read.parquet(f"{sf001}/reviews.parquet")
    lake.merge_review_delivery(spark, path, raw, n_buckets=4)
    rows = lake.read_review_table(spark, path).count()

    def stop(merged, table_path):
        shutil.rmtree(next((tmp_path / "table").glob("_bucket=*")))
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(lake, "_replace_buckets", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            lake.merge_review_delivery(spark, path, raw.limit(200), n_buckets=4)
    lake.merge_review_delivery(spark, path, raw.limit(0), n_buckets=4)
    assert lake.read_review_table(spark, path).count() == rows


def test_watermarked_counts_do_not_depend_on_the_number_of_files(spark, sf001, tmp_path):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    totals = []
    for files in (1, 6):
        src, out = str(tmp_path / f"src{files}"), str(tmp_path / f"out{files}")
        reviews.repartition(files).write.parquet(src)
        sj.review_stream_watermarked_run(spark, src, out).awaitTermination()
        totals.append(spark.read.parquet(f"{out}/sink").agg(F.sum("n_reviews")).first()[0])
    assert totals[0] == totals[1] > 0.9 * reviews.count()


def test_values_that_are_no_numbers_never_rank_first(spark):
    from tastelake.operators.business import _as_number
    rows = spark.createDataFrame([("4.5",), ("NaN",), ("Infinity",), ("x",), (None,)], "stars string")
    assert [r[0] for r in rows.select(_as_number("stars")).collect()] == [4.5, None, None, None, None]


def test_finished_merges_leave_no_copies(spark, sf001, tmp_path):
    table = tmp_path / "reviews"
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    for year in ("2015", "2018", "2018"):
        lake.merge_review_delivery(spark, str(table), reviews.where(F.col("date").startswith(year)), n_buckets=4)
    assert not list((tmp_path / "reviews_merges").rglob("*.parquet"))
    assert lake.read_review_table(spark, str(table)).count() == reviews.where("date LIKE '2015%' OR date LIKE '2018%'").select("review_id").distinct().count()


def test_a_growing_review_table_gets_more_buckets(spark, sf001, tmp_path, monkeypatch):
    path, reviews = str(tmp_path / "reviews"), spark.read.parquet(f"{sf001}/reviews.parquet")
    early, late = reviews.where("date < '2018'"), reviews.where("date >= '2018' OR date IS NULL")
    lake.merge_review_delivery(spark, path, early, n_buckets=2, bucket_rows=early.count())
    assert lake._bucket_counts(spark, path) == {2}
    replace = lake._replace_buckets

    def stop(merged, table_path):
        # As if the job had ended after it had deleted some of the old buckets.
        shutil.rmtree(next((tmp_path / "reviews").glob("_bucket=*")))
        raise RuntimeError("stopped")
    monkeypatch.setattr(lake, "_replace_buckets", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        lake.merge_review_delivery(spark, path, late, bucket_rows=reviews.count() // 10)
    monkeypatch.setattr(lake, "_replace_buckets", replace)
    lake.merge_review_delivery(spark, path, late, bucket_rows=reviews.count() // 10)
    assert lake._bucket_counts(spark, path) == {16}
    whole = str(tmp_path / "whole")
    lake.merge_review_delivery(spark, whole, reviews)
    a, b = (lake.read_review_table(spark, p) for p in (path, whole))
    assert a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_the_number_of_buckets_is_a_power_of_two(spark, sf001, tmp_path):
    with pytest.raises(ValueError, match="power of two"):
        lake.merge_review_delivery(spark, str(tmp_path / "t"), spark.read.parquet(f"{sf001}/reviews.parquet"), n_buckets=6)
