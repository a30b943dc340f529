"""Hours, sentiment, users, sessions, reviews: hand-built rows and brute-force checks."""

import datetime as dt

from pyspark.sql import functions as F

from tastelake.operators import hours, reviews as rv, sessions, text, users
from tastelake.schemas import REVIEW_RAW, TIP_RAW

BUSINESS_LAKE = ("b_id string, name string, is_open string, hours string")


def test_open_after_edges(spark):
    # Made-up businesses and opening hours for the test.
    rows = [("a", "A", "1", '{"Monday": "10:00-22:00"}'), ("b", "B", "1", '{"Monday": "10:00-22:01"}'),
            ("c", "C", "1", "{'Saturday': '18:0-2:0'}"), ("d", "D", "1", '{"Sunday": "0:0-0:0"}'),
            ("e", "E", "1", None), ("f", "F", "0", '{"Monday": "10:00-23:00"}')]
    b = spark.createDataFrame(rows, BUSINESS_LAKE)
    got = sorted((r["b_id"], r["day"]) for r in hours.open_after(b).collect())
    assert got == [("b", "Monday"), ("c", "Saturday"), ("d", "Sunday")]
    weekly = {r["b_id"]: r["open_minutes"] for r in hours.weekly_open_hours(b).collect()}
    assert weekly["c"] == 480 and weekly["d"] == 1440


def test_open_at_time_spill(spark):
    # Made-up opening hours for the test.
    rows = [("a", "A", "1", '{"Thursday": "20:00-1:30"}'), ("b", "B", "1", '{"Friday": "22:00-23:00"}'),
            ("c", "C", "1", '{"Friday": "18:00-2:00"}'), ("d", "D", "1", '{"Friday": "23:00-23:30"}')]
    b = spark.createDataFrame(rows, BUSINESS_LAKE)
    assert sorted(r["b_id"] for r in hours.open_at_time(b, "Friday", 23 * 60).collect()) == ["c", "d"]
    assert sorted(r["b_id"] for r in hours.open_at_time(b, "Friday", 60).collect()) == ["a"]


def test_sentiment_scores(spark):
    lex = spark.createDataFrame([("great", 2.0), ("good", 1.0), ("bad", -2.0)], "word string, weight double")
    # Made-up review texts for the test.
    texts = spark.createDataFrame([("x", "Great food, good service"), ("y", "Bad wait but good coffee"),
                                   ("z", "We came on Tuesday"), ("z", ""), ("z", None)], "business_id string, text string")
    got = {r["business_id"]: r for r in text.text_scores(texts, lex, ["business_id"]).collect()}
    assert got["x"]["score"] == 1.5 and got["y"]["score"] == -0.5
    agg = {r["business_id"]: r for r in text.business_sentiment(
        texts.withColumn("x", F.lit(1)).select("business_id", "text"),
        spark.createDataFrame([], TIP_RAW), lex).collect()}
    assert agg["z"]["n_texts"] == 2 and agg["z"]["sentiment"] == 0.0


def test_elite_years(spark):
    # Made-up reviewer elite lists for the test.
    u = spark.createDataFrame([("a", 4.0, "2018,2019,20,20"), ("b", 2.0, "20,20,20"), ("c", None, ""),
                               ("d", 3.0, None), ("e", 5.0, "2019, 2019,x")],
                              "user_id string, average_stars double, elite string")
    got = {r["year"]: (r["n_elite"], r["mean_average_stars"]) for r in users.elite_year_stats(u).collect()}
    assert got == {2018: (1, 4.0), 2019: (2, 4.5), 2020: (2, 3.0)}


def _review(rid, user, biz, stars, useful, text_, date):
    return (rid, user, biz, stars, useful, 0, 0, text_, date)


def test_sessions_gap_boundary(spark):
    # Made-up reviews and a tip for the test.
    rows = [_review("r1", "u", "b1", 4.0, 0, "t", "2020-01-01 23:50:00"),
            _review("r2", "u", "b2", 4.0, 0, "t", "2020-01-02 00:20:00"),
            _review("r3", "u", "b1", 4.0, 0, "t", "2020-01-02 00:50:01"),
            _review("r4", "v", "b1", 4.0, 0, "t", "bad")]
    r = spark.createDataFrame(rows, REVIEW_RAW)
    t = spark.createDataFrame([("b3", "u", "tip", "2020-01-02 01:10:00")], TIP_RAW)
    got = sorted((x["session_start"], x["session_end"], x["n_events"], x["n_businesses"])
                 for x in sessions.activity_sessions(r, t, 30).collect())
    assert got == [(dt.datetime(2020, 1, 1, 23, 50), dt.datetime(2020, 1, 2, 0, 20), 2, 2),
                   (dt.datetime(2020, 1, 2, 0, 50, 1), dt.datetime(2020, 1, 2, 1, 10), 2, 2)]


def test_latest_versions_merge_is_idempotent(spark):
    # Made-up review versions for the test, one with an invalid date.
    rows = [_review("r1", "u", "b", 3.0, 1, "short", "2020-01-01 00:00:00"),
            _review("r1", "u", "b", 4.0, 2, "longer", "2020-02-01 00:00:00"),
            _review("r1", "u", "b", 5.0, 9, "bad date", "2020-13-01 00:00:00"),
            _review("r2", "u", "b", 2.0, 1, None, "2020-01-01 00:00:00"),
            _review("r2", "u", "b", 1.0, 1, "a", "2020-01-01 00:00:00")]
    df = spark.createDataFrame(rows, REVIEW_RAW)
    once = rv.merge_reviews(df.limit(0), df)
    twice = rv.merge_reviews(once, df)
    got = {r["review_id"]: (r["stars"], r["text"]) for r in twice.collect()}
    assert got == {"r1": (4.0, "longer"), "r2": (1.0, "a")}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_recomputed_half_stars(spark):
    from tastelake.operators.business import round_half_star
    df = spark.createDataFrame([(4.25,), (4.75,), (4.2,), (1.0,)], "m double")
    assert [r[0] for r in df.select(round_half_star(F.col("m"))).collect()] == [4.5, 5.0, 4.0, 1.0]


def test_sentiment_scores_by_hand(spark):
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -1.0), ("GOOD", 4.0), (None, 9.0)], "word string, weight double")
    texts = spark.createDataFrame([(1, "Good, good but bad!"), (2, "nothing here"), (3, ""), (4, None)], "id int, text string")
    found = {r["id"]: r["score"] for r in text.text_scores(texts, lexicon, ["id"]).collect()}
    assert found == {1: (3 + 3 - 1) / 3, 2: 0.0, 3: 0.0, 4: None}


def test_highest_rated_skips_unparseable_and_filters_min_reviews(spark):
    from tastelake.operators import business
    # Made-up business lake rows for the test, with unparseable numbers.
    rows = [("a", "A", "X", "4.5", "10"), ("b", "B", "X", "5.0", "2"), ("c", "C", "X", "abc", "50"),
            ("d", "D", "X", "4.5", "12.0"), ("e", "E", "X", "4.5", "30")]
    b = spark.createDataFrame(rows, "b_id string, name string, city string, star string, review_count string")
    got = [(r["rank"], r["b_id"]) for r in business.highest_rated(b, k=10, min_reviews=5).orderBy("rank").collect()]
    assert got == [(1, "e"), (2, "a")]
