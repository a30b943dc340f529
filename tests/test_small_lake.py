"""Questions over a lake small enough to answer by hand. All businesses, users and texts are
made up for the tests."""

import datetime as dt

import pytest

from tastelake.plans import answers, jobs, lake
from tastelake.schemas import BUSINESS_RAW, CHECKIN_RAW, REVIEW_RAW, TIP_RAW, USER_RAW


def business(i, name, city, code, stars, count, is_open, categories):
    return (i, name, None, city, "AZ", code, None, None, stars, count, is_open, None, categories, None)


BUSINESSES = [
    business("b1", "Casa", "Mesa", "100", "4.5", "10", "1", "Restaurants, Mexican"),
    business("b2", "Casa", "Mesa", "100", "4.5", "9", "0", "Bars, Restaurants"),
    business("b3", "Dock", "Yuma", "200", "4.5d", "99", "1", "Bars"),
    business("b3", "Dock", "Yuma", "200", "3.0", "8", "1", "Bars"),
]
REVIEWS = [
    ("r1", "u1", "b1", 5.0, 3, 0, 0, "fine", "2019-05-01 10:00:00"),
    ("r2", "u1", "b2", 4.0, 0, 0, 0, "good food", "2019-05-02 10:00:00"),
    ("r3", "u2", "b1", 3.0, 0, 0, 0, "so so", "2019-06-01 10:00:00\n"),
    ("r4", "u2", "b3", 5.0, 0, 0, 0, None, "2019-06-02 10:00:00"),
    ("r5", "u3", "gone", 5.0, 0, 0, 0, "lost", "2019-06-03 10:00:00"),
]
TIPS = [("b1", "u2", "go early", "2019-05-01 10:00:00"), ("b1", "u2", "go", "2019-04-30 23:59:59"), ("b3", "u2", "late", "2019-06-02 10:00:00"),
        ("b3", "u2", "later", "2020-01-01 00:00:00"), (None, "u1", "where", "2020-01-01 00:00:00")]
CHECKINS = [("b1", "2019-05-01 10:00:00, 2019-05-01 11:00:00"), ("b2", "2019-05-06 10:00:00"), ("b3", "2019-06-01 10:00:00"), ("b3", None)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("small")
    users = [(u, n, 1, "2018-01-01 00:00:00", "None", 0, 0, 0, "", 0, 4.0, *range(11)) for u, n in (("u1", "Ann"), ("u2", "Bo"))]
    for name, rows, schema in (("businesses", BUSINESSES, BUSINESS_RAW), ("reviews", REVIEWS, REVIEW_RAW), ("tips", TIPS, TIP_RAW),
                               ("checkins", CHECKINS, CHECKIN_RAW), ("reviewers", users, USER_RAW)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) if columns else tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("job, expected", [
    (jobs.rating_distribution, [("3.0", 1), ("4.5", 2), ("4.5d", 1)]),
    (jobs.open_closed_counts, [("0", 1), ("1", 3)]),
    # Three stars are not above three; the doubled business counts its review twice.
    (jobs.positive_reviews_by_name, [("Casa", 2), ("Dock", 2)]),
    (jobs.top_positive_names, [(1, "Casa", 2), (2, "Dock", 2)]),
    (jobs.highest_rated, [(1, "b1", "Casa", "Mesa", 4.5, 10), (2, "b2", "Casa", "Mesa", 4.5, 9), (3, "b3", "Dock", "Yuma", 3.0, 8)]),
    (jobs.top_restaurants_by_city, [("AZ", "Mesa", 1, "b1", "Casa", 4.5, 10), ("AZ", "Mesa", 2, "b2", "Casa", 4.5, 9)]),
    (jobs.most_visited_by_area, [("100", 1, "b1", "Casa", 2), ("200", 1, "b3", "Dock", 1)]),
    (jobs.popular_by_category, [("Bars", 1, "b2", 1), ("Bars", 2, "b3", 1), ("Mexican", 1, "b1", 2), ("Restaurants", 1, "b1", 2),
                                ("Restaurants", 2, "b2", 1)]),
    (jobs.most_active_users, [(1, "u2", "Bo", 3, 4, 7), (2, "u1", "Ann", 2, 1, 3)]),
    (jobs.checkin_activity_by_weekday, [("b1", 3, 2), ("b2", 1, 1), ("b3", 6, 1)]),
    (jobs.checkin_activity_by_month, [("b1", "2019-05", 2), ("b2", "2019-05", 1), ("b3", "2019-06", 1)]),
    (jobs.tips_vs_reviews, [("b1", 2, 2, 5.0, 4.5), ("b2", 0, 1, None, 9.0), ("b3", 2, 1, 4.5, None), ("gone", 0, 1, None, 4.0)]),
    # At the second of a review it counts; before the first one there is none.
    (jobs.tip_time_ratings, [("b1", "u2", "go early", TIPS[0][3], 1, 5.0), ("b1", "u2", "go", TIPS[1][3], 0, None),
                             ("b3", "u2", "late", TIPS[2][3], 1, 5.0), ("b3", "u2", "later", TIPS[3][3], 1, 5.0),
                             (None, "u1", "where", TIPS[4][3], None, None)]),
])
def test_answers_by_hand(spark, root, job, expected):
    assert rows(job(spark, root)) == sorted(expected, key=str)


def test_reviews_of_a_category_and_of_users(spark, root):
    assert rows(jobs.category_reviews(spark, root), "review_id", "name") == [("r1", "Casa"), ("r2", "Casa"), ("r3", "Casa")]
    history = rows(jobs.user_review_history(spark, root), "user_name", "business_name", "review_id", "stars")
    assert history == [("Ann", "Casa", "r1", 5.0), ("Ann", "Casa", "r2", 4.0), ("Bo", "Casa", "r3", 3.0)] + [("Bo", "Dock", "r4", 5.0)] * 2


def test_user_table(spark, root):
    table = jobs.build_user(spark, root)
    assert table.columns[-4:] == ["compliment_cool", "compliment_cute", "compliment_funny", "compliment_hot"]
    # The counters of the raw rows are numbered: hot is 0, cute 3, cool 7 and funny 8.
    assert rows(table, "user_id", *table.columns[-4:]) == [("u1", 7, 3, 8, 0), ("u2", 7, 3, 8, 0)]


def test_a_date_with_a_line_feed_is_invalid(spark, root, tmp_path):
    years = lake.partitioned_review_write(spark, root, str(tmp_path / "by_year"))
    assert {(r["review_id"], r["review_year"]) for r in years.collect()} == {("r1", 2019), ("r2", 2019), ("r3", None), ("r4", 2019)}


def test_the_written_lake_answers_like_the_raw_inputs(spark, root, tmp_path):
    lake_root = str(tmp_path / "lake")
    lake.build_lake(spark, root, lake_root)
    for name in [*answers.QUESTIONS, "most_active_users", "top_restaurants_by_city", "open_after", "user_review_history", "business_review_stats",
                 "monthly_review_trend", "tips_vs_reviews", "tip_time_ratings", "chain_summary"]:
        known = lambda df: [r for r in rows(df) if "gone" not in r]
        assert known(answers.ask_lake(spark, lake_root, name)) == known(getattr(jobs, name)(spark, root)), name
    with pytest.raises(ValueError, match="attributes"):
        answers.ask_lake(spark, lake_root, "attribute_ratings")
    found = rows(answers.lake_answers_by_name(spark, lake_root, ["popular_by_category", "open_closed_counts"]))
    assert ("open_closed_counts", None, "1", 3.0) in found and ("popular_by_category", "Mexican", "b1", 2.0) in found and len(found) == 7


def test_csv_without_line_breaks_in_fields_is_read_by_many_tasks(spark, tmp_path):
    path = tmp_path / "tips.csv"
    path.write_text("text,business_id,user_id,date\n" + "".join(f"tip {i},b{i % 7},u1,2020-01-01 00:00:00\n" for i in range(60_000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        from tastelake.plans.inputs import Inputs
        assert Inputs(spark, str(tmp_path)).raw("tips").rdd.getNumPartitions() == 1
        spark.conf.set("spark.tastelake.csv.multiLine", "false")
        tips = Inputs(spark, str(tmp_path)).raw("tips")
        assert tips.rdd.getNumPartitions() > 5 and tips.distinct().count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.unset("spark.tastelake.csv.multiLine")


def test_an_unusual_day_and_a_season_are_found(spark):
    from tastelake.operators import seasons
    start = dt.datetime(2018, 1, 1, 12)
    days = [start + dt.timedelta(d) for d in range(730)]
    # Two check-ins a day, four in July, and forty on one day in March.
    times = [("b", d) for d in days for _ in range(40 if d.date() == dt.date(2019, 3, 13) else 4 if d.month == 7 else 2)]
    checkins = spark.createDataFrame(times, "business_id string, checkin_ts timestamp_ntz")
    found = seasons.unusual_days(checkins, spark.createDataFrame([("b", "AZ")], "business_id string, state string")).collect()
    assert [str(r["day"]) for r in found if r["unusual"]] == ["2019-03-13"] and len(found) == 730
    assert all(abs(r["trend"] + r["weekday_part"] + r["season_part"] + r["rest"] - r["n_checkins"]) < 1e-9 for r in found)
    months = {r["month"]: r for r in seasons.seasonal_checkins(checkins, spark.createDataFrame([("b", "Bars")], "b_id string, category string")).collect()}
    assert len(months) == 12 and months[7]["monthly_mean"] == 124 and months[7]["departure"] == max(m["departure"] for m in months.values())
    assert abs(sum(m["departure"] for m in months.values())) < 1e-9
    nothing = seasons.seasonal_checkins(checkins.limit(0), spark.createDataFrame([("b", "Bars")], "b_id string, category string"))
    assert nothing.count() == 0
