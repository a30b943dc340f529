"""Edge rows of the lake builders, the category match modes and the unpackers."""

import datetime as dt

from tastelake.operators import tables
from tastelake.schemas import BUSINESS_RAW, CHECKIN_RAW


def _business(spark, cats):
    rows = [(f"b{i}", f"n{i}", None, None, None, None, None, None, "4.0", "1", "1", None, c, None)
            for i, c in enumerate(cats)]
    return spark.createDataFrame(rows, BUSINESS_RAW)


def test_category_slots_and_match_modes(spark):
    cats = ["Restaurants", "Pizza, Restaurants", "Pizza,Restaurants", "A,B,C,Restaurants",
            "restaurants", "Pop-Up Restaurants", None, '["Pizza", "Restaurants"]', "Bars, Restaurants, Bars, "]
    b = tables.build_business(_business(spark, cats))
    rows = {r["b_id"]: r for r in b.collect()}
    assert (rows["b0"]["category_1"], rows["b0"]["category_2"], rows["b0"]["category_3"]) == ("Restaurants", None, None)
    assert rows["b1"]["category_2"] == " Restaurants"
    assert rows["b7"]["categories"] == "Pizza, Restaurants"
    assert rows["b7"]["category_1"] == "Pizza"
    slots = {r["b_id"] for r in tables.build_restaurants(b, match="slots").collect()}
    anyp = {r["b_id"] for r in tables.build_restaurants(b, match="any").collect()}
    assert slots == {"b0", "b2"}
    assert anyp == {"b0", "b1", "b2", "b3", "b7", "b8"}
    assert slots <= anyp


def test_explode_categories_trims_and_dedupes(spark):
    b = tables.build_business(_business(spark, ["A, B,A,", None, "Bars, bars"]))
    got = sorted((r["b_id"], r["category"]) for r in tables.explode_categories(b).collect())
    assert got == [("b0", "A"), ("b0", "B"), ("b2", "Bars"), ("b2", "bars")]


def test_checkin_first_date_weekday_and_count(spark):
    # Made-up check-in lists for the test, including junk and an invalid date.
    raw = spark.createDataFrame(
        [("x", "2024-01-07 10:00:00, 2024-01-08 11:00:00"), ("y", "junk"), ("z", "2024-02-30 10:00:00"),
         ("w", None), ("v", "")], CHECKIN_RAW)
    rows = {r["business_id"]: r for r in tables.build_checkin(raw).collect()}
    assert rows["x"]["date_only"] == dt.date(2024, 1, 7)
    assert (rows["x"]["day_number"], rows["x"]["day"], rows["x"]["checkin_count"]) == ("7", "Sun", 2)
    assert rows["y"]["date_only"] is None and rows["y"]["checkin_count"] == 1
    assert rows["z"]["date_only"] is None and rows["z"]["day"] is None
    assert rows["w"]["checkin_count"] is None
    assert rows["v"]["checkin_count"] == 1
    ts = tables.explode_checkins(raw).collect()
    assert sorted(r["checkin_ts"] for r in ts) == [dt.datetime(2024, 1, 7, 10), dt.datetime(2024, 1, 8, 11)]


def test_review_join_drops_orphans_and_doubles_duplicates(spark):
    # Made-up businesses and reviews for the test.
    b = tables.build_business(_business(spark, ["A", "B"]).unionByName(_business(spark, ["A"])))
    reviews = spark.createDataFrame(
        [("r1", "u", "b0", 4.0, 1, 0, 0, "t", "2020-01-01 00:00:00"),
         ("r2", "u", "zz", 4.0, 1, 0, 0, "t", "2020-01-01 00:00:00"),
         ("r3", "u", None, 4.0, 1, 0, 0, "t", "2020-01-01 00:00:00"),
         ("r4", "u", "b1", 4.0, 1, 0, 0, "t", "2020-01-01 00:00:00")],
        "review_id string, user_id string, business_id string, stars double, useful long, funny long, "
        "cool long, text string, date string")
    got = sorted(r["review_id"] for r in tables.build_review(reviews, b).collect())
    assert got == ["r1", "r1", "r4"]


def test_build_tip_ids_unique_for_identical_rows(spark):
    tips = spark.createDataFrame([("b", "u", "same", "d")] * 5, "business_id string, user_id string, text string, date string")
    out = tables.build_tip(tips.repartition(3))
    assert out.select("tip_id").distinct().count() == 5


def test_list_helpers_trim_white_space_and_parse_arrays(spark):
    from pyspark.sql import functions as F
    from tastelake.functions import normalize_categories, trimmed_pieces
    df = spark.createDataFrame([("\tBars , Pubs, ,",), ("['Pizza', 'Bars']",), ("[not json",), (None,)], "c string")
    got = df.select(trimmed_pieces(F.col("c")).alias("p"), normalize_categories(F.col("c")).alias("n")).collect()
    assert got[0]["p"] == ["Bars", "Pubs"]
    assert got[1]["n"] == "Pizza, Bars"
    assert got[2]["n"] == "[not json"
    assert got[3]["p"] is None and got[3]["n"] is None
