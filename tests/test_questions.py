"""Attribute texts, recommendations, trust scores, category trends and SQL over the lake, on small rows made up here."""

import pytest
from pyspark.sql import functions as F

from tastelake.operators import profiles, recommend, reviews
from tastelake.plans import answers, jobs
from tastelake.schemas import BUSINESS_RAW, REVIEW_COLUMNS, REVIEW_RAW
from tastelake.streaming import rating_changes


@pytest.mark.parametrize("text, pairs", [
    ("{'WiFi': \"u'free'\", 'TakeOut': 'True', 'Late': True}", [("WiFi", "free"), ("TakeOut", "True"), ("Late", "True")]),
    ("{'Parking': \"{'lot': True, 'street': None}\", 'Price': '2'}", [("Parking.lot", "True"), ("Price", "2")]),
    ("{'Parking': {'lot': {'size': 1.50}}}", [("Parking.lot.size", "1.50")]),
    ("{'Say': \"it's {fine\"}", [("Say", "it's {fine")]),
    ("{}", []), ("", []), (None, []), ("True", []), ("{'a': }", []), ("{'a': 1", []), ("{'a': 1} x", []), ("{" * 5000, []),
])
def test_attribute_texts_are_unpacked(text, pairs):
    assert profiles.unpack_attributes(text) == pairs


def test_attribute_ratings_count_a_business_once_with_its_best_stars(spark):
    row = lambda i, stars, attributes: tuple({"business_id": i, "stars": stars, "attributes": attributes}.get(c) for c in BUSINESS_RAW.names)
    df = spark.createDataFrame([row("a", "3.0", "{'WiFi': 'free'}"), row("a", "4.0", "{'WiFi': \"u'free'\"}"),
                                row("b", "NaN", "{'WiFi': 'free'}"), row("c", "1.0", None), row("d", "2.0", "{'WiFi': 'no'}")], BUSINESS_RAW)
    got = {(r.attribute, r.value): (r.n_businesses, r.mean_star) for r in profiles.attribute_ratings(df).collect()}
    assert got == {("WiFi", "free"): (2, 4.0), ("WiFi", "no"): (1, 2.0)}


def _reviews(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in REVIEW_COLUMNS) for r in rows], REVIEW_RAW)


def test_latest_ratings_agree_with_latest_versions(spark, odd):
    tied = _reviews(spark, [dict(review_id="x", date="2020-01-01 00:00:00", useful=1, text=t, stars=s)
                            for t, s in [("a", 5.0), ("c", 2.0), (None, 4.0)]]
                    + [dict(review_id="y", date=d, useful=9, text="t", stars=s) for d, s in [("bad", 1.0), (None, 3.0)]])
    for df in (tied, spark.read.parquet(f"{odd}/reviews.parquet")):
        expected = reviews.latest_versions(df).drop("text")
        got = reviews.latest_ratings(df)
        assert got.columns == expected.columns
        assert expected.exceptAll(got).count() == 0 and got.exceptAll(expected).count() == 0


def test_recommendations_are_the_best_unrated_restaurants(spark):
    restaurants = spark.createDataFrame([(f"b{i:02d}", "1" if i else "0") for i in range(16)], "b_id string, is_open string")
    # User u0 rated the seven best ones; u1 rated one of them, in a held-out review (id ends in A).
    rows = [dict(review_id=f"{i}x", user_id="u0" if i > 8 else "u2", business_id=f"b{i:02d}", stars=1.0 + i / 4) for i in range(16)]
    rows += [dict(review_id="1x1", user_id="u1", business_id="b03", stars=1.75), dict(review_id="heldA", user_id="u1", business_id="b14", stars=5.0),
             dict(review_id="newB", user_id="nobody", business_id="unknown", stars=1.0), dict(review_id="null", user_id=None, business_id="b01", stars=1.0)]
    got = recommend.restaurant_recommendations(_reviews(spark, rows), restaurants, 5).collect()
    lists = {u: [r.business_id for r in sorted((r for r in got if r.kind == "recommended" and r.user_id == u), key=lambda r: r["rank"])]
             for u in ("u0", "u1", "u2")}
    assert lists["u0"] == ["b08", "b07", "b06", "b05", "b04"]
    assert lists["u1"] == ["b15", "b13", "b12", "b11", "b10"]
    assert lists["u2"] == ["b15", "b14", "b13", "b12", "b11"]
    assert {r.review_id for r in got if r.kind == "held_out"} == {"heldA", "newB"}
    assert all(1 <= r.predicted_stars <= 5 for r in got)


def test_predicted_ratings_beat_the_mean(spark, sf01):
    truth = {r.review_id: r.stars for r in jobs.latest_ratings(spark, sf01).collect()}
    pairs = [(r.predicted_stars, truth[r.review_id]) for r in jobs.restaurant_recommendations(spark, sf01).where("kind = 'held_out'").collect()]
    mean = sum(s for i, s in truth.items() if s is not None and i[-1] not in "ABCDEFGH") / sum(s is not None and i[-1] not in "ABCDEFGH" for i, s in truth.items())
    assert len(pairs) > 300
    assert sum((p - s) ** 2 for p, s in pairs) <= 0.81 * sum((mean - s) ** 2 for _, s in pairs)


def test_category_changes_add_up_and_silence_shows_once(spark):
    months = spark.createDataFrame([("Bars", "2020-01", 3, 4.0), ("Bars", "2020-02", 3, None), ("Bars", "2020-05", 1, 2.0), ("Pizza", "2019-12", 2, 1.0)],
                                   "category string, month string, n_reviews bigint, mean_stars double")
    got = sorted(tuple(r) for r in reviews.category_trend(months).collect())
    assert [(c, m, n, change, trend) for c, m, n, _, change, _, trend in got] == [
        ("Bars", "2020-01", 3, 3, "rising"), ("Bars", "2020-02", 3, 0, "steady"), ("Bars", "2020-03", 0, -3, "falling"),
        ("Bars", "2020-05", 1, 1, "rising"), ("Pizza", "2019-12", 2, 2, "rising"), ("Pizza", "2020-01", 0, -2, "falling")]


def test_rating_changes_resume_and_log_nothing_twice(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/review_deliveries.parquet")
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    middle = rows.agg(F.percentile_approx(F.col("delivered_at").cast("timestamp"), 0.5).cast("timestamp_ntz")).first()[0]
    # The later half lands first, and a restart finds nothing new the third time.
    for part in (rows.where(F.col("delivered_at") > F.lit(middle)), rows.where(F.col("delivered_at") <= F.lit(middle)), None):
        if part is not None:
            part.coalesce(1).write.mode("append").parquet(source)
        rating_changes.run(spark, source, out).awaitTermination()
    log = rating_changes.change_log(spark, out)
    expected = rating_changes.business_rating_changes(spark, odd)
    assert expected.count() > 0
    assert expected.exceptAll(log).count() == 0 and log.exceptAll(expected).count() == 0


def test_city_guide_ignores_the_case_of_the_city(spark, sf01):
    rows = answers.city_guide(spark, sf01).collect()
    assert rows and answers.city_guide(spark, sf01, " pORT averly ").collect() == rows
    assert answers.city_guide(spark, sf01, "No such city").count() == 0


def test_any_sql_over_the_lake(spark, sf001):
    query = "SELECT (SELECT count(*) FROM user) AS u, (SELECT count(*) FROM business_rest) AS b, (SELECT sum(checkin_count) FROM checkin) AS c"
    row = answers.lake_sql_question(spark, sf001, query).first()
    assert row.u == spark.read.parquet(f"{sf001}/reviewers.parquet").count() and row.b > 0 and row.c > 0


def test_jobs_read_csv_and_json_deliveries(spark, odd, tmp_path):
    from tastelake.plans.inputs import DELIVERED_FORMATS
    from tastelake.plans.lake import write_csv
    for name, fmt in DELIVERED_FORMATS.items():
        table, path = spark.read.parquet(f"{odd}/{name}.parquet"), str(tmp_path / f"{name}.{fmt}")
        write_csv(table, path) if fmt == "csv" else table.write.json(path)
    for job in (jobs.top_restaurants_by_city, jobs.popular_by_category, jobs.most_active_users, jobs.open_after):
        expected, got = job(spark, odd), job(spark, str(tmp_path))
        assert expected.count() > 0 and expected.exceptAll(got).count() == 0 and got.exceptAll(expected).count() == 0
