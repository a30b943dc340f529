"""Tables kept up to date or clustered, summaries that merge, and places linked by name. All
deliveries, names and positions are made up for the tests."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tastelake.operators import lexicon
from tastelake.operators.linkage import relisted_places
from tastelake.plans import drift, review_upkeep
from tastelake.sources.lake import spread, write_clustered

VERSION = "review_id string, user_id string, business_id string, stars double, date string"


def deliveries(rng, months):
    """(row, month): versions of 60 reviews, some repeated, invalid or null."""
    dates = [f"2020-01-{d:02d} 10:00:00" for d in range(1, 29)] + ["2020-02-30 10:00:00", None]
    rows = [((f"r{rng.randrange(60)}", rng.choice(["u1", "u2", None]), rng.choice(["b1", "b2", "b3", "late", "gone", None]),
              rng.choice([1.0, 4.5, None]), rng.choice(dates)), rng.choice(months)) for _ in range(400)]
    return rows + rng.sample(rows, 40)


def rebuilt(rows, names):
    """The table as built from all rows at once: name and known_from by business."""
    low = lambda v: (v is not None, v)
    valid = lambda d: low(d if d and d != "2020-02-30 10:00:00" else None)
    best = {}
    for (i, u, b, s, d), month in rows:
        rank = (valid(d), low(s), low(b), low(u), low(d))
        if i not in best or rank > best[i][0]:
            best[i] = (rank, (i, u, b, s, d), month)
        elif rank == best[i][0]:
            best[i] = (*best[i][:2], min(month, best[i][2]))
    return {(*row, names[row[2]][0], max(month, names[row[2]][1] or "")) for _, row, month in best.values() if row[2] in names}


def test_review_table_equals_a_full_rebuild_after_every_delivery(spark, tmp_path):
    months = ["2020-01", "2020-02", "2020-03", "2020-04"]
    names = {"b1": ("One", None), "b2": ("Two", None), "b3": (None, None), "late": ("Late", "2020-03")}
    rows, table = deliveries(random.Random(4), months), str(tmp_path / "reviews")
    apply = lambda month: review_upkeep.apply_delivery(
        spark, table, month, spark.createDataFrame([r for r, m in rows if m == month], VERSION),
        spark.createDataFrame([(b, *v) for b, v in names.items() if (v[1] or "") <= month], "business_id string, name string, known_from string"))
    current = lambda: {tuple(r) for r in review_upkeep.read_reviews(spark, table).collect()}
    for month in months:
        apply(month)
        so_far = {b: v for b, v in names.items() if (v[1] or "") <= month}
        expected = rebuilt([(r, m) for r, m in rows if m <= month], so_far)
        assert current() == expected
        before = {p: p.stat().st_mtime_ns for p in (tmp_path / "reviews").rglob("*.parquet") if month not in str(p)}
        apply(month)  # again: nothing changes, and no other file is touched
        assert current() == expected and all(p.stat().st_mtime_ns == t for p, t in before.items())
        if month == "2020-02":
            review_upkeep.write_snapshot(spark, table, month)
            assert current() == expected
    apply("2020-02")
    assert current() == expected


def test_first_load_of_several_months(spark, tmp_path):
    months = [f"2020-{m:02d}" for m in range(1, 7)]
    names = {"b1": ("One", None), "b2": ("Two", "2020-02"), "late": ("Late", "2020-05")}
    rows = deliveries(random.Random(9), months)
    feed = spark.createDataFrame([(*r, dt.datetime(2020, int(m[5:]), 3)) for r, m in rows], VERSION + ", delivered_at timestamp_ntz")
    businesses = spark.createDataFrame([(b, *v) for b, v in names.items()], "business_id string, name string, known_from string")
    found = review_upkeep.keep_up_to_date(spark, str(tmp_path / "t"), feed, businesses, "2020-04")
    assert {tuple(r) for r in found.collect()} == rebuilt(rows, names)


def test_summaries_of_single_deliveries_merge_exactly(spark, tmp_path):
    rows = deliveries(random.Random(2), ["2020-01", "2020-02", "2020-03"])
    feed = spark.createDataFrame([(*r, m) for r, m in rows], VERSION + ", batch string")
    report = lambda path: sorted(map(tuple, drift.drift_report(spark, str(path)).collect()), key=str)
    drift.write_summaries(feed, drift.DELIVERY_COLUMNS, str(tmp_path / "once"))
    for month in ("2020-03", "2020-01", "2020-02", "2020-01"):
        drift.write_summaries(feed.where(F.col("batch") == month), drift.DELIVERY_COLUMNS, str(tmp_path / "each"))
    assert report(tmp_path / "once") == report(tmp_path / "each")
    first = [r for r in report(tmp_path / "once") if r[0] == "2020-01" and r[1] == "stars"][0]
    stars = [r[3] for r, m in rows if m == "2020-01"]
    assert first[2:] == (len(stars), stars.count(None) / len(stars), None, 1.0, 2)


def test_clustered_files_have_small_ranges_in_both_columns(spark, tmp_path):
    rng = random.Random(1)
    start = dt.date(2015, 1, 1)
    # One business and one day have a third of the rows each.
    rows = [("b050" if rng.random() < 0.33 else f"b{rng.randrange(100):03d}", None if rng.random() < 0.02 else start if rng.random() < 0.33
             else start + dt.timedelta(rng.randrange(900)), i % 1000) for i in range(20_000)]
    table = spark.createDataFrame(rows, "business string, day date, n int")
    assert write_clustered(table, str(tmp_path / "t"), ["business", "day"]) == len(rows)
    back = spark.read.parquet(str(tmp_path / "t"))
    assert back.exceptAll(table).count() == table.exceptAll(back).count() == 0
    files = back.groupBy("_metadata.file_name").agg(F.count("*").alias("n"), *[f(c) for c in ("business", "day") for f in (F.min, F.max)]).collect()
    for low, values in ((2, {r[0] for r in rows}), (4, {r[1] for r in rows if r[1]})):
        shares = [sum(f["n"] for f in files if f[low] is not None and f[low] <= v <= f[low + 1]) / len(rows) for v in values]
        assert sum(shares) / len(shares) < 0.3
    assert write_clustered(table.limit(0), str(tmp_path / "empty"), ["business", "day"]) == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_relisted_places_against_brute_force(spark):
    rng = random.Random(6)
    names = ["Casa Verde", "casa verde", "Casa Verda", "Dock 5", "Dock 55", "Żółty Dom", "Zolty Dom", "A", "B"]
    rows = [(f"p{i:03d}", rng.choice(names), 33 + rng.randrange(12) * 0.0011, -112 + rng.randrange(12) * 0.0012) for i in range(150)]

    def metres(a, b):
        p, q, x = math.radians(a[2]), math.radians(b[2]), math.radians(b[3] - a[3])
        return 2 * 6_371_008.8 * math.asin(math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(x / 2) ** 2))

    place = {r[0]: r[0] for r in rows}
    find = lambda i: i if place[i] == i else find(place[i])
    linked = set()
    for i, a in enumerate(rows):
        for b in rows[:i]:
            if metres(a, b) <= 200 and edits(a[1].lower(), b[1].lower()) * 5 <= max(len(a[1]), len(b[1])):
                linked |= {a[0], b[0]}
                x, y = sorted((find(a[0]), find(b[0])))
                place[y] = x
    members = [find(i) for i in linked]
    found = relisted_places(spark.createDataFrame(rows, "business_id string, name string, latitude double, longitude double"))
    assert {tuple(r) for r in found.collect()} == {(i, find(i), members.count(find(i))) for i in linked}
    assert 20 < len(linked) < 150


def test_learned_words_follow_the_stars(spark):
    texts = [("fresh and kind", 5.0)] * 20 + [("stale and rude", 1.0)] * 20 + [("fresh", 3.0), (None, 5.0), ("odd", None), ("once", 5.0)]
    given = spark.createDataFrame([("Lovely", 2.0), ("rude", 1.0), ("two words", 1.0)], "word string, weight double")
    found = {r["word"]: r["weight"] for r in lexicon.learned_words(spark.createDataFrame(texts, "text string, stars double"), given).collect()}
    assert set(found) == {"fresh", "and", "kind", "stale", "rude", "lovely"}
    assert found["fresh"] > 0.5 > abs(found["and"]) and found["rude"] < -0.5 and found["lovely"] == 2.0


def test_a_small_delivery_only_scans_the_log(spark, tmp_path, monkeypatch):
    names = spark.createDataFrame([("b", "Bar", None)], "business_id string, name string, known_from string")
    plans, in_force = [], review_upkeep._in_force
    monkeypatch.setattr(review_upkeep, "_in_force",
                        lambda log: plans.append(log._jdf.queryExecution().executedPlan().toString()) or in_force(log))
    for month, n in (("2020-01", 50), ("2020-02", 2)):
        rows = spark.createDataFrame([(f"r{i}", "u", "b", 3.0, f"{month}-01 10:00:00") for i in range(n)], VERSION)
        review_upkeep.apply_delivery(spark, str(tmp_path / "table"), month, rows, names)
    assert "BroadcastHashJoin" in plans[-1] and "SortMergeJoin" not in plans[-1]


def test_a_larger_table_gets_more_tasks(spark):
    few, many = (spread(spark.range(n), n, 10, "id").rdd.getNumPartitions() for n in (5_000, 20_000))
    assert (few, many) == (500, 2_000)
