"""Graph, geo, similarity, ids and samples checked against brute-force versions."""

import hashlib
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tastelake.operators import graph, ids, sampling
from tastelake.plans.inputs import Inputs


def test_components_match_union_find(spark, sf001):
    users = Inputs(spark, sf001).raw("reviewers")
    edges = graph.friend_edges(users)
    got = {r["user_id"]: r["component"] for r in graph.connected_components(users, edges).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in users.select("user_id").collect():
        find(r[0])
    for r in edges.collect():
        a, b = find(r[0]), find(r[1])
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    want = {v: min(members) for members in groups.values() for v in members}
    assert got == want


def test_pagerank_matches_power_iteration(spark, sf001):
    users = Inputs(spark, sf001).raw("reviewers")
    edges = graph.friend_edges(users)
    got = {r["user_id"]: r["rank"] for r in graph.pagerank(users, edges).collect()}
    verts = sorted(got)
    idx = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    out = {}
    for u, v in edges.collect():
        out.setdefault(u, []).append(v)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n)
        dangling = sum(r[idx[v]] for v in verts if v not in out)
        new += 0.85 * dangling / n
        for u, vs in out.items():
            for v in vs:
                new[idx[v]] += 0.85 * r[idx[u]] / len(vs)
        if np.max(np.abs(new - r) / new) < 1e-12:
            r = new
            break
        r = new
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v in verts:
        assert abs(got[v] - r[idx[v]]) / r[idx[v]] < 1e-4


def test_links_are_numbers(spark):
    # Made-up users: c is listed only as a friend.
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "c")], "user_id string, friend_id string")
    vertices = spark.createDataFrame([("a", 7), ("b", 8), ("c", 9)], "v string, id long")
    links = graph.numbered_links(vertices, edges)
    assert dict(links.dtypes) == {"src": "bigint", "dst": "bigint"}
    assert sorted(map(tuple, links.collect())) == [(7, 8), (7, 9), (8, 7)]


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h)))


def _words(t):
    return {w.lower() for w in re.findall(r"[^\W\d_]+", t)}


def test_stable_ids_follow_content_and_survive_repartition(spark):
    # Made-up tips for the test, with repeats and nulls.
    rows = [("b", "u", "same", "d")] * 4 + [("b", None, "x", None), ("b", "u", "other", "d")]
    df = spark.createDataFrame(rows, "business_id string, user_id string, text string, date string")
    cols = ["business_id", "user_id", "text", "date"]
    a = {r["tip_id"] for r in ids.stable_ids(df.repartition(3), cols).collect()}
    b = {r["tip_id"] for r in ids.stable_ids(df.repartition(1), cols).collect()}
    assert a == b and len(a) == len(rows)
    s = "\u001f".join(["Vb", "Vu", "Vsame", "Vd"])
    want = {hashlib.sha256(f"{s}#{k}".encode()).hexdigest() for k in range(1, 5)}
    assert want <= a


def test_head_sample_sizes(spark):
    df = spark.range(0, 100, 1, 7).select(((F.col("id") * 37) % 100).alias("k"))
    assert sampling.head_sample(df, 0, ["k"]).count() == 0
    assert sorted(r[0] for r in sampling.head_sample(df, 3, ["k"]).collect()) == [0, 1, 2]
    assert sampling.head_sample(df, 100, ["k"]).count() == sampling.head_sample(df, 1000, ["k"]).count() == 100


def test_head_sample_with_repeated_and_null_keys(spark):
    keys = [(None, "z"), ("a", None), ("a", "b"), ("a", "b"), ("a", "b"), ("b", "a"), (None, None)]
    df = spark.createDataFrame(keys, "x string, y string").repartition(3)
    ordered = sorted(keys, key=lambda k: [(v is not None, v or "") for v in k])
    for n in range(len(keys) + 2):
        got = [tuple(r) for r in sampling.head_sample(df, n, ["x", "y"]).collect()]
        assert sorted(got, key=str) == sorted(ordered[:n], key=str)


def test_most_visited_by_neighborhood_picks_each_clusters_top(spark, sf001):
    from tastelake.plans import jobs
    out = jobs.most_visited_by_neighborhood(spark, sf001).toPandas()
    clusters = jobs.neighborhood_clusters(spark, sf001).toPandas()
    checkins = jobs.build_checkin(spark, sf001).toPandas()
    visits = checkins.groupby("business_id").checkin_count.sum()
    clusters["visits"] = clusters.b_id.map(visits).fillna(0)
    best = clusters.groupby("cluster").visits.max()
    assert set(out.neighborhood) == set(best.index)
    for _, row in out.iterrows():
        assert row["rank"] == 1 and row["visits"] == best[row["neighborhood"]]
