"""Approximate answers stay within their stated error against exact brute force."""

import re
from collections import Counter

from tastelake.plans import jobs


def _reviews(spark, root):
    return spark.read.parquet(f"{root}/reviews.parquet").toPandas()


def test_approx_distinct_reviewers_within_five_percent(spark, sf01):
    got = {r[0]: r[1] for r in jobs.approx_distinct_reviewers(spark, sf01).collect()}
    pdf = _reviews(spark, sf01)
    exact = pdf[pdf.business_id.notna()].groupby("business_id").user_id.nunique()
    assert set(got) == set(exact.index)
    for b, c in exact.items():
        assert abs(got[b] - c) <= 0.05 * c


def test_length_quantiles_within_rank_error(spark, sf01):
    pdf = _reviews(spark, sf01)
    pdf = pdf[pdf.stars.notna()]
    for r in jobs.approx_review_length_quantiles(spark, sf01).collect():
        lengths = [len(t) for t in pdf[(pdf.stars == r["stars"]) & pdf.text.notna()].text]
        n = len(lengths)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in lengths
            assert sum(x <= v for x in lengths) >= (q - 0.01) * n
            assert sum(x < v for x in lengths) <= (q + 0.01) * n


def test_top_words_within_bounds(spark, sf01):
    got = {r["word"]: r["approx_n"] for r in jobs.approx_top_words(spark, sf01).collect()}
    pdf = _reviews(spark, sf01)
    counts = Counter(w.lower() for t in pdf.text.dropna() for w in re.findall(r"[^\W\d_]+", t))
    c100 = sorted(counts.values(), reverse=True)[99]
    assert len(got) == 100
    for w, c in counts.items():
        if c >= 1.05 * c100:
            assert w in got
    for w, n in got.items():
        assert counts[w] >= 0.95 * c100 and abs(n - counts[w]) <= 0.01 * counts[w]
