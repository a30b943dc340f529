"""Held-out accuracy of the learned review models, and the shares of review topics."""

import bisect

from pyspark.sql import functions as F

from tastelake.operators import reviews
from tastelake.operators.models import held_out, review_polarity_model, review_star_model
from tastelake.plans import jobs
from tastelake.schemas import REVIEW_COLUMNS, REVIEW_RAW


def test_predicted_stars_beat_the_median(spark, sf01):
    truth = jobs.latest_reviews(spark, sf01).where("stars IS NOT NULL AND text IS NOT NULL").select("review_id", "stars")
    median = round(truth.where(~held_out()).agg(F.percentile("stars", 0.5)).first()[0])
    rows = jobs.review_star_model(spark, sf01).join(truth, "review_id").collect()
    assert len(rows) == truth.where(held_out()).count()
    assert sum(abs(r.predicted_stars - r.stars) for r in rows) <= 0.9 * sum(abs(median - r.stars) for r in rows)


def test_polarity_ranks_positive_reviews_higher(spark, sf01):
    truth = jobs.latest_reviews(spark, sf01).select("review_id", "stars")
    rows = jobs.review_polarity_model(spark, sf01).join(truth, "review_id").collect()
    negative = sorted(r.p_positive for r in rows if r.stars <= 2)
    positive = [r.p_positive for r in rows if r.stars >= 4]
    below = sum(bisect.bisect_left(negative, p) + bisect.bisect_right(negative, p) for p in positive) / 2
    assert below / (len(positive) * len(negative)) >= 0.85


def test_models_take_ratings_outside_the_scale(spark):
    rows = [(f"r{i}{end}", "u", "b", stars, 0, 0, 0, text, None)
            for i, (stars, text) in enumerate([(0.0, "awful bland"), (5.0, "lovely fresh"), (9.0, "lovely"), (1.0, "awful")] * 3) for end in "xA"]
    df = reviews.latest_versions(spark.createDataFrame(rows, REVIEW_RAW).select(*REVIEW_COLUMNS))
    assert {r.predicted_stars for r in review_star_model(df).collect()} <= {1, 2, 3, 4, 5}
    assert review_polarity_model(df).count() == 12


def test_topic_shares_add_up_per_category(spark, sf001):
    rows = jobs.review_topic_clusters(spark, sf001).collect()
    shares = {}
    for r in rows:
        shares[r.category] = shares.get(r.category, 0) + r.share
        assert r.n_reviews > 0
    assert shares and all(abs(s - 1) < 1e-9 for s in shares.values())
    words = {r.topic: r.top_words for r in rows}
    assert all(w is None or len(w.split(", ")) <= 8 for w in words.values()) and any(words.values())
