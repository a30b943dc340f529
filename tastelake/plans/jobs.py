"""One job per question or table: ``job(spark, root)`` reads the raw inputs under
``root`` and returns the result as a DataFrame (lazy unless the job must write)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelake.operators import business as biz
from tastelake.operators import checkins as ck
from tastelake.operators import (
    geo, journeys, lexicon, models, moments, profiles, quality, seasons, sessions, social, tables,
)
from tastelake.operators import graph as gr
from tastelake.operators import hours as hr
from tastelake.operators import reviews as rv
from tastelake.operators import similarity as sim
from tastelake.operators import recommend
from tastelake.operators import text as tx
from tastelake.operators import users as us
from tastelake.plans.inputs import Inputs
from tastelake.sources.lake import materialize


# Lake tables ---------------------------------------------------------------------
# Each of the six builders writes its table under the checkpoint folder and returns it read back.

def build_business(spark: SparkSession, root: str) -> DataFrame:
    """The business lake table."""
    return materialize(Inputs(spark, root).business(), "lake-business")


def build_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Restaurants by the three untrimmed category slots."""
    return materialize(Inputs(spark, root).restaurants("slots"), "lake-restaurants")


def build_restaurants_any(spark: SparkSession, root: str) -> DataFrame:
    """Restaurants listed anywhere in the trimmed category list."""
    return Inputs(spark, root).restaurants("any")


def build_review(spark: SparkSession, root: str) -> DataFrame:
    """The review fact table with business names."""
    return materialize(Inputs(spark, root).review(), "lake-review")


def build_user(spark: SparkSession, root: str) -> DataFrame:
    """The user lake table: reviewer records without seven unused compliment counters."""
    return materialize(Inputs(spark, root).user(), "lake-user")


def build_tip(spark: SparkSession, root: str) -> DataFrame:
    """The tip lake table: every raw tip with a unique surrogate id."""
    return materialize(Inputs(spark, root).tip(), "lake-tip")


def build_checkin(spark: SparkSession, root: str) -> DataFrame:
    """The check-in lake table: first listed date, its weekday and the listed count per record."""
    return materialize(Inputs(spark, root).checkin(), "lake-checkin")


def explode_categories(spark: SparkSession, root: str) -> DataFrame:
    """One row per business and distinct trimmed category."""
    return tables.explode_categories(Inputs(spark, root).business())


def explode_checkins(spark: SparkSession, root: str) -> DataFrame:
    """One row per valid check-in timestamp unpacked from the packed lists."""
    return tables.explode_checkins(Inputs(spark, root).raw("checkins"))


# Business questions ---------------------------------------------------------------

def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Business lake rows per declared star text."""
    return biz.rating_distribution(Inputs(spark, root).business())


def open_closed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Business lake rows per is_open text."""
    return biz.open_closed_counts(Inputs(spark, root).business())


def positive_reviews_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Reviews above three stars per business name (chains merge)."""
    i = Inputs(spark, root)
    return biz.positive_reviews_by_name_from_inputs(i.raw("reviews"), i.business())


def top_positive_names(spark: SparkSession, root: str) -> DataFrame:
    """The ten business names with the most reviews above three stars."""
    return biz.top_positive_names(positive_reviews_by_name(spark, root), 10)


def highest_rated(spark: SparkSession, root: str) -> DataFrame:
    """The ten best business lake rows by declared star, then review count."""
    return biz.highest_rated(Inputs(spark, root).business(), k=10, min_reviews=0)


def top_restaurants_by_city(spark: SparkSession, root: str) -> DataFrame:
    """The ten best restaurants (category anywhere in the list) of each state and city."""
    return biz.top_restaurants_by_city(Inputs(spark, root).restaurants("any"), k=10)


def most_visited_by_area(spark: SparkSession, root: str) -> DataFrame:
    """The most checked-in business of each postal code."""
    i = Inputs(spark, root)
    return biz.most_visited_by_area(i.business(), i.checkin(), "postal_code", k=1)


def popular_by_category(spark: SparkSession, root: str) -> DataFrame:
    """The ten most reviewed businesses of each category."""
    i = Inputs(spark, root)
    return biz.popular_by_category(i.business(), i.raw("reviews"), k=10)


def chain_summary(spark: SparkSession, root: str) -> DataFrame:
    """Names carried by several business ids, with city spread and open count."""
    return biz.chain_summary(Inputs(spark, root).raw("businesses"))


def city_category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per state, city and category: businesses, mean declared star, declared reviews."""
    i = Inputs(spark, root)
    return biz.city_category_summary(i.raw("businesses"), i.business())


def duplicate_business_report(spark: SparkSession, root: str) -> DataFrame:
    """Business ids delivered more than once, with versions and review-count range."""
    return biz.duplicate_business_report(Inputs(spark, root).raw("businesses"))


def category_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How many businesses list each pair of categories together."""
    return biz.category_cooccurrence(Inputs(spark, root).business())


def review_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Declared review count of each business against the reviews present."""
    i = Inputs(spark, root)
    return biz.review_count_reconciliation(i.raw("businesses"), i.raw("reviews"))


def clean_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Write one clean, typed row per business and return the table."""
    return materialize(profiles.clean_businesses(Inputs(spark, root).raw("businesses")), "clean-businesses")


def attribute_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Businesses and mean stars per business attribute and value."""
    return profiles.attribute_ratings(Inputs(spark, root).raw("businesses"))


def restaurant_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten open restaurants that each user has not rated, and a prediction for every held-out rating."""
    return recommend.restaurant_recommendations(latest_ratings(spark, root), Inputs(spark, root).restaurants("any"), 10)


# Quality ---------------------------------------------------------------------------

def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landing batch, which of the five raw inputs arrived with content."""
    return quality.source_audit(Inputs(spark, root).raw("landed_files"))


def nan_profile(spark: SparkSession, root: str) -> DataFrame:
    """NaN texts, blanks and nulls per column of the business lake table."""
    return quality.nan_profile(Inputs(spark, root).business())


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews pointing at no known business or no known user."""
    i = Inputs(spark, root)
    return quality.orphan_reviews(i.raw("reviews"), i.raw("businesses"), i.raw("reviewers"))


# Reviews ---------------------------------------------------------------------------

def latest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every review (the merged review table, unwritten)."""
    return rv.latest_versions(Inputs(spark, root).raw("reviews"))


def latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every review without its text."""
    return rv.latest_ratings(Inputs(spark, root).raw("reviews"))


def business_review_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per business: review volume, reviewers, mean stars, votes, first and last review."""
    return rv.business_review_stats(Inputs(spark, root).raw("reviews"))


def monthly_review_trend(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and mean stars per business and month."""
    return rv.monthly_review_trend(Inputs(spark, root).raw("reviews"))


def category_rating_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and mean stars per category and month."""
    i = Inputs(spark, root)
    return rv.category_rating_by_month(i.raw("reviews"), tables.explode_categories(i.business()))


def category_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Change of each category's review volume and mean rating from month to month."""
    return rv.category_trend(category_rating_by_month(spark, root))


def review_text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Text lengths and missing or blank texts per star rating."""
    return rv.review_text_stats(Inputs(spark, root).raw("reviews"))


def top_useful_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The three most useful latest-version reviews of each business."""
    return rv.top_useful_reviews(latest_ratings(spark, root), 3)


def review_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Clock hours in which a business received at least five distinct reviews."""
    return rv.review_bursts(Inputs(spark, root).raw("reviews"), 5)


def stale_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Open businesses without a review in the last year of the data."""
    i = Inputs(spark, root)
    return rv.stale_businesses(i.raw("businesses"), i.raw("reviews"), 365)


def recomputed_business_stars(spark: SparkSession, root: str) -> DataFrame:
    """Half-star rating recomputed from latest reviews beside the declared one."""
    return biz.recomputed_business_stars(Inputs(spark, root).raw("businesses"), latest_ratings(spark, root))


def user_rating_bias(spark: SparkSession, root: str) -> DataFrame:
    """How far each active user rates above or below the businesses' means."""
    return rv.user_rating_bias(latest_ratings(spark, root), 5)


def category_reviews(spark: SparkSession, root: str, category: str = "Restaurants") -> DataFrame:
    """Every review lake row of a business listing ``category`` anywhere (trimmed,
    case-sensitive); each review row once however many business rows match."""
    i = Inputs(spark, root)
    business = i.business()
    # Written first, so that Spark can split the join where one business has very many reviews.
    ids = materialize(tables.build_restaurants(business, category, "any").select("b_id").distinct(), "category-businesses")
    review = i.review()
    return (review.join(ids.withColumnRenamed("b_id", "business_id"), "business_id", "left_semi")
            .select("review_id", "business_id", "name", "stars", "date"))


# Users -----------------------------------------------------------------------------

def most_active_users(spark: SparkSession, root: str) -> DataFrame:
    """The ten users with the most review lake rows plus tips."""
    i = Inputs(spark, root)
    return us.most_active_users(i.raw("reviewers"), i.raw("reviews"), i.business(), i.raw("tips"), 10)


def user_review_history(spark: SparkSession, root: str) -> DataFrame:
    """Each known user's reviewed places with the rating given."""
    i = Inputs(spark, root)
    return us.user_review_history(i.review(), i.raw("reviewers"))


def user_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user: reviews, tips, mean stars given, first and last activity."""
    i = Inputs(spark, root)
    return us.user_activity_profile(i.raw("reviews"), i.raw("tips"))


def tips_vs_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Per business: tip and review counts and mean text lengths side by side."""
    i = Inputs(spark, root)
    return us.tips_vs_reviews(i.raw("tips"), i.raw("reviews"))


def tip_time_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every tip with the rating that its business had when the tip was written."""
    i = Inputs(spark, root)
    return moments.tip_time_ratings(i.raw("tips"), i.raw("reviews"))


def category_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Categories that at least one in twenty users visited one after another."""
    return journeys.category_journeys(latest_ratings(spark, root), tables.explode_categories(Inputs(spark, root).business()))


def new_vs_returning_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Per month: active reviewers, first-time ones and returning ones."""
    return us.new_vs_returning_reviewers(Inputs(spark, root).raw("reviews"))


def cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per sign-up year and calendar year: share of the cohort that reviewed."""
    i = Inputs(spark, root)
    return us.cohort_activity(i.raw("reviewers"), i.raw("reviews"))


def elite_year_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per year: elite users and their mean average rating."""
    return us.elite_year_stats(Inputs(spark, root).raw("reviewers"))


def user_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each user's reviews and tips split at gaps over 30 minutes."""
    i = Inputs(spark, root)
    return sessions.activity_sessions(i.raw("reviews"), i.raw("tips"), 30)


# Text ------------------------------------------------------------------------------

def business_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean lexicon sentiment per business over review and tip texts."""
    i = Inputs(spark, root)
    return tx.business_sentiment(i.raw("reviews"), i.raw("tips"), i.raw("sentiment_words"))


def sentiment_vs_stars(spark: SparkSession, root: str) -> DataFrame:
    """Mean lexicon sentiment of review texts per star rating."""
    i = Inputs(spark, root)
    return tx.sentiment_vs_stars(i.raw("reviews"), i.raw("sentiment_words"))


def learned_sentiment_words(spark: SparkSession, root: str) -> DataFrame:
    """A sentiment lexicon learned from the stars of reviews, beside the given one. Reviews whose
    id ends in A to H are held out."""
    learned_from = latest_reviews(spark, root).where(~F.col("review_id").rlike(models.HELD_OUT_SUFFIX))
    return lexicon.learned_words(learned_from, Inputs(spark, root).raw("sentiment_words"))


def top_words_by_stars(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent words of each star rating."""
    return tx.top_words_by_stars(Inputs(spark, root).raw("reviews"), 20)


def business_keywords_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """The five most distinctive words of each business by tf-idf."""
    return tx.business_keywords_tfidf(Inputs(spark, root).raw("reviews"), 5)


def approx_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-estimated distinct reviewers per business."""
    return tx.approx_distinct_reviewers(Inputs(spark, root).raw("reviews"))


def approx_review_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile text length per star rating."""
    return tx.approx_review_length_quantiles(Inputs(spark, root).raw("reviews"))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The hundred most frequent words over all review texts."""
    return tx.approx_top_words(Inputs(spark, root).raw("reviews"), 100)


def near_duplicate_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of latest-version reviews with nearly the same words (Jaccard >= 0.8)."""
    return sim.near_duplicate_pairs(latest_reviews(spark, root), "review_id", threshold=0.8)


def review_star_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted stars of held-out reviews from a model trained on the others."""
    return models.review_star_model(latest_reviews(spark, root))


def review_polarity_model(spark: SparkSession, root: str) -> DataFrame:
    """Positive-review probability of held-out reviews from a trained classifier."""
    return models.review_polarity_model(latest_reviews(spark, root))


# Hours -----------------------------------------------------------------------------

def opening_hours(spark: SparkSession, root: str) -> DataFrame:
    """One row per business and weekday with opening and closing minute."""
    return hr.opening_hours(Inputs(spark, root).business())


def open_after(spark: SparkSession, root: str) -> DataFrame:
    """Open businesses still open after 22:00, with the weekdays."""
    return hr.open_after(Inputs(spark, root).business(), 22 * 60)


def open_at_time(spark: SparkSession, root: str) -> DataFrame:
    """Open businesses open on Friday at 23:00."""
    return hr.open_at_time(Inputs(spark, root).business(), "Friday", 23 * 60)


def weekly_open_hours(spark: SparkSession, root: str) -> DataFrame:
    """Total minutes each business is open per week."""
    return hr.weekly_open_hours(Inputs(spark, root).business())


# Check-ins -------------------------------------------------------------------------

def checkin_activity_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Check-ins per business and calendar day."""
    return ck.checkin_activity(tables.explode_checkins(Inputs(spark, root).raw("checkins")), "day")


def checkin_activity_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Check-ins per business and ISO weekday."""
    return ck.checkin_activity(tables.explode_checkins(Inputs(spark, root).raw("checkins")), "weekday")


def checkin_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Check-ins per business and month."""
    return ck.checkin_activity(tables.explode_checkins(Inputs(spark, root).raw("checkins")), "month")


def seasonal_checkins(spark: SparkSession, root: str) -> DataFrame:
    """How check-ins of each month of the year depart from the mean month, per category."""
    i = Inputs(spark, root)
    return seasons.seasonal_checkins(tables.explode_checkins(i.raw("checkins")), tables.explode_categories(i.business()))


def unusual_checkin_days(spark: SparkSession, root: str) -> DataFrame:
    """Each state's daily check-ins as trend, weekday, season and rest, with unusual days marked."""
    i = Inputs(spark, root)
    return seasons.unusual_days(tables.explode_checkins(i.raw("checkins")), profiles.clean_businesses(i.raw("businesses")))


# Graph and places ------------------------------------------------------------------

def friend_edges(spark: SparkSession, root: str) -> DataFrame:
    """One row per user and listed friend."""
    return gr.friend_edges(Inputs(spark, root).raw("reviewers"))


def friend_reach_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user: listed friends, known ones and those listing back."""
    users = Inputs(spark, root).raw("reviewers")
    return gr.friend_reach_counts(users, gr.friend_edges(users))


def friend_components(spark: SparkSession, root: str) -> DataFrame:
    """The least user id of each user's connected friend group."""
    users = Inputs(spark, root).raw("reviewers")
    return gr.connected_components(users, gr.friend_edges(users))


def user_influence_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every user in the friend graph."""
    users = Inputs(spark, root).raw("reviewers")
    return gr.pagerank(users, gr.friend_edges(users))


def friend_led_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews written after a friend reviewed the same business."""
    return social.friend_led_reviews(latest_ratings(spark, root), friend_edges(spark, root))


def reviewer_trust_score(spark: SparkSession, root: str) -> DataFrame:
    """A trust score per user from friend-graph rank, rating bias and near-duplicate reviews."""
    latest = materialize(latest_reviews(spark, root), "latest-reviews")
    return social.reviewer_trust(Inputs(spark, root).raw("reviewers"), user_influence_rank(spark, root),
                                 rv.user_rating_bias(latest, 5), latest, sim.near_duplicate_ids(latest, "review_id", threshold=0.8))


def nearby_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of restaurants within 100 metres of each other."""
    rest = Inputs(spark, root).restaurants("any")
    return geo.pairs_within(geo.positions(rest), 100.0)


def local_competition(spark: SparkSession, root: str) -> DataFrame:
    """Each open business against nearby rivals of its kind, in rating and in visits."""
    i = Inputs(spark, root)
    return geo.local_competition(profiles.clean_businesses(i.raw("businesses")), tables.explode_categories(i.business()),
                                 biz.visit_counts(i.checkin()))


def neighborhood_clusters(spark: SparkSession, root: str) -> DataFrame:
    """k-means neighbourhoods (k = 200) of business positions."""
    return geo.kmeans_neighbourhoods(geo.positions(Inputs(spark, root).raw("businesses"), "business_id"), 200)


def most_visited_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """The most checked-in business of each k-means neighbourhood, with the
    neighbourhood's center."""
    i = Inputs(spark, root)
    clusters = materialize(neighborhood_clusters(spark, root), "neighbourhoods")
    centers = clusters.select(F.col("cluster").alias("neighborhood"), "center_lat", "center_lon").distinct()
    members = clusters.select("b_id", F.col("cluster").alias("neighborhood")).distinct()
    business = i.business().select("b_id", "name").join(members, "b_id")
    top = biz.most_visited_by_area(business, i.checkin(), "neighborhood", k=1)
    return top.join(centers, "neighborhood").select("neighborhood", "center_lat", "center_lon", "rank", "b_id",
                                                    "name", "visits")


def dense_neighborhoods(spark: SparkSession, root: str, radius_m: float = 1500.0, min_places: int = 3) -> DataFrame:
    """Densely settled neighbourhoods of any shape, with their size, extent and most visited business."""
    i = Inputs(spark, root)
    business = profiles.clean_businesses(i.raw("businesses")).withColumnRenamed("business_id", "b_id")
    business = materialize(business.select("b_id", "name", "latitude", "longitude"), "located")
    members = materialize(geo.dense_neighbourhoods(business, radius_m, min_places).where(F.col("neighborhood").isNotNull()), "members")
    extent = members.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.min("latitude").alias("south"), F.max("latitude").alias("north"),
        F.min("longitude").alias("west"), F.max("longitude").alias("east"))
    named = business.select("b_id", "name").join(members.select("b_id", "neighborhood"), "b_id")
    top = biz.most_visited_by_area(named, i.checkin(), "neighborhood", k=1)
    return extent.join(top.drop("rank"), "neighborhood")


def review_topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    """What customers talk about per category: k-means topics of review texts and each
    category's share of reviews per topic."""
    i = Inputs(spark, root)
    return models.review_topics(latest_reviews(spark, root), tables.explode_categories(i.business()))


def checkin_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """The busiest hour of day of each business by check-ins."""
    return ck.checkin_peak_hours(tables.explode_checkins(Inputs(spark, root).raw("checkins")))


def city_review_trend(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and mean stars per state, city and year."""
    i = Inputs(spark, root)
    return rv.city_review_trend(i.raw("reviews"), i.raw("businesses"))
