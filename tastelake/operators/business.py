"""Questions about businesses: ratings, rankings, chains, duplicates and visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.functions import parse_number
from tastelake.operators.ranking import global_top_k, group_top_k
from tastelake.operators.tables import explode_categories
from tastelake.schemas import BUSINESS_COLUMNS


def _as_number(c: str):
    """The text as a finite number; null for anything else, as NaN would rank first."""
    return parse_number(F.col(c))


def _as_whole(c: str):
    return F.col(c).try_cast("bigint")


def rating_distribution(business: DataFrame) -> DataFrame:
    """Business lake rows per declared ``star`` text (null is its own group)."""
    return business.groupBy("star").agg(F.count(F.lit(1)).alias("n_businesses"))


def open_closed_counts(business: DataFrame) -> DataFrame:
    """Business lake rows per ``is_open`` text (null is its own group)."""
    return business.groupBy("is_open").agg(F.count(F.lit(1)).alias("n_businesses"))


def positive_reviews_by_name(review: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Reviews above ``threshold`` stars per business name, over the review lake
    table (which already carries ``name``). Chains merge into one group."""
    return (review.where(F.col("stars") > threshold)
            .groupBy("name").agg(F.count(F.lit(1)).alias("n_reviews")))


def positive_reviews_by_name_from_inputs(reviews: DataFrame, business: DataFrame,
                                         threshold: float = 3.0) -> DataFrame:
    """Same result as ``positive_reviews_by_name(build_review(reviews, business))``
    without materialising the joined fact table: reviews are counted per business id
    first (partial aggregation absorbs a hot business), so the join meets one row per
    business, and every business lake row with that id adds its count to its name."""
    per_business = (reviews.where(F.col("stars") > threshold)
                    .groupBy("business_id").agg(F.count(F.lit(1)).alias("n")))
    names = business.select("b_id", "name")
    joined = per_business.join(names, per_business["business_id"] == names["b_id"], "inner")
    return joined.groupBy("name").agg(F.sum("n").alias("n_reviews"))


def top_positive_names(by_name: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names with the most positive reviews, ties by name (null last)."""
    ranked = global_top_k(by_name, k, [F.col("n_reviews").desc(), F.col("name").asc_nulls_last()])
    return ranked.select("rank", "name", "n_reviews")


def highest_rated(business: DataFrame, k: int = 10, min_reviews: int = 0) -> DataFrame:
    """Best ``k`` business lake rows by declared star, then review count."""
    rows = (business.select("b_id", "name", "city", _as_number("star").alias("star"),
                            _as_whole("review_count").alias("review_count"))
            .where(F.col("star").isNotNull() & F.col("review_count").isNotNull()
                   & (F.col("review_count") >= min_reviews)))
    order = [F.col("star").desc(), F.col("review_count").desc(), F.col("b_id").asc(),
             F.col("name").asc_nulls_last()]
    return global_top_k(rows, k, order).select("rank", "b_id", "name", "city", "star", "review_count")


def top_restaurants_by_city(restaurants: DataFrame, k: int = 10) -> DataFrame:
    """Best ``k`` restaurants in each (state, city) as stored, by star then review count."""
    rows = (restaurants.select("state", "city", "b_id", "name", _as_number("star").alias("star"),
                               _as_whole("review_count").alias("review_count"))
            .where(F.col("star").isNotNull() & F.col("review_count").isNotNull()))
    order = [F.col("star").desc(), F.col("review_count").desc(), F.col("b_id").asc(),
             F.col("name").asc_nulls_last()]
    return (group_top_k(rows, k, ["state", "city"], order)
            .select("state", "city", "rank", "b_id", "name", "star", "review_count"))


def visit_counts(checkin: DataFrame) -> DataFrame:
    """(business_id, visits): the listed check-ins of each business."""
    return checkin.groupBy("business_id").agg(F.coalesce(F.sum("checkin_count"), F.lit(0)).cast("bigint").alias("visits"))


def most_visited_by_area(business: DataFrame, checkin: DataFrame, area: str = "postal_code",
                         k: int = 1) -> DataFrame:
    """The ``k`` most checked-in businesses of each area (postal code by default).
    Visits are summed per business before the join, so the join sees one row per id."""
    visits = visit_counts(checkin)
    candidates = business.where(F.col(area).isNotNull()).select(area, "b_id", "name").distinct()
    rows = (candidates.join(visits, candidates["b_id"] == visits["business_id"], "left")
            .select(area, "b_id", "name", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits")))
    order = [F.col("visits").desc(), F.col("b_id").asc(), F.col("name").asc_nulls_last()]
    return group_top_k(rows, k, [area], order).select(area, "rank", "b_id", "name", "visits")


def review_counts(reviews: DataFrame) -> DataFrame:
    """Distinct review ids per business id (a two-level distinct aggregation, so a hot
    business is spread over tasks by review id first)."""
    return (reviews.where(F.col("business_id").isNotNull())
            .groupBy("business_id").agg(F.count_distinct("review_id").alias("n_reviews")))


def popular_by_category(business: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most reviewed businesses of each category (distinct review ids)."""
    cats = explode_categories(business)
    counts = review_counts(reviews)
    rows = (cats.join(counts, cats["b_id"] == counts["business_id"], "left")
            .select("category", "b_id", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews")))
    order = [F.col("n_reviews").desc(), F.col("b_id").asc()]
    return group_top_k(rows, k, ["category"], order).select("category", "rank", "b_id", "n_reviews")


def chain_summary(raw_business: DataFrame) -> DataFrame:
    """Names carried by two or more business ids, with their city spread and open count."""
    city_pair = F.when(F.col("city").isNotNull(), F.struct("state", "city"))
    return (raw_business.where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.count_distinct("business_id").alias("n_businesses"),
                 F.count_distinct(city_pair).alias("n_cities"),
                 F.count_distinct(F.when(F.col("is_open") == "1", F.col("business_id"))).alias("n_open"))
            .where(F.col("n_businesses") >= 2))


def city_category_summary(raw_business: DataFrame, business: DataFrame) -> DataFrame:
    """Per (state, city, category): distinct businesses, mean declared star and total
    declared review count, each business counted once with its greatest values."""
    per_id = (raw_business.groupBy("business_id")
              .agg(F.max(_as_number("stars")).alias("star"),
                   F.max(_as_whole("review_count")).alias("review_count")))
    places = raw_business.select("business_id", "state", "city").distinct()
    cats = explode_categories(business)
    rows = (places.join(per_id, "business_id")
            .join(cats, places["business_id"] == cats["b_id"]))
    return (rows.groupBy("state", "city", "category")
            .agg(F.count(F.lit(1)).alias("n_businesses"),
                 F.avg("star").alias("mean_star"),
                 F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("declared_reviews")))


def duplicate_business_report(raw_business: DataFrame) -> DataFrame:
    """Business ids delivered on two or more rows, with their distinct versions
    (all fourteen columns, nulls equal) and declared review count range."""
    return (raw_business.groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct(*BUSINESS_COLUMNS)).alias("n_versions"),
                 F.min(_as_whole("review_count")).alias("min_review_count"),
                 F.max(_as_whole("review_count")).alias("max_review_count"))
            .where(F.col("n_rows") >= 2))


def category_cooccurrence(business: DataFrame) -> DataFrame:
    """Pairs of categories listed by the same business, with how many distinct
    businesses list both. Pairs are formed inside each business's own category list."""
    cats = explode_categories(business)
    a = cats.select("b_id", F.col("category").alias("category_a"))
    b = cats.select("b_id", F.col("category").alias("category_b"))
    pairs = a.join(b, "b_id").where(F.col("category_a") < F.col("category_b"))
    return pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("n_businesses"))


def review_count_reconciliation(raw_business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Declared review count (greatest whole number over a business's rows) against
    the distinct review ids present for it."""
    declared = raw_business.groupBy("business_id").agg(F.max(_as_whole("review_count")).alias("declared"))
    counted = review_counts(reviews).withColumnRenamed("n_reviews", "counted")
    return (declared.join(counted, "business_id", "left")
            .select("business_id", "declared", F.coalesce("counted", F.lit(0)).alias("counted"))
            .withColumn("difference", F.col("counted") - F.col("declared")))


def round_half_star(c):
    """Round to the nearest half star, exact halves up."""
    return F.floor(c * 2 + F.lit(0.5)) / F.lit(2.0)


def recomputed_business_stars(raw_business: DataFrame, latest_reviews: DataFrame) -> DataFrame:
    """Half-star rating recomputed from the latest version of each review, beside the
    greatest declared rating of the business."""
    declared = raw_business.groupBy("business_id").agg(F.max(_as_number("stars")).alias("declared"))
    stats = (latest_reviews.where(F.col("business_id").isNotNull()).groupBy("business_id")
             .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars")))
    return (stats.join(declared, "business_id", "inner")
            .select("business_id", "n_reviews", "mean_stars",
                    round_half_star(F.col("mean_stars")).alias("rounded"), "declared",
                    (round_half_star(F.col("mean_stars")) == F.col("declared")).alias("matches")))
