"""Review history: merging deliveries, per-business statistics, trends and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.functions import char_count, parse_timestamp, strip_ws
from tastelake.operators.ranking import group_top_k
from tastelake.schemas import REVIEW_COLUMNS
from tastelake.sources.lake import materialize


def _version_rank():
    """Sort key of a review version: valid date first (later wins, invalid or null
    loses), then more useful votes, then greater text (null lowest). The remaining
    columns make the choice total, so it never depends on row order."""
    others = [c for c in REVIEW_COLUMNS if c not in ("review_id",)]
    return F.struct(parse_timestamp(F.col("date")).alias("_ts"), F.col("useful").alias("_u"),
                    F.col("text").alias("_t"), *[F.col(c) for c in others])


def latest_versions(reviews: DataFrame) -> DataFrame:
    """One row per review_id: its latest version (see :func:`_version_rank`).

    Written as a ``max`` aggregation rather than a window, so partial aggregation
    collapses repeats and versions inside each task before the shuffle."""
    best = reviews.groupBy("review_id").agg(F.max(_version_rank()).alias("_v"))
    return best.select("review_id", *[F.col(f"_v.{c}").alias(c) for c in REVIEW_COLUMNS if c != "review_id"]) \
        .select(*REVIEW_COLUMNS)


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """The latest version of every review, as :func:`latest_versions` picks it, without its
    text. Texts are shuffled only for reviews whose newest versions tie in date and votes."""
    columns = [c for c in REVIEW_COLUMNS if c != "text"]
    versions = reviews.select(*columns, parse_timestamp(F.col("date")).alias("_ts"), F.xxhash64("text").alias("_text"))
    newest = (versions.groupBy("review_id", "_ts", "useful")
              .agg(F.max(F.struct(*columns)).alias("_row"), F.min("_text").alias("_a"), F.max("_text").alias("_b"))
              .groupBy("review_id").agg(F.max(F.struct("_ts", "useful", "_row", "_a", "_b")).alias("_v")))
    newest = materialize(newest.select("review_id", "_v._row", (F.col("_v._a") != F.col("_v._b")).alias("_tied")), "latest-ratings")
    tied = reviews.join(newest.where("_tied").select("review_id"), "review_id", "left_semi")
    return newest.where("NOT _tied").select("_row.*").unionByName(latest_versions(tied).select(*columns))


def merge_reviews(target: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge a delivery into a review table keyed by review_id: new ids are inserted,
    older versions replaced; merging the same delivery again changes nothing."""
    return latest_versions(target.select(*REVIEW_COLUMNS).unionByName(delivery.select(*REVIEW_COLUMNS)))


def business_review_stats(reviews: DataFrame) -> DataFrame:
    """Per business: rows, distinct review ids and reviewers, mean stars, vote totals
    and first and last valid review time."""
    ts = parse_timestamp(F.col("date"))
    return (reviews.where(F.col("business_id").isNotNull()).groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("review_id").alias("n_review_ids"),
                 F.count_distinct("user_id").alias("n_reviewers"),
                 F.avg("stars").alias("mean_stars"),
                 F.coalesce(F.sum("useful"), F.lit(0)).alias("useful"),
                 F.coalesce(F.sum("funny"), F.lit(0)).alias("funny"),
                 F.coalesce(F.sum("cool"), F.lit(0)).alias("cool"),
                 F.min(ts).alias("first_review"), F.max(ts).alias("last_review")))


def monthly_review_trend(reviews: DataFrame) -> DataFrame:
    """Reviews and mean stars per business and month of valid dates."""
    return (reviews.where(F.col("business_id").isNotNull() & parse_timestamp(F.col("date")).isNotNull())
            .groupBy("business_id", F.substring("date", 1, 7).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars")))


def category_rating_by_month(reviews: DataFrame, categories: DataFrame) -> DataFrame:
    """Reviews and mean stars per category and month. Reviews are first reduced to
    (business, month) partial sums, so the category join handles one row per business
    and month instead of one per review."""
    per_bm = (reviews.where(parse_timestamp(F.col("date")).isNotNull() & F.col("business_id").isNotNull())
              .groupBy("business_id", F.substring("date", 1, 7).alias("month"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("c")))
    joined = per_bm.join(categories, per_bm["business_id"] == categories["b_id"])
    return (joined.groupBy("category", "month")
            .agg(F.sum("n").alias("n_reviews"), (F.sum("s") / F.sum("c")).alias("mean_stars")))


def review_text_stats(reviews: DataFrame) -> DataFrame:
    """Per stars value (null included): rows, null and blank texts, mean and max length."""
    n = char_count(F.col("text"))
    return (reviews.groupBy("stars")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("text").isNull()).alias("n_null_text"),
                 F.count_if(strip_ws(F.col("text")) == "").alias("n_blank_text"),
                 F.avg(n).alias("mean_chars"), F.max(n).cast("bigint").alias("max_chars")))


def top_useful_reviews(latest: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most useful reviews of each business (latest versions)."""
    order = [F.col("useful").desc_nulls_last(), F.col("review_id").asc()]
    return (group_top_k(latest.where(F.col("business_id").isNotNull()), k, ["business_id"], order)
            .select("business_id", "rank", "review_id", "useful", "stars"))


def review_bursts(reviews: DataFrame, threshold: int = 5) -> DataFrame:
    """Clock hours in which a business received at least ``threshold`` distinct reviews."""
    ts = parse_timestamp(F.col("date"))
    return (reviews.where(F.col("business_id").isNotNull() & ts.isNotNull())
            .groupBy("business_id", F.window(ts, "1 hour")["start"].alias("window_start"))
            .agg(F.count_distinct("review_id").alias("n_reviews"))
            .where(F.col("n_reviews") >= threshold))


def stale_businesses(raw_business: DataFrame, reviews: DataFrame, days: int = 365) -> DataFrame:
    """Open businesses whose latest valid review is older than the newest valid review
    date of the table minus ``days`` days, or that have none."""
    ts = parse_timestamp(F.col("date"))
    newest = reviews.agg(F.max(ts).alias("t")).first()["t"]
    last = (reviews.where(ts.isNotNull() & F.col("business_id").isNotNull())
            .groupBy("business_id").agg(F.max(ts).alias("last_review")))
    open_ids = raw_business.where(F.col("is_open") == "1").select("business_id").distinct()
    rows = open_ids.join(last, "business_id", "left")
    if newest is None:
        return rows.select("business_id", "last_review")
    cutoff = F.lit(newest.isoformat(sep=" ")).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(days)} DAYS")
    return rows.where(F.col("last_review").isNull() | (F.col("last_review") < cutoff)) \
        .select("business_id", "last_review")


def category_trend(by_month: DataFrame) -> DataFrame:
    """Change of each category's review volume and mean rating against the month before,
    from the rows of :func:`category_rating_by_month`. A category that goes silent gets one
    more month without reviews, unless the data end there."""
    by_month = materialize(by_month.withColumn("_month", F.to_date(F.concat("month", F.lit("-01")))), "category-months")
    latest = by_month.agg(F.max("_month")).first()[0]
    now = F.struct(F.col("_month").alias("m"), F.col("n_reviews").alias("n"), F.col("mean_stars").alias("s"),
                   F.lit(None).cast("bigint").alias("n0"), F.lit(None).cast("double").alias("s0"))
    following = F.struct(F.add_months("_month", 1).alias("m"), F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("double").alias("s"),
                         F.col("n_reviews").alias("n0"), F.col("mean_stars").alias("s0"))
    rows = by_month.select("category", F.explode(F.array(now, following)).alias("_r")).select("category", "_r.*")
    months = (rows.where(F.col("m") <= F.lit(latest)).groupBy("category", "m")
              .agg(F.coalesce(F.max("n"), F.lit(0)).alias("n_reviews"), F.max("s").alias("mean_stars"),
                   F.coalesce(F.max("n0"), F.lit(0)).alias("_before"), F.max("s0").alias("_stars_before")))
    change = F.col("volume_change")
    return (months.withColumn("volume_change", F.col("n_reviews") - F.col("_before"))
            .select("category", F.date_format("m", "yyyy-MM").alias("month"), "n_reviews", "mean_stars", "volume_change",
                    (F.col("mean_stars") - F.col("_stars_before")).alias("rating_change"),
                    F.when(change > 0, "rising").when(change < 0, "falling").otherwise("steady").alias("trend")))


def user_rating_bias(latest: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Per user with at least ``min_reviews`` rated reviews: mean of (stars - the
    reviewed business's mean stars). The means are written before they are joined, so
    that Spark can split the join where one business has very many reviews."""
    rated = latest.where(F.col("stars").isNotNull() & F.col("user_id").isNotNull()
                         & F.col("business_id").isNotNull())
    means = materialize(rated.groupBy("business_id").agg(F.avg("stars").alias("_bm")), "business-means")
    return (rated.join(means, "business_id")
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"),
                                    F.avg(F.col("stars") - F.col("_bm")).alias("bias"))
            .where(F.col("n_reviews") >= min_reviews))


def city_review_trend(reviews: DataFrame, raw_business: DataFrame) -> DataFrame:
    """Reviews and mean stars per (state, city) and year of valid review dates. Each
    business id is placed in the (state, city) pairs of its rows; reviews are first
    reduced to one row per business and year, so the join never sees single reviews."""
    ts = parse_timestamp(F.col("date"))
    per_by = (reviews.where(F.col("business_id").isNotNull() & ts.isNotNull())
              .groupBy("business_id", F.year(ts).alias("year"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("c")))
    places = raw_business.select("business_id", "state", "city").distinct()
    joined = per_by.join(places, "business_id")
    return (joined.groupBy("state", "city", "year")
            .agg(F.sum("n").alias("n_reviews"), (F.sum("s") / F.sum("c")).alias("mean_stars"))
            .select("state", "city", F.col("year").cast("int"), "n_reviews", "mean_stars"))
