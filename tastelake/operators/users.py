"""Questions about users: activity, sessions, cohorts, elite years and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.functions import char_count, parse_timestamp, strip_ws
from tastelake.operators.ranking import global_top_k


def review_rows_per_user(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Review lake rows per user without building the fact table: reviews are counted
    per (user, business) first, then each count is multiplied by how many business
    lake rows carry that id (the inner join's fan-out)."""
    per_pair = (reviews.where(F.col("business_id").isNotNull())
                .groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n")))
    copies = business.groupBy("b_id").agg(F.count(F.lit(1)).alias("copies"))
    joined = per_pair.join(copies, per_pair["business_id"] == copies["b_id"])
    return joined.groupBy("user_id").agg(F.sum(F.col("n") * F.col("copies")).alias("n_reviews"))


def most_active_users(users: DataFrame, reviews: DataFrame, business: DataFrame, tips: DataFrame,
                      k: int = 10) -> DataFrame:
    """The ``k`` users with the most review lake rows plus tips."""
    return rank_by_activity(users, review_rows_per_user(reviews, business), tips, k)


def rank_by_activity(users: DataFrame, n_rev: DataFrame, tips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most reviews, counted in ``n_rev`` as (user_id, n_reviews), plus tips."""
    n_tip = tips.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_tips"))
    rows = (users.select("user_id", "name")
            .join(n_rev, "user_id", "left").join(n_tip, "user_id", "left")
            .select("user_id", "name",
                    F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"),
                    F.coalesce("n_tips", F.lit(0)).alias("n_tips"))
            .withColumn("activity", F.col("n_reviews") + F.col("n_tips")))
    order = [F.col("activity").desc(), F.col("user_id").asc()]
    return global_top_k(rows, k, order).select("rank", "user_id", "name", "n_reviews", "n_tips", "activity")


def user_review_history(review: DataFrame, users: DataFrame) -> DataFrame:
    """Each review lake row by a known user, with the user's and business's names."""
    u = users.select("user_id", F.col("name").alias("user_name"))
    return (review.join(u, "user_id", "inner")
            .select("user_id", "user_name", "business_id", F.col("name").alias("business_name"),
                    "review_id", "stars", "date"))


def user_activity_profile(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Per user: reviews and tips written, mean stars given, first and last activity.
    Both sides are aggregated per user before the full outer join."""
    ts = parse_timestamp(F.col("date"))
    r = (reviews.where(F.col("user_id").isNotNull()).groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars_given"),
              F.min(ts).alias("r_first"), F.max(ts).alias("r_last")))
    t = (tips.where(F.col("user_id").isNotNull()).groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("n_tips"), F.min(ts).alias("t_first"), F.max(ts).alias("t_last")))
    return (r.join(t, "user_id", "full")
            .select("user_id", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"),
                    F.coalesce("n_tips", F.lit(0)).alias("n_tips"), "mean_stars_given",
                    F.least("r_first", "t_first").alias("first_active"),
                    F.greatest("r_last", "t_last").alias("last_active")))


def tips_vs_reviews(tips: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per business: tip and review counts and mean text lengths side by side."""
    t = (tips.where(F.col("business_id").isNotNull()).groupBy("business_id")
         .agg(F.count(F.lit(1)).alias("n_tips"), F.avg(char_count(F.col("text"))).alias("mean_tip_chars")))
    r = (reviews.where(F.col("business_id").isNotNull()).groupBy("business_id")
         .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg(char_count(F.col("text"))).alias("mean_review_chars")))
    return (t.join(r, "business_id", "full")
            .select("business_id", F.coalesce("n_tips", F.lit(0)).alias("n_tips"),
                    F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"),
                    "mean_tip_chars", "mean_review_chars"))


def new_vs_returning_reviewers(reviews: DataFrame) -> DataFrame:
    """Per month: active reviewers, those in their first month, and returning ones."""
    valid = (reviews.where(F.col("user_id").isNotNull() & parse_timestamp(F.col("date")).isNotNull())
             .select("user_id", F.substring("date", 1, 7).alias("month")))
    active = valid.distinct()
    first = valid.groupBy("user_id").agg(F.min("month").alias("first_month"))
    joined = active.join(first, "user_id")
    return (joined.groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_active"),
                 F.count_if(F.col("month") == F.col("first_month")).alias("n_new"))
            .withColumn("n_returning", F.col("n_active") - F.col("n_new")))


def cohort_activity(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per sign-up year cohort and calendar year: share of the cohort that reviewed."""
    cohort = (users.select("user_id", F.year(parse_timestamp(F.col("member_since"))).alias("cohort"))
              .where(F.col("cohort").isNotNull()))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("n_cohort"))
    years = (reviews.where(F.col("user_id").isNotNull())
             .select("user_id", F.year(parse_timestamp(F.col("date"))).alias("year"))
             .where(F.col("year").isNotNull()).distinct())
    active = (cohort.join(years, "user_id").groupBy("cohort", "year")
              .agg(F.count(F.lit(1)).alias("n_active")))
    return (active.join(sizes, "cohort")
            .select(F.col("cohort").cast("int"), F.col("year").cast("int"), "n_cohort", "n_active",
                    (F.col("n_active") / F.col("n_cohort")).alias("share")))


def elite_year_stats(users: DataFrame) -> DataFrame:
    """Per year: users holding elite status and their mean average rating."""
    pieces = F.transform(F.split(F.col("elite"), ","), lambda x: strip_ws(x))
    years = F.aggregate(
        pieces,
        F.struct(F.array().cast("array<int>").alias("ys"), F.lit(False).alias("pending")),
        lambda acc, p: F.when(acc["pending"] & (p == "20"),
                              F.struct(F.array_append(acc["ys"], F.lit(2020)).alias("ys"), F.lit(False).alias("pending")))
        .when(acc["pending"],
              F.struct(F.when(p.rlike(r"^\d{4}$"), F.array_append(acc["ys"], p.cast("int"))).otherwise(acc["ys"]).alias("ys"),
                       (p == "20").alias("pending")))
        .otherwise(
              F.struct(F.when(p.rlike(r"^\d{4}$"), F.array_append(acc["ys"], p.cast("int"))).otherwise(acc["ys"]).alias("ys"),
                       (p == "20").alias("pending"))),
        lambda acc: acc["ys"])
    per_user = (users.select("user_id", "average_stars", F.explode(years).alias("year"))
                .distinct())
    return (per_user.groupBy("year")
            .agg(F.count_distinct("user_id").alias("n_elite"), F.avg("average_stars").alias("mean_average_stars")))
