"""What was true at a moment: joins of events with the state that earlier events left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastelake.functions import parse_timestamp
from tastelake.schemas import TIP_COLUMNS
from tastelake.sources.lake import materialize

_SUMS = ("n", "n_rated", "total")


def rating_steps(reviews: DataFrame) -> DataFrame:
    """(business_id, at, n, n_rated, total): how each review version changes the number of
    reviews, of rated ones and the sum of stars of a business. A version takes back what the
    one before it added, wherever that was."""
    versions = (reviews.select("review_id", parse_timestamp(F.col("date")).alias("at"), "business_id", "stars").dropna(subset=["at"])
                .groupBy("review_id", "at").agg(F.max(F.struct("business_id", "stars")).alias("_v")))
    before = F.lag("_v").over(Window.partitionBy("review_id").orderBy("at"))
    step = lambda version, sign: F.struct(
        version["business_id"].alias("business_id"), F.lit(sign).cast("bigint").alias("n"),
        F.when(version["stars"].isNotNull(), sign).otherwise(0).cast("bigint").alias("n_rated"),
        F.coalesce(version["stars"] * sign, F.lit(0.0)).alias("total"))
    return (versions.withColumn("_old", before)
            .select("at", F.explode(F.array(step(F.col("_v"), 1), step(F.col("_old"), -1))).alias("_s"))
            .select("_s.business_id", "at", *[f"_s.{c}" for c in _SUMS]).where(F.col("business_id").isNotNull()))


def tip_time_ratings(tips: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every tip with the number of reviews and the mean stars that its business had at that
    moment, from the versions that stood then.

    Steps and tips are put in order within a business and day, and the sums of earlier days
    are added to them. So the busiest business is spread over as many tasks as it has days."""
    steps = materialize(rating_steps(reviews), "rating-steps")
    at = parse_timestamp(F.col("date"))
    placed = F.col("business_id").isNotNull() & at.isNotNull()
    no_step = {"n": F.lit(0).cast("bigint"), "n_rated": F.lit(0).cast("bigint"), "total": F.lit(0.0)}
    asked = tips.where(placed).select("business_id", at.alias("at"), *[c.alias(n) for n, c in no_step.items()],
                                      F.struct(*TIP_COLUMNS).alias("_tip"))
    rows = steps.withColumn("_tip", F.lit(None)).unionByName(asked).withColumn("_day", F.to_date("at"))
    # The range of a moment includes all that happened in the same second.
    so_far = Window.partitionBy("business_id", "_day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    today = (rows.withColumns({f"_{c}": F.sum(c).over(so_far) for c in _SUMS}).where(F.col("_tip").isNotNull())
             .select("business_id", "_day", "_tip", *[f"_{c}" for c in _SUMS]))
    days = rows.groupBy("business_id", "_day").agg(*[F.sum(c).alias(c) for c in _SUMS])
    earlier = Window.partitionBy("business_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = materialize(days.select("business_id", "_day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in _SUMS]), "rating-days")
    sums = {c: F.col(c) + F.col(f"_{c}") for c in _SUMS}
    found = today.join(days, ["business_id", "_day"]).select(
        *[F.col(f"_tip.{c}").alias(c) for c in TIP_COLUMNS], sums["n"].alias("n_reviews"),
        F.when(sums["n_rated"] > 0, sums["total"] / sums["n_rated"]).alias("mean_stars"))
    others = tips.where(~placed | placed.isNull()).select(*TIP_COLUMNS, F.lit(None).cast("bigint").alias("n_reviews"),
                                                        F.lit(None).cast("double").alias("mean_stars"))
    return found.unionByName(others)
