"""Restaurant recommendations from learned business and user effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tastelake.operators.models import held_out
from tastelake.operators.ranking import global_top_k
from tastelake.sources.lake import Workspace

BUSINESS_PRIOR = 5.0  # weight, in ratings, that pulls a business towards the mean of all ratings
USER_PRIOR = 20.0  # the same for a user


def restaurant_recommendations(latest: DataFrame, restaurants: DataFrame, k: int = 10) -> DataFrame:
    """For each user the ``k`` restaurants with the greatest predicted stars that they have
    not rated, and a prediction for every held-out rating.

    A prediction is the mean rating plus an effect of the business and one of the user, each
    shrunk towards 0 while it rests on few ratings, and kept within 1 to 5. So all users
    share one order of restaurants, and a user's list is that order without what they rated.
    No user is paired with all restaurants: the n-th free place in the order follows from
    the number of rated restaurants before it. Only the first places of the order are needed,
    ``k`` more than the greatest number of restaurants that one user has rated."""
    work = Workspace(latest.sparkSession, "recommendations")
    ratings = work.save(latest.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                                     & F.col("stars").isNotNull())
                        .select("review_id", "user_id", "business_id", "stars"), "ratings")
    learned = ratings.where(~held_out())
    mean = F.lit(learned.agg(F.avg("stars")).first()[0] or 3.0)
    businesses = work.save(learned.groupBy("business_id").agg(
        (F.sum(F.col("stars") - mean) / (F.count(F.lit(1)) + BUSINESS_PRIOR)).alias("b_effect")), "businesses")
    users = work.save(learned.join(businesses, "business_id").groupBy("user_id").agg(
        (F.sum(F.col("stars") - mean - F.col("b_effect")) / (F.count(F.lit(1)) + USER_PRIOR)).alias("u_effect")), "users")

    def predicted(*effects):
        total = mean
        for e in effects:
            total = total + F.coalesce(F.col(e), F.lit(0.0))
        return F.least(F.greatest(total, F.lit(1.0)), F.lit(5.0)).alias("predicted_stars")

    tested = (ratings.where(held_out()).join(businesses, "business_id", "left").join(users, "user_id", "left")
              .select(F.lit("held_out").alias("kind"), "user_id", F.lit(None).cast("int").alias("rank"), "business_id",
                      "review_id", predicted("b_effect", "u_effect")))

    open_now = work.save(restaurants.where(F.col("is_open") == "1").select(F.col("b_id").alias("business_id")).distinct()
                         .join(businesses, "business_id", "left").fillna(0.0, ["b_effect"]), "restaurants")
    rated = work.save(ratings.select("user_id", "business_id").distinct().join(open_now, "business_id", "left_semi"), "rated")
    most = rated.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    order = work.save(global_top_k(open_now, k + most, [F.col("b_effect").desc(), F.col("business_id").asc()], "place"), "order")
    # The j-th rated restaurant of a user at place p leaves p - j free places before it.
    before = F.col("place") - F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    skipped = (rated.join(order.select("business_id", "place"), "business_id")
               .select("user_id", before.alias("free")).where(F.col("free") < k)
               .groupBy("user_id", "free").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("user_id").agg(*[F.coalesce(F.sum(F.when(F.col("free") < t, F.col("n"))), F.lit(0)).alias(f"_{t}")
                                         for t in range(1, k + 1)]))
    places = F.posexplode(F.array(*[F.coalesce(F.col(f"_{t}"), F.lit(0)) + t for t in range(1, k + 1)]))
    wanted = work.save(users.join(skipped, "user_id", "left").select("user_id", "u_effect", places.alias("_i", "place")), "wanted")
    listed = (wanted.join(order, "place")
              .select(F.lit("recommended").alias("kind"), "user_id", (F.col("_i") + 1).cast("int").alias("rank"), "business_id",
                      F.lit(None).cast("string").alias("review_id"), predicted("b_effect", "u_effect")))
    return listed.unionByName(tested)
