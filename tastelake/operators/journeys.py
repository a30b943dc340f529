"""Which categories users visit one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.functions import parse_timestamp
from tastelake.sources.lake import Workspace, spread

#: Visits that one task extends to pairs and triples.
TASK_VISITS = 100_000


def category_journeys(latest_reviews: DataFrame, categories: DataFrame, one_in: int = 20) -> DataFrame:
    """Sequences of two or three categories that at least one in ``one_in`` users followed, by
    visits at strictly increasing times. Other visits may lie between.

    A longer sequence never has more users than a shorter one within it, so only categories,
    and then pairs, that are frequent enough are extended. Of a user's visits to a category the
    first one is the best start and the last one the best end; only the middle of a triple needs
    the others. No user's history is ever gathered in one row or task."""
    work = Workspace(latest_reviews.sparkSession, "journeys")
    visits = (latest_reviews.select("user_id", "business_id", parse_timestamp(F.col("date")).alias("at"))
              .dropna().join(categories.select(F.col("b_id").alias("business_id"), "category"), "business_id")
              .select("user_id", "category", "at").distinct())
    visits = work.save(visits, "visits")
    n_visits, n_users = visits.count(), visits.select("user_id").distinct().count()
    by_user = lambda rows: spread(rows, n_visits, TASK_VISITS, "user_id")
    frequent = lambda rows, *by: (rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_users"))
                                  .where(F.col("n_users") * one_in >= n_users))
    ends = visits.groupBy("user_id", "category").agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    common = frequent(ends, "category").select("category")
    ends = work.save(ends.join(common, "category"), "ends")
    visits = visits.join(common, "category", "left_semi")
    # The earliest visit to the second category after the first visit to the first one.
    starts = ends.select("user_id", F.col("category").alias("first_category"), "first_at")
    pairs = (by_user(visits.withColumnRenamed("category", "second_category")).join(starts, "user_id").where(F.col("at") > F.col("first_at"))
             .groupBy("user_id", "first_category", "second_category").agg(F.min("at").alias("second_at")))
    pairs = work.save(pairs, "pairs")
    followed = work.save(frequent(pairs, "first_category", "second_category"), "followed")
    next_pair = followed.select(F.col("first_category").alias("second_category"), F.col("second_category").alias("third_category"))
    triples = (by_user(pairs.join(followed, ["first_category", "second_category"], "left_semi"))
               .join(ends.select("user_id", F.col("category").alias("third_category"), "last_at"), "user_id")
               .where(F.col("last_at") > F.col("second_at"))
               .join(next_pair, ["second_category", "third_category"], "left_semi"))
    triples = frequent(triples, "first_category", "second_category", "third_category")
    both = followed.withColumn("third_category", F.lit(None).cast("string")).unionByName(triples)
    return both.select("first_category", "second_category", "third_category", "n_users", (F.col("n_users") / F.lit(n_users)).alias("share"))
