"""Sentiment words learned from the stars of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.functions import word_list

MAX_WEIGHT = 3.0
#: Reviews that are added to every word's count, split as all reviews are. A word that is in few
#: reviews then gets a small weight.
PRIOR_REVIEWS = 10.0


def learned_words(reviews: DataFrame, given: DataFrame, min_reviews: int = 3) -> DataFrame:
    """(word, weight) from -3 to 3: how much more often a word stands in reviews of four stars
    and more than in those of two and fewer, as the log of the odds against all such reviews.

    The words of the lexicon ``given`` (word, weight) that too few reviews have keep their given
    weight. A review counts once for each of its words. Null texts and stars are left out."""
    good, bad = F.col("stars") >= 4, F.col("stars") <= 2
    rows = reviews.where((good | bad) & F.col("text").isNotNull())
    total = rows.agg(F.count_if(good).alias("good"), F.count_if(bad).alias("bad")).first()
    counts = (rows.select(good.alias("good"), F.explode(F.array_distinct(word_list(F.col("text")))).alias("word"))
              .groupBy("word").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
              .where(F.col("good") + F.col("bad") >= min_reviews))
    share = (total["good"] + 0.5) / (total["good"] + total["bad"] + 1)
    odds = (F.col("good") + PRIOR_REVIEWS * share) / (F.col("bad") + PRIOR_REVIEWS * (1 - share))
    weight = F.log(odds) - F.log(F.lit(share / (1 - share)))
    learned = counts.select("word", F.greatest(F.lit(-MAX_WEIGHT), F.least(F.lit(MAX_WEIGHT), weight)).alias("weight"))
    other = (given.dropna().groupBy(F.lower("word").alias("word")).agg(F.avg("weight").alias("weight"))
             .where(F.col("word").rlike(r"^\p{L}+\z")).join(learned, "word", "left_anti"))
    return learned.unionByName(other)
