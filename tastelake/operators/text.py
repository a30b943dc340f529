"""Text analytics over review and tip texts: lexicon sentiment, word counts, tf-idf
and approximate (sketch-based) statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.functions import char_count, word_list
from tastelake.operators.ranking import global_top_k, group_top_k
from tastelake.sources.lake import Workspace, spread

#: Texts of which one task counts the words per business.
TASK_TEXTS = 50_000
#: Word counts that one task ranks.
TASK_COUNTS = 500_000


def text_scores(texts: DataFrame, lexicon: DataFrame, carry: list[str]) -> DataFrame:
    """``carry`` columns plus ``score`` for every row of ``texts``: the mean lexicon weight
    of the text's words, every occurrence counting, and 0 when no word is in the lexicon;
    null texts get a null score.

    Words are exploded and joined to the lexicon; Spark broadcasts it if it is small.
    Lexicon words that are equal in lower case count with their mean weight."""
    keyed = texts.withColumn("_text_id", F.monotonically_increasing_id())
    words = keyed.select("_text_id", *carry, F.col("text").isNotNull().alias("_has"),
                         F.explode_outer(word_list(F.col("text"))).alias("word"))
    lex = (lexicon.select(F.lower("word").alias("word"), "weight").dropna()
           .groupBy("word").agg(F.avg("weight").alias("weight")))
    return (words.join(lex, "word", "left").groupBy("_text_id", "_has", *carry)
            .agg(F.coalesce(F.avg("weight"), F.lit(0.0)).alias("score"))
            .select(*carry, F.when(F.col("_has"), F.col("score")).alias("score")))


def business_sentiment(reviews: DataFrame, tips: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per business over its review and tip rows (repeats count): the number of scored
    (non-null) texts and their mean score; a business whose texts are all null has
    ``n_texts`` 0 and a null sentiment."""
    texts = (reviews.select("business_id", "text").unionByName(tips.select("business_id", "text"))
             .where(F.col("business_id").isNotNull()))
    scores = text_scores(texts, lexicon, ["business_id"])
    return (scores.groupBy("business_id")
            .agg(F.count("score").alias("n_texts"), F.avg("score").alias("sentiment")))


def sentiment_vs_stars(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean text score per star rating, over reviews with text and stars."""
    rows = reviews.where(F.col("stars").isNotNull() & F.col("text").isNotNull())
    scores = text_scores(rows, lexicon, ["stars"])
    return scores.groupBy("stars").agg(F.count(F.lit(1)).alias("n_texts"), F.avg("score").alias("mean_score"))


def word_counts(texts: DataFrame, by: list[str]) -> DataFrame:
    """Occurrences of every word per group ``by`` (partial counts per task first)."""
    words = texts.select(*by, F.explode(word_list(F.col("text"))).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words_by_stars(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each star rating, ties by word."""
    counts = word_counts(reviews.where(F.col("stars").isNotNull()), ["stars"])
    order = [F.col("n").desc(), F.col("word").asc()]
    return group_top_k(counts, k, ["stars"], order).select("stars", "rank", "word", "n")


def business_keywords_tfidf(reviews: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most distinctive words of each business by tf-idf, ties by word."""
    # Word counts are written once, and so are the totals and document frequencies that derive
    # from them: Spark can then split the joins at a word that every business uses.
    work = Workspace(reviews.sparkSession, "tfidf")
    texts = reviews.where(F.col("business_id").isNotNull()).select("business_id", "text")
    texts = spread(texts, reviews.count(), TASK_TEXTS, "business_id", "text")
    counts = work.save(word_counts(texts, ["business_id"]), "counts")
    totals = work.save(counts.groupBy("business_id").agg(F.sum("n").alias("total")), "totals")
    df = work.save(counts.groupBy("word").agg(F.count(F.lit(1)).alias("df")), "frequencies")
    n_docs = totals.count()
    dealt = spread(counts, counts.count(), TASK_COUNTS, "business_id", "word")
    scored = (dealt.join(totals, "business_id").join(df, "word")
              .withColumn("score", (F.col("n") / F.col("total")) * F.log(F.lit(float(n_docs)) / F.col("df"))))
    order = [F.col("score").desc(), F.col("word").asc()]
    return group_top_k(scored, k, ["business_id"], order).select("business_id", "rank", "word", "score")


def approx_distinct_reviewers(reviews: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers per business from mergeable HLL sketches (Apache
    DataSketches, 2^lg_k buckets): partial sketches are built per task and merged
    after one small shuffle. Small counts are kept as exact coupon lists, so they are
    estimated almost exactly; large counts have about 0.8% relative standard error at
    the default size. Sketches skip empty strings, so each id gets a letter in front."""
    return (reviews.where(F.col("business_id").isNotNull()).groupBy("business_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_k)).cast("double").alias("approx_reviewers")))


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of text length per star rating (Greenwald-Khanna
    summaries merged across tasks); ``n`` is exact."""
    n = char_count(F.col("text"))
    return (reviews.where(F.col("stars").isNotNull())
            .groupBy("stars")
            .agg(F.count(n).alias("n"),
                 F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("stars", "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


def approx_top_words(reviews: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words over all review texts, in one pass over the
    texts: words are counted with map-side combining, so only one row per distinct
    word and task is shuffled, and the top ``k`` are taken per partition before the
    final merge."""
    counts = word_counts(reviews, [])
    top = global_top_k(counts, k, [F.col("n").desc(), F.col("word").asc()])
    return top.select("word", F.col("n").cast("double").alias("approx_n"))
