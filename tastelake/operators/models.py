"""Learned text models over review texts, trained with Spark ML.

Both models use the same features: words (maximal letter runs, lower-cased), hashed
term frequencies with IDF weighting, then logistic regression. Training and scoring
are distributed Spark ML jobs; only model coefficients live on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.operators.ranking import group_top_k
from tastelake.sources.lake import Workspace, materialize

HELD_OUT_SUFFIX = "[A-H]$"
NUM_FEATURES = 1 << 16


def held_out(col: str = "review_id"):
    """Rows kept out of training: ids ending in one of A..H."""
    return F.col(col).rlike(HELD_OUT_SUFFIX)


def _text_features():
    from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
    tok = RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"\p{L}+", gaps=False,
                         toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=NUM_FEATURES)
    idf = IDF(inputCol="_tf", outputCol="features", minDocFreq=2)
    return [tok, tf, idf]


def review_star_model(latest: DataFrame, reg: float = 0.02) -> DataFrame:
    """Predicted star rating (1..5) of every held-out review, from a multinomial
    logistic regression trained on the other reviews. The prediction is the median
    of the predicted class distribution, which minimises the expected absolute error."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    rows = (latest.where(F.col("stars").isNotNull() & F.col("text").isNotNull())
            .select("review_id", "text", F.least(F.greatest(F.round("stars"), F.lit(1)), F.lit(5)).cast("int").alias("star")))
    rows = materialize(rows, "star-model-rows")
    train = rows.where(~held_out()).withColumn("label", (F.col("star") - 1).cast("double"))
    test = rows.where(held_out())
    lr = LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=20)
    model = Pipeline(stages=_text_features() + [lr]).fit(train)
    probs = vector_to_array(F.col("probability"))
    cum = F.transform(probs, lambda p, i: F.aggregate(F.slice(probs, 1, i + 1), F.lit(0.0), lambda a, x: a + x))
    median_class = F.array_position(F.transform(cum, lambda c: c >= 0.5), True)
    return (model.transform(test)
            .select("review_id", median_class.cast("int").alias("predicted_stars")))


def review_polarity_model(latest: DataFrame, reg: float = 0.01) -> DataFrame:
    """Probability that a held-out review is positive (4-5 stars versus 1-2 stars),
    from a logistic regression trained on the other reviews; 3-star reviews are left
    out of both training and scoring."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    rows = (latest.where(F.col("text").isNotNull() & F.col("stars").isNotNull() & (F.col("stars") != 3.0))
            .select("review_id", "text", F.when(F.col("stars") >= 4, 1.0).when(F.col("stars") <= 2, 0.0).alias("label"))
            .where(F.col("label").isNotNull()))
    rows = materialize(rows, "polarity-model-rows")
    train = rows.where(~held_out())
    test = rows.where(held_out())
    lr = LogisticRegression(family="binomial", regParam=reg, maxIter=20)
    model = Pipeline(stages=_text_features() + [lr]).fit(train)
    return (model.transform(test)
            .select("review_id", vector_to_array(F.col("probability"))[1].alias("p_positive")))


def review_topics(latest: DataFrame, categories: DataFrame, k: int = 8, top_terms: int = 8,
                  seed: int = 11) -> DataFrame:
    """Topics of review texts and how the reviews of each category spread over them:
    reviews are clustered by k-means on L2-normalised tf-idf vectors of all their words
    (stop words removed, words hashed); per (category, topic) the job reports the reviews in
    the topic, their share of the category's reviews, and the topic's heaviest words.

    Every k-means iteration reads all reviews; only the k centers reach the driver."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import HashingTF, IDF, Normalizer, RegexTokenizer, StopWordsRemover

    work = Workspace(latest.sparkSession, "topics")
    docs = latest.where(F.col("text").isNotNull() & F.col("business_id").isNotNull()).select("business_id", "text")
    tok = RegexTokenizer(inputCol="text", outputCol="_w", pattern=r"\p{L}+", gaps=False, toLowercase=True)
    words = StopWordsRemover(inputCol="_w", outputCol="words").transform(tok.transform(docs))
    tf = work.save(HashingTF(inputCol="words", outputCol="_tf", numFeatures=NUM_FEATURES).transform(words)
                   .select("business_id", "words", "_tf"), "counts")
    tfidf = IDF(inputCol="_tf", outputCol="_tfidf").fit(tf).transform(tf)
    vectors = work.save(Normalizer(inputCol="_tfidf", outputCol="features").transform(tfidf)
                        .select("business_id", "words", "features"), "vectors")
    model = KMeans(k=k, seed=seed, maxIter=30).fit(vectors)
    assigned = work.save(model.transform(vectors).select("business_id", "words", F.col("prediction").cast("int").alias("topic")), "assigned")
    n_docs = assigned.count()
    per_word = work.save(assigned.select("topic", "words", F.monotonically_increasing_id().alias("_doc"))
                         .select("topic", "_doc", F.explode("words").alias("word"))
                         .groupBy("topic", "word", "_doc").agg(F.count(F.lit(1)).alias("n"))
                         .groupBy("topic", "word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("docs")), "words")
    frequency = per_word.groupBy("word").agg(F.sum("docs").alias("_df"))
    heavy = per_word.join(frequency, "word").withColumn("_weight", F.col("n") * F.log(F.lit(n_docs + 1.0) / (F.col("_df") + 1)))
    top = (group_top_k(heavy.where("_weight > 0"), top_terms, ["topic"], [F.col("_weight").desc(), F.col("word").asc()])
           .groupBy("topic").agg(F.array_join(F.array_sort(F.collect_list(F.struct("rank", "word")))["word"], ", ").alias("top_words")))
    # Counted per business first, so that the join meets one row per business and topic.
    per = (assigned.groupBy("business_id", "topic").agg(F.count(F.lit(1)).alias("n"))
           .join(categories.withColumnRenamed("b_id", "business_id"), "business_id")
           .groupBy("category", "topic").agg(F.sum("n").alias("n_reviews")))
    totals = per.groupBy("category").agg(F.sum("n_reviews").alias("_t"))
    return (per.join(totals, "category").join(top, "topic", "left")
            .select("category", "topic", "n_reviews", (F.col("n_reviews") / F.col("_t")).alias("share"), "top_words"))
