"""Questions asked of the written lake, in SQL or by name, and the guide to one city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelake.functions import strip_ws
from tastelake.operators import business as biz
from tastelake.operators import hours, tables, text
from tastelake.operators import users as us
from tastelake.operators.ranking import global_top_k
from tastelake.plans import jobs
from tastelake.plans.inputs import DELIVERED_FORMATS, Inputs
from tastelake.plans.lake import write_lake
from tastelake.sources.lake import materialize, scratch_path
from tastelake.sources.views import register_lake

# Do users rate differently in their elite years? The elite list writes 2020 as "20,20".
ELITE_YEAR_RATINGS = r"""
WITH elite AS (
  SELECT user_id, concat(',', array_join(transform(split(elite, ','), x -> regexp_replace(x, r'(?U)^\s+|\s+$', '')), ','), ',') AS years
  FROM user),
rated AS (
  SELECT user_id, stars, year(try_cast(date AS timestamp_ntz)) AS year
  FROM review
  WHERE date RLIKE r'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z' AND try_cast(date AS timestamp_ntz) IS NOT NULL)
SELECT year,
       coalesce(contains(years, concat(',', lpad(year, 4, '0'), ',')) OR (year = 2020 AND contains(years, ',20,20,')), false) AS is_elite,
       count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, avg(stars) AS mean_stars
FROM rated JOIN elite USING (user_id)
GROUP BY ALL
"""


def lake_sql(spark: SparkSession, lake_root: str, query: str) -> DataFrame:
    """The result of a SQL query over the lake tables under ``lake_root``. It can name them as
    business, business_rest, review, user, tip and checkin, which become temporary views."""
    register_lake(spark, lake_root)
    return spark.sql(query)


def lake_sql_question(spark: SparkSession, root: str, query: str = ELITE_YEAR_RATINGS) -> DataFrame:
    """Write the lake and answer a SQL query over it: by default, ratings in elite and other years."""
    lake_root = scratch_path(spark, "lake")
    write_lake(Inputs(spark, root), lake_root)
    return lake_sql(spark, lake_root, query)


#: Questions whose answers have one common form: the columns that hold area, item and value.
QUESTIONS = {
    "rating_distribution": (None, "star", "n_businesses"),
    "open_closed_counts": (None, "is_open", "n_businesses"),
    "positive_reviews_by_name": (None, "name", "n_reviews"),
    "popular_by_category": ("category", "b_id", "n_reviews"),
    "category_rating_by_month": ("category", "month", "n_reviews"),
    "checkin_activity_by_month": ("month", "business_id", "n_checkins"),
    "elite_year_stats": (None, "year", "n_elite"),
    "weekly_open_hours": (None, "b_id", "open_minutes"),
}
#: Jobs that need what the lake doesn't keep.
NOT_IN_LAKE = {
    "attribute_ratings": "attributes of businesses", "orphan_reviews": "reviews of unknown businesses",
    "source_audit": "the listing of landed files", "delivery_drift_report": "deliveries", "business_sentiment": "the sentiment lexicon",
    "sentiment_vs_stars": "the sentiment lexicon", "learned_sentiment_words": "the sentiment lexicon",
}


def ask_lake(spark: SparkSession, lake_root: str, question: str) -> DataFrame:
    """The answer of a job, by its name, from the written lake under ``lake_root`` alone."""
    job = getattr(jobs, question, None)
    if question in NOT_IN_LAKE or job is None or question.startswith("_"):
        raise ValueError(f"the lake can't answer {question!r}: {NOT_IN_LAKE.get(question, 'there is no such question')}")
    return job(spark, lake_root)


def lake_answers_by_name(spark: SparkSession, lake_root: str, questions: list[str] | None = None) -> DataFrame:
    """The answers to several of ``QUESTIONS`` (default: all) from the written lake, in one table:
    question, area, item, value."""
    together = None
    for question in questions or list(QUESTIONS):
        area, item, value = QUESTIONS[question]
        answer = ask_lake(spark, lake_root, question).select(
            F.lit(question).alias("question"), (F.col(area) if area else F.lit(None)).cast("string").alias("area"),
            F.col(item).cast("string").alias("item"), F.col(value).cast("double").alias("value"))
        together = answer if together is None else together.unionByName(answer)
    return together


def lake_questions_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Write the lake and answer eight questions from it by their names."""
    lake_root = scratch_path(spark, "lake")
    write_lake(Inputs(spark, root), lake_root)
    return lake_answers_by_name(spark, lake_root)


def city_guide(spark: SparkSession, root: str, city: str = "Port Averly", k: int = 10) -> DataFrame:
    """The best restaurants of one city, with their visits, sentiment and whether they open late.

    Reviews, tips and check-ins are read only for the ``k`` restaurants found."""
    i = Inputs(spark, root)
    place = lambda c: F.lower(strip_ws(c))
    best = (i.restaurants("any").where(place(F.col("city")) == place(F.lit(city))).groupBy("b_id")
            .agg(F.min("name").alias("name"), F.max(biz._as_number("star")).alias("star"),
                 F.max(biz._as_whole("review_count")).alias("review_count")).dropna(subset=["star", "review_count"]))
    top = materialize(global_top_k(best, k, [F.col("star").desc(), F.col("review_count").desc(), F.col("b_id").asc()]), "city-top")
    ids = F.broadcast(top.select(F.col("b_id").alias("business_id")))  # at most k rows
    of_top = lambda df: df.join(ids, "business_id", "left_semi")
    visits = (tables.build_checkin(of_top(i.raw("checkins"))).groupBy(F.col("business_id").alias("b_id"))
              .agg(F.sum("checkin_count").alias("visits")))
    mood = (text.business_sentiment(of_top(i.raw("reviews")), of_top(i.raw("tips")), i.raw("sentiment_words"))
            .select(F.col("business_id").alias("b_id"), "sentiment"))
    late = (hours.open_after(tables.build_business(of_top(i.raw("businesses")))).select("b_id").distinct()
            .withColumn("open_late", F.lit(True)))
    return (top.join(visits, "b_id", "left").join(mood, "b_id", "left").join(late, "b_id", "left")
            .select("rank", "b_id", "name", "star", "review_count", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
                    "sentiment", F.coalesce("open_late", F.lit(False)).alias("open_late")))


def write_lake_with_unmatched(inp: Inputs, lake_root: str) -> None:
    """Write the six lake tables, and beside them ``review_unmatched``: the reviews of unknown
    businesses, which the review table leaves out but questions about texts need."""
    paths = write_lake(inp, lake_root)
    known = inp.spark.read.parquet(paths["business"]).select(F.col("b_id").alias("business_id")).distinct()
    (inp.raw("reviews").where(F.col("business_id").isNotNull()).join(known, "business_id", "left_anti")
     .write.mode("overwrite").parquet(f"{lake_root.rstrip('/')}/review_unmatched"))


def _lake_sentiment(review: DataFrame, unmatched: DataFrame, tip: DataFrame, business: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean sentiment per business. The review table repeats the reviews of a business once for
    each of its rows, so their sums are divided by that number before tips are added."""
    def sums(texts: DataFrame) -> DataFrame:
        scores = text.text_scores(texts.where(F.col("business_id").isNotNull()).select("business_id", "text"), lexicon, ["business_id"])
        return scores.groupBy("business_id").agg(F.sum("score").alias("s"), F.count("score").alias("n"))

    copies = business.groupBy(F.col("b_id").alias("business_id")).agg(F.count(F.lit(1)).alias("copies"))
    once = sums(review).join(copies, "business_id").select("business_id", (F.col("s") / F.col("copies")).alias("s"),
                                                           (F.col("n") / F.col("copies")).alias("n"))
    return (once.unionByName(sums(unmatched)).unionByName(sums(tip)).groupBy("business_id")
            .agg(F.try_divide(F.sum("s"), F.sum("n")).alias("sentiment")))


def lake_answers(spark: SparkSession, lake_root: str, lexicon: DataFrame) -> DataFrame:
    """The six standing questions, answered from the written lake: best restaurants per city,
    highest rated, most visited per postal code, most active users, open late, and sentiment."""
    table = lambda name: spark.read.parquet(f"{lake_root.rstrip('/')}/{name}")
    business, review, user, tip = table("business"), table("review"), table("user"), table("tip")

    def answer(question: str, df: DataFrame, **columns: str) -> DataFrame:
        types = {"state": "string", "area": "string", "rank": "int", "id": "string", "name": "string", "value": "double"}
        return df.select(F.lit(question).alias("question"),
                         *[(F.col(columns[c]) if c in columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])

    n_reviews = review.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    answers = [
        answer("top_restaurants", biz.top_restaurants_by_city(tables.build_restaurants(business, match="any"), 10),
               state="state", area="city", rank="rank", id="b_id", name="name", value="star"),
        answer("highest_rated", biz.highest_rated(business, 10), rank="rank", id="b_id", name="name", value="star"),
        answer("most_visited", biz.most_visited_by_area(business, table("checkin")),
               area="postal_code", rank="rank", id="b_id", name="name", value="visits"),
        answer("most_active", us.rank_by_activity(user, n_reviews, tip, 10), rank="rank", id="user_id", name="name", value="activity"),
        answer("open_late", hours.open_after(business), area="day", id="b_id", name="name"),
        answer("sentiment", _lake_sentiment(review, table("review_unmatched"), tip, business, lexicon), id="business_id", value="sentiment"),
    ]
    together = answers[0]
    for one in answers[1:]:
        together = together.unionByName(one)
    return together


def answer_delivery(spark: SparkSession, delivery_root: str, lake_root: str, lexicon: DataFrame) -> DataFrame:
    """Build the lake from inputs as delivered (headed CSV and JSON lines) and answer the
    standing questions from it."""
    write_lake_with_unmatched(Inputs(spark, delivery_root, formats=DELIVERED_FORMATS), lake_root)
    return lake_answers(spark, lake_root, lexicon)
