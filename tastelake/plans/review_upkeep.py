"""The review table kept up to date by row changes, so that a delivery costs what it changes.

The table is a log of row versions: every delivery adds one folder with the reviews that it
inserted or changed, and the files of earlier ones are never touched. A review's row is its
greatest version in the log, whatever the order of the folders, so a delivery can be applied
again after a failure: it only replaces its own folder. Reviews of businesses that are not known
yet wait in the log and appear with the delivery that makes their business known.

``write_snapshot`` stores the rows in force, and readers then skip all folders before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelake.functions import parse_timestamp
from tastelake.sources.lake import Workspace, path_exists

VERSION_COLUMNS = ["user_id", "business_id", "stars", "date"]
LOG_SCHEMA = ("review_id string, user_id string, business_id string, stars double, date string, since string, known boolean, "
              "name string, changed_in string, delivery string")


def _rank(*more: str):
    """Sort key of a version: the latest valid date, then the greatest stars, business, user and
    date text. Nulls and invalid dates are lowest."""
    return F.struct(parse_timestamp(F.col("date")).alias("_ts"), "stars", "business_id", "user_id", "date", *more)


def _log(spark: SparkSession, table: str, before: str | None = None) -> DataFrame:
    """The log entries of all deliveries, or of those before one, from the last snapshot on."""
    kinds = {}
    for kind in ("snapshot", "changes"):
        path = f"{table.rstrip('/')}/{kind}"
        rows = spark.read.schema(LOG_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)
        kinds[kind] = rows if before is None else rows.where(F.col("delivery") < before)
    if not path_exists(spark, f"{table.rstrip('/')}/snapshot"):
        return kinds["changes"]
    last = kinds["snapshot"].agg(F.max("delivery")).first()[0]  # read from folder names
    if last is None:
        return kinds["changes"]
    return kinds["snapshot"].where(F.col("delivery") == last).unionByName(kinds["changes"].where(F.col("delivery") > last))


def _in_force(log: DataFrame) -> DataFrame:
    """The entry in force of each review. Of entries of one version, one with a known business
    was written last."""
    best = log.groupBy("review_id").agg(F.max(_rank("known", "since", "name", "changed_in")).alias("_v"))
    return best.select("review_id", "_v.*").drop("_ts")


def apply_delivery(spark: SparkSession, table: str, delivery: str, reviews: DataFrame, businesses: DataFrame) -> None:
    """Apply a delivery to the review table in the folder ``table`` (made if absent).

    ``delivery`` names it; names sort in the order of time. ``reviews`` has the columns of the
    table, and ``batch`` where it holds several deliveries up to this one, as a first load does.
    ``businesses`` (business_id, name, known_from) are all businesses known by now; known_from is
    the delivery that made one known, null for those known from the start. Repeated rows and
    rows without a review id change nothing."""
    if "batch" not in reviews.columns:
        reviews = reviews.withColumn("batch", F.lit(delivery))
    columns = ["review_id", *VERSION_COLUMNS]
    # The least batch of each version is the one that brought it.
    delivered = (reviews.where(F.col("review_id").isNotNull()).groupBy(*columns).agg(F.min("batch").alias("since"))
                 .withColumns({"known": F.lit(False), "stored": F.lit(False)}))
    log = _log(spark, table, before=delivery)
    arrived = businesses.where(F.col("known_from") == delivery).select("business_id")
    waiting = log.where(~F.col("known")).join(arrived, "business_id", "left_semi").select("review_id")
    # Written first, so that Spark knows how few they are and only scans the log for them.
    work = Workspace(spark, "touched-reviews")
    touched = work.save(delivered.select("review_id").unionByName(waiting).distinct(), "ids")
    stored = _in_force(log.join(touched, "review_id", "left_semi")).withColumn("stored", F.lit(True))
    both = delivered.unionByName(stored.select(*columns, "since", "known", "stored"))
    # A version that is stored already wins over the same one delivered again.
    best = both.groupBy("review_id").agg(F.max(_rank("stored", "known", "since")).alias("_v")).select("review_id", "_v.*")
    names = businesses.select("business_id", F.col("name").alias("_name"), "known_from", F.lit(True).alias("_now_known"))
    found = best.join(names, "business_id", "left").withColumn("_now_known", F.coalesce("_now_known", F.lit(False)))
    changed = found.where(~F.col("stored") | (F.col("_now_known") & ~F.col("known")))
    (changed.select(*columns, "since", F.col("_now_known").alias("known"), F.col("_name").alias("name"),
                    F.when(F.col("_now_known"), F.greatest("since", "known_from")).alias("changed_in"))
     .write.mode("overwrite").parquet(f"{table.rstrip('/')}/changes/delivery={delivery}"))
    work.drop("ids")


def write_snapshot(spark: SparkSession, table: str, delivery: str) -> None:
    """Store the rows in force after ``delivery``, so that later readers start from them."""
    rows = _in_force(_log(spark, table).where(F.col("delivery") <= delivery))
    rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/snapshot/delivery={delivery}")


def read_reviews(spark: SparkSession, table: str) -> DataFrame:
    """One row per review of a known business: its current version, the business's name, and the
    delivery that last inserted the row or changed it."""
    rows = _in_force(_log(spark, table)).where("known")
    return rows.select("review_id", *VERSION_COLUMNS, "name", "changed_in")


def keep_up_to_date(spark: SparkSession, table: str, deliveries: DataFrame, businesses: DataFrame, monthly_from: str) -> DataFrame:
    """Build the table from a feed of ``deliveries`` with the time of each row in delivered_at:
    all months before ``monthly_from`` as one first load, then every month by itself. Returns
    the table. A month that only makes businesses known counts as a delivery."""
    rows = deliveries.select("review_id", *VERSION_COLUMNS, F.date_format("delivered_at", "yyyy-MM").alias("batch"))
    months = {r[0] for r in rows.select("batch").distinct().collect()}  # one for each month of the feed
    months |= {r[0] for r in businesses.select("known_from").dropna().distinct().collect()}
    early = [m for m in months if m < monthly_from]
    known = lambda month: businesses.where(F.col("known_from").isNull() | (F.col("known_from") <= month))
    if early:
        apply_delivery(spark, table, max(early), rows.where(F.col("batch") <= max(early)), known(max(early)))
    for month in sorted(months - set(early)):
        apply_delivery(spark, table, month, rows.where(F.col("batch") == month), known(month))
    return read_reviews(spark, table)
