"""The signed change log of business ratings, from a stream of delivered review versions.

The stream keeps the best version that each month delivered of each review. The log follows
from these versions alone: within a review, the version in force after a month is the best
one up to then. So it doesn't matter how the stream cuts its input into micro-batches or in
which order files land, and a replayed micro-batch logs nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastelake.functions import parse_timestamp
from tastelake.sources.lake import scratch_path
from tastelake.streaming.jobs import read_stream, run_update_stream
from tastelake.streaming.sinks import latest_rows

VERSION = T.StructType([T.StructField("ts", T.TimestampNTZType()), T.StructField("stars", T.DoubleType()),
                        T.StructField("business_id", T.StringType())])
MONTHLY_SCHEMA = T.StructType([T.StructField("review_id", T.StringType()), T.StructField("batch", T.StringType()),
                               T.StructField("version", VERSION)])


def monthly_versions(deliveries: DataFrame) -> DataFrame:
    """Per review and month of delivery, the version with the latest valid date, then the
    greatest stars and business id."""
    version = F.struct(parse_timestamp(F.col("date")).alias("ts"), "stars", "business_id")
    return (deliveries.groupBy("review_id", F.date_format("delivered_at", "yyyy-MM").alias("batch"))
            .agg(F.max(version).alias("version")))


def changes(versions: DataFrame) -> DataFrame:
    """The log: for every month that changed a review's business or stars, -1 with the old
    values and 1 with the new. Rows without a business are left out."""
    months = Window.partitionBy("review_id").orderBy("batch")
    now = versions.withColumn("new", F.max("version").over(months.rowsBetween(Window.unboundedPreceding, 0)))
    pairs = now.withColumn("old", F.lag("new").over(months))
    changed = F.col("old").isNull() | ~(F.col("old.business_id").eqNullSafe(F.col("new.business_id"))
                                        & F.col("old.stars").eqNullSafe(F.col("new.stars")))
    entry = lambda version, change: F.struct(F.lit(change).alias("change"), F.col(f"{version}.business_id"), F.col(f"{version}.stars"))
    return (pairs.where(changed).select("batch", "review_id", F.explode(F.array(entry("old", -1), entry("new", 1))).alias("_e"))
            .select("batch", "review_id", "_e.*").where(F.col("business_id").isNotNull()))


def run(spark: SparkSession, source: str, out: str, once: bool = True):
    """Start the stream from ``source`` with state and versions under ``out``. Started again
    with the same ``out``, it goes on where it stopped."""
    return run_update_stream(monthly_versions(read_stream(spark, source, "review_deliveries")), f"{out}/sink", f"{out}/checkpoint", once)


def change_log(spark: SparkSession, out: str) -> DataFrame:
    """The change log of everything that streams to ``out`` have taken in so far."""
    return changes(latest_rows(spark, f"{out}/sink", ["review_id", "batch"], MONTHLY_SCHEMA))


def business_rating_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stream the review deliveries and return the signed change log of business ratings."""
    out = scratch_path(spark, "stream-rating-changes")
    run(spark, f"{root.rstrip('/')}/review_deliveries.parquet", out).awaitTermination()
    return change_log(spark, out)
