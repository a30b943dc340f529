"""Per-business ratings maintained from a stream of review versions with retraction.

The stream keeps the latest version of every review in its state and writes it out whenever
it changes. A business's rating counts the newest row written for each review, so a new
version retracts the old one, also when it names another business. Which version is latest
follows from the versions alone (valid date, then useful votes, then text, then the other
columns, nulls lowest), never from the order of arrival or a clock: an older version that
arrives late changes nothing, and neither does a repeated delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastelake.operators.reviews import _version_rank
from tastelake.streaming.sinks import batch_folder_writer, latest_rows

VERSION_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()), T.StructField("business_id", T.StringType()), T.StructField("stars", T.DoubleType()),
])


def latest_in_stream(reviews: DataFrame) -> DataFrame:
    """Streaming state: per review id, the business and stars of its latest version so far."""
    best = reviews.groupBy("review_id").agg(F.max(_version_rank()).alias("_v"))
    return best.select("review_id", "_v.business_id", "_v.stars")


def run_latest_rating(spark: SparkSession, reviews_stream: DataFrame, out: str, once: bool = True):
    """Start the version stream. Changed versions go to ``<out>/versions`` (one folder per
    micro-batch, replaced if the batch is replayed) and state to the checkpoint."""
    w = (latest_in_stream(reviews_stream).writeStream.outputMode("update")
         .foreachBatch(batch_folder_writer(f"{out}/versions"))
         .option("checkpointLocation", f"{out}/checkpoint"))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    q = w.start()
    if once:
        q.awaitTermination()
    return q


def current_ratings(spark: SparkSession, out: str) -> DataFrame:
    """Each business's count and mean stars of the versions in force."""
    versions = latest_rows(spark, f"{out}/versions", ["review_id"], VERSION_SCHEMA)
    return (versions.where(F.col("business_id").isNotNull()).groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars")))
