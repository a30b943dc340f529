"""Streaming jobs. Each reads an input table as a file stream, keeps its progress
and state in a checkpoint folder, and writes to an idempotent sink; rerunning a job
with the same checkpoint resumes where it stopped without counting a row twice.

The ``(spark, root)`` variants run one stream over ``<root>/<input>.parquet`` to
completion (``availableNow``) under a fresh folder of the session's checkpoint
folder and return the sink's current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastelake.functions import parse_timestamp
from tastelake.operators import quality, tables
from tastelake.schemas import RAW_SCHEMAS, TIP_COLUMNS
from tastelake.sources.lake import read_or_empty, scratch_path
from tastelake.streaming.sinks import batch_folder_writer, latest_rows


def _as_glob(path: str) -> str:
    """A glob matching exactly ``path``: a file stream source accepts a glob for both
    a single file and a folder of files, while a plain path must be a folder."""
    p = path.rstrip("/")
    if any(ch in p for ch in "*?[{"):
        return p
    return f"{p[:-1]}[{p[-1]}]"


def read_stream(spark: SparkSession, path: str, name: str, bytes_per_trigger: int | None = None) -> DataFrame:
    """The input ``name`` at ``path`` (a Parquet file or a folder of Parquet files that
    keeps receiving new files) as a file stream.

    All files that wait are one delivery, so a watermark never closes a day that another
    waiting file still holds. ``bytes_per_trigger`` splits a backlog into micro-batches of
    about that size, for streams whose result doesn't depend on what arrives together."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("recursiveFileLookup", "true")
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(_as_glob(path))


def run_update_stream(agg: DataFrame, sink: str, checkpoint: str, once: bool = True):
    """Start an update-mode stream into a per-batch folder sink."""
    w = (agg.writeStream.outputMode("update").foreachBatch(batch_folder_writer(sink))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


# Running distinct review counts -----------------------------------------------------

COUNTS_SCHEMA = T.StructType([T.StructField("business_id", T.StringType()), T.StructField("n_reviews", T.LongType())])


def review_counts_stream(reviews: DataFrame) -> DataFrame:
    """Distinct review ids per business: repeats and versions are dropped by a keyed
    de-duplication state before counting."""
    return (reviews.where(F.col("business_id").isNotNull())
            .dropDuplicates(["business_id", "review_id"])
            .groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews")))


def review_stream_counts_run(spark: SparkSession, src: str, out: str, once: bool = True):
    """Start the distinct-review-count stream from ``src`` with state and sink under ``out``."""
    q = run_update_stream(review_counts_stream(read_stream(spark, src, "reviews")), f"{out}/sink",
                          f"{out}/checkpoint", once)
    return q


def review_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the distinct-review-count stream over the review input and return the current counts."""
    out = scratch_path(spark, "stream-review-counts")
    review_stream_counts_run(spark, f"{root.rstrip('/')}/reviews.parquet", out).awaitTermination()
    return latest_rows(spark, f"{out}/sink", ["business_id"], COUNTS_SCHEMA)


# Daily stars -------------------------------------------------------------------------

DAILY_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("n_rows", T.LongType()), T.StructField("s", T.DoubleType()), T.StructField("c", T.LongType()),
])


def daily_stars_stream(reviews: DataFrame) -> DataFrame:
    """Rows and star sums per business and day; no watermark, so late rows update
    their day whenever they arrive."""
    ts = parse_timestamp(F.col("date"))
    return (reviews.where(F.col("business_id").isNotNull() & ts.isNotNull())
            .groupBy("business_id", F.to_date(ts).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("stars").alias("s"), F.count("stars").alias("c")))


def review_stream_daily_stars_run(spark: SparkSession, src: str, out: str, once: bool = True):
    """Start the daily-stars stream from ``src`` with state and sink under ``out``."""
    return run_update_stream(daily_stars_stream(read_stream(spark, src, "reviews")), f"{out}/sink",
                             f"{out}/checkpoint", once)


def review_stream_daily_stars(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily-stars stream over the review input and return rows and mean stars per day."""
    out = scratch_path(spark, "stream-daily-stars")
    review_stream_daily_stars_run(spark, f"{root.rstrip('/')}/reviews.parquet", out).awaitTermination()
    rows = latest_rows(spark, f"{out}/sink", ["business_id", "day"], DAILY_SCHEMA)
    return rows.select("business_id", "day", "n_rows", (F.col("s") / F.col("c")).alias("mean_stars"))


# Latest-version ratings (see tastelake.streaming.retraction) ------------------------------

def review_stream_latest_rating(spark: SparkSession, root: str) -> DataFrame:
    """Run the retracting latest-version streams over the review input and return each
    business's count and mean stars of the versions in force."""
    from tastelake.streaming import retraction
    out = scratch_path(spark, "stream-latest-rating")
    retraction.run_latest_rating(spark, read_stream(spark, f"{root.rstrip('/')}/reviews.parquet", "reviews"), out)
    return retraction.current_ratings(spark, out)


# Hourly check-ins --------------------------------------------------------------------

HOURLY_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("n_checkins", T.LongType()),
])


def hourly_checkins_stream(checkins: DataFrame) -> DataFrame:
    """Check-ins per business and clock hour of the unpacked timestamps."""
    ts = tables.explode_checkins(checkins)
    return (ts.groupBy("business_id", F.window("checkin_ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_checkins"))
            .select("business_id", F.col("w.start").alias("window_start"), "n_checkins"))


def checkin_stream_hourly_run(spark: SparkSession, src: str, out: str, once: bool = True):
    """Start the hourly check-in stream from ``src`` with state and sink under ``out``."""
    return run_update_stream(hourly_checkins_stream(read_stream(spark, src, "checkins")), f"{out}/sink",
                             f"{out}/checkpoint", once)


def checkin_stream_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly check-in stream over the check-in input and return the counts."""
    out = scratch_path(spark, "stream-checkins")
    checkin_stream_hourly_run(spark, f"{root.rstrip('/')}/checkins.parquet", out).awaitTermination()
    return latest_rows(spark, f"{out}/sink", ["business_id", "window_start"], HOURLY_SCHEMA)


# Tip de-duplication ------------------------------------------------------------------

def tip_stream_dedupe_run(spark: SparkSession, src: str, out: str, once: bool = True):
    """Pass each distinct tip (all four columns equal, nulls equal) to a Parquet sink
    once. The file sink's log and the de-duplication state are both recovered from the
    checkpoint, so restarts never write a tip twice."""
    tips = read_stream(spark, src, "tips").dropDuplicates(TIP_COLUMNS)
    w = (tips.writeStream.outputMode("append").format("parquet")
         .option("path", f"{out}/sink").option("checkpointLocation", f"{out}/checkpoint"))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


def tip_stream_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Run the tip de-duplication stream over the tip input and return the tips written."""
    out = scratch_path(spark, "stream-tips")
    tip_stream_dedupe_run(spark, f"{root.rstrip('/')}/tips.parquet", out).awaitTermination()
    return spark.read.schema(RAW_SCHEMAS["tips"]).parquet(f"{out}/sink")


# Landing-zone ingestion --------------------------------------------------------------

INGEST_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()), T.StructField("batch", T.StringType()),
    T.StructField("input", T.StringType()), T.StructField("line_count", T.LongType()),
])


def landed_ingest_stream(listing: DataFrame) -> DataFrame:
    """Usable landed objects, one state entry per object key: repeated listings update
    the same entry and never ingest an object twice."""
    usable = quality.usable_objects(listing)
    return usable.groupBy("object_key", "batch", "input").agg(F.max("line_count").alias("line_count"))


def landed_file_ingest_run(spark: SparkSession, src: str, out: str, once: bool = True):
    """Start the landing-zone ingestion stream from ``src`` with state and sink under ``out``."""
    return run_update_stream(landed_ingest_stream(read_stream(spark, src, "landed_files")), f"{out}/sink",
                             f"{out}/checkpoint", once)


def landed_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the landing-zone ingestion stream over the listing and return the ingested objects."""
    out = scratch_path(spark, "stream-landed")
    landed_file_ingest_run(spark, f"{root.rstrip('/')}/landed_files.parquet", out).awaitTermination()
    return latest_rows(spark, f"{out}/sink", ["object_key"], INGEST_SCHEMA)


# Watermarked daily counts ------------------------------------------------------------

def watermarked_daily_stream(reviews: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Daily reviews per business, closed once the event-time watermark passes the
    day's end plus ``lateness``; reviews arriving after their day closed are dropped."""
    # Event time must be an instant for watermarks: read the zone-free wall clock as
    # UTC, so day windows line up with calendar days whatever the session zone.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    secs = F.timestamp_diff("SECOND", epoch, parse_timestamp(F.col("date")))
    rows = (reviews.where(F.col("business_id").isNotNull())
            .withColumn("ts", F.timestamp_seconds(secs)).where(F.col("ts").isNotNull()))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    return (rows.withWatermark("ts", lateness)
            .groupBy("business_id", F.window("ts", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_reviews"))
            .select("business_id", day.alias("day"), "n_reviews"))


def review_stream_watermarked_run(spark: SparkSession, src: str, out: str, lateness: str = "3 days",
                                  once: bool = True):
    """Start the watermarked daily-count stream from ``src`` with state and sink under ``out``."""
    agg = watermarked_daily_stream(read_stream(spark, src, "reviews"), lateness)
    w = (agg.writeStream.outputMode("append").format("parquet")
         .option("path", f"{out}/sink").option("checkpointLocation", f"{out}/checkpoint"))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


def review_stream_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Run the watermarked daily-count stream over the review input and return closed days."""
    out = scratch_path(spark, "stream-watermarked")
    review_stream_watermarked_run(spark, f"{root.rstrip('/')}/reviews.parquet", out).awaitTermination()
    schema = "business_id string, day date, n_reviews bigint"
    return read_or_empty(spark, f"{out}/sink", schema)
