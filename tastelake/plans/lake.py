"""Jobs that write: the lake build, quality report, CSV export, samples,
partitioned review tables, review merges, validation and content ids.

Every job takes the raw root and an output folder; the ``*_job(spark, root)``
variants write under a fresh folder of the session's checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelake.functions import parse_timestamp
from tastelake.operators import ids, quality, reviews as rv, sampling, tables
from tastelake.plans.inputs import Inputs
from tastelake.schemas import (
    BUSINESS_COLUMNS, CHECKIN_COLUMNS, LAKE_TABLES, RAW_SCHEMAS, REVIEW_COLUMNS, TIP_COLUMNS,
)
from tastelake.sources import lake as lk
from tastelake.sources.raw import read_csv_by_header, read_json_lines

RAW_INPUTS = ["businesses", "reviews", "reviewers", "tips", "checkins"]


def audit_inputs(inp: Inputs) -> list[str]:
    """Names of raw inputs that are missing or hold no row."""
    bad = []
    for name in RAW_INPUTS:
        try:
            if inp.raw(name).limit(1).count() == 0:
                bad.append(f"{name} (empty)")
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            bad.append(f"{name} (missing)")
    return bad


def write_lake(inp: Inputs, lake_root: str) -> dict[str, str]:
    """Write the six lake tables under ``lake_root`` and return their paths.

    The business table is written first; the restaurant and review tables are then
    built from its Parquet (columnar, already projected) instead of re-parsing the
    raw business input. No table is read while it is being replaced."""
    root = lake_root.rstrip("/")
    paths = {t: f"{root}/{t}" for t in LAKE_TABLES}
    spark = inp.spark
    lk.write_lake_table(inp.business(), paths["business"])
    business = spark.read.parquet(paths["business"])
    lk.write_lake_table(tables.build_restaurants(business, match="slots"), paths["business_rest"])
    lk.write_lake_table(tables.build_review(inp.raw("reviews"), business), paths["review"])
    lk.write_lake_table(inp.user(), paths["user"])
    lk.write_lake_table(inp.tip(), paths["tip"])
    lk.write_lake_table(inp.checkin(), paths["checkin"])
    return paths


def build_lake(spark: SparkSession, raw_root: str, lake_root: str, fmt: str | None = None,
               formats: dict[str, str] | None = None) -> DataFrame:
    """Audit the five raw inputs, write the six lake tables, return the quality report.

    If any input is missing or empty the job raises naming every such input and
    replaces no table. A rerun after a failure rebuilds every table from the raw
    inputs, so it completes the lake with the same tables."""
    inp = Inputs(spark, raw_root, fmt, formats)
    bad = audit_inputs(inp)
    if bad:
        raise RuntimeError(f"raw inputs missing or empty: {', '.join(bad)}")
    paths = write_lake(inp, lake_root)
    return quality.table_checks(spark, paths)


def build_lake_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake under a fresh folder of the checkpoint folder and return its report."""
    return build_lake(spark, root, lk.scratch_path(spark, "lake"))


def table_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the six lake tables from the raw inputs and check what was written."""
    paths = write_lake(Inputs(spark, root), lk.scratch_path(spark, "lake"))
    return quality.table_checks(spark, paths)


# CSV export -------------------------------------------------------------------------

CSV_EXPORTS = {"businesses": BUSINESS_COLUMNS, "tips": TIP_COLUMNS, "checkins": CHECKIN_COLUMNS}


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV that reads back unchanged: quotes doubled, outer spaces kept, fields
    with separators or line breaks quoted."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\n").csv(path))


def export_raw_csv(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write businesses, tips and checkins as headed CSV folders, read them back by
    header and report rows in, rows out and input rows without an equal partner
    (multiset comparison, empty text equal to null)."""
    inp = Inputs(spark, root)
    reports = []
    for name, cols in CSV_EXPORTS.items():
        src = inp.raw(name).select(*cols)
        path = f"{out_root.rstrip('/')}/{name}"
        write_csv(src, path)
        back = read_csv_by_header(spark, path, RAW_SCHEMAS[name])

        def norm(df):
            return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in cols])

        rows_in = src.count()
        rows_out = back.count()
        rows_changed = norm(src).exceptAll(norm(back)).count()
        reports.append((name, rows_in, rows_out, rows_changed))
    return spark.createDataFrame(
        reports, "table_name string, rows_in bigint, rows_out bigint, rows_changed bigint")


def export_raw_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Export businesses, tips and check-ins as CSV under the checkpoint folder and report the round trip."""
    return export_raw_csv(spark, root, lk.scratch_path(spark, "csv"))


# Samples ---------------------------------------------------------------------------

SAMPLE_SIZE = 999_999  # default sample size: rows kept by the leading samples


def head_sample_reviews(spark: SparkSession, root: str, out_path: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """Keep the first ``n`` reviews by (review_id, date), nulls first, and write them
    as a JSON-lines raw input at ``out_path``; return the written sample."""
    df = Inputs(spark, root).raw("reviews")
    sample = sampling.head_sample(df, n, ["review_id", "date"])
    sample.write.mode("overwrite").json(out_path)
    return read_json_lines(spark, out_path, RAW_SCHEMAS["reviews"])


def head_sample_reviewers(spark: SparkSession, root: str, out_path: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """Keep the first ``n`` reviewers by user_id and write them as a JSON-lines input."""
    df = Inputs(spark, root).raw("reviewers")
    sample = sampling.head_sample(df, n, ["user_id"])
    sample.write.mode("overwrite").json(out_path)
    return read_json_lines(spark, out_path, RAW_SCHEMAS["reviewers"])


def head_sample_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the leading review sample under the checkpoint folder and return it."""
    return head_sample_reviews(spark, root, lk.scratch_path(spark, "sample-reviews"))


def head_sample_reviewers_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the leading reviewer sample under the checkpoint folder and return it."""
    return head_sample_reviewers(spark, root, lk.scratch_path(spark, "sample-reviewers"))


# Partitioned review table -------------------------------------------------------------

def with_review_year(review: DataFrame) -> DataFrame:
    """Add review_year: the year of a valid date, else null."""
    return review.withColumn("review_year", F.year(parse_timestamp(F.col("date"))).cast("int"))


def read_partitioned_review(spark: SparkSession, path: str) -> DataFrame:
    """Read the year-partitioned review table with its declared columns."""
    df = spark.read.parquet(path)
    return df.select(*REVIEW_COLUMNS, "name", F.col("review_year").cast("int"))


def partitioned_review_write(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the review lake table partitioned by review_year (null included) and read it back."""
    lk.write_partitioned(with_review_year(Inputs(spark, root).review()), path, ["review_year"])
    return read_partitioned_review(spark, path)


def partitioned_review_write_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the year-partitioned review table under the checkpoint folder and read it back."""
    return partitioned_review_write(spark, root, lk.scratch_path(spark, "review-by-year"))


def reload_review_years(spark: SparkSession, root: str, path: str, years: list[int]) -> None:
    """Rebuild the given review_year partitions of the table at ``path`` from the raw
    inputs; the files of every other partition stay untouched. A year that the inputs no
    longer hold becomes empty."""
    fresh = lk.materialize(with_review_year(Inputs(spark, root).review()).where(F.col("review_year").isin(*years)), "fresh-years")
    lk.reload_partitions(fresh, path, ["review_year"])
    present = {row[0] for row in fresh.select("review_year").distinct().collect()}
    for year in set(years) - present:
        partition = f"{path.rstrip('/')}/review_year={year}"
        if lk.path_exists(spark, partition):
            fresh.drop("review_year").limit(0).write.mode("overwrite").parquet(partition)


def reload_review_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Start from a table holding the years before 2020, then reload 2020 and 2021."""
    path = lk.scratch_path(spark, "review-reload")
    start = with_review_year(Inputs(spark, root).review()).where(F.col("review_year") < 2020)
    lk.write_partitioned(start, path, ["review_year"])
    reload_review_years(spark, root, path, [2020, 2021])
    return read_partitioned_review(spark, path)


# Clustered review table ---------------------------------------------------------------

def clustered_review_write(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the review lake table with its calendar day, clustered by business and day, and
    return the ranges of both in every file."""
    review = Inputs(spark, root).review().withColumn("review_day", F.to_date(parse_timestamp(F.col("date"))))
    lk.write_clustered(lk.materialize(review, "reviews-with-day"), path, ["business_id", "review_day"])
    return (spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("business_id").alias("first_business"), F.max("business_id").alias("last_business"),
                 F.min("review_day").alias("first_day"), F.max("review_day").alias("last_day")))


def clustered_review_write_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the review table so that a filter on business or day skips most files; return each file's ranges."""
    return clustered_review_write(spark, root, lk.scratch_path(spark, "review-clustered"))


# Review merge -----------------------------------------------------------------------

#: Buckets of a new review table, and the reviews in a bucket above which a table gets more.
ID_BUCKETS, BUCKET_ROWS = 64, 8_000_000


def id_bucket(n_buckets: int = ID_BUCKETS):
    """Bucket of a review id in a table of ``n_buckets``, a power of two: rows of one id always
    share a bucket. Buckets are numbered from ``n_buckets`` on, so a number also tells how many there are."""
    return (F.pmod(F.xxhash64(F.col("review_id")), F.lit(n_buckets)) + n_buckets).cast("int")


def _file_system(spark: SparkSession, folder: str):
    """Hadoop's Path class and the file system of ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path, path(folder).getFileSystem(spark._jsc.hadoopConfiguration())


def _bucket_counts(spark: SparkSession, folder: str) -> set[int]:
    """The numbers of buckets that the folder names of a table stand for: one, or none without rows."""
    path, fs = _file_system(spark, folder)
    names = [found.getPath().getName() for found in fs.globStatus(path(f"{folder.rstrip('/')}/_bucket=*")) or []]
    return {1 << (int(name.split("=")[1]).bit_length() - 1) for name in names}


def merge_review_delivery(spark: SparkSession, table_path: str, delivery: DataFrame,
                          n_buckets: int = ID_BUCKETS, bucket_rows: int = BUCKET_ROWS) -> None:
    """Merge a delivery into the review table at ``table_path`` (created if absent, with
    ``n_buckets``, a power of two), keyed by review_id: new ids are inserted and older versions
    replaced by the latest (see ``latest_versions``). Re-applying a delivery changes nothing.

    The table is partitioned by a hash bucket of review_id, and only the buckets the
    delivery touches are read, merged and replaced (dynamic partition overwrite); the
    files of all other buckets stay as they are. Where buckets would hold over ``bucket_rows``
    reviews on average, the merge writes the whole table anew with twice as many or more, so a
    delivery never costs more than buckets of that size, and all rewrites together cost about as much as the
    table's last one.

    The merged buckets are first written beside the table. If a merge stops while it replaces
    buckets, the next one replaces them again from that copy before it reads the table, so no
    stored review is lost. An error while reading the table is raised: only a missing table
    counts as empty."""
    if n_buckets < 1 or n_buckets & (n_buckets - 1):
        raise ValueError(f"the number of buckets must be a power of two, not {n_buckets}")
    merges = f"{table_path.rstrip('/')}_merges"
    _finish_merges(spark, merges, table_path)
    stored = spark.read.parquet(table_path) if lk.path_exists(spark, table_path) else None
    present = max(_bucket_counts(spark, table_path), default=n_buckets)
    d = delivery.select(*REVIEW_COLUMNS).withColumn("_bucket", id_bucket(present))
    touched = {r["_bucket"]: r["count"] for r in d.groupBy("_bucket").count().collect()}  # at most one row a bucket
    if not touched:
        return
    n_rows, needed = sum(touched.values()) + (stored.count() if stored else 0), present
    while n_rows > needed * bucket_rows:
        needed *= 2
    rows = d
    if stored:
        kept = stored if needed > present else stored.where(F.col("_bucket").isin(*touched))
        rows = kept.select(*REVIEW_COLUMNS, "_bucket").unionByName(d)
    merged = rv.latest_versions(rows.select(*REVIEW_COLUMNS)).withColumn("_bucket", id_bucket(needed))
    own = f"{merges}/{time.time_ns():020d}"
    merged.write.parquet(f"{own}/merged")
    _finish_merges(spark, merges, table_path)
    path, fs = _file_system(spark, own)
    # Without its mark of success a copy is never put into the table, even if it is deleted in part.
    fs.delete(path(f"{own}/merged/_SUCCESS"), False)
    fs.delete(path(own), True)


def _finish_merges(spark: SparkSession, merges: str, table_path: str) -> None:
    """Put every complete merge that is not marked as done into the table, oldest first."""
    path, fs = _file_system(spark, merges)
    for found in fs.globStatus(path(f"{merges}/*/merged/_SUCCESS")) or []:
        merge = found.getPath().getParent().getParent()
        done = path(merge, "done")
        if not fs.exists(done):
            _replace_buckets(spark.read.parquet(path(merge, "merged").toString()), table_path)
            fs.create(done).close()


def _replace_buckets(merged: DataFrame, table_path: str) -> None:
    """Replace the buckets of ``merged`` in the table, or the whole table if ``merged`` has another
    number of buckets. Rows of a bucket go to one task, so a small merge writes one file for each
    bucket it touches; Spark splits large buckets."""
    spark, one = merged.sparkSession, merged.select("_bucket").first()
    anew = one is not None and bool(_bucket_counts(spark, table_path) - {1 << (one[0].bit_length() - 1)})
    (merged.hint("rebalance", "_bucket").write.mode("overwrite").option("partitionOverwriteMode", "static" if anew else "dynamic")
     .partitionBy("_bucket").parquet(table_path))


def read_review_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*REVIEW_COLUMNS)


def review_upsert(spark: SparkSession, root: str, table_root: str) -> DataFrame:
    """Load a review table with the deliveries dated before 2016, then merge every
    delivery into it; return the merged table."""
    raw = Inputs(spark, root).raw("reviews")
    path = f"{table_root.rstrip('/')}/review_table"
    merge_review_delivery(spark, path, raw.where(F.col("date") < "2016-01-01"))
    merge_review_delivery(spark, path, raw)
    return read_review_table(spark, path)


def review_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the review merge under the checkpoint folder and return the merged table."""
    return review_upsert(spark, root, lk.scratch_path(spark, "review-upsert"))


# Validation and ids -----------------------------------------------------------------

def review_validation(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write clean reviews to ``<out_root>/clean`` and failing ones with their reason to
    ``<out_root>/quarantine``; return the quarantine table."""
    raw = Inputs(spark, root).raw("reviews")
    fixed = lk.materialize(raw.withColumn("_row_id", F.monotonically_increasing_id()), "review-rows")
    checked = lk.materialize(quality.validate_reviews(fixed), "review-checked")
    base = out_root.rstrip("/")
    checked.where(F.col("reason").isNull()).select(*REVIEW_COLUMNS).write.mode("overwrite").parquet(f"{base}/clean")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def review_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate reviews into clean and quarantine tables under the checkpoint folder; return the quarantine."""
    return review_validation(spark, root, lk.scratch_path(spark, "review-validation"))


def stable_tip_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Every tip with a content-derived id that survives reruns and repartitioning."""
    return ids.stable_ids(Inputs(spark, root).raw("tips"), TIP_COLUMNS, "tip_id")
