"""Data quality: table checks, landing audit, missing-value profile, referential
integrity, validation with quarantine, and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastelake.functions import parse_timestamp, strip_ws
from tastelake.schemas import REVIEW_COLUMNS
from tastelake.sources.lake import materialize

CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("n_columns", T.IntegerType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("status", T.StringType()),
])


def table_checks(spark: SparkSession, paths: dict[str, str], strict: bool = False) -> DataFrame:
    """Quality report over Parquet tables: per table its column and row counts and
    'SUCCESS' when both are above zero, else 'FAIL'. A table that cannot be read (a
    missing path, an empty folder) is reported as 'FAIL' with null counts and the other
    tables are still checked. With ``strict=True`` any failure raises.

    All row counts run as one Spark job (a union of per-table counts)."""
    readable, rows = {}, []
    for name, path in paths.items():
        try:
            readable[name] = spark.read.parquet(path)
        except Exception:
            rows.append((name, None, None, "FAIL"))
    counts = {}
    if readable:
        parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
                 for name, df in readable.items()]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        try:
            counts = {r["t"]: r["n"] for r in union.collect()}
        except Exception:  # a damaged file: find out which tables it spoils
            for name, part in zip(list(readable), parts):
                try:
                    counts[name] = part.first()["n"]
                except Exception:
                    rows.append((name, None, None, "FAIL"))
                    del readable[name]
    for name, df in readable.items():
        n_cols, n_rows = len(df.columns), counts[name]
        rows.append((name, n_cols, n_rows, "SUCCESS" if n_cols > 0 and n_rows > 0 else "FAIL"))
    order = {name: i for i, name in enumerate(paths)}
    rows.sort(key=lambda r: order[r[0]])
    if strict and any(r[3] != "SUCCESS" for r in rows):
        raise RuntimeError(f"quality check failed: {[r for r in rows if r[3] != 'SUCCESS']}")
    return spark.createDataFrame(rows, CHECK_SCHEMA)


# Expected raw inputs of a landing batch and their file extensions.
EXPECTED_INPUTS = [("business", "csv"), ("checkin", "csv"), ("tip", "csv"),
                   ("review", "json"), ("user", "json")]
KEY_PATTERN = r"^raw/([^/]+)/([^/]+)/([^/]+)\.([^/.]+)$"


def usable_objects(landed: DataFrame) -> DataFrame:
    """Listing rows that count as a delivered input object: key exactly
    ``raw/BATCH/INPUT/NAME.EXT`` with the input's extension, ``size_bytes > 0`` and
    ``line_count`` not 0 (null counts)."""
    ext_of = F.create_map(*[x for i, e in EXPECTED_INPUTS for x in (F.lit(i), F.lit(e))])
    k = F.col("object_key")
    parsed = landed.select(
        "object_key", "size_bytes", "line_count",
        F.regexp_extract(k, KEY_PATTERN, 1).alias("batch"),
        F.regexp_extract(k, KEY_PATTERN, 2).alias("input"),
        F.regexp_extract(k, KEY_PATTERN, 4).alias("ext"),
    )
    return parsed.where(
        (F.col("batch") != "") & (ext_of[F.col("input")] == F.col("ext"))
        & (F.col("size_bytes") > 0) & F.coalesce(F.col("line_count") != 0, F.lit(True))
    ).select("object_key", "batch", "input", "line_count")


def source_audit(landed: DataFrame) -> DataFrame:
    """Per landing batch and expected input: distinct usable objects, their line total
    and 'PRESENT' or 'MISSING'. Every batch seen in any key gets all five inputs."""
    batches = (landed.select(F.regexp_extract("object_key", r"^raw/([^/]+)/", 1).alias("batch"))
               .where(F.col("batch") != "").distinct())
    expected = batches.select("batch", F.explode(F.array(*[F.lit(i) for i, _ in EXPECTED_INPUTS])).alias("input"))
    per_key = (usable_objects(landed).groupBy("batch", "input", "object_key")
               .agg(F.max("line_count").alias("lines")))
    per_input = (per_key.groupBy("batch", "input")
                 .agg(F.count(F.lit(1)).alias("n_objects"),
                      F.coalesce(F.sum("lines"), F.lit(0)).alias("n_lines")))
    out = expected.join(per_input, ["batch", "input"], "left")
    n = F.coalesce(F.col("n_objects"), F.lit(0)).cast("bigint")
    return out.select("batch", "input", n.alias("n_objects"),
                      F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
                      F.when(n > 0, "PRESENT").otherwise("MISSING").alias("status"))


def nan_profile(df: DataFrame) -> DataFrame:
    """One row per column: values reading 'nan' (any case, outer white space removed),
    blank values (empty or white space only) and nulls. Computed in one pass."""
    aggs = []
    for c in df.columns:
        v = strip_ws(F.col(c).cast("string"))
        aggs += [F.count_if(F.lower(v) == "nan").alias(f"{c}__nan"),
                 F.count_if(v == "").alias(f"{c}__blank"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__null")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__nan`, `{c}__blank`, `{c}__null`" for c in df.columns)
    return wide.selectExpr(
        f"stack({len(df.columns)}, {stack}) as (column_name, nan_count, blank_count, null_count)")


def orphan_reviews(reviews: DataFrame, raw_business: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Review rows whose business or user is null or unknown, with which one fails.

    The known ids are written first, so that Spark can split the joins where one business
    or user has very many reviews; null ids are spread by a number no id can have."""
    known_b = materialize(raw_business.select(F.col("business_id").alias("_b")).dropna().distinct(), "known-businesses") \
        .withColumn("_kb", F.lit(True))
    known_u = materialize(reviewers.select(F.col("user_id").alias("_u")).dropna().distinct(), "known-users") \
        .withColumn("_ku", F.lit(True))
    spread = lambda c: F.coalesce(c, F.concat(F.lit("\0"), F.xxhash64("review_id").cast("string")))
    flagged = (reviews.join(known_b, spread(F.col("business_id")) == F.col("_b"), "left")
               .join(known_u, spread(F.col("user_id")) == F.col("_u"), "left"))
    bad_b = F.col("_kb").isNull()
    bad_u = F.col("_ku").isNull()
    missing = (F.when(bad_b & bad_u, "both").when(bad_b, "business").otherwise("user"))
    return flagged.where(bad_b | bad_u).select(*REVIEW_COLUMNS, missing.alias("missing"))


VALID_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def review_failure_reason(with_dup_flag: DataFrame) -> DataFrame:
    reason = (F.when(F.col("user_id").isNull(), "null_user")
              .when(F.col("business_id").isNull(), "null_business")
              .when(F.col("stars").isNull() | ~F.col("stars").isin(*VALID_STARS), "bad_stars")
              .when(parse_timestamp(F.col("date")).isNull(), "bad_date")
              .when(F.col("_dup"), "duplicate"))
    return with_dup_flag.withColumn("reason", reason)


def flag_repeats(df: DataFrame, columns: list[str], id_col: str = "_row_id") -> DataFrame:
    """Add boolean ``_dup``: true on every row of an identical-row group except one.

    ``df`` must carry a unique ``id_col`` fixed in storage (see
    :func:`tastelake.sources.lake.materialize`). The keeper of each group is found by
    an aggregation (partial per task, so a group holding a third of all rows costs one
    row per task) and joined back by its unique id, so no group meets in one task."""
    keepers = df.groupBy(*columns).agg(F.min(id_col).alias("_keep")).select("_keep")
    joined = df.join(keepers, F.col(id_col) == F.col("_keep"), "left")
    return joined.select(*df.columns, F.col("_keep").isNull().alias("_dup"))


def validate_reviews(reviews_with_ids: DataFrame) -> DataFrame:
    """Every review row with ``reason`` = its first failing check, or null when clean:
    null_user, null_business, bad_stars, bad_date, then duplicate (all but one of the
    otherwise passing rows identical in all nine columns)."""
    pre = (F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
           & F.col("stars").isin(*VALID_STARS) & parse_timestamp(F.col("date")).isNotNull())
    passing = reviews_with_ids.where(pre)
    failing = reviews_with_ids.where(~F.coalesce(pre, F.lit(False))).withColumn("_dup", F.lit(False))
    checked = flag_repeats(passing, REVIEW_COLUMNS).unionByName(failing)
    return review_failure_reason(checked).select(*REVIEW_COLUMNS, "reason")
