"""Raw input readers.

Inputs come as Parquet, headed CSV or JSON lines. Every reader applies the declared
schema from :mod:`tastelake.schemas`: CSV columns are bound by header name (never by
position, so reordered files keep values under their names), JSON is read with the
declared types and no inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastelake.schemas import RAW_SCHEMAS


def _format_of(path: str) -> str:
    p = path.rstrip("/").lower()
    for ext in ("parquet", "csv", "json", "jsonl"):
        if p.endswith("." + ext):
            return "json" if ext == "jsonl" else ext
    return "parquet"


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType,
                       multi_line: bool = True) -> DataFrame:
    """Read a headed CSV file or folder and bind the declared columns by name.

    Quoted fields may hold separators, doubled quotes, backslashes and line breaks
    (``multi_line=True``; set it to False for splittable single-line files).
    Missing declared columns raise; unknown extra columns are dropped. An empty field is null.
    """
    df = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
          .option("multiLine", multi_line).option("mode", "PERMISSIVE")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return df.select([F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a declared schema (no inference pass)."""
    return spark.read.schema(schema).json(path)


#: Session setting: false says that no field of the CSV inputs holds a line break. Spark can
#: then read a large file in many tasks; otherwise each file is one task.
MULTI_LINE_CSV = "spark.tastelake.csv.multiLine"


def read_raw(spark: SparkSession, path: str, schema: T.StructType,
             fmt: str | None = None) -> DataFrame:
    """Read one raw input in Parquet, CSV or JSON form with a declared schema. How CSV is
    read follows the session's ``MULTI_LINE_CSV``."""
    fmt = fmt or _format_of(path)
    if fmt == "csv":
        return read_csv_by_header(spark, path, schema, spark.conf.get(MULTI_LINE_CSV, "true").lower() != "false")
    if fmt == "json":
        return read_json_lines(spark, path, schema)
    df = spark.read.parquet(path)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"Parquet at {path} lacks columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_input(spark: SparkSession, root: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read the raw input ``name`` (businesses, reviews, reviewers, tips, checkins,
    landed_files, sentiment_words) stored as ``<root>/<name>.<fmt>``."""
    fmt = fmt or "parquet"
    return read_raw(spark, f"{root.rstrip('/')}/{name}.{fmt}", RAW_SCHEMAS[name], fmt)
