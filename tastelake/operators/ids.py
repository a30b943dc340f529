"""Content-derived row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastelake.sources.lake import materialize

UNIT_SEPARATOR = "\u001f"


def content_key(columns: list[str]):
    """Each column written as 'N' when null or 'V' + value, joined by U+001F."""
    parts = [F.when(F.col(c).isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.col(c).cast("string")))
             for c in columns]
    return F.concat_ws(UNIT_SEPARATOR, *parts)


def stable_ids(df: DataFrame, columns: list[str], id_col: str = "tip_id") -> DataFrame:
    """Add ``id_col`` = SHA-256 hex of the row's content key + '#' + k, where k is the
    row's 1-based ordinal among rows with the same content. Identical rows are
    interchangeable, so the ids are the same on every run and partitioning.

    The ordinal is computed without gathering a group of identical rows in one task:
    the input is fixed once in storage with a row position (file partition, position
    in it); rows are numbered within (content, file partition), and each such block is
    offset by the sizes of the same content's blocks in earlier file partitions. Those
    block sizes are one row per (content, partition), so even a content shared by a
    third of all rows costs one small window per content."""
    keyed = df.select(*df.columns, content_key(columns).alias("_s"),
                      F.spark_partition_id().alias("_pid"),
                      F.monotonically_increasing_id().alias("_pos"))
    fixed = materialize(keyed, "stable-ids")
    local = fixed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_s", "_pid").orderBy("_pos")))
    blocks = fixed.groupBy("_s", "_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = blocks.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.partitionBy("_s").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    joined = local.join(offsets.select("_s", "_pid", "_off"), ["_s", "_pid"])
    k = (F.col("_off") + F.col("_local")).cast("string")
    return joined.select(*df.columns, F.sha2(F.concat(F.col("_s"), F.lit("#"), k), 256).alias(id_col))
