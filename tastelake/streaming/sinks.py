"""Idempotent micro-batch sinks for aggregating streams.

An update-mode stream emits, per micro-batch, the rows whose aggregate changed.
Each micro-batch is written to its own ``_batch=<id>`` folder (replacing it if the
batch is replayed after a failure, so a replay never counts twice); the current
result is the row of the highest batch for every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastelake.sources.lake import read_or_empty


def batch_folder_writer(path: str):
    """``foreachBatch`` function writing each micro-batch to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/_batch={int(batch_id)}")
    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Per key, the row written by the highest micro-batch (an aggregation, so a key
    updated in every batch costs one row per task before the shuffle)."""
    df = read_or_empty(spark, path, T.StructType([*schema.fields, T.StructField("_batch", T.LongType())]))
    values = [f.name for f in schema.fields if f.name not in keys and f.name != "_batch"]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
