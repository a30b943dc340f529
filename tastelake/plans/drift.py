"""Drift between deliveries, from a stored summary of each.

A summary holds, for every column, the hash of each distinct value and how many rows have it.
Summaries are compared with each other, so no delivery is read twice. They merge exactly: the
report over stored summaries is the same as over all deliveries at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastelake.plans.inputs import Inputs
from tastelake.sources.lake import scratch_path

DELIVERY_COLUMNS = ["review_id", "user_id", "business_id", "stars", "date"]
SUMMARY_SCHEMA = "column_name string, value bigint, n bigint, batch string"


def write_summaries(deliveries: DataFrame, columns: list[str], path: str) -> None:
    """Store the summary of every batch in ``deliveries``, which has a column batch. The summary
    of a batch that is delivered again replaces the old one; all others stay untouched."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("value"))
                       for c in columns])
    counts = (deliveries.select("batch", F.explode(values).alias("_v")).groupBy("_v.column_name", "_v.value", "batch")
              .agg(F.count(F.lit(1)).alias("n")))
    (counts.hint("rebalance", "batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def drift_report(spark: SparkSession, path: str) -> DataFrame:
    """Per batch and column: its share of nulls against that of all earlier batches, the share
    of its values that no earlier batch had, and the distinct values so far. Two values with the
    same 64-bit hash count as one."""
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    first = F.min("batch").over(Window.partitionBy("column_name", "value"))  # a row for each batch with the value
    null, new = F.col("value").isNull(), F.col("value").isNotNull() & (F.col("_first") == F.col("batch"))
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    per_batch = (summaries.withColumn("_first", first).groupBy("column_name", "batch")
                 .agg(F.sum("n").alias("n_rows"), count(null).alias("nulls"), count(new).alias("new"), F.count_if(new).alias("new_values")))
    so_far = Window.partitionBy("column_name").orderBy("batch")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        "batch", "column_name", "n_rows", (F.col("nulls") / F.col("n_rows")).alias("null_share"),
        (F.sum("nulls").over(before) / F.sum("n_rows").over(before)).alias("null_share_before"),
        F.when(F.col("n_rows") > F.col("nulls"), F.col("new") / (F.col("n_rows") - F.col("nulls"))).alias("new_share"),
        F.sum("new_values").over(so_far).alias("n_distinct"))


def delivery_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Summarise every monthly delivery of review ratings and compare each with all earlier ones."""
    path = scratch_path(spark, "delivery-summaries")
    deliveries = Inputs(spark, root).raw("review_deliveries").withColumn("batch", F.date_format("delivered_at", "yyyy-MM"))
    write_summaries(deliveries, DELIVERY_COLUMNS, path)
    return drift_report(spark, path)
