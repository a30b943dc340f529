"""Leading samples of an input by an explicit order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.sources.lake import materialize


def head_sample(df: DataFrame, n: int, keys: list[str]) -> DataFrame:
    """Exactly the first ``min(n, rows)`` rows of ``df`` in ascending order of the columns
    ``keys``, nulls first. Which rows with the last kept keys stay is free.

    A plain ``orderBy().limit(n)`` funnels all n rows through one task. Here only the keys
    are sorted and stored. The row counts of their partitions (one number each) lead to the
    keys of the n-th row, and the full rows are filtered by them where they are read."""
    if n <= 0:
        return df.limit(0)
    ordered = materialize(df.select(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in keys])
                          .select(*keys, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")), "sample-keys")
    start = 0
    for part in sorted(ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("rows"), F.min("_at").alias("first")).collect()):
        if start + part["rows"] >= n:
            break
        start += part["rows"]
    else:
        return df
    last = ordered.where((F.col("_part") == part["_part"]) & (F.col("_at") == part["first"] + n - 1 - start)).first()
    key = F.struct(*keys)
    cut = F.struct(*[F.lit(last[c]).cast(df.schema[c].dataType).alias(c) for c in keys])
    n_before = ordered.where(key < cut).count()
    return df.where(key < cut).unionByName(df.where(key == cut).limit(n - n_before))
