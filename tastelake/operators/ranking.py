"""Top-k helpers.

Global top-k sorts with ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k merged on one task (``TakeOrderedAndProject``), so only k rows
per partition move. Per-group top-k filters ``row_number`` over a partitioned
window; Spark pushes a partial ``WindowGroupLimit`` below the shuffle, so even a
group holding a third of all rows ships at most k rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column."""
    top = df.orderBy(*order).limit(k)
    # The numbering window has no partition key but sees only the k kept rows.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def group_top_k(df: DataFrame, k: int, by: list[str], order: list[Column],
                rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group ``by`` (ordered by ``order``) with a
    1-based rank per group."""
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))
