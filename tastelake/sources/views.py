"""SQL over the lake: register lake tables as session views and query them with
Spark SQL. Catalyst plans the SQL text exactly like the DataFrame calls, so filters
and column pruning still reach the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastelake.schemas import LAKE_TABLES


def register_lake(spark: SparkSession, lake_root: str, tables: list[str] | None = None,
                  prefix: str = "") -> list[str]:
    """Register each lake table under ``lake_root`` as a temporary view named
    ``<prefix><table>`` and return the view names."""
    names = []
    for t in tables or LAKE_TABLES:
        view = f"{prefix}{t}"
        spark.read.parquet(f"{lake_root.rstrip('/')}/{t}").createOrReplaceTempView(view)
        names.append(view)
    return names


def sql_over(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query`` with DataFrames bound by name (``{name}`` placeholders), without
    registering anything in the session catalog."""
    return spark.sql(query, **frames)
