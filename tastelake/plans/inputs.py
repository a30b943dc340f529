"""Access to the raw inputs of one root folder and the lake tables derived from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelake.operators import tables
from tastelake.schemas import RAW_SCHEMAS, REVIEW_COLUMNS
from tastelake.sources import load_input
from tastelake.sources.lake import path_exists


# The landing-zone layout of the raw inputs as delivered: headed CSV for businesses,
# check-ins and tips, JSON lines for reviews and reviewers.
DELIVERED_FORMATS = {"businesses": "csv", "checkins": "csv", "tips": "csv",
                     "reviews": "json", "reviewers": "json"}


# The lake table that each raw input can be read from again.
LAKE_SOURCES = {"businesses": "business", "checkins": "checkin", "tips": "tip", "reviews": "review", "reviewers": "user"}


class Inputs:
    """Raw inputs stored as ``<root>/<name>.<fmt>`` and the in-memory plans of the lake
    tables built from them. Nothing is read until a job runs an action.

    ``fmt`` is the format of every input; ``formats`` overrides it per input. An input without
    a stated format is read as Parquet, or as delivered (``DELIVERED_FORMATS``) if ``root``
    holds it only in that form. So every job also runs on CSV and JSON-lines deliveries.

    ``root`` can also be a written lake. Jobs then read its tables: what they need of the lake
    tables as it is, and raw inputs as far as the lake keeps them (see ``lake_input``)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str | None = None,
                 formats: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.formats = dict(formats or {})

    def raw(self, name: str) -> DataFrame:
        fmt = self._format(name)
        return lake_input(self.lake_table, name) if fmt == "lake" else load_input(self.spark, self.root, name, fmt)

    def lake_table(self, name: str) -> DataFrame:
        """A table of the lake at ``root``."""
        return self.spark.read.parquet(f"{self.root}/{name}")

    def _format(self, name: str) -> str:
        if given := self.formats.get(name, self.fmt):
            return given
        for fmt in ("parquet", DELIVERED_FORMATS.get(name, "parquet")):
            if path_exists(self.spark, f"{self.root}/{name}.{fmt}"):
                return fmt
        in_lake = name in LAKE_SOURCES and path_exists(self.spark, f"{self.root}/{LAKE_SOURCES[name]}")
        return "lake" if in_lake else "parquet"

    def business(self) -> DataFrame:
        if self._format("businesses") == "lake":
            return self.lake_table("business")
        return tables.build_business(self.raw("businesses"))

    def restaurants(self, match: str = "slots") -> DataFrame:
        return tables.build_restaurants(self.business(), match=match)

    def review(self) -> DataFrame:
        if self._format("reviews") == "lake":
            return self.lake_table("review")
        return tables.build_review(self.raw("reviews"), self.business())

    def user(self) -> DataFrame:
        return tables.build_user(self.raw("reviewers"))

    def tip(self) -> DataFrame:
        return tables.build_tip(self.raw("tips"))

    def checkin(self) -> DataFrame:
        if self._format("checkins") == "lake":
            return self.lake_table("checkin")
        return tables.build_checkin(self.raw("checkins"))


def lake_input(table: Callable[[str], DataFrame], name: str) -> DataFrame:
    """A raw input as far as the lake keeps it, from its tables by name.

    Columns that the lake leaves out are null: the attributes of businesses and seven counters
    of reviewers. Reviews of unknown businesses are missing. The lake repeats a review for each
    delivery of its business; here it stands once again."""
    columns = [(f.name, f.dataType) for f in RAW_SCHEMAS[name]]
    rows = table(LAKE_SOURCES[name])
    if name == "businesses":
        rows = rows.withColumnsRenamed({"b_id": "business_id", "star": "stars"})
    if name == "reviews":
        copies = table("business").groupBy(F.col("b_id").alias("business_id")).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
        again = (rows.join(copies, "business_id").groupBy(*REVIEW_COLUMNS).agg((F.count(F.lit(1)) / F.first("_copies")).cast("int").alias("_n"))
                 .withColumn("_n", F.explode(F.sequence(F.lit(1), "_n"))))
        rows = rows.join(copies, "business_id", "left_anti").select(*REVIEW_COLUMNS).unionByName(again.select(*REVIEW_COLUMNS))
    return rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in columns])
