"""Activity sessions: a user's events separated by gaps longer than a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastelake.functions import parse_timestamp


def _events(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    cols = [F.col("user_id"), F.col("business_id"), parse_timestamp(F.col("date")).alias("ts")]
    return (reviews.select(*cols).unionByName(tips.select(*cols))
            .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()))


def _with_start(rows: DataFrame, keys: list[str], begin: str, end: str, gap_minutes: int, name: str) -> DataFrame:
    """``rows`` with the ``begin`` of the first row of their session, where a row that begins more
    than ``gap_minutes`` after the ``end`` of the one before it starts a session."""
    order = Window.partitionBy(*keys).orderBy(begin)
    late = F.col(begin) > F.col("_before") + F.make_dt_interval(mins=F.lit(gap_minutes))
    return (rows.withColumn("_before", F.lag(end).over(order))
            .withColumn("_new", F.when(F.col("_before").isNull() | late, F.col(begin)))
            .withColumn(name, F.last("_new", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_before", "_new"))


def activity_sessions(reviews: DataFrame, tips: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session of each user's reviews and tips: an event more than
    ``gap_minutes`` after the previous one starts a new session (exactly the gap does
    not). Returns start, end, event count and distinct businesses.

    Two passes keep a very active user from landing on one task. Events are first split
    into parts of sessions inside each (user, calendar day). Then only these parts, of which a
    day has few however many events it holds, are put in order per user and joined to sessions.
    Businesses are counted from one row for each part and business."""
    events = _events(reviews, tips).withColumn("_day", F.to_date("ts"))
    visited = (_with_start(events, ["user_id", "_day"], "ts", "ts", gap_minutes, "part")
               .groupBy("user_id", "_day", "part", "business_id").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("end")))
    parts = visited.groupBy("user_id", "_day", "part").agg(F.max("end").alias("end"))
    starts = _with_start(parts, ["user_id"], "part", "end", gap_minutes, "session_start").select("user_id", "part", "session_start")
    return (visited.join(starts, ["user_id", "part"]).groupBy("user_id", "session_start")
            .agg(F.max("end").alias("session_end"), F.sum("n").alias("n_events"),
                 F.count_distinct("business_id").alias("n_businesses")))
