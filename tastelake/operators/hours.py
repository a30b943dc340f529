"""Opening hours: unpacking the weekday map and questions over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.functions import hours_entries, minute_of

MINUTES_PER_DAY = 1440


def opening_hours(business: DataFrame) -> DataFrame:
    """One row per distinct (b_id, day, open_minute, close_minute). A close at or
    before the open means past midnight; '0:0-0:0' is open all day. Entries that do
    not match ``H:M-H:M`` and null hours give no rows."""
    entries = business.select("b_id", F.explode(hours_entries(F.col("hours"))).alias("day", "range"))
    return (entries.select("b_id", "day", minute_of(F.col("range"), 0).alias("open_minute"),
                           minute_of(F.col("range"), 1).alias("close_minute"))
            .where(F.col("open_minute").isNotNull() & F.col("close_minute").isNotNull())
            .distinct())


def _open_names(business: DataFrame) -> DataFrame:
    return business.where(F.col("is_open") == "1").select("b_id", "name").distinct()


def open_after(business: DataFrame, after_minute: int = 22 * 60) -> DataFrame:
    """Distinct (b_id, name, day) of open businesses still open after ``after_minute``
    on that day: closing later the same day, or closing after midnight."""
    hours = opening_hours(business)
    late = hours.where(
        ((F.col("close_minute") > F.col("open_minute")) & (F.col("close_minute") > after_minute))
        | (F.col("close_minute") <= F.col("open_minute")))
    return late.join(_open_names(business), "b_id").select("b_id", "name", "day").distinct()


PREVIOUS_DAY = {"Monday": "Sunday", "Tuesday": "Monday", "Wednesday": "Tuesday",
                "Thursday": "Wednesday", "Friday": "Thursday", "Saturday": "Friday",
                "Sunday": "Saturday"}


def open_at_time(business: DataFrame, day: str = "Friday", minute: int = 23 * 60) -> DataFrame:
    """Distinct (b_id, name) of open businesses open on ``day`` at ``minute``: within
    that day's range, past midnight from that day's start, or in the spill of the
    previous day's overnight range."""
    hours = opening_hours(business)
    o, c = F.col("open_minute"), F.col("close_minute")
    same_day = (F.col("day") == day) & (((o <= minute) & (F.lit(minute) < c)) | ((c <= o) & (o <= minute)))
    spill = (F.col("day") == PREVIOUS_DAY[day]) & (c <= o) & (F.lit(minute) < c)
    hits = hours.where(same_day | spill).select("b_id").distinct()
    return hits.join(_open_names(business), "b_id").select("b_id", "name")


def weekly_open_hours(business: DataFrame) -> DataFrame:
    """Total minutes each business is open per week over its distinct entries."""
    o, c = F.col("open_minute"), F.col("close_minute")
    span = F.when(c > o, c - o).otherwise(c + MINUTES_PER_DAY - o)
    return (opening_hours(business).groupBy("b_id")
            .agg(F.sum(span).cast("bigint").alias("open_minutes")))
