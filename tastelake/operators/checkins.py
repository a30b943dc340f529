"""Check-in activity over the unpacked check-in timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.functions import iso_weekday

_BUCKETS = {
    "day": lambda ts: F.to_date(ts).alias("checkin_date"),
    "weekday": lambda ts: iso_weekday(ts).cast("int").alias("day_number"),
    "month": lambda ts: F.date_format(ts, "yyyy-MM").alias("month"),
}


def checkin_activity(checkin_ts: DataFrame, by: str = "day") -> DataFrame:
    """Check-ins per business and calendar day, ISO weekday or month. Counts are
    combined per task before the shuffle, so a business holding a tenth of all
    check-ins adds one row per task and bucket."""
    bucket = _BUCKETS[by](F.col("checkin_ts"))
    return checkin_ts.groupBy("business_id", bucket).agg(F.count(F.lit(1)).alias("n_checkins"))


def checkin_peak_hours(checkin_ts: DataFrame) -> DataFrame:
    """Per business, the hour of day (0-23) with the most check-ins over all days,
    the earliest hour on ties, with that hour's count and the business's total.
    Counts are combined per task before the shuffle; the per-business pick is a
    ``max`` over (count, -hour), not a window."""
    per_hour = (checkin_ts.groupBy("business_id", F.hour("checkin_ts").alias("hour"))
                .agg(F.count(F.lit(1)).alias("n")))
    best = per_hour.groupBy("business_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour"))).alias("_b"),
        F.sum("n").alias("n_checkins"))
    return best.select("business_id", (-F.col("_b.neg_hour")).cast("int").alias("peak_hour"),
                       F.col("_b.n").alias("peak_checkins"), "n_checkins")
