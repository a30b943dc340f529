"""Check-ins over the calendar: seasons of categories, and unusual days of states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastelake.sources.lake import materialize


def seasonal_checkins(checkin_ts: DataFrame, categories: DataFrame) -> DataFrame:
    """How far each category's check-ins of a month of the year lie above or below its own mean
    month: a departure of 0.2 is a fifth busier.

    A month counts as often as it occurs from the first to the last month with any counted
    check-in, so a span that ends in June does not make the later months look quiet. Check-ins
    are counted per business and month before they meet the categories."""
    per_month = (checkin_ts.groupBy("business_id", F.trunc("checkin_ts", "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("n")))
    counts = materialize(per_month.join(categories, per_month["business_id"] == categories["b_id"])
                         .groupBy("category", "month").agg(F.sum("n").alias("n")), "category-months")
    span = counts.agg(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("months"))
    times = {r[0]: r[1] for r in span.select(F.explode("months").alias("m")).groupBy(F.month("m")).count().collect()}
    # One row for each month of the year in the span, whether the category has check-ins in it or not.
    months = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(n).alias("times")) for m, n in sorted(times.items())])
    if not times:
        months = F.expr("CAST(array() AS array<struct<month:int,times:int>>)")
    by_month = counts.groupBy("category").agg(*[F.coalesce(F.sum(F.when(F.month("month") == m, F.col("n"))), F.lit(0)).alias(f"_{m}")
                                                for m in range(1, 13)])
    rows = by_month.select("category", F.array(*[f"_{m}" for m in range(1, 13)]).alias("_n"), F.explode(months).alias("_m"))
    rows = rows.select("category", "_m.month", F.get("_n", F.col("_m.month") - 1).alias("n_checkins"), "_m.times")
    rows = rows.withColumn("monthly_mean", F.col("n_checkins") / F.col("times"))
    yearly_mean = F.avg("monthly_mean").over(Window.partitionBy("category"))  # twelve rows at most
    return rows.select("category", "month", "n_checkins", "monthly_mean", (F.col("monthly_mean") / yearly_mean - 1).alias("departure"))


#: Days to either side over which the trend and the usual spread are taken: half a year.
HALF_SPAN = 182
MIN_SPREAD = 1e-6


def unusual_days(checkin_ts: DataFrame, business: DataFrame, limit: float = 5.0) -> DataFrame:
    """Per state and day, its check-ins as the sum of trend, weekday, season and rest.

    The trend is the mean of a year around the day, the next two parts are means of what is left
    over all days of that weekday and of that month. A day is unusual if its rest is more than
    ``limit`` times the usual rest of the year around it. ``business`` has one row per
    business_id. Windows hold the days of one state, never single check-ins."""
    per_day = checkin_ts.groupBy("business_id", F.to_date("checkin_ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(per_day.join(business.select("business_id", "state"), "business_id").groupBy("state", "day")
                         .agg(F.sum("n").alias("n")), "state-days")
    # Days without a check-in count as well, from a state's first to its last.
    days = (counts.groupBy("state").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
            .select("state", F.explode("days").alias("day")))
    series = (days.withColumn("n", F.lit(0).cast("bigint")).unionByName(counts)
              .groupBy("state", "day").agg(F.sum("n").alias("n_checkins")))
    near = Window.partitionBy("state").orderBy("day").rowsBetween(-HALF_SPAN, HALF_SPAN)
    rest = F.col("n_checkins") - F.col("trend")
    parts = series.withColumn("trend", F.avg("n_checkins").over(near))
    parts = parts.withColumn("weekday_part", F.avg(rest).over(Window.partitionBy("state", F.weekday("day"))))
    rest = rest - F.col("weekday_part")
    parts = parts.withColumn("season_part", F.avg(rest).over(Window.partitionBy("state", F.month("day"))))
    parts = parts.withColumn("rest", rest - F.col("season_part"))
    spread = F.sqrt(F.avg(F.col("rest") * F.col("rest")).over(near))
    parts = parts.withColumn("_spread", spread)
    parts = parts.withColumn("score", F.when(F.col("_spread") >= MIN_SPREAD, F.col("rest") / F.col("_spread")))
    return parts.select("state", "day", "n_checkins", "trend", "weekday_part", "season_part", "rest", "score",
                        F.coalesce(F.abs("score") > limit, F.lit(False)).alias("unusual"))
