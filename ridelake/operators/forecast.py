"""Forecasting hourly pickups per zone from the series of the weeks before.

A quiet zone's own past is mostly chance, a busy one's is not. So a zone's average
for an hour of the week is pulled towards what its overall level and the city's
weekly rhythm suggest, the more so the fewer weeks there are. The whole is then
brought to the city's level of the latest week, as demand shifts from month to month.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.session import cut_lineage

WEEK_HOURS = 168
# Weeks of history that a forecast looks at, and how many weeks the city's rhythm counts for.
HISTORY_WEEKS = 8
RHYTHM_WEEKS = 4


def _hour_number(time: Column) -> Column:
    """Hours since 1970 in wall time."""
    return F.unix_date(F.to_date(time)).cast("bigint") * 24 + F.hour(time)


def forecast_zone_demand(series: DataFrame) -> DataFrame:
    """Per zone of ``series`` (zone_id, hour_start, pickups; no gaps): forecasts of its last week and of the week after.

    Both weeks are forecast from the hours before them only. ``pickups`` is known
    for the first, 0 before the series begins, and NULL for the second.
    """
    series = cut_lineage(series.select("zone_id", "hour_start", "pickups", _hour_number(F.col("hour_start")).alias("hour")))
    last = series.agg(F.max("hour_start").alias("at"), F.max("hour").alias("hour"), F.min("hour").alias("first")).first()
    if last.hour is None:
        return series.select("zone_id", "hour_start", "pickups", F.lit(0.0).alias("expected_pickups"))
    # A week is named by the last hour that its forecast may know.
    weeks = F.array(F.lit(last.hour - WEEK_HOURS), F.lit(last.hour))
    known = series.select("zone_id", "hour", "pickups", F.explode(weeks).alias("week"))
    known = known.where((F.col("hour") <= F.col("week")) & (F.col("hour") > F.col("week") - HISTORY_WEEKS * WEEK_HOURS))
    slots = known.groupBy("week", "zone_id", (F.col("hour") % WEEK_HOURS).alias("slot")).agg(F.sum("pickups").alias("own"), F.count("*").alias("weeks"))
    zones = slots.groupBy("week", "zone_id").agg((F.sum("own") / F.sum("weeks")).alias("level"))
    rhythm = slots.groupBy("week", "slot").agg((F.sum("own") / F.sum("weeks")).alias("usual"))
    latest = F.when(F.col("hour") > F.col("week") - WEEK_HOURS, F.col("pickups"))
    city = known.groupBy("week").agg(F.avg("pickups").alias("average"), F.avg(latest).alias("latest"))

    ahead = F.explode(F.sequence(F.lit(1), F.lit(WEEK_HOURS))).alias("ahead")
    wanted = series.select("zone_id").distinct().select("zone_id", F.explode(weeks).alias("week")).select("zone_id", "week", ahead)
    wanted = wanted.withColumn("hour", F.col("week") + F.col("ahead")).withColumn("slot", F.col("hour") % WEEK_HOURS)
    found = wanted.join(slots, ["week", "zone_id", "slot"], "left").join(zones, ["week", "zone_id"], "left").join(rhythm, ["week", "slot"], "left").join(city, "week", "left")
    by_rhythm = F.coalesce(F.col("level") * F.try_divide("usual", "average"), "level", F.lit(0.0))
    expected = (F.coalesce("own", F.lit(0)) + RHYTHM_WEEKS * by_rhythm) / (F.coalesce("weeks", F.lit(0)) + RHYTHM_WEEKS)
    expected = expected * F.coalesce(F.try_divide("latest", "average"), F.lit(1.0))
    start = F.timestamp_add("HOUR", F.col("hour") - F.lit(last.hour), F.lit(last.at.isoformat()).cast("timestamp_ntz"))
    actual = series.select("zone_id", "hour", "pickups")
    return found.join(actual, ["zone_id", "hour"], "left").select(
        "zone_id", start.alias("hour_start"),
        F.when(F.col("hour") <= last.hour, F.coalesce("pickups", F.lit(0))).cast("bigint").alias("pickups"), expected.alias("expected_pickups"),
    )
