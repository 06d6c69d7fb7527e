"""Hours in which a zone's demand was far from usual: events, storms, closures or missing feeds.

What is usual is the median of the zone's pickups at the same hour of the week, and
how much they vary is the median distance from it, so the unusual hours themselves
hardly move either.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# An hour is unusual from this many standard deviations on.
LEAST_SCORE = 5.0
# Standard deviation of normally distributed values whose median distance from the median is 1.
DEVIATION_PER_MEDIAN = 1.4826


def unusual_demand_hours(series: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Hours of ``series`` (zone_id, hour_start, pickups; no gaps) with far more or fewer pickups than usual.

    ``score`` is the distance from usual in standard deviations, negative for too
    few. Counts vary by chance alone, so a deviation is never taken to be less than
    the root of the usual count. Successive hours of a zone that are unusual in the
    same direction share their ``since``, the first of them.
    """
    # As many rows per group as the series has weeks.
    same_hour = Window.partitionBy("zone_id", "slot")
    slot = F.dayofweek("hour_start") * 24 + F.hour("hour_start")
    away = F.col("pickups") - F.col("usual_pickups")
    rated = series.select("zone_id", "hour_start", "pickups", slot.alias("slot")).withColumn("usual_pickups", F.median("pickups").over(same_hour))
    rated = rated.withColumn("usual_distance", F.median(F.abs(away)).over(same_hour))
    chance = F.sqrt(F.greatest("usual_pickups", F.lit(1.0)))
    rated = rated.withColumn("score", away / F.greatest(DEVIATION_PER_MEDIAN * F.col("usual_distance"), chance))
    unusual = rated.where(F.abs("score") >= least_score)

    direction = ["zone_id", F.signum("score")]
    before = F.row_number().over(Window.partitionBy(*direction).orderBy("hour_start"))
    # Successive hours are equally far from their row numbers.
    unusual = unusual.withColumn("run", F.timestamp_add("HOUR", -before, "hour_start"))
    since = F.min("hour_start").over(Window.partitionBy(*direction, "run"))
    return unusual.select("zone_id", "hour_start", "pickups", "usual_pickups", "usual_distance", "score", since.alias("since"))
