"""How many trips are under way at once, by a sweep over their starts and ends.

A sweep needs the running total of everything before it, which would put a whole
zone, or the whole city, into one task. Starts and ends are therefore swept minute
by minute: each minute reports its net change and its own peak, and running totals
are carried over those reports, of which a zone has one a minute at most.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.metrics import DROPOFF, PICKUP

_HOUR = "INTERVAL 1 HOUR"
# A trip counts as long from the first moment after a day.
_OVER_A_DAY = "INTERVAL '1 00:00:00.000001' DAY TO SECOND"


def hour_start(time: str) -> Column:
    """First instant of the clock hour, built from its parts so that no time zone plays a role."""
    parts = [part(time) for part in (F.year, F.month, F.dayofmonth, F.hour)]
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def _changes(trips: DataFrame) -> DataFrame:
    """Per zone (null for all together) and moment: by how many trips under way, and trips over a day, the count changes."""

    def change(at: Column, trips: int, long: int) -> Column:
        return F.named_struct(F.lit("at"), at, F.lit("trips"), F.lit(trips), F.lit("long"), F.lit(long))

    pickup, dropoff, over_a_day = F.col(PICKUP), F.col(DROPOFF), F.expr(_OVER_A_DAY)
    usual = F.array(change(pickup, 1, 0), change(dropoff, -1, 0))
    long = F.array(change(pickup, 1, 0), change(pickup + over_a_day, 0, 1), change(dropoff, -1, -1))
    changes = F.when(dropoff > pickup + over_a_day, long).otherwise(usual)
    zones = F.array(F.col("PULocationID"), F.lit(None).cast("int"))
    each = trips.where(dropoff > pickup).select(F.explode(zones).alias("zone_id"), changes.alias("changes"))
    return each.select("zone_id", F.inline("changes")).groupBy("zone_id", "at").agg(F.sum("trips").alias("trips"), F.sum("long").alias("long"))


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Per zone and clock hour with a trip under way: the most at once, when that was first so, and how many had begun over a day before.

    A trip counts for its pickup zone until just before its drop-off; rows with
    ``zone_id`` null count all zones together. Trips without both times, or with
    an end before their start, are never under way.
    """
    minute, an_hour = F.minute("at").alias("minute"), F.expr(_HOUR)
    changes = _changes(trips).withColumn("hour_start", hour_start("at"))
    sweep = Window.partitionBy("zone_id", "hour_start", "minute").orderBy("at")
    swept = changes.select("*", minute).withColumns({"level": F.sum("trips").over(sweep), "long_level": F.sum("long").over(sweep)})
    # The least struct has the highest level, and of equal levels the earliest.
    peak = F.min(F.struct((-F.col("level")).alias("less"), "at", F.col("long_level").alias("long")))
    minutes = swept.groupBy("zone_id", "hour_start", "minute").agg(
        F.sum("trips").alias("trips"), F.sum("long").alias("long"), peak.alias("peak"), F.min("at").alias("first_at")
    )
    past = Window.partitionBy("zone_id").orderBy("hour_start", "minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(past), F.lit(0)) for c in ("trips", "long")})

    # What was under way when the hour began counts too, unless something changed at that very moment.
    def candidate(level: Column, at: Column, long: Column) -> Column:
        return F.struct((-level).alias("less"), at.alias("at"), long.alias("long"))

    before, long_before = F.col("trips_before"), F.col("long_before")
    within = candidate(before - F.col("peak.less"), F.col("peak.at"), long_before + F.col("peak.long"))
    opening = F.when(F.col("first_at") > F.col("hour_start"), candidate(before, F.col("hour_start"), long_before))
    first_minute = F.row_number().over(Window.partitionBy("zone_id", "hour_start").orderBy("minute")) == 1
    hours = minutes.withColumn("best", F.when(first_minute, F.least(within, opening)).otherwise(within)).groupBy("zone_id", "hour_start").agg(
        F.min("best").alias("best"), F.max(F.struct("minute", (before + F.col("trips")).alias("trips"), (long_before + F.col("long")).alias("long"))).alias("end")
    )
    # Hours without any change repeat the state at the end of the last one that had some.
    following = F.lead("hour_start").over(Window.partitionBy("zone_id").orderBy("hour_start"))
    hours = hours.withColumn("following", following)
    quiet = hours.where((F.col("end.trips") > 0) & (F.col("following") > F.col("hour_start") + an_hour)).select(
        "zone_id", F.explode(F.sequence(F.col("hour_start") + an_hour, F.col("following") - an_hour, an_hour)).alias("hour_start"), "end"
    )
    busy = hours.where("best.less < 0").select("zone_id", "hour_start", (-F.col("best.less")).alias("most_under_way"), F.col("best.at").alias("peak_at"), F.col("best.long").alias("over_a_day"))
    return busy.unionByName(
        quiet.select("zone_id", "hour_start", F.col("end.trips").alias("most_under_way"), F.col("hour_start").alias("peak_at"), F.col("end.long").alias("over_a_day"))
    )
