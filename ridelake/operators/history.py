"""What lookups were answered in the past, from the values published by then.

Every load that touches a period (a quarter, a year or a day) makes a new version
of its response, and each request picks the last one not after it. A year may have
hundreds of thousands of versions and half of all requests, so requests meet only the
versions of their own hour, and one version carried over from the hours before.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators import lookups as L


def _published(summary: DataFrame, staging: DataFrame, value: str, period: Column, key: str) -> DataFrame:
    """Values by period, key and time of publication; of values published at once, the highest."""
    rows = [t.select(F.explode(period).alias("period"), F.col(key).alias("key"), F.col(value).alias("value"), F.col("LastUpdatedTime").alias("at"))
            for t in (summary, staging.where("processed_status = 'Y'"))]
    return rows[0].unionByName(rows[1]).groupBy("period", "key", "at").agg(F.max("value").alias("value"))


def _states(published: DataFrame) -> DataFrame:
    """Per period and time at which something in it was published: the value that each of its keys had then."""
    moments, keys = published.select("period", "at").distinct(), published.select("period", "key").distinct()
    # A period has at most 24 keys, so this is what its responses hold and no more.
    grid = moments.join(keys, "period").join(published, ["period", "key", "at"], "left")
    so_far = Window.partitionBy("period", "key").orderBy("at")
    return grid.select("period", "key", "at", F.last("value", ignorenulls=True).over(so_far).alias("value")).where("value IS NOT NULL")


def _period(kind: str, *numbers) -> Column:
    """A period's name, such as ``day-2020-1-31``."""
    return F.concat_ws("-", F.lit(kind), *(F.col(n).cast("bigint") for n in numbers))


def response_versions(tip_summary: DataFrame, speed_summary: DataFrame, tip_staging: DataFrame, speed_staging: DataFrame) -> DataFrame:
    """Each ``response`` that a ``period`` ever had, with the time ``at`` from which it held."""
    tip_periods = F.array(_period("quarter", "trip_year", "trip_quarter"), _period("year", "trip_year"))
    day = F.array(_period("day", "trip_year", "trip_month", "trip_day_of_month"))
    tips = _states(_published(tip_summary, tip_staging, "max_tip_pctg", tip_periods, "trip_quarter"))
    speeds = _states(_published(speed_summary, speed_staging, "max_trip_speed", day, "trip_hour_of_day"))
    return L.tip_documents(tips, "period", "at").unionByName(L.speed_documents(speeds, "period", "at"))


def replay_lookups(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Per request: status and response as of ``requested_at``, and whether all that was ever published would change them."""
    usable = L.usable_requests(requests, "requested_at")
    period = (
        F.when(F.col("tq_year").isNotNull(), _period("quarter", "tq_year", "tq_quarter"))
        .when(F.col("ty_year").isNotNull(), _period("year", "ty_year"))
        .when(F.col("sd_year").isNotNull(), _period("day", "sd_year", "sd_month", "sd_day"))
    )
    asked = usable.select("request_id", F.col("requested_at").alias("at"), period.alias("period"))
    unusable = asked.where("period IS NULL").select("request_id", F.lit(None).cast("string").alias("response"), F.lit(None).cast("string").alias("latest"))

    events = asked.where("period IS NOT NULL").withColumns({"asked": F.lit(True), "version": F.lit(None).cast("string")}).unionByName(
        versions.select(F.lit(None).cast("bigint").alias("request_id"), "at", "period", F.lit(False).alias("asked"), F.col("response").alias("version"))
    ).withColumn("hour", F.date_trunc("hour", "at"))
    # Versions published at the very time of a request count, as rows of equal time are in the window together.
    in_hour = Window.partitionBy("period", "hour").orderBy("at")
    so_far = F.when(F.col("at").isNotNull(), F.last("version", ignorenulls=True).over(in_hour))
    answered = events.withColumn("so_far", so_far).where("asked").select("request_id", "period", "hour", "so_far")

    hours = events.groupBy("period", "hour").agg(F.max(F.when(~F.col("asked"), F.struct("at", "version")))["version"].alias("version"))
    by_hour = Window.partitionBy("period").orderBy("hour")
    before, ever = by_hour.rowsBetween(Window.unboundedPreceding, -1), by_hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    dated = F.when(F.col("hour").isNotNull(), F.col("version"))
    hours = hours.select(
        F.col("period").alias("p"), F.col("hour").alias("h"),
        F.last(dated, ignorenulls=True).over(before).alias("carried"), F.last("version", ignorenulls=True).over(ever).alias("latest"),
    )
    met = answered.join(hours, (F.col("period") == F.col("p")) & F.col("hour").eqNullSafe(F.col("h")))
    found = met.select("request_id", F.coalesce("so_far", "carried").alias("response"), "latest").unionByName(unusable)
    return found.select(
        "request_id", F.when(F.col("response").isNull(), 1).otherwise(0).alias("status"), "response",
        (~F.col("response").eqNullSafe(F.col("latest"))).alias("changed"),
    )
