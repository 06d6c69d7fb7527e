"""Keeping the hourly demand of every taxi zone up to date from a stream of raw trips.

Late trips correct the hours they belong to, however old these are, and repeated
deliveries of a trip count once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.metrics import PICKUP
from ridelake.operators.fleet import hour_start
from ridelake.sources.lake import Lake
from ridelake.streaming.daily_stream import start_daily_results

DEMAND = "zone_demand"


def hourly_pickups(clean: DataFrame) -> DataFrame:
    """Pickups per date, zone and hour, without hours that have none."""
    return clean.groupBy("trip_date", F.col("PULocationID").alias("zone_id"), hour_start(PICKUP).alias("hour_start")).agg(F.count("*").alias("pickups"))


def start_demand(trips: DataFrame, lake: Lake, years, checkpoint_path: str, processing_time: str | None = None) -> StreamingQuery:
    """Start maintaining the pickups per zone and hour in ``lake`` from a stream of raw trips."""
    return start_daily_results(trips, lake, years, "demand_stream_trips", DEMAND, "demand_batch", hourly_pickups, checkpoint_path, processing_time)


def current_demand(lake: Lake) -> DataFrame:
    """zone_id, hour_start and pickups as of the last committed batch."""
    lake.refresh()
    return lake.read(DEMAND).select("zone_id", "hour_start", "pickups")
