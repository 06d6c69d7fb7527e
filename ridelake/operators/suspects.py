"""Trips that look wrong beside others: recorded twice, or charged unlike comparable ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.metrics import DROPOFF, PICKUP
from ridelake.operators.cleaning import dedup_trips
from ridelake.schemas import KEY_COLUMNS

SHIFT_SECONDS = 60
FARE_FACTOR = 2
COMPARABLE_TRIPS = 10


def _bin(time: str, seconds: int) -> Column:
    """Number of the time's bin of ``seconds``, counted in wall time."""
    of_day = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    whole = F.unix_date(F.to_date(time)).cast("bigint") * 86400 + of_day
    return F.floor(whole / seconds)


def shifted_repeats(raw: DataFrame, seconds: int = SHIFT_SECONDS) -> DataFrame:
    """Pairs of different trips of one vendor and route whose pickups and drop-offs both differ by at most ``seconds``.

    Repeats with exactly equal times are dropped first. Pickup times are cut into
    bins as long as the difference allowed, so a trip only meets those of its own
    bin and the next, never its whole route.
    """
    trips = dedup_trips(raw).where(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull())
    route = ["VendorID", "PULocationID", "DOLocationID"]
    columns = {"pickup": PICKUP, "dropoff": DROPOFF, "distance": "trip_distance", "total": "total_amount"}

    def side(name: str, bins: Column) -> DataFrame:
        keys = [F.col(c).alias(f"{name}_{c}") for c in route]
        return trips.select(*keys, *(F.col(c).alias(f"{name}_{short}") for short, c in columns.items()), bins.alias(f"{name}_bin"))

    own = _bin(PICKUP, seconds)
    first, second = side("first", own), side("second", F.explode(F.array(own, own - 1)))
    same = [F.col(f"first_{c}").eqNullSafe(F.col(f"second_{c}")) for c in route]
    pairs = first.join(second, [*same, F.col("first_bin") == F.col("second_bin")])
    allowed = F.make_dt_interval(secs=F.lit(seconds))
    later = F.struct("second_pickup", "second_dropoff") > F.struct("first_pickup", "first_dropoff")
    dropoffs = F.col("second_dropoff").between(F.col("first_dropoff") - allowed, F.col("first_dropoff") + allowed)
    found = pairs.where(later & (F.col("second_pickup") <= F.col("first_pickup") + allowed) & dropoffs)
    return found.select(
        *(F.col(f"first_{c}").alias(c) for c in route), "first_pickup", "first_dropoff", "second_pickup", "second_dropoff",
        "first_distance", "second_distance", "first_total", "second_total",
    )


def usual_fares(trips: DataFrame) -> DataFrame:
    """Per rate and distance rounded to a tenth of a mile: the exact median fare and the number of trips.

    Trips are first counted per fare, so the busiest rate and distance is as
    small as its number of different fares.
    """
    kind = ["RatecodeID", "tenths"]
    fares = trips.groupBy(*kind, "fare_amount").agg(F.count("*").alias("n"))
    up_to = Window.partitionBy(*kind).orderBy("fare_amount")
    fares = fares.withColumns({"last": F.sum("n").over(up_to), "comparable_trips": F.sum("n").over(Window.partitionBy(*kind))})
    # The middle one or two in ascending order, counted from 1.
    low, high = F.expr("(comparable_trips + 1) div 2"), F.expr("comparable_trips div 2 + 1")

    def holds(place: Column) -> Column:
        return F.when((F.col("last") >= place) & (F.col("last") - F.col("n") < place), F.col("fare_amount"))

    middle = (F.max(holds(low)) + F.max(holds(high))) / 2
    return fares.groupBy(*kind, "comparable_trips").agg(middle.alias("usual_fare"))


def fare_outliers(clean: DataFrame, factor: float = FARE_FACTOR, least: int = COMPARABLE_TRIPS) -> DataFrame:
    """Clean trips charged over ``factor`` times, or under that part of, the usual fare of at least ``least`` comparable trips.

    ``clean`` is read twice, so pass stored trips. Trips without a rate code are comparable to each other.
    """
    trips = clean.select(*KEY_COLUMNS, "RatecodeID", "trip_distance", "fare_amount", F.bround("trip_distance", 1).alias("tenths"))
    usual = usual_fares(trips).where(F.col("comparable_trips") >= least)
    usual = usual.withColumnsRenamed({"RatecodeID": "usual_rate", "tenths": "usual_tenths"})
    same = F.col("RatecodeID").eqNullSafe(F.col("usual_rate")) & (F.col("tenths") == F.col("usual_tenths"))
    fare, expected = F.col("fare_amount"), F.col("usual_fare")
    odd = (fare > factor * expected) | (fare < expected / factor)
    return trips.join(usual, same).where(odd).select(*KEY_COLUMNS, "RatecodeID", "trip_distance", "fare_amount", "usual_fare", "comparable_trips")
