"""Unusual hours in made-up series: a surge over several hours, an outage, and a zone that always varies."""

import datetime as dt
import random

from ridelake.operators.disturbances import unusual_demand_hours

SCHEMA = "zone_id int, hour_start timestamp_ntz, pickups bigint"
# The surge runs over midnight into another year.
START = dt.datetime(2020, 11, 2)
SURGE = [dt.datetime(2020, 12, 31, 22) + dt.timedelta(hours=k) for k in range(4)]
OUTAGE = [dt.datetime(2020, 12, 8, 9) + dt.timedelta(hours=k) for k in range(2)]


def test_surge_and_outage_stand_out(spark):
    rng, rows = random.Random(3), []
    for k in range(10 * 168):
        hour = START + dt.timedelta(hours=k)
        calm = 100 + 50 * (hour.hour > 12) + rng.randrange(-5, 6)
        rows.append((1, hour, 400 if hour in SURGE else 0 if hour in OUTAGE else calm))
        rows.append((2, hour, k // 168 % 5 * 100))
        rows.append((3, hour, 5 if hour == SURGE[0] else 4 if hour == SURGE[1] else 0))
    found = unusual_demand_hours(spark.createDataFrame(rows, SCHEMA)).collect()
    since = {(r.zone_id, r.hour_start): (r.since, r.score > 0) for r in found}
    assert since == {
        **{(1, hour): (SURGE[0], True) for hour in SURGE}, **{(1, hour): (OUTAGE[0], False) for hour in OUTAGE}, (3, SURGE[0]): (SURGE[0], True),
    }


def test_surge_that_turns_into_an_outage(spark):
    """Hours of opposite directions do not belong together, nor do those on both sides of a calm hour."""
    odd = {0: 900, 1: 0, 2: 900, 3: 900, 5: 900}
    rows = [(None, START + dt.timedelta(hours=k), odd.get(k, 100)) for k in range(5 * 168)]
    found = unusual_demand_hours(spark.createDataFrame(rows, SCHEMA)).collect()
    hours = {(r.hour_start - START).seconds // 3600: (r.since - START).seconds // 3600 for r in found}
    assert hours == {0: 0, 1: 1, 2: 2, 3: 2, 5: 5}


def test_no_series(spark):
    assert unusual_demand_hours(spark.createDataFrame([], SCHEMA)).isEmpty()
