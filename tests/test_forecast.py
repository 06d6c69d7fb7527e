"""The demand forecast against repeating last week, and on series too short for a week of history."""

import datetime as dt
import math

import pytest

from ridelake.operators.forecast import forecast_zone_demand
from ridelake.plans import queries as Q


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_week(spark, data_root, folder):
    rows = Q.forecast_zone_demand(spark, f"{data_root}/{folder}").collect()
    last = {(r.zone_id, r.hour_start): r for r in Q.zone_hour_demand(spark, f"{data_root}/{folder}").collect()}
    known = [r for r in rows if r.pickups is not None]
    assert 2 * len(known) == len(rows) == 336 * len({r.zone_id for r in rows})
    assert all(math.isfinite(r.expected_pickups) and r.expected_pickups >= 0 for r in rows)
    assert all(last[r.zone_id, r.hour_start].pickups == r.pickups for r in known)
    total = sum(r.pickups for r in known)
    assert abs(sum(r.expected_pickups for r in known) - total) <= 0.2 * total
    naive = sum((last[r.zone_id, r.hour_start].pickups_week_before - r.pickups) ** 2 for r in known)
    assert sum((r.expected_pickups - r.pickups) ** 2 for r in known) < naive


def test_short_series(spark):
    start = dt.datetime(2020, 12, 31, 22)
    rows = [(zone, start + dt.timedelta(hours=k), k) for zone in (1, None) for k in range(5)]
    schema = "zone_id int, hour_start timestamp_ntz, pickups bigint"
    found = forecast_zone_demand(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 672 and min(r.hour_start for r in found) == start + dt.timedelta(hours=4 - 167)
    assert all(math.isfinite(r.expected_pickups) for r in found)
    assert forecast_zone_demand(spark.createDataFrame([], schema)).isEmpty()
