"""Hand-made raw trips covering each cleaning rule (made up for the tests)."""

import datetime as dt

from ridelake.schemas import RAW_WITH_SOURCE_SCHEMA

# name, vendor, pickup, seconds, distance, pickup zone, drop-off zone,
# payment, fare, tip, total; then kept (1/0), tip %, hours, speed.
EDGE_ROWS = [
    ("base", 1, "2020-01-01 10:00:00", 1800, 10, 1, 2, 1, 20, 5, 25, 1, 20.0, 0.5, 20.0),
    ("base_copy", 1, "2020-01-01 10:00:00", 1800, 10, 1, 2, 1, 20, 5, 25, 0, None, None, None),
    ("ties_with_base", 2, "2020-01-01 10:05:00", 900, 5, 3, 4, 2, 8, 2, 10, 1, 20.0, 0.25, 20.0),
    ("secs_60", 1, "2020-01-01 00:00:00", 60, 1, 1, 2, 1, 10, 1, 11, 1, 9.09, 0.017, 58.82),
    ("secs_59", 1, "2020-01-02 01:00:00", 59, 1, 1, 2, 1, 10, 1, 11, 0, None, None, None),
    ("secs_0", 1, "2020-01-02 02:00:00", 0, 1, 1, 2, 1, 10, 1, 11, 0, None, None, None),
    ("secs_negative", 1, "2020-01-02 03:00:00", -60, 1, 1, 2, 1, 10, 1, 11, 0, None, None, None),
    ("wrong_year", 1, "2019-12-31 23:55:00", 900, 1, 1, 2, 1, 10, 1, 11, 0, None, None, None),
    ("bad_timestamp", 1, None, 900, 1, 1, 2, 1, 10, 1, 11, 0, None, None, None),
    ("negative_fare", 1, "2020-01-02 04:00:00", 900, 1, 1, 2, 1, -1, -2, 11, 0, None, None, None),
    ("tip_equals_fare", 1, "2020-01-02 05:00:00", 900, 1, 1, 2, 1, 10, 10, 20, 0, None, None, None),
    ("no_distance", 1, "2020-01-02 06:00:00", 900, 0, 1, 2, 1, 10, 1, 11, 0, None, None, None),
    ("same_zone", 1, "2020-01-02 07:00:00", 900, 1, 2, 2, 1, 10, 1, 11, 0, None, None, None),
    ("payment_3", 1, "2020-01-02 08:00:00", 900, 1, 1, 2, 3, 10, 1, 11, 0, None, None, None),
    ("payment_null", 1, "2020-01-02 09:00:00", 900, 1, 1, 2, None, 10, 1, 11, 0, None, None, None),
    ("zero_fare", 1, "2020-01-03 01:00:00", 900, 1, 1, 2, 1, 0, -1, 4, 1, -25.0, 0.25, 4.0),
    ("collision_a", 1, "2020-01-03 02:00:00", 900, 1, 1, 23, 1, 10, 1, 11, 1, 9.09, 0.25, 4.0),
    ("collision_b", 1, "2020-01-03 02:00:00", 900, 2, 12, 3, 1, 10, 1, 11, 1, 9.09, 0.25, 8.0),
    ("null_vendor_a", None, "2020-01-03 03:00:00", 900, 1, 1, 2, 1, 10, 1, 11, 1, 9.09, 0.25, 4.0),
    ("null_vendor_b", None, "2020-01-03 04:00:00", 900, 2, 1, 2, 1, 10, 1, 11, 1, 9.09, 0.25, 8.0),
    ("invalid_twin", 1, "2020-01-03 05:00:00", 900, 0, 1, 2, 1, 10, 1, 11, 0, None, None, None),
    ("displaced_twin", 1, "2020-01-03 05:00:00", 900, 1, 1, 2, 1, 10, 1, 11, 0, None, None, None),
    ("half_even", 1, "2020-04-01 23:00:00", 81, 1, 1, 2, 1, 7, 1, 8, 1, 12.5, 0.022, 45.45),
    ("zero_total", 1, "2020-07-01 12:00:00", 900, 1, 1, 2, 1, 10, 1, 0, 1, None, 0.25, 4.0),
]


def edge_raw(spark):
    """The edge rows as raw trips; ``source_file`` carries the row name."""
    rows = []
    for name, vendor, pickup, secs, dist, pu, do, pay, fare, tip, total, *_ in EDGE_ROWS:
        p = dt.datetime.fromisoformat(pickup) if pickup else None
        d = p + dt.timedelta(seconds=secs) if p else None
        rows.append(
            (vendor, p, d, 1, float(dist), 1, "N", pu, do, pay, float(fare), 0.5, 0.5,
             float(tip), 0.0, 0.3, float(total), 2.5, name)
        )
    return spark.createDataFrame(rows, RAW_WITH_SOURCE_SCHEMA)


def expected_kept():
    return {r[0]: (r[12], r[13], r[14]) for r in EDGE_ROWS if r[11] == 1}
