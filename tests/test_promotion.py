"""Promotion scenarios on small staging and summary tables built here."""

import datetime as dt

from ridelake.operators import promotion as P
from ridelake.schemas import (
    SPEED_STAGING_SCHEMA,
    TIP_STAGING_COLUMNS,
    TIP_STAGING_SCHEMA,
    TIP_SUMMARY_SCHEMA,
)

LOAD_1 = dt.datetime(2020, 4, 1, 0, 0, 0)
LOAD_2 = dt.datetime(2020, 4, 2, 0, 0, 0)
RUN = dt.datetime(2020, 4, 3, 0, 0, 0)


def _staged(pct, quarter=1, status="N", stamp=LOAD_1, pickup_minute=0):
    values = {c: None for c in TIP_STAGING_COLUMNS}
    values.update(
        VendorID=1,
        tpep_pickup_datetime=dt.datetime(2020, 3 * quarter - 2, 1, 10, pickup_minute),
        tpep_dropoff_datetime=dt.datetime(2020, 3 * quarter - 2, 1, 11, pickup_minute),
        trip_date=dt.date(2020, 3 * quarter - 2, 1), trip_year=2020, trip_quarter=quarter,
        passenger_count=1, trip_distance=1.0, RatecodeID=1, store_and_fwd_flag="N",
        PULocationID=1, DOLocationID=2, payment_type=1, fare_amount=10.0, tip_amount=2.0,
        total_amount=12.0, tip_percentage=float(pct), max_tip_pctg=float(pct),
        processed_status=status, LastUpdatedBy="insight_export", LastUpdatedTime=stamp,
    )
    return tuple(values[c] for c in TIP_STAGING_COLUMNS)


def _summary(spark, rows):
    return spark.createDataFrame(
        [(f"2020-{q}", 2020, q, float(v), float(v), "old", LOAD_1) for q, v in rows], TIP_SUMMARY_SCHEMA
    )


def _upsert(spark, staged, summary_rows):
    staging = spark.createDataFrame(staged, TIP_STAGING_SCHEMA)
    out = P.upsert_summary(staging, _summary(spark, summary_rows), P.TIP, RUN).collect()
    return {r["TipPctgID"]: (r["max_tip_pctg"], r["LastUpdatedBy"], r["LastUpdatedTime"]) for r in out}


def test_empty_summary_gets_tied_winners_once(spark):
    got = _upsert(spark, [_staged(20), _staged(20, pickup_minute=5)], [])
    assert got == {"2020-1": (20.0, "sp_LoadFromStagingToDbo", RUN)}


def test_lower_value_still_overwrites(spark):
    got = _upsert(spark, [_staged(15)], [(1, 20)])
    assert got == {"2020-1": (15.0, "sp_LoadFromStagingToDbo", RUN)}


def test_other_keys_keep_their_stamp(spark):
    got = _upsert(spark, [_staged(12.5, quarter=2)], [(1, 20)])
    assert got["2020-1"] == (20.0, "old", LOAD_1)
    assert got["2020-2"] == (12.5, "sp_LoadFromStagingToDbo", RUN)


def test_no_pending_rows_leave_summary_unchanged(spark):
    got = _upsert(spark, [_staged(30, status="Y")], [(1, 20)])
    assert got == {"2020-1": (20.0, "old", LOAD_1)}


def test_latest_load_wins_then_higher_value(spark):
    got = _upsert(spark, [_staged(30, stamp=LOAD_1), _staged(15, stamp=LOAD_2)], [])
    assert got["2020-1"][0] == 15.0
    got = _upsert(spark, [_staged(15, stamp=LOAD_2), _staged(18, stamp=LOAD_2)], [])
    assert got["2020-1"][0] == 18.0


def test_conflicts_are_reported(spark):
    staging = spark.createDataFrame([_staged(20), _staged(15), _staged(15)], TIP_STAGING_SCHEMA)
    empty_speed = spark.createDataFrame([], SPEED_STAGING_SCHEMA)
    rows = P.duplicate_summary_keys(staging, empty_speed).collect()
    assert [(r["summary"], r["summary_key"], r["distinct_values"], r["pending_rows"]) for r in rows] == [
        ("tip", "2020-1", 2, 3)
    ]


def test_history_keeps_repeats_and_marking_is_idempotent(spark):
    staging = spark.createDataFrame([_staged(20), _staged(20), _staged(9, status="Y")], TIP_STAGING_SCHEMA)
    assert P.history_rows(staging, P.TIP, RUN).count() == 2
    once = P.mark_processed(staging)
    twice = P.mark_processed(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert {r["processed_status"] for r in once.collect()} == {"Y"}
