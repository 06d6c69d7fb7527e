"""Lookups on summaries made up for the tests, and the estimate of distinct trips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.operators import history
from ridelake.operators import lookups as L
from ridelake.operators import reports
from ridelake.plans import queries as Q

TIPS = "trip_year int, trip_quarter int, max_tip_pctg double"


@pytest.mark.parametrize("year,quarter,found", [(2020, 1, True), (2020, None, True), (2020, 3, False), (2021, None, False), (2021, 1, False)])
def test_non_empty_check(spark, year, quarter, found):
    summary = spark.createDataFrame([(2020, 1, 12.5), (2020, 2, 20.0), (2019, 3, 1.0)], TIPS)
    assert [tuple(r) for r in L.non_empty_check(summary, year, quarter).collect()] == [(found,)]


def test_nested_tips_are_in_order_and_rounded_to_even(spark):
    summary = spark.createDataFrame([(2020, 4, 13.5), (2020, 1, 12.5), (2019, 2, 7.0), (2020, 2, 0.49)], TIPS)
    found = {r.trip_year: [tuple(x) for x in r.maxTipPercentages] for r in L.nest_tips_by_year(summary).collect()}
    assert found == {2020: [(1, 12), (2, 0), (4, 14)], 2019: [(2, 7)]}


def test_distinct_trips_are_estimated_within_two_percent(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.1/trip_records.parquet")
    raw.createOrReplaceTempView("raw_trips")
    exact = spark.sql("""
        SELECT year(tpep_pickup_datetime) y, month(tpep_pickup_datetime) m, count(*) n FROM
        (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID FROM raw_trips) GROUP BY y, m HAVING y IS NOT NULL
    """)
    found = {(r.trip_year, r.trip_month): r.approx_trips for r in reports.approx_distinct_trips_by_month(raw).collect()}
    assert all(abs(found[r.y, r.m] - r.n) <= max(1, 0.02 * r.n) for r in exact.collect())


@pytest.mark.parametrize("query", [Q.window_max_tip, Q.window_max_speed])
def test_group_maxima_deduplicate_trips_once(spark, data_root, query):
    plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" not in plan  # the trips that it reads twice are stored


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_replayed_lookups_equal_lookups_at_that_time(spark, data_root, folder):
    """Summaries rebuilt for a few moments answer like the replay."""
    tables = {n: spark.read.parquet(f"{data_root}/{folder}/{n}.parquet") for n in ("tip_summary", "speed_summary", "tip_staging", "speed_staging", "lookup_requests")}
    kinds = {"tip": (["trip_year", "trip_quarter"], "max_tip_pctg"), "speed": (["trip_year", "trip_month", "trip_day_of_month", "trip_hour_of_day"], "max_trip_speed")}
    published = {}
    for kind, (keys, value) in kinds.items():
        columns = [*keys, value, "LastUpdatedTime"]
        rows = tables[f"{kind}_summary"].select(columns).collect() + tables[f"{kind}_staging"].where("processed_status = 'Y'").select(columns).collect()
        published[kind] = sorted(rows, key=lambda r: (r[-1], r[-2]))

    def summaries(moment):
        last = {kind: {tuple(r[:-2]): r[-2] for r in rows if moment is None or r[-1] <= moment} for kind, rows in published.items()}
        speeds = [(None, dt.date(y, m, d), y, m, d, h, v) for (y, m, d, h), v in last["speed"].items()]
        return spark.createDataFrame([(*k, v) for k, v in last["tip"].items()], L._TIP_SUMMARY_MIN_SCHEMA), spark.createDataFrame(speeds, L._SPEED_SUMMARY_MIN_SCHEMA)

    def answers(requests, moment):
        return {r.request_id: (r.status, r.response) for r in L.batch_lookup(requests, *summaries(moment)).collect()}

    requests = tables["lookup_requests"]
    found = {r.request_id: r for r in Q.replay_lookups(spark, f"{data_root}/{folder}").collect()}
    assert len(found) == requests.count()
    now, times = answers(requests, None), sorted({r[-1] for rows in published.values() for r in rows})
    moments = [requests.selectExpr(f"percentile_approx(requested_at, {share})").first()[0] for share in (0.0, 0.5, 1.0)] + times[:: len(times) // 2]
    for moment in moments:
        # All requests as if made at that moment.
        then = answers(requests, moment)
        moved = requests.withColumn("requested_at", F.lit(moment.isoformat()).cast("timestamp_ntz"))
        versions = history.response_versions(*(tables[n] for n in ("tip_summary", "speed_summary", "tip_staging", "speed_staging")))
        replayed = {r.request_id: (r.status, r.response, r.changed) for r in history.replay_lookups(moved, versions).collect()}
        assert replayed == {k: (*then[k], then[k] != now[k]) for k in then}


def test_replayed_lookups_of_one_year_are_spread_over_tasks(spark, data_root):
    asked = spark.read.parquet(f"{data_root}/sf0.01/lookup_requests.parquet").where("kind = 'tip' AND trip_year = '2020' AND trip_quarter IS NULL")
    of_year = {r.request_id for r in asked.select("request_id").collect()}
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        found = Q.replay_lookups(spark, f"{data_root}/sf0.01").select("request_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len({r.task for r in found if r.request_id in of_year}) > 3
