"""The whole chain on hand-made rows: clean, publish, stage, promote, look up."""

import datetime as dt

import pytest

from ridelake.operators import lookups as L
from ridelake.plans import insights
from ridelake.plans import pipeline as J
from ridelake.session import fresh_work_folder
from tests.edge_rows import edge_raw

RUN = dt.datetime(2020, 7, 2, 3, 4, 5)


@pytest.fixture(scope="module")
def promoted(spark):
    lake = J.create_lake(spark, fresh_work_folder(spark, "test-chain"), raw=edge_raw(spark))
    J.rebuild_clean_trips(lake, [2020])
    clean = lake.read(J.CLEAN)
    J.stage_insight(lake, insights.top_tip_trips(clean, [2020], True), "tip", RUN)
    J.stage_insight(lake, insights.top_speed_trips(clean, [2020], True), "speed", RUN)
    assert J.promote(lake, "tip", RUN)
    assert J.promote(lake, "speed", RUN)
    return lake


def _lookup(spark, lake, kind, year=None, quarter=None, month=None, day=None):
    if kind == "tip":
        rows = L.max_tip_lookup(spark, lake.read(J.TIP_SUMMARY), year, quarter).collect()
    else:
        rows = L.max_speed_lookup(spark, lake.read(J.SPEED_SUMMARY), year, month, day).collect()
    assert len(rows) == 1
    return rows[0]["status"], rows[0]["response"]


@pytest.mark.parametrize(
    "kind,params,status,response",
    [
        ("tip", dict(year="2020", quarter="1"), 0, '{"maxTipPercentage":20}'),
        ("tip", dict(year="2020", quarter="1bc"), 1, None),
        ("speed", dict(year="2020", month="1"), 0,
         '{"tripSpeeds":[{"hour":1,"maxSpeed":59},{"hour":11,"maxSpeed":20}]}'),
        ("tip", dict(year="2020"), 0,
         '{"maxTipPercentages":[{"quarter":1,"maxTipPercentage":20},{"quarter":2,"maxTipPercentage":12}]}'),
        ("speed", dict(year="2020", month="4", day="1"), 0, '{"tripSpeeds":[{"hour":24,"maxSpeed":45}]}'),
        ("tip", dict(year="2020", quarter="3"), 1, None),
        ("tip", dict(), 1, None),
        ("tip", dict(year="02020", quarter="01"), 0, '{"maxTipPercentage":20}'),
        ("tip", dict(year="2020\n", quarter="1"), 1, None),
        ("tip", dict(year="２０２０", quarter="1"), 1, None),  # full-width digits
        ("tip", dict(year="", quarter="1"), 1, None),
        ("speed", dict(year="2020", month="+1"), 1, None),
    ],
)
def test_lookup_responses(spark, promoted, kind, params, status, response):
    assert _lookup(spark, promoted, kind, **params) == (status, response)


def test_history_and_flags(promoted):
    history = promoted.read(J.TIP_HISTORY).collect()
    assert len(history) == 3
    assert {r["LastUpdatedBy"] for r in history} == {"sp_LoadFromStagingToDbo"}
    assert {r["LastUpdatedTime"] for r in history} == {RUN}
    staging = promoted.read(J.TIP_STAGING).collect()
    assert {r["processed_status"] for r in staging} == {"Y"}


def test_promoting_again_changes_nothing(promoted):
    before = promoted.state.commit
    assert not J.promote(promoted, "tip", RUN)
    assert promoted.state.commit == before


def test_batch_lookup_matches_single_lookups(spark, promoted):
    reqs = spark.createDataFrame(
        [
            (1, "tip", "2020", "1", None, None),
            (2, "speed", "2020", None, "1", None),
            (3, "Tip", "2020", "1", None, None),
            (4, " tip", "2020", None, None, None),
            (5, "fare", "2020", None, None, None),
            (6, "tip", "2020", None, "13", "40"),
            (7, "speed", "2020", "9", "4", "1"),
        ],
        L.REQUEST_SCHEMA,
    )
    got = {r["request_id"]: (r["status"], r["response"]) for r in
           L.batch_lookup(reqs, promoted.read(J.TIP_SUMMARY), promoted.read(J.SPEED_SUMMARY)).collect()}
    assert got[1] == (0, '{"maxTipPercentage":20}')
    assert got[2][0] == 0 and got[2][1].startswith('{"tripSpeeds":[{"hour":1,')
    assert got[3] == (1, None) and got[4] == (1, None) and got[5] == (1, None)
    assert got[6][0] == 0 and got[6][1].startswith('{"maxTipPercentages"')
    assert got[7] == (0, '{"tripSpeeds":[{"hour":24,"maxSpeed":45}]}')


def test_rollup_over_a_month(spark, promoted):
    reqs = spark.createDataFrame([(1, "speed", "2020", None, "1", None)], L.REQUEST_SCHEMA)
    rows = L.speed_rollup_lookup(reqs, promoted.read(J.SPEED_SUMMARY)).collect()
    by_hour = {r["hour"]: r["max_speed"] for r in rows}
    assert by_hour[1] == 59 and by_hour[11] == 20
