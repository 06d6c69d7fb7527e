"""Jobs over the lake: CSV folders, corrections, promotion, resuming a refresh, refused saves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.operators import staging
from ridelake.operators.cleaning import clean_trips
from ridelake.plans import insights
from ridelake.plans import pipeline as J
from ridelake.schemas import FEED_HEADER, FEED_LINES_SCHEMA, RAW_COLUMNS
from ridelake.session import fresh_work_folder
from ridelake.sources import csv_folder
from ridelake.sources.lake import Lake
from ridelake.sources.manifest import JobSettings, job_settings
from ridelake.sources.sinks import save_table_guarded
from ridelake.sources.tables import read_table
from tests.edge_rows import edge_raw
from tests.frames import spark_rows

RUN = dt.datetime(2020, 7, 2, 3, 4, 5)


def _record(minute, tip):
    """A made-up feed line."""
    return f"1,2020-02-01 10:{minute:02d}:00,2020-02-01 11:00:00,1,5.0,1,N,1,2,1,20.0,0,0,{tip},0,0,30.0,0"


def _lines(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)


@pytest.fixture(scope="module")
def settings(spark, data_root) -> JobSettings:
    return job_settings(read_table(spark, f"{data_root}/sf0.001", "job_manifest"))


@pytest.fixture
def feed(settings):
    return f"{settings.base_file_name}02-0001.csv"


def test_csv_lines_keep_their_numbers_across_blocks(spark, tmp_path):
    texts = {"a.csv": ["x" * (i % 50) for i in range(5000)], "b.csv": ["one\r", "", '"two', 'lines"'], "c.csv": []}
    folder = tmp_path / "feeds"
    folder.mkdir()
    for name, lines in texts.items():
        (folder / name).write_bytes("".join(line + "\n" for line in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = csv_folder.numbered_lines(spark, [f"{folder}/{name}" for name in texts], f"{tmp_path}/work")
        rows = sorted(tuple(r) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert spark.read.parquet(f"{tmp_path}/work").select("file_name", "block").distinct().count() > 5
    assert rows == sorted((name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1))


def test_csv_folder_lands_once(spark, settings, feed, tmp_path):
    (tmp_path / feed).write_text("\n".join([FEED_HEADER, _record(1, 2.0), "", "junk", _record(2, 3.0)]) + "\n")
    (tmp_path / "notes.csv").write_text("not a feed\n")
    lake = J.create_lake(spark, fresh_work_folder(spark, "test-csv"))
    assert J.land_csv_folder(lake, str(tmp_path), settings) == [feed]
    assert J.land_csv_folder(lake, str(tmp_path), settings) == []
    assert spark_rows(lake.read(J.RAW), ["source_file", "line_number", "tip_amount"]) == [(feed, 2, 2.0), (feed, 5, 3.0)]
    assert spark_rows(lake.read(J.QUARANTINE)) == [(feed, 4, "field_count")]


def test_corrected_file_replaces_its_rows(spark, settings, feed):
    other = feed.replace("0001", "0002")
    old = {feed: [_record(1, 2.0), _record(2, 2.0), "junk"], other: [_record(2, 4.0)]}
    new = {feed: [_record(3, 2.0)], "never-landed.csv": [_record(4, 2.0)]}
    lake = J.create_lake(spark, fresh_work_folder(spark, "test-corrections"))
    J.land_feeds(lake, _lines(spark, old), settings)
    assert J.replace_corrected_files(lake, _lines(spark, new), settings.years) == [feed]
    want = [(2, 4.0), (3, 2.0)]
    for _ in range(2):
        clean = lake.read(J.CLEAN).select(F.minute("tpep_pickup_datetime").alias("m"), "tip_amount")
        assert spark_rows(clean) == want
        assert lake.read(J.QUARANTINE).isEmpty()
        assert lake.read(J.RAW).count() == 2
        J.replace_corrected_files(lake, _lines(spark, new), settings.years)
    assert J.extend_clean_trips(lake, settings.years) == []


def test_promoted_staging_is_not_written_again(spark):
    lake = J.create_lake(spark, fresh_work_folder(spark, "test-promotion"))
    winners = insights.top_tip_trips(clean_trips(edge_raw(spark), [2020]))
    J.stage_insight(lake, winners, "tip", RUN)
    assert J.promote(lake, "tip", RUN)
    first = lake.segments(J.TIP_STAGING)
    J.stage_insight(lake, winners, "tip", RUN + dt.timedelta(days=1))
    assert J.promote(lake, "tip", RUN + dt.timedelta(days=1))
    assert [x for x in first if x["key"] == J.DONE] == [x for x in lake.segments(J.TIP_STAGING) if x in first]
    assert lake.read(J.TIP_STAGING).where("processed_status = 'Y'").count() == 2 * winners.count()
    assert lake.read(J.TIP_HISTORY).count() == 2 * winners.count()


def test_refresh_stopped_after_every_commit(spark, settings, feed, monkeypatch):
    lines = _lines(spark, {feed: [_record(1, 2.0), _record(1, 2.0), _record(2, 3.0)]})
    commit = Lake.commit

    def refresh(lake):
        database = "refresh_" + lake.root.rsplit("-", 1)[-1]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{lake.root}-tables'")
        J.refresh_serving_tables(lake, lines, settings, RUN, database)

    left = 0

    def stopping_commit(self, changes, meta=None):
        nonlocal left
        commit(self, changes, meta)
        left -= 1
        if left == 0:
            raise InterruptedError

    whole, stopped = (J.create_lake(spark, fresh_work_folder(spark, "test-refresh")) for _ in range(2))
    refresh(whole)
    monkeypatch.setattr(Lake, "commit", stopping_commit)
    # A landing logs its start anew each time, so the second run needs two commits to get further.
    stops = 0
    for left in [1, 2] + [1] * 10:
        try:
            refresh(Lake(spark, stopped.root))
            break
        except InterruptedError:
            stops += 1
    assert 5 < stops < 12
    stopped.refresh()
    for table in (J.RAW, J.CLEAN, J.TIP_STAGING, J.SPEED_STAGING, J.TIP_SUMMARY, J.SPEED_SUMMARY, J.TIP_HISTORY, J.SPEED_HISTORY):
        assert spark_rows(stopped.read(table)) == spark_rows(whole.read(table)), table


def test_rows_refused_by_staging_keep_their_reasons(spark):
    raw = edge_raw(spark)
    lake = Lake(spark, fresh_work_folder(spark, "test-checked"), new=True)
    loaded = J.load_checked_trips(lake, raw)
    assert spark_rows(loaded, RAW_COLUMNS) == spark_rows(raw, RAW_COLUMNS)
    accepted, rejected = lake.read(J.STAGING_ACCEPTED), lake.read(J.STAGING_REJECTED)
    assert accepted.where("accepted AND size(reasons) = 0").count() == accepted.count() == 20
    assert {tuple(r["reasons"]) for r in rejected.collect()} == {
        ("null_VendorID",), ("null_payment_type",), ("null_tpep_pickup_datetime", "null_tpep_dropoff_datetime"),
    }


def test_audit_columns_stamp(spark):
    row = staging.audit_columns(spark.range(1), RUN.replace(microsecond=7), "made-up source").first()
    assert tuple(row) == (0, "N", "made-up source", RUN)


def test_save_refuses_blank_names_and_empty_results(spark):
    with pytest.raises(ValueError):
        save_table_guarded(spark.range(1), " ", "parquet", "overwrite")
    with pytest.raises(ValueError):
        save_table_guarded(spark.range(0), "empty_result", "parquet", "overwrite")
    assert not spark.catalog.tableExists("empty_result")


def test_corrections_read_only_the_dates_they_touch(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", "trip_records")
    days = [dt.date(2020, 1, 31), dt.date(2020, 2, 2)]
    found = raw.where(J.on_dates(days))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2020-01-31T00:00" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == raw.where(F.to_date("tpep_pickup_datetime").isin(days)).count() > 0
    assert raw.where(J.on_dates([])).isEmpty()
