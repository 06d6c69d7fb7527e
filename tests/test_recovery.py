"""Empty results, unfinished commits, changed settings and folder tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridelake.operators import reports, staging
from ridelake.plans import pipeline as J
from ridelake.plans import queries
from ridelake.session import fresh_work_folder
from ridelake.sources.lake import Lake
from tests.edge_rows import edge_raw


@pytest.fixture
def lake(spark):
    return J.create_lake(spark, fresh_work_folder(spark, "test-recovery"), raw=edge_raw(spark))


def test_keyed_write_of_no_rows(spark, lake):
    df = spark.range(3).withColumn("k", F.lit("a"))
    lake.commit({"t": lake.write("t", df.limit(0), key_column="k")})
    assert lake.read("t").isEmpty()


def test_cleaning_without_a_trip_in_the_years(lake):
    J.rebuild_clean_trips(lake, [1999])
    assert lake.read(J.CLEAN).isEmpty()
    J.extend_clean_trips(lake, [2020])  # other years: built anew
    assert not lake.read(J.CLEAN).isEmpty()


def test_commit_after_an_unfinished_one(spark, lake):
    os.makedirs(f"{lake.commits_path}/{lake.state.commit + 1:020d}/_temporary")
    lake.commit({"a": lake.write("a", spark.range(2))})
    assert Lake(spark, lake.root).read("a").count() == 2


def test_fill_nulls_keeps_nan(spark):
    rows = spark.createDataFrame([(float("nan"), None, None)], "a double, b int, c string")
    assert staging.fill_nulls(rows).selectExpr("isnan(a)", "b", "c").first() == (True, 0, "0")


def test_streams_read_folders_like_files(spark, data_root):
    source, folder = f"{data_root}/sf0.001", fresh_work_folder(spark, "test-folders")
    for name in ("feed_lines", "landed_files", "job_manifest", "trip_records"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(2).write.parquet(f"{folder}/{name}.parquet")
    for job in (queries.stream_feed_ingest, queries.stream_hourly_top_speed):
        from_file, from_folder = job(spark, source), job(spark, folder)
        assert from_file.count() == from_folder.count() > 0
        assert from_file.exceptAll(from_folder).isEmpty()


def test_route_estimates(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [(1, 2, start, start + dt.timedelta(seconds=s), float(s)) for s in (60, 100, 70, 90)]
    trips = spark.createDataFrame(rows, "PULocationID int, DOLocationID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare_amount double")
    assert tuple(reports.route_travel_estimates(trips).first()) == (1, 2, 4, 80.0, 100, 80.0)
