"""Streams over split, shuffled input equal the batch results, across a restart."""

import datetime as dt
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from ridelake.operators import cleaning as C
from ridelake.plans import insights, queries
from ridelake.plans import pipeline as J
from ridelake.schemas import FEED_LINES_SCHEMA, RAW_WITH_SOURCE_SCHEMA
from ridelake.sources.lake import Lake
from ridelake.sources.manifest import job_settings
from ridelake.sources.tables import read_table, table_path
from ridelake.streaming import daily_stream, demand_stream, feed_stream, winners_stream
from tests.frames import spark_rows


def _split(src, out_dir, parts, seed):
    """Write the rows of ``src`` in random order as ``parts`` files; returns their paths."""
    table = pq.read_table(src)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    paths = []
    for i in range(parts):
        chunk = table.take(idx[i::parts])
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="ridelake-stream-test-")


def _arrive(parts, incoming):
    os.makedirs(incoming, exist_ok=True)
    for p in parts:
        os.rename(p, os.path.join(incoming, os.path.basename(p)))


def test_feed_stream_then_batch_landing(spark, data_root, work):
    d = f"{data_root}/sf0.001"
    os.makedirs(f"{work}/staged")
    parts = _split(table_path(d, "feed_lines"), f"{work}/staged", 4, seed=7)
    settings = job_settings(read_table(spark, d, "job_manifest"))
    lines = read_table(spark, d, "feed_lines")
    streamed = J.bootstrap_lake(spark, f"{work}/streamed", d)
    batch = J.bootstrap_lake(spark, f"{work}/batch", d)
    before = streamed.read(J.RAW).count()

    def run(checkpoint):
        stream = spark.readStream.schema(FEED_LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
        feed_stream.start_feed_ingest(stream, streamed, settings, f"{work}/{checkpoint}").awaitTermination()

    _arrive(parts[:2], f"{work}/in")
    run("a")
    _arrive(parts[2:3], f"{work}/in")
    run("a")  # restart from the same checkpoint
    landed = streamed.read(J.RAW).count()
    assert landed > before
    run("b")  # started anew: the lines come again, the rows do not
    assert streamed.read(J.RAW).count() == landed

    # The batch landing adds the lines the stream has not seen and completes the files.
    assert J.land_feeds(streamed, lines, settings) == J.land_feeds(batch, lines, settings)
    for table in (J.RAW, J.QUARANTINE):
        assert spark_rows(streamed.read(table)) == spark_rows(batch.read(table))
    counts = ["file_name", "status", "line_count"]
    assert spark_rows(streamed.read(J.LOG), counts) == spark_rows(batch.read(J.LOG), counts)


@pytest.mark.parametrize("kind", ["speed", "tip"])
def test_winners_stream_equals_batch(spark, data_root, work, kind, monkeypatch):
    monkeypatch.setattr(daily_stream, "MERGE_ABOVE", 2)
    d = f"{data_root}/sf0.001"
    os.makedirs(f"{work}/staged")
    parts = _split(table_path(d, "trip_records"), f"{work}/staged", 4, seed=11)
    lake = Lake(spark, f"{work}/lake", new=True)

    def run():
        trips = spark.readStream.schema(RAW_WITH_SOURCE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
        winners_stream.start_winners(trips, lake, [2020], kind, f"{work}/checkpoint").awaitTermination()

    _arrive(parts[:1], f"{work}/in")
    run()
    _arrive(parts[1:], f"{work}/in")
    run()
    clean = C.clean_trips(read_table(spark, d, "trip_records"), [2020])
    want = insights.top_speed_trips(clean) if kind == "speed" else insights.top_tip_trips(clean)
    got = winners_stream.current_winners(lake, kind)
    assert spark_rows(got, want.columns) == spark_rows(want)


def test_late_copy_brings_back_a_beaten_trip(spark, work):
    """Made-up trips: a late copy with a smaller passenger count replaces the winner and is invalid."""
    start = dt.datetime(2020, 1, 1, 10)

    def trip(passengers, fare, tip, drop_off):
        return (1, start, start + dt.timedelta(minutes=20), passengers, 3.0, 1, "N", 1, drop_off, 1,
                fare, 0.0, 0.0, tip, 0.0, 0.0, 20.0, 0.0, "made-up.csv")

    lake = Lake(spark, f"{work}/lake", new=True)
    winners = []
    for rows in ([trip(2, 10.0, 8.0, 2), trip(2, 10.0, 5.0, 3)], [trip(1, 1.0, 8.0, 2)]):
        spark.createDataFrame(rows, RAW_WITH_SOURCE_SCHEMA).write.mode("append").parquet(f"{work}/in")
        trips = spark.readStream.schema(RAW_WITH_SOURCE_SCHEMA).parquet(f"{work}/in")
        winners_stream.start_winners(trips, lake, [2020], "tip", f"{work}/checkpoint").awaitTermination()
        winners.append([r["DOLocationID"] for r in winners_stream.current_winners(lake, "tip").collect()])
    assert winners == [[2], [3]]


def test_late_trips_correct_the_demand(spark, work):
    """Made-up trips over three runs: new ones, a repeated and a late one, and a copy that makes a counted trip invalid."""
    start = dt.datetime(2020, 3, 1, 10, 59)

    def trip(hours, zone, passengers=2, fare=10.0):
        at = start + dt.timedelta(hours=hours)
        return (1, at, at + dt.timedelta(minutes=20), passengers, 3.0, 1, "N", zone, 9, 1, fare, 0.0, 0.0, 2.0, 0.0, 0.0, 20.0, 0.0, "made-up.csv")

    lake = Lake(spark, f"{work}/lake", new=True)
    demand = []
    for rows in ([trip(0, 1), trip(40, 1), trip(40, 2)], [trip(40, 2), trip(-300, 1)], [trip(0, 1, passengers=1, fare=1.0)]):
        spark.createDataFrame(rows, RAW_WITH_SOURCE_SCHEMA).write.mode("append").parquet(f"{work}/in")
        trips = spark.readStream.schema(RAW_WITH_SOURCE_SCHEMA).parquet(f"{work}/in")
        demand_stream.start_demand(trips, lake, [2020], f"{work}/checkpoint").awaitTermination()
        found = demand_stream.current_demand(lake).collect()
        demand.append({(r.zone_id, round((r.hour_start - start) / dt.timedelta(hours=1))): r.pickups for r in found})
    assert demand == [{(1, -1): 1, (1, 39): 1, (2, 39): 1}, {(1, -1): 1, (1, 39): 1, (2, 39): 1, (1, -301): 1}, {(1, 39): 1, (2, 39): 1, (1, -301): 1}]


def test_lines_of_one_file_are_parsed_by_several_tasks(spark, data_root):
    assert len(queries.stream_feed_ingest(spark, f"{data_root}/sf0.001").inputFiles()) > 1
