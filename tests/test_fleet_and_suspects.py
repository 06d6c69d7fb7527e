"""Trips under way, shifted repeats, fare outliers, compaction and type inference on rows made up for the tests."""

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridelake.operators import fleet, reports, suspects
from ridelake.operators.compaction import lay_in_files
from ridelake.plans import pipeline as J
from ridelake.schemas import FEED_LINES_SCHEMA, RAW_COLUMNS, RAW_WITH_SOURCE_SCHEMA
from ridelake.sources import csv_folder, inference

NEW_YEAR = dt.datetime(2020, 12, 31, 22, 59, 30)


def trips(spark, rows):
    """Raw trips from (vendor, pickup, seconds, pickup zone, drop-off zone, fare)."""
    full = [
        (v, p, p and p + dt.timedelta(seconds=s), 1, 1.0, 1, "N", a, b, 1, fare, 0.0, 0.0, 1.0, 0.0, 0.0, fare, 0.0, f"f{k % 3}")
        for k, (v, p, s, a, b, fare) in enumerate(rows)
    ]
    return spark.createDataFrame(full, RAW_WITH_SOURCE_SCHEMA)


def test_trips_under_way(spark):
    """Trips of seconds to days, over hours, a day and a year, some starting or ending on the hour."""
    rng, rows = random.Random(1), []
    for _ in range(150):
        start = NEW_YEAR + dt.timedelta(seconds=rng.choice([0, 30, 30 + 3600 * rng.randrange(30), rng.randrange(100_000)]))
        rows.append((1, start, rng.choice([30, 60, 3600, 86_400, 90_000, 90_001, 200_000, rng.randrange(1, 8000)]), rng.choice([1, 2]), 3, 1.0))
    expected = {}
    for zone in (1, 2, None):
        spans = [(p, p + dt.timedelta(seconds=s)) for _, p, s, a, _, _ in rows if zone in (a, None)]
        hours = {p.replace(minute=0, second=0) + dt.timedelta(hours=k) for p, _ in spans for k in range(60)}
        for hour in hours:
            moments = [hour, *(p for p, _ in spans if hour <= p < hour + dt.timedelta(hours=1))]
            most, at = min((-sum(p <= t < d for p, d in spans), t) for t in moments)
            if most:
                expected[zone, hour] = (-most, at, sum(p <= at < d and at - p > dt.timedelta(days=1) for p, d in spans))
    found = {(r.zone_id, r.hour_start): (r.most_under_way, r.peak_at, r.over_a_day) for r in fleet.trips_under_way(trips(spark, rows)).collect()}
    assert found == expected
    assert fleet.trips_under_way(trips(spark, [])).isEmpty()


def test_shifted_repeats(spark):
    """Pairs over a minute, an hour and a year; nulls equal nulls in the route but not in the times."""
    rng, rows = random.Random(2), [(1, None, 0, 1, 2, 1.0), (1, None, 0, 1, 2, 2.0)]
    for _ in range(300):
        rows.append((rng.choice([1, None]), NEW_YEAR + dt.timedelta(seconds=rng.randrange(150)), 300 + rng.randrange(150), rng.choice([1, None]), 2, 1.0))
    kept = sorted({(str(v), str(a), p, p + dt.timedelta(seconds=s)) for v, p, s, a, _, _ in rows if p})
    minute = dt.timedelta(seconds=60)
    expected = sorted((*x, *y[2:]) for k, x in enumerate(kept) for y in kept[k + 1 :] if x[:2] == y[:2] and y[2] - x[2] <= minute and abs(y[3] - x[3]) <= minute)
    found = suspects.shifted_repeats(trips(spark, rows)).collect()
    assert sorted((str(r.VendorID), str(r.PULocationID), r.first_pickup, r.first_dropoff, r.second_pickup, r.second_dropoff) for r in found) == expected


def test_shared_trips_between_files(spark):
    """Trips in one, two and all three files; repeats within a file and unknown times are no exception."""
    rows = trips(spark, [(1, NEW_YEAR, 60, 1, 2, 1.0), (1, None, 0, 1, 2, 1.0), (2, NEW_YEAR, 60, 1, 2, 1.0)]).drop("source_file")
    files = ["f0", "f1", "f2"], ["f1", "f2", "f2", None], ["f2"]
    delivered = [rows.where(where).withColumn("source_file", F.explode(F.array(*map(F.lit, names))))
                 for where, names in zip(("VendorID = 1 AND tpep_pickup_datetime IS NOT NULL", "tpep_pickup_datetime IS NULL", "VendorID = 2"), files)]
    found = reports.shared_trips_between_files(delivered[0].unionByName(delivered[1]).unionByName(delivered[2])).collect()
    assert {(r.source_file, r.first_file): (r.shared_trips, r.file_trips) for r in found} == {
        ("f1", "f0"): (1, 2), ("f2", "f0"): (1, 3), ("f2", "f1"): (1, 3), (None, "f1"): (1, 1),
    }


@pytest.mark.parametrize("fares,outliers", [([10.0] * 8 + [21.0], []), ([10.0] * 9 + [20.0, 20.01, 5.0, 4.99], [4.99, 20.01]), ([1.0] * 5 + [4.0] * 5, [1.0] * 5)])
def test_fare_outliers(spark, fares, outliers):
    found = suspects.fare_outliers(trips(spark, [(1, NEW_YEAR, k, 1, 2, fare) for k, fare in enumerate(fares)]))
    assert sorted(r.fare_amount for r in found.collect()) == outliers


def test_compaction_keeps_rows_and_helps_filters(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.01/trip_records.parquet")
    lake = J.create_lake(spark, str(tmp_path / "lake"), raw=raw.repartition(40))
    J.rebuild_clean_trips(lake, [2020])

    def groups_to_read():
        """Row groups that may hold trips of one day from one zone, and all."""
        day, needed, total = (dt.datetime(2020, 5, 5), dt.datetime(2020, 5, 6)), 0, 0
        for segment in lake.segments(J.RAW):
            for file in (tmp_path / segment["path"]).glob("*.parquet"):
                about = pq.ParquetFile(file).metadata
                for k in range(about.num_row_groups):
                    columns = {c.path_in_schema: c.statistics for c in map(about.row_group(k).column, range(about.num_columns))}
                    time, zone = columns["tpep_pickup_datetime"], columns["PULocationID"]
                    needed += time.min < day[1] and time.max >= day[0] and zone.min <= 20 <= zone.max
                    total += 1
        return needed, total

    before = groups_to_read()
    J.compact_raw_trips(lake, files=6)
    needed, total = groups_to_read()
    assert before == (40, 40) and total == 6 and needed <= 3
    now = lake.read(J.RAW)
    sizes = [r["count"] for r in now.groupBy(F.col("_metadata.file_name")).count().collect()]
    assert len(sizes) == 6 and max(sizes) < 2 * sum(sizes) / 6
    now = now.select(*RAW_COLUMNS, "source_file")
    raw = raw.select(*now.columns)
    assert now.exceptAll(raw).isEmpty() and raw.exceptAll(now).isEmpty()
    # The clean trips know the compacted rows already.
    assert J.extend_clean_trips(lake, [2020]) == []


def test_compaction_splits_equal_rows(spark, tmp_path):
    lake = J.create_lake(spark, str(tmp_path), raw=trips(spark, [(1, NEW_YEAR, 60, 1, 2, 1.0)] * 9000))
    J.compact_raw_trips(lake, files=3)
    sizes = [r["count"] for r in lake.read(J.RAW).groupBy(F.col("_metadata.file_name")).count().collect()]
    assert len(sizes) == 3 and max(sizes) < 6000


def test_compacted_files_are_joined_from_sorted_pieces(spark, tmp_path):
    spark.range(9000, numPartitions=1).write.parquet(str(tmp_path / "rows"))
    parts = lay_in_files(spark.read.parquet(str(tmp_path / "rows")), ["id"], 3)
    assert not any("Sort" in part._jdf.queryExecution().executedPlan().toString() for part in parts)
    ids = [[r.id for r in part.collect()] for part in parts]
    assert len(ids) == 3 and sum(ids, []) == list(range(9000)) and max(map(len, ids)) < 6000


def _lines(spark, values, column):
    """Feed lines that hold ``values`` in one column and nothing in the others."""
    place = RAW_COLUMNS.index(column)
    lines = [("b.csv" if k % 2 else "a.csv", k, "," * place + v + "," * (17 - place)) for k, v in enumerate(values)]
    return spark.createDataFrame([*lines, ("a.csv", 90, ""), ("a.csv", 91, ",".join(RAW_COLUMNS)), ("a.csv", 92, "1,2")], FEED_LINES_SCHEMA)


@pytest.mark.parametrize("column,values,expected", [
    ("VendorID", ["1", " -2 ", '" 3 "', ""], ("int", 0.25, 0, None, None)),
    ("VendorID", ["1", "2147483648", "3000000000"], ("bigint", 0.0, 2, "a.csv", 2)),
    ("VendorID", ["1", "2.5"], ("double", 0.0, 1, "b.csv", 1)),
    ("fare_amount", ["1", "99999999999999999999", "-2.50"], ("double", 0.0, 0, None, None)),
    ("fare_amount", ["1", "$2"], ("string", 0.0, 1, "b.csv", 1)),
    ("tpep_pickup_datetime", ["2020-02-29 23:59:59"], ("timestamp", 0.0, 0, None, None)),
    ("tpep_pickup_datetime", ["2020-02-29 23:59:59", "7"], ("string", 0.0, 1, "b.csv", 1)),
    ("store_and_fwd_flag", ["", ""], ("string", 1.0, 0, None, None)),
])
def test_inferred_types(spark, column, values, expected):
    found = {r.column_name: tuple(r)[2:] for r in inference.infer_feed_schema(_lines(spark, values, column)).collect()}
    assert len(found) == 18 and found[column] == expected


def test_inferred_types_without_records(spark):
    found = inference.infer_feed_schema(spark.createDataFrame([], FEED_LINES_SCHEMA)).collect()
    assert {tuple(r)[2:] for r in found} == {("string", None, 0, None, None)} and len(found) == 18


def test_numbered_lines_are_not_shuffled(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in "ab":
        (tmp_path / "in" / name).write_text("".join(f"{name}{k}\n" for k in range(2000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = csv_folder.numbered_lines(spark, [str(tmp_path / "in")], str(tmp_path / "work"))
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.where("line != concat(file_name, line_number - 1)").isEmpty() and found.count() == 4000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
