"""Commits publish tables together; a job that stops before committing changes nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ridelake.plans import pipeline as J
from ridelake.sources.lake import Change, Lake
from ridelake.sources.manifest import job_settings
from ridelake.sources.tables import read_table


@pytest.fixture
def lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="ridelake-lake-test-"), new=True)


def test_commit_publishes_all_changes_at_once(spark, lake):
    a = lake.write("a", spark.range(3))
    b = lake.write("b", spark.range(5))
    assert not lake.has_table("a")
    lake.commit({"a": a, "b": b})
    reopened = Lake(spark, lake.root)
    assert reopened.read("a").count() == 3 and reopened.read("b").count() == 5


def test_unpublished_writes_are_invisible(spark, lake):
    lake.commit({"a": lake.write("a", spark.range(3))})
    lake.write("a", spark.range(100))  # written, never committed: as if the job stopped here
    assert Lake(spark, lake.root).read("a").count() == 3


def test_append_and_keyed_replace(spark, lake):
    df = spark.range(10).withColumn("k", (F.col("id") % 3).cast("string"))
    lake.commit({"t": lake.write("t", df, key_column="k")})
    new = spark.range(100, 102).withColumn("k", F.lit("1"))
    lake.commit({"t": lake.write("t", new, key_column="k")})
    rows = sorted(r["id"] for r in lake.read("t").collect())
    assert rows == [0, 2, 3, 5, 6, 8, 9, 100, 101]
    lake.commit({"t": Change("replace_keys", [], None, keys=["0"])})
    assert sorted(r["id"] for r in lake.read("t").collect()) == [2, 5, 8, 100, 101]
    lake.commit({"t": Change("append", lake.write("t", spark.range(1)).segments)})
    assert lake.read("t").count() == 6


def test_second_writer_cannot_overwrite_a_commit(spark, lake):
    lake.commit({"a": lake.write("a", spark.range(1))})
    other = Lake(spark, lake.root)
    other.refresh()
    lake.commit({"a": lake.write("a", spark.range(2))})
    with pytest.raises(Exception):
        other.commit({"a": other.write("a", spark.range(3))})


@pytest.mark.slow
def test_landing_twice_lands_each_file_once(spark, data_root, lake):
    d = f"{data_root}/sf0.001"
    lake = J.bootstrap_lake(spark, tempfile.mkdtemp(prefix="ridelake-land-test-"), d)
    settings = job_settings(read_table(spark, d, "job_manifest"))
    lines = read_table(spark, d, "feed_lines")
    first = J.land_feeds(lake, lines, settings)
    counts = {r["source_file"]: r["count"] for r in lake.read(J.RAW).groupBy("source_file").count().collect()}
    assert first and J.land_feeds(lake, lines, settings) == []
    again = {r["source_file"]: r["count"] for r in lake.read(J.RAW).groupBy("source_file").count().collect()}
    assert counts == again
    log = lake.read(J.LOG).where("status = 'complete'").select("file_name").collect()
    assert set(first) <= {r["file_name"] for r in log}


@pytest.mark.slow
def test_incremental_clean_equals_rebuild(spark, data_root):
    d = f"{data_root}/sf0.001"
    settings = job_settings(read_table(spark, d, "job_manifest"))
    lines = read_table(spark, d, "feed_lines")
    inc = J.bootstrap_lake(spark, tempfile.mkdtemp(prefix="ridelake-inc-test-"), d)
    J.rebuild_clean_trips(inc, settings.years)
    J.land_feeds(inc, lines, settings)
    J.extend_clean_trips(inc, settings.years)
    assert J.extend_clean_trips(inc, settings.years) == []  # nothing new: nothing changes
    full = J.bootstrap_lake(spark, tempfile.mkdtemp(prefix="ridelake-full-test-"), d)
    J.land_feeds(full, lines, settings)
    J.rebuild_clean_trips(full, settings.years)
    a = sorted(map(tuple, inc.read(J.CLEAN).collect()), key=str)
    b = sorted(map(tuple, full.read(J.CLEAN).collect()), key=str)
    assert a == b
