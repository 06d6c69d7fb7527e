"""Each query with SQL that states its result matches that SQL in DuckDB."""

import pytest

from ridelake.oracle import ORACLE_SQL
from ridelake.plans import queries as Q
from tests.frames import diff, duck_connection, duck_rows, spark_rows

TABLES = [
    "trip_records", "feed_lines", "landed_files", "tip_staging", "speed_staging",
    "tip_summary", "speed_summary", "lookup_requests", "job_manifest",
]
# Queries whose outputs carry a run stamp that SQL fixes to the same value.
JOB_QUERIES = {"promote_tip_staging", "promote_speed_staging", "append_tip_details",
               "append_speed_details", "publish_tip_insight", "publish_speed_insight",
               "clean_trips", "mark_tip_processed", "mark_speed_processed"}

# Compared inside DuckDB: too many rows to bring into Python.
LARGE_RESULTS = {"zone_hour_demand"}


def _cases():
    for name in sorted(ORACLE_SQL):
        for folder in ("sf0.01", "odd"):
            marks = [pytest.mark.slow] if name in JOB_QUERIES else []
            yield pytest.param(name, folder, id=f"{name}-{folder}", marks=marks)


def _data_dir(data_root, folder):
    if folder == "odd":
        import os

        return os.path.join(os.path.dirname(data_root), "odd") if not os.path.isdir(
            os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    return f"{data_root}/{folder}"


@pytest.mark.parametrize("name,folder", list(_cases()))
def test_query_matches_sql(spark, data_root, name, folder):
    d = _data_dir(data_root, folder)
    df = getattr(Q, name)(spark, d)
    con = duck_connection(d, TABLES)
    if name in LARGE_RESULTS:
        con.register("got", df.toArrow())
        want = ORACLE_SQL[name]
        differing = con.sql(f"(FROM got EXCEPT ALL ({want})) UNION ALL (({want}) EXCEPT ALL FROM got)")
        assert not differing.limit(1).fetchall()
        return
    got = spark_rows(df)
    want = duck_rows(con, ORACLE_SQL[name], df.columns)
    assert not diff(got, want), diff(got, want)
