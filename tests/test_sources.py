"""Sources: CSV feed files, the manifest as JSON, lineage cuts."""

import datetime as dt
import os
import subprocess
import sys
import tempfile
from pathlib import Path

from ridelake.operators import cleaning as C
from ridelake.schemas import FEED_HEADER
from ridelake.sources.manifest import job_settings, read_job_manifest, read_manifest_json
from ridelake.sources.sinks import read_csv_feed
from tests.edge_rows import edge_raw


def test_csv_feed_files(spark):
    folder = tempfile.mkdtemp(prefix="ridelake-csv-test-")
    # Made-up feed file for the test.
    lines = [FEED_HEADER,
             "2,2020-01-26 07:43:21,2020-01-26 07:47:23,1,1.19,1,N,161,60,2,8.00,0.50,0.50,0.00,0.00,0.30,11.80,2.50",
             "1,2020-01-27 08:00:00,2020-01-27 08:10:00,2,3.5,1,N,1,2,1,12.0,0.5,0.5,2.0,0,0.3,15.3,"]
    with open(os.path.join(folder, "trips_2020-01-0001.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = read_csv_feed(spark, folder).orderBy("tpep_pickup_datetime").collect()
    assert len(rows) == 2
    assert rows[0]["tpep_pickup_datetime"] == dt.datetime(2020, 1, 26, 7, 43, 21)
    assert rows[1]["congestion_surcharge"] is None
    assert rows[0]["source_file"] == "trips_2020-01-0001.csv"


def test_manifest_json_with_single_quotes(spark):
    folder = tempfile.mkdtemp(prefix="ridelake-manifest-test-")
    # Made-up configuration for the test.
    text = """{'manifest_name': 'h1', 'base_url': 'https://example.invalid/', 'base_file_name': 'trips_2020-',
      'month_identifier_lst': ['01', '02'], 'local_path': '/landing/', 'mount_base_path': '/lake',
      'db_table_format': 'parquet', 'db_table_mode': 'overwrite', 'var_trip_year_lst': [2020],
      'tip_insight_table': 't1', 'tip_staging_table': 't2', 'speed_insight_table': 't3',
      'speed_staging_table': 't4'}"""
    path = os.path.join(folder, "manifest.json")
    with open(path, "w") as fh:
        fh.write(text)
    manifest = read_manifest_json(spark, path)
    s = job_settings(manifest, "h1")
    assert s.months == ("01", "02") and s.years == (2020,)
    rows = read_job_manifest(manifest, "h1").collect()
    assert [r["file_prefix"] for r in rows] == ["trips_2020-01", "trips_2020-02"]
    assert read_job_manifest(manifest, "nope").count() == 0


def test_checkpointed_cleaning_matches(spark):
    raw = edge_raw(spark)
    a = sorted(map(tuple, C.clean_trips(raw, [2020]).collect()), key=str)
    b = sorted(map(tuple, C.clean_trips(raw, [2020], checkpoint=True).collect()), key=str)
    assert a == b


def test_local_session_without_checkpoint_setting_chooses_a_folder(tmp_path):
    """A local session without spark.checkpoint.dir still gets one stable work folder.

    The session runs in a child process whose configuration folder is empty,
    so no default file supplies the setting.
    """
    script = tmp_path / "probe.py"
    script.write_text(
        "import sys\n"
        f"sys.path.insert(0, {str(Path(__file__).resolve().parents[1])!r})\n"
        "from pyspark.sql import SparkSession\n"
        "from ridelake.session import checkpoint_root, fresh_work_folder\n"
        "spark = (SparkSession.builder.master('local[1]')\n"
        "         .config('spark.ui.enabled', 'false').getOrCreate())\n"
        "assert not spark.conf.get('spark.checkpoint.dir', None)\n"
        "first = checkpoint_root(spark)\n"
        "assert checkpoint_root(spark) == first\n"
        "assert fresh_work_folder(spark, 'probe').startswith(first + '/ridelake/probe-')\n"
        "print('ROOT=' + first)\n"
        "spark.stop()\n"
    )
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir))
    out = subprocess.run([sys.executable, str(script)], capture_output=True, text=True, timeout=300, env=env)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "ROOT=" in out.stdout
