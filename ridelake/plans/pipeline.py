"""The trip pipeline as jobs over a lake: land, clean, publish, stage, promote.

Every job reads the lake's current tables, writes its results into fresh
folders and publishes them with one commit, so a job that stops part way
leaves the lake as it was and can simply be run again. Steps of a full
refresh are recorded in the commit metadata under the run's time stamp, so
a rerun after a stop skips the steps that already committed.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators import promotion as P
from ridelake.operators import staging as S
from ridelake.operators.cleaning import filter_years, kept_trips
from ridelake.operators.compaction import lay_in_files
from ridelake.plans import insights
from ridelake.schemas import (
    CLEAN_COLUMNS,
    LANDED_SCHEMA,
    LANDING_LOG_SCHEMA,
    RAW_COLUMNS,
    SPEED_HISTORY_COLUMNS,
    SPEED_HISTORY_SCHEMA,
    SPEED_STAGING_SCHEMA,
    SPEED_SUMMARY_SCHEMA,
    TIP_HISTORY_COLUMNS,
    TIP_HISTORY_SCHEMA,
    TIP_STAGING_SCHEMA,
    TIP_SUMMARY_SCHEMA,
)
from ridelake.sources import csv_folder, feeds
from ridelake.sources.lake import Change, Lake, external_table, read_segments
from ridelake.sources.manifest import JobSettings
from ridelake.sources.sinks import save_table_guarded
from ridelake.sources.tables import read_table, table_path

RAW = "raw_trips"
LOG = "landing_log"
QUARANTINE = "quarantine"
KEPT = "kept_trips"
CLEAN = "clean_trips"
TIP_STAGING, SPEED_STAGING = "tip_staging", "speed_staging"
TIP_SUMMARY, SPEED_SUMMARY = "tip_summary", "speed_summary"
TIP_HISTORY, SPEED_HISTORY = "tip_history", "speed_history"
STAGING_ACCEPTED, STAGING_REJECTED = "checked_trips", "checked_trips_rejected"
# Keys of segments: rows landed by a stream, and staging rows already promoted.
STREAMED, DONE = "streamed", "promoted"

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _to_ntz(run_ts) -> dt.datetime:
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts)
    return run_ts.replace(microsecond=0, tzinfo=None)


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _history_schema(staging_schema: T.StructType, columns, key: str) -> T.StructType:
    by_name = {f.name: f for f in staging_schema.fields}
    return T.StructType(
        [T.StructField(key, T.StringType(), True)]
        + [T.StructField(c, by_name[c].dataType, True) for c in columns if c != key]
    )


# ------------------------------------------------------------------ bootstrap


def bootstrap_lake(spark: SparkSession, root: str, data_dir: str, hide_unfinished: bool = True) -> Lake:
    """A lake whose first commit points at the tables of ``data_dir`` (no copy).

    Raw rows of files that the landing log never marks 'complete' were left
    by stopped landings; they are hidden, so those files land again whole.
    ``hide_unfinished=False`` keeps them, for jobs that land no new file.
    """
    lake = Lake(spark, root, new=True)
    log = read_table(spark, data_dir, "landed_files")
    raw = read_table(spark, data_dir, "trip_records")
    complete = log.where(F.col("status") == "complete").select(F.col("file_name").alias("source_file"))
    partial = [
        r["source_file"]
        for r in raw.select("source_file").distinct().join(complete.distinct(), "source_file", "left_anti").collect()
    ] if hide_unfinished else []
    raw_change = external_table(spark, table_path(data_dir, "trip_records"), exclude_files=partial)
    raw_change.schema = LANDED_SCHEMA
    tip_staging = external_table(spark, table_path(data_dir, "tip_staging"))
    speed_staging = external_table(spark, table_path(data_dir, "speed_staging"))
    changes = {
        RAW: raw_change,
        LOG: external_table(spark, table_path(data_dir, "landed_files")),
        QUARANTINE: Change("replace", [], QUARANTINE_SCHEMA),
        TIP_STAGING: tip_staging,
        SPEED_STAGING: speed_staging,
        TIP_SUMMARY: external_table(spark, table_path(data_dir, "tip_summary")),
        SPEED_SUMMARY: external_table(spark, table_path(data_dir, "speed_summary")),
        TIP_HISTORY: Change(
            "replace", [], _history_schema(tip_staging.schema, TIP_HISTORY_COLUMNS, "TipPctgID")
        ),
        SPEED_HISTORY: Change(
            "replace", [], _history_schema(speed_staging.schema, SPEED_HISTORY_COLUMNS, "TripSpeedID")
        ),
    }
    lake.commit(changes, {"bootstrap": data_dir})
    return lake


def create_lake(spark: SparkSession, root: str, raw: DataFrame | None = None,
                landing_log: DataFrame | None = None) -> Lake:
    """A new lake with empty serving tables, optionally seeded with raw trips and a log."""
    lake = Lake(spark, root, new=True)
    changes = {
        RAW: Change("replace", [], LANDED_SCHEMA),
        LOG: Change("replace", [], LANDING_LOG_SCHEMA),
        QUARANTINE: Change("replace", [], QUARANTINE_SCHEMA),
        TIP_STAGING: Change("replace", [], TIP_STAGING_SCHEMA),
        SPEED_STAGING: Change("replace", [], SPEED_STAGING_SCHEMA),
        TIP_SUMMARY: Change("replace", [], TIP_SUMMARY_SCHEMA),
        SPEED_SUMMARY: Change("replace", [], SPEED_SUMMARY_SCHEMA),
        TIP_HISTORY: Change("replace", [], TIP_HISTORY_SCHEMA),
        SPEED_HISTORY: Change("replace", [], SPEED_HISTORY_SCHEMA),
    }
    lake.commit(changes)
    seeds = {}
    if raw is not None:
        seeds[RAW] = append_change(lake, RAW, raw)
    if landing_log is not None:
        seeds[LOG] = append_change(lake, LOG, landing_log)
    if seeds:
        lake.commit(seeds)
    return lake


# -------------------------------------------------------------------- landing


def land_feeds(lake: Lake, lines: DataFrame, settings: JobSettings, run_ts=None) -> list[str]:
    """Land the delivered files not yet landed; returns the landed file names.

    A 'started' row per file is logged first. Accepted records are appended
    to the raw trips, rejected lines to the quarantine and a 'complete' row
    with the landed line count to the log, all in one commit, so each file
    lands wholly or not at all; a stopped run is redone by running again.
    Of files that a stream has begun, only the lines still missing are landed.
    """
    spark = lake.spark
    when = _to_ntz(run_ts or dt.datetime.now(dt.UTC))
    to_land = feeds.files_to_land(lines, lake.read(LOG), settings.base_file_name, settings.months)
    files = sorted(r["file_name"] for r in to_land.collect())
    if not files:
        return []
    started = spark.createDataFrame([(f, when, "started", None) for f in files], LANDING_LOG_SCHEMA)
    lake.commit({LOG: append_change(lake, LOG, started)})

    chosen = spark.createDataFrame([(f,) for f in files], "file_name string")
    missing = without_streamed_lines(lake, feeds.lines_to_land(lines, chosen))
    changes = write_landing(lake, feeds.parse_feed_lines(missing))
    streamed = [x for x in lake.segments(RAW) if x.get("key") == STREAMED]
    changes[LOG] = _log_complete(lake, chosen, when, streamed + changes[RAW].segments)
    lake.commit(changes, {"last_landing": files})
    return files


def land_csv_folder(lake: Lake, folder: str, settings: JobSettings, run_ts=None) -> list[str]:
    """Land the CSV files of ``folder`` that fit the settings and are not yet landed; returns their names."""
    delivered = csv_folder.file_names(lake.spark, folder)
    to_land = feeds.files_to_land(delivered, lake.read(LOG), settings.base_file_name, settings.months)
    files = sorted(r["file_name"] for r in to_land.collect())
    if not files:
        return []
    lines = csv_folder.numbered_lines(lake.spark, [f"{folder}/{f}" for f in files], lake.new_path("csv_lines"))
    return land_feeds(lake, lines, settings, run_ts)


def write_landing(lake: Lake, parsed: DataFrame, key: str | None = None) -> dict[str, Change]:
    """Write parsed lines as new raw and quarantine segments, to be published by a commit.

    One pass over the lines writes records and rejected lines side by side,
    split by kind; the two halves become raw and quarantine segments.
    """
    landing = parsed.where(F.col("kind").isin("record", "rejected")).select(
        *RAW_COLUMNS,
        F.col("file_name").alias("source_file"),
        "line_number",
        "reason",
        "kind",
    )
    written = lake.write(RAW, landing, key_column="kind", rebalance=False)
    path_of = {seg["key"]: seg["path"] for seg in written.segments}

    def half(kind):
        return [{"path": path_of[kind], **({"key": key} if key else {})}] if kind in path_of else []

    return {RAW: Change("append", half("record")), QUARANTINE: Change("append", half("rejected"))}


def without_streamed_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Lines that no stream has landed yet, neither as a record nor in the quarantine."""
    for table in (RAW, QUARANTINE):
        if any(x.get("key") == STREAMED for x in lake.segments(table)):
            landed = lake.read(table, keys=[STREAMED]).select(F.col("source_file").alias("file_name"), "line_number")
            lines = lines.join(landed, ["file_name", "line_number"], "left_anti")
    return lines


def _log_complete(lake: Lake, files: DataFrame, when: dt.datetime, segments: list[dict]) -> Change:
    """A 'complete' row in the landing log per file, with its record lines in ``segments``."""
    counts = read_segments(lake.spark, segments, LANDED_SCHEMA).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count")
    )
    complete = files.join(counts, files.file_name == counts.source_file, "left").select(
        "file_name",
        F.lit(when).cast("timestamp_ntz").alias("landed_at"),
        F.lit("complete").alias("status"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
    )
    return append_change(lake, LOG, complete)


def replace_corrected_files(lake: Lake, lines: DataFrame, years, run_ts=None) -> list[str]:
    """Replace landed files that are delivered again, and bring the clean trips in line; returns their names.

    The old rows of these files are hidden and the new ones added; kept and
    clean trips are recomputed for the pickup dates that either delivery
    touches. One commit publishes it all. Files never landed are left alone.
    """
    extend_clean_trips(lake, years)
    complete = lake.read(LOG).where("status = 'complete'").select("file_name")
    corrected = lines.select("file_name").distinct().join(complete, "file_name", "left_semi")
    files = sorted(r["file_name"] for r in corrected.collect())
    if not files:
        return []
    chosen = lake.spark.createDataFrame([(f,) for f in files], "file_name string")
    new = write_landing(lake, feeds.parse_feed_lines(feeds.lines_to_land(lines, chosen)))
    changes = {LOG: _log_complete(lake, chosen, _to_ntz(run_ts or dt.datetime.now(dt.UTC)), new[RAW].segments)}
    for table in (RAW, QUARANTINE):
        old = [x | {"exclude_files": sorted({*x.get("exclude_files", []), *files})} for x in lake.segments(table)]
        changes[table] = Change("replace", old + new[table].segments)

    old_rows = lake.read(RAW).where(F.col("source_file").isin(*files))
    touched = old_rows.unionByName(read_segments(lake.spark, new[RAW].segments, LANDED_SCHEMA))
    pickup_date = F.to_date("tpep_pickup_datetime")
    found = filter_years(touched, years).select(pickup_date.alias("d")).distinct().collect()
    dates = sorted(r["d"] for r in found)
    rows = read_segments(lake.spark, changes[RAW].segments, LANDED_SCHEMA).where(on_dates(dates))
    kept = kept_trips(rows, years)
    kept_change = lake.write(KEPT, kept, key_column="trip_date")
    keys = [str(x) for x in dates]
    changes[KEPT] = Change("replace_keys", kept_change.segments, kept.schema, keys=keys)
    changes[CLEAN] = _clean_view(kept_change.segments, kept.schema, "replace_keys", keys)
    lake.commit(changes, {"clean_raw_segments": sorted(x["path"] for x in changes[RAW].segments)})
    return files


def on_dates(dates: list[dt.date]) -> Column:
    """Pickup on one of ``dates``; the range from the first to the last lets the scan skip other files."""
    if not dates:
        return F.lit(False)
    pickup, day = F.col("tpep_pickup_datetime"), dt.timedelta(days=1)
    first, after = (F.lit(x).cast("timestamp_ntz") for x in (min(dates), max(dates) + day))
    return (pickup >= first) & (pickup < after) & F.to_date(pickup).isin(*dates)


def append_change(lake: Lake, name: str, df: DataFrame) -> Change:
    """Write ``df`` as a new segment of table ``name``, to be published by a commit.

    Rows are shaped to the table's schema; columns the rows lack are NULL.
    """
    if lake.has_table(name):
        schema = lake.schema(name)
        df = df.select(
            *[
                (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )
    ch = lake.write(name, df)
    return Change("append", ch.segments, None if lake.has_table(name) else df.schema)


def compact_raw_trips(lake: Lake, files: int = 6) -> None:
    """Rewrite the raw trips into ``files`` even files, ordered so that filters on pickup time and zone skip most data.

    The new files take the place of the old in one commit, after they are
    written; a job that stops before leaves the table as it was. Rows that a
    stream landed stay apart, as a later landing looks for them. Rows that the
    clean trips have yet to take in are left for the next compaction.
    """
    taken_in = set(lake.meta("clean_raw_segments", []))
    waiting = [x for x in lake.segments(RAW) if lake.has_table(KEPT) and x["path"] not in taken_in]
    segments = [x for x in lake.segments(RAW) if x not in waiting]
    compacted = []
    for key in sorted({x.get("key", "") for x in segments}):
        old = read_segments(lake.spark, [x for x in segments if x.get("key", "") == key], lake.schema(RAW))
        parts = lay_in_files(old, ["tpep_pickup_datetime", "PULocationID"], files)
        with ThreadPoolExecutor(files) as pool:
            written = list(pool.map(lambda part: lake.write(RAW, part), parts))
        compacted += [x | ({"key": key} if key else {}) for change in written for x in change.segments]
    meta = {"clean_raw_segments": sorted(x["path"] for x in compacted)} if lake.has_table(KEPT) else {}
    lake.commit({RAW: Change("replace", compacted + waiting)}, meta)


# ------------------------------------------------------------------- cleaning


def _clean_view(segments, schema, mode="replace", keys=()) -> Change:
    """Clean trips as the valid rows of the kept-trip segments (no second copy)."""
    return Change(mode, segments, schema, keys=list(keys), where="is_valid", columns=CLEAN_COLUMNS)


def rebuild_clean_trips(lake: Lake, years, key_mode: str = "columns") -> None:
    """Recompute kept (and so clean) trips from all raw trips and publish them.

    Kept trips are stored per pickup date; clean trips are the valid rows of
    the same segments.
    """
    raw_segments = lake.segments(RAW)
    kept = kept_trips(lake.read(RAW), years, key_mode)
    kept_change = lake.write(KEPT, kept, key_column="trip_date")
    lake.commit(
        {
            KEPT: Change("replace", kept_change.segments, kept.schema),
            CLEAN: _clean_view(kept_change.segments, kept.schema),
        },
        {"clean_raw_segments": [s["path"] for s in raw_segments], "clean_years": list(years)},
    )


def extend_clean_trips(lake: Lake, years) -> list[str]:
    """Merge raw segments landed since the last clean run into kept and clean trips.

    Only the new raw rows and the kept trips of the pickup dates they touch
    are read; those dates' partitions are then replaced. A trip whose copies
    sit in old and new files keeps the copy first in the kept-copy order, so
    the result equals a rebuild from all raw rows. Returns the replaced dates.
    Another list of years than last time needs a rebuild.
    """
    if not lake.has_table(KEPT) or lake.meta("clean_years", list(years)) != list(years):
        rebuild_clean_trips(lake, years)
        return ["*"]
    processed = set(lake.meta("clean_raw_segments", []))
    new_segments = [s for s in lake.segments(RAW) if s["path"] not in processed]
    if not new_segments:
        return []
    new_rows = read_segments(lake.spark, new_segments, lake.schema(RAW))
    meta = {"clean_raw_segments": sorted(processed | {s["path"] for s in new_segments})}
    return merge_new_rows(lake, new_rows, years, meta)


def merge_new_rows(lake: Lake, new_rows: DataFrame, years, meta: dict) -> list[str]:
    """Fold new raw rows into kept and clean trips.

    The affected pickup dates are collected (at most one value per calendar
    day), their kept trips are re-deduplicated together with the new rows,
    and the dates' partitions of both tables are replaced in one commit
    together with ``meta``.
    """
    new_kept = kept_trips(new_rows, years).persist()
    try:
        dates = sorted(str(r["trip_date"]) for r in new_kept.select("trip_date").distinct().collect())
        if not dates:
            lake.commit({}, meta)
            return []
        old_kept = lake.read(KEPT, keys=dates)
        merged_raw = old_kept.select(*RAW_COLUMNS).unionByName(new_kept.select(*RAW_COLUMNS))
        merged = kept_trips(merged_raw, years)
        kept_change = lake.write(KEPT, merged, key_column="trip_date")
    finally:
        new_kept.unpersist()
    lake.commit(
        {
            KEPT: Change("replace_keys", kept_change.segments, merged.schema, keys=dates),
            CLEAN: _clean_view(kept_change.segments, merged.schema, "replace_keys", dates),
        },
        meta,
    )
    return dates


# ------------------------------------------------------------------- insights


def publish_insight(clean: DataFrame, kind: str, settings: JobSettings, table_name: str | None = None,
                    materialized: bool = True) -> DataFrame:
    """Compute an insight over ``clean`` and save it as the configured catalog table."""
    if kind == "tip":
        result = insights.top_tip_trips(clean, settings.years, materialized)
        name = settings.tip_insight_table if table_name is None else table_name
    else:
        result = insights.top_speed_trips(clean, settings.years, materialized)
        name = settings.speed_insight_table if table_name is None else table_name
    save_table_guarded(result, name, settings.db_table_format, settings.db_table_mode)
    return clean.sparkSession.table(name)


def stage_insight(lake: Lake, insight: DataFrame, kind: str, run_ts,
                  source: str = S.EXPORT_SOURCE, meta: dict | None = None) -> DataFrame:
    """Append accepted staged rows to the staging table, in one commit with ``meta``; returns the rejected rows."""
    if kind == "tip":
        staged, table = S.stage_tip_insight(insight, run_ts, source), TIP_STAGING
    else:
        staged, table = S.stage_speed_insight(insight, run_ts, source), SPEED_STAGING
    staged = staged.persist()
    try:
        change = append_change(lake, table, S.accepted_rows(staged))
        rejected_change = lake.write(f"{table}_rejected", S.rejected_rows(staged))
        lake.commit(
            {
                table: change,
                f"{table}_rejected": Change(
                    "append", rejected_change.segments, rejected_change.schema
                ),
            },
            meta,
        )
    finally:
        staged.unpersist()
    return read_segments(lake.spark, rejected_change.segments, rejected_change.schema)


def load_checked_trips(lake: Lake, raw: DataFrame) -> DataFrame:
    """Load the raw rows that the staging definition accepts and keep the others with their reasons.

    Both tables are written in one pass and published together; returns all
    rows as loaded.
    """
    checked = S.enforce_staging_schema(raw)
    written = lake.write(STAGING_ACCEPTED, checked, key_column="accepted", rebalance=False)
    tables = {STAGING_ACCEPTED: "true", STAGING_REJECTED: "false"}
    lake.commit(
        {
            name: Change("append", [{"path": x["path"]} for x in written.segments if x["key"] == accepted], checked.schema)
            for name, accepted in tables.items()
        }
    )
    return read_segments(lake.spark, written.segments, checked.schema)


def promote(lake: Lake, kind: str, run_ts, meta: dict | None = None) -> bool:
    """Promote pending staging rows: upsert summary, append history, flag rows.

    The three tables and ``meta`` are published in one commit. Returns False (and
    changes nothing) when no row is pending. Segments of rows promoted before
    are neither read nor written again.
    """
    k = P.TIP if kind == "tip" else P.SPEED
    staging_t, summary_t, history_t = (
        (TIP_STAGING, TIP_SUMMARY, TIP_HISTORY) if kind == "tip"
        else (SPEED_STAGING, SPEED_SUMMARY, SPEED_HISTORY)
    )
    promoted = [x for x in lake.segments(staging_t) if x.get("key") == DONE]
    unpromoted = [x for x in lake.segments(staging_t) if x.get("key") != DONE]
    staging = read_segments(lake.spark, unpromoted, lake.schema(staging_t))
    if P.pending_rows(staging).isEmpty():
        return False
    summary = lake.read(summary_t)
    new_summary = lake.write(summary_t, P.upsert_summary(staging, summary, k, run_ts))
    history = append_change(lake, history_t, P.history_rows(staging, k, run_ts))
    flagged = lake.write(staging_t, P.mark_processed(staging))
    new_staging = Change("replace", promoted + [x | {"key": DONE} for x in flagged.segments], flagged.schema)
    lake.commit({summary_t: new_summary, history_t: history, staging_t: new_staging}, meta)
    return True


# --------------------------------------------------------------- full refresh


def refresh_serving_tables(lake: Lake, lines: DataFrame, settings: JobSettings, run_ts,
                           database: str | None = None) -> DataFrame:
    """Land, clean, publish, stage and promote for one run time; returns the tip summary.

    Each step is recorded under the run time, staging and promotion in the
    commit of their data, so a rerun after a stop resumes at the first step
    that did not commit and repeats none. Landing and cleaning find nothing
    left to do when they run again.
    Insight tables go to ``database`` when given, else the current one.
    """
    run_key = f"refresh:{_to_ntz(run_ts).isoformat()}"

    def done(step):
        return step in lake.meta(run_key, [])

    def marked(step):
        return {run_key: lake.meta(run_key, []) + [step]}

    def mark(step):
        lake.commit({}, marked(step))

    if not done("land"):
        land_feeds(lake, lines, settings, run_ts)
        mark("land")
    if not done("clean"):
        extend_clean_trips(lake, settings.years)
        mark("clean")
    clean = lake.read(CLEAN)
    for kind in ("tip", "speed"):
        if not done(f"stage_{kind}"):
            name = settings.tip_insight_table if kind == "tip" else settings.speed_insight_table
            insight = publish_insight(clean, kind, settings, f"{database}.{name}" if database else None)
            stage_insight(lake, insight, kind, run_ts, meta=marked(f"stage_{kind}"))
    for kind in ("tip", "speed"):
        if not done(f"promote_{kind}"):
            if not promote(lake, kind, run_ts, marked(f"promote_{kind}")):
                mark(f"promote_{kind}")
    return lake.read(TIP_SUMMARY)
