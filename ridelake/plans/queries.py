"""Named queries over a data folder: each takes ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<table>.parquet``. Pure queries
return a lazy DataFrame. Queries that stand for a job with side effects
(landing, cleaning, publishing, staging, promotion, streaming) run the job
against a fresh lake under the session's checkpoint folder, seeded from
``data_dir`` without copying it, and return what the job published, read
back from storage.

Jobs need a run time for their audit stamps; these queries use
``QUERY_RUN_TS`` so that their results are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import metrics as M
from ridelake.functions import rules as R
from ridelake.operators import cleaning as C
from ridelake.operators import disturbances, fleet, forecast, history, reports, suspects
from ridelake.operators import lookups as L
from ridelake.operators import promotion as P
from ridelake.operators import staging as S
from ridelake.plans import insights
from ridelake.plans import pipeline as J
from ridelake.schemas import (
    FEED_LINES_SCHEMA,
    KEY_COLUMNS,
    LANDED_SCHEMA,
    RAW_COLUMNS,
    RAW_WITH_SOURCE_SCHEMA,
    SPEED_STAGING_COLUMNS,
    TIP_STAGING_COLUMNS,
)
from ridelake.session import cut_lineage, fresh_work_folder
from ridelake.sources import inference
from ridelake.sources.lake import Lake, read_segments
from ridelake.sources.manifest import DEFAULT_MANIFEST, job_settings, read_job_manifest
from ridelake.sources.tables import read_table, table_path
from ridelake.streaming import demand_stream, feed_stream, winners_stream

# Run time stamped by the job queries.
QUERY_RUN_TS = dt.datetime(2020, 7, 1, 0, 0, 0)


def _raw(spark, d):
    return read_table(spark, d, "trip_records")


def _settings(spark, d, name=DEFAULT_MANIFEST):
    return job_settings(read_table(spark, d, "job_manifest"), name)


def _years(spark, d):
    return list(_settings(spark, d).years)


def _clean(spark, d):
    return C.clean_trips(_raw(spark, d), _years(spark, d))


def _lake(spark, d, label):
    return J.bootstrap_lake(spark, fresh_work_folder(spark, label), d)


def _fresh_database(spark, label):
    """A new catalog database stored in a fresh work folder, for published tables."""
    folder = fresh_work_folder(spark, label)
    name = "ridelake_" + folder.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}/warehouse'")
    return name


# ----------------------------------------------------------- scalar columns


def trip_key(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d).select(
        "VendorID", M.PICKUP, M.DROPOFF, "PULocationID", "DOLocationID",
        M.trip_key().alias("trip_identifier"),
    )


def trip_date(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d).select(M.PICKUP, M.trip_date().alias("trip_date"))


def calendar_parts(spark: SparkSession, d: str) -> DataFrame:
    cal = M.calendar_parts()
    return _raw(spark, d).select(M.PICKUP, *[v.alias(k) for k, v in cal.items()])


def tip_percentage(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d).select("tip_amount", "total_amount", M.tip_percentage().alias("tip_percentage"))


def duration_seconds(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d).select(
        M.PICKUP, M.DROPOFF, M.duration_seconds().alias("trip_duration_in_seconds")
    )


def duration_hours(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d).select(M.PICKUP, M.DROPOFF, M.duration_hours().alias("trip_duration_in_hour"))


def trip_speed(spark: SparkSession, d: str) -> DataFrame:
    return (
        _raw(spark, d)
        .select("trip_distance", M.duration_hours().alias("trip_duration_in_hour"))
        .withColumn("trip_speed", M.trip_speed())
    )


def summary_keys(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "speed_staging").select(
        "trip_year", "trip_quarter", "trip_month", "trip_day_of_month", "trip_hour_of_day",
        M.tip_summary_key().alias("TipPctgID"),
        M.speed_summary_key().alias("TripSpeedID"),
    )


def round_to_int(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "speed_summary").select(
        "TripSpeedID", "max_trip_speed", M.round_to_int("max_trip_speed").alias("maxSpeed")
    )


def one_based_hour(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "speed_summary").select(
        "TripSpeedID", "trip_hour_of_day", M.one_based_hour().alias("hour")
    )


# ------------------------------------------------------------ trip cleaning


def normalize_trips(spark: SparkSession, d: str) -> DataFrame:
    return C.normalize_trips(_raw(spark, d))


def filter_years(spark: SparkSession, d: str) -> DataFrame:
    return C.filter_years(_raw(spark, d), _years(spark, d))


def _rule_filter(spark, d, name):
    return _raw(spark, d).where(R.rule_columns()[name])


def filter_min_duration(spark: SparkSession, d: str) -> DataFrame:
    with_hours = _raw(spark, d).withColumn("trip_duration_in_hour", M.duration_hours())
    return with_hours.where(R.rule_columns()["min_duration"])


def filter_fare_nonnegative(spark: SparkSession, d: str) -> DataFrame:
    return _rule_filter(spark, d, "fare_nonnegative")


def filter_fare_above_tip(spark: SparkSession, d: str) -> DataFrame:
    return _rule_filter(spark, d, "fare_above_tip")


def filter_positive_distance(spark: SparkSession, d: str) -> DataFrame:
    return _rule_filter(spark, d, "positive_distance")


def filter_distinct_zones(spark: SparkSession, d: str) -> DataFrame:
    return _rule_filter(spark, d, "distinct_zones")


def filter_payment_types(spark: SparkSession, d: str) -> DataFrame:
    return _rule_filter(spark, d, "payment_type")


def valid_trips(spark: SparkSession, d: str) -> DataFrame:
    return C.valid_trips(_raw(spark, d).select(*RAW_COLUMNS))


def dedup_trips(spark: SparkSession, d: str) -> DataFrame:
    return C.dedup_trips(_raw(spark, d))


def dedup_trips_concat_key(spark: SparkSession, d: str) -> DataFrame:
    return C.dedup_trips(_raw(spark, d), key_mode="concat")


def enforce_staging_schema(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows loaded for staging, or kept aside with the reasons why not."""
    lake = Lake(spark, fresh_work_folder(spark, "checked-trips"), new=True)
    return J.load_checked_trips(lake, _raw(spark, d))


# ----------------------------------------------------------------- insights


def window_max_tip(spark: SparkSession, d: str) -> DataFrame:
    return insights.window_max_tip(cut_lineage(_clean(spark, d)), _years(spark, d))


def window_max_speed(spark: SparkSession, d: str) -> DataFrame:
    return insights.window_max_speed(cut_lineage(_clean(spark, d)), _years(spark, d))


def top_tip_trips(spark: SparkSession, d: str) -> DataFrame:
    years = _years(spark, d)
    return insights.top_tip_trips(C.clean_trips(_raw(spark, d), years), years, materialized=False)


def top_speed_trips(spark: SparkSession, d: str) -> DataFrame:
    years = _years(spark, d)
    return insights.top_speed_trips(C.clean_trips(_raw(spark, d), years), years, materialized=False)


def _publish(spark, d, kind):
    settings = _settings(spark, d)
    table = settings.tip_insight_table if kind == "tip" else settings.speed_insight_table
    db = _fresh_database(spark, f"publish-{kind}")
    return J.publish_insight(_clean(spark, d), kind, settings, f"{db}.{table}", materialized=False)


def publish_tip_insight(spark: SparkSession, d: str) -> DataFrame:
    return _publish(spark, d, "tip")


def publish_speed_insight(spark: SparkSession, d: str) -> DataFrame:
    return _publish(spark, d, "speed")


def guarded_table_save(spark: SparkSession, d: str) -> DataFrame:
    return publish_tip_insight(spark, d)


# ------------------------------------------------------------------ reports


def rejected_trip_reasons(spark: SparkSession, d: str) -> DataFrame:
    return reports.rejected_trip_reasons(_raw(spark, d), _years(spark, d))


def validity_by_month(spark: SparkSession, d: str) -> DataFrame:
    return reports.validity_by_month(_raw(spark, d), _years(spark, d))


def duplicate_trip_report(spark: SparkSession, d: str) -> DataFrame:
    return reports.duplicate_trip_report(_raw(spark, d))


def shared_trips_between_files(spark: SparkSession, d: str) -> DataFrame:
    """How many trips of each monthly file an earlier file had already delivered, to find overlapping deliveries."""
    return reports.shared_trips_between_files(_raw(spark, d))


def late_rows_by_file(spark: SparkSession, d: str) -> DataFrame:
    return reports.late_rows_by_file(_raw(spark, d))


def rejected_lines_by_file(spark: SparkSession, d: str) -> DataFrame:
    return reports.rejected_lines_by_file(read_table(spark, d, "feed_lines"))


def approx_distinct_trips_by_month(spark: SparkSession, d: str) -> DataFrame:
    return reports.approx_distinct_trips_by_month(_raw(spark, d))


# ------------------------------------------------------------------ staging


def _tip_insight(spark, d):
    return insights.top_tip_trips(_clean(spark, d), _years(spark, d), materialized=False)


def _speed_insight(spark, d):
    return insights.top_speed_trips(_clean(spark, d), _years(spark, d), materialized=False)


def audit_columns(spark: SparkSession, d: str) -> DataFrame:
    return S.audit_columns(_tip_insight(spark, d), QUERY_RUN_TS, S.EXPORT_SOURCE)


def fill_nulls(spark: SparkSession, d: str) -> DataFrame:
    return S.fill_nulls(read_table(spark, d, "speed_staging"))


def _stage(spark, d, kind):
    lake = _lake(spark, d, f"stage-{kind}")
    table = J.TIP_STAGING if kind == "tip" else J.SPEED_STAGING
    before = {s["path"] for s in lake.segments(table)}
    insight = _tip_insight(spark, d) if kind == "tip" else _speed_insight(spark, d)
    J.stage_insight(lake, insight, kind, QUERY_RUN_TS)
    added = [s for s in lake.segments(table) if s["path"] not in before]
    cols = TIP_STAGING_COLUMNS if kind == "tip" else SPEED_STAGING_COLUMNS
    return read_segments(spark, added, lake.schema(table)).select(*cols)


def stage_tip_insight(spark: SparkSession, d: str) -> DataFrame:
    return _stage(spark, d, "tip")


def stage_speed_insight(spark: SparkSession, d: str) -> DataFrame:
    return _stage(spark, d, "speed")


# ---------------------------------------------------------------- promotion


def pending_tip_rows(spark: SparkSession, d: str) -> DataFrame:
    return P.pending_rows(read_table(spark, d, "tip_staging"))


def pending_speed_rows(spark: SparkSession, d: str) -> DataFrame:
    return P.pending_rows(read_table(spark, d, "speed_staging"))


def distinct_tip_summary(spark: SparkSession, d: str) -> DataFrame:
    return P.distinct_summary(read_table(spark, d, "tip_staging"), P.TIP)


def distinct_speed_summary(spark: SparkSession, d: str) -> DataFrame:
    return P.distinct_summary(read_table(spark, d, "speed_staging"), P.SPEED)


def duplicate_summary_keys(spark: SparkSession, d: str) -> DataFrame:
    return P.duplicate_summary_keys(read_table(spark, d, "tip_staging"), read_table(spark, d, "speed_staging"))


def upsert_tip_summary(spark: SparkSession, d: str) -> DataFrame:
    return P.upsert_summary(
        read_table(spark, d, "tip_staging"), read_table(spark, d, "tip_summary"), P.TIP, QUERY_RUN_TS
    )


def upsert_speed_summary(spark: SparkSession, d: str) -> DataFrame:
    return P.upsert_summary(
        read_table(spark, d, "speed_staging"), read_table(spark, d, "speed_summary"), P.SPEED, QUERY_RUN_TS
    )


def _append_details(spark, d, kind):
    k = P.TIP if kind == "tip" else P.SPEED
    lake = _lake(spark, d, f"details-{kind}")
    staging_t, history_t = (J.TIP_STAGING, J.TIP_HISTORY) if kind == "tip" else (J.SPEED_STAGING, J.SPEED_HISTORY)
    change = J.append_change(lake, history_t, P.history_rows(lake.read(staging_t), k, QUERY_RUN_TS))
    lake.commit({history_t: change})
    return lake.read(history_t)


def append_tip_details(spark: SparkSession, d: str) -> DataFrame:
    return _append_details(spark, d, "tip")


def append_speed_details(spark: SparkSession, d: str) -> DataFrame:
    return _append_details(spark, d, "speed")


def _mark(spark, d, kind):
    lake = _lake(spark, d, f"mark-{kind}")
    table = J.TIP_STAGING if kind == "tip" else J.SPEED_STAGING
    lake.commit({table: lake.write(table, P.mark_processed(lake.read(table)))})
    return lake.read(table)


def mark_tip_processed(spark: SparkSession, d: str) -> DataFrame:
    return _mark(spark, d, "tip")


def mark_speed_processed(spark: SparkSession, d: str) -> DataFrame:
    return _mark(spark, d, "speed")


def _promote(spark, d, kind):
    lake = _lake(spark, d, f"promote-{kind}")
    J.promote(lake, kind, QUERY_RUN_TS)
    return lake.read(J.TIP_SUMMARY if kind == "tip" else J.SPEED_SUMMARY)


def promote_tip_staging(spark: SparkSession, d: str) -> DataFrame:
    return _promote(spark, d, "tip")


def promote_speed_staging(spark: SparkSession, d: str) -> DataFrame:
    return _promote(spark, d, "speed")


# ------------------------------------------------------------------ lookups


def nest_tips_by_year(spark: SparkSession, d: str) -> DataFrame:
    return L.nest_tips_by_year(read_table(spark, d, "tip_summary"))


def nest_speeds_by_day(spark: SparkSession, d: str) -> DataFrame:
    return L.nest_speeds_by_day(read_table(spark, d, "speed_summary"))


def response_json(spark: SparkSession, d: str) -> DataFrame:
    return L.response_json(read_table(spark, d, "speed_summary"))


def sort_speeds_by_hour(spark: SparkSession, d: str) -> DataFrame:
    return L.sort_speeds_by_hour(read_table(spark, d, "speed_summary"))


def rename_for_response(spark: SparkSession, d: str) -> DataFrame:
    return L.rename_for_response(read_table(spark, d, "tip_summary"), read_table(spark, d, "speed_summary"))


def max_tip_lookup(spark: SparkSession, d: str) -> DataFrame:
    return L.max_tip_lookup(spark, read_table(spark, d, "tip_summary"), "2020", "1")


def max_speed_lookup(spark: SparkSession, d: str) -> DataFrame:
    return L.max_speed_lookup(spark, read_table(spark, d, "speed_summary"), "2020", "1", None)


def non_empty_check(spark: SparkSession, d: str) -> DataFrame:
    return L.non_empty_check(read_table(spark, d, "tip_summary"), 2020, 1)


def batch_lookup(spark: SparkSession, d: str) -> DataFrame:
    return L.batch_lookup(
        read_table(spark, d, "lookup_requests"),
        read_table(spark, d, "tip_summary"),
        read_table(spark, d, "speed_summary"),
    )


def replay_lookups(spark: SparkSession, d: str) -> DataFrame:
    """What each past lookup was answered from the summaries of its time, and whether later loads have changed it."""
    tables = (read_table(spark, d, name) for name in ("tip_summary", "speed_summary", "tip_staging", "speed_staging"))
    return history.replay_lookups(read_table(spark, d, "lookup_requests"), history.response_versions(*tables))


def speed_rollup_lookup(spark: SparkSession, d: str) -> DataFrame:
    return L.speed_rollup_lookup(read_table(spark, d, "lookup_requests"), read_table(spark, d, "speed_summary"))


# ----------------------------------------------------------- manifest, feeds


def read_job_manifest_query(spark: SparkSession, d: str) -> DataFrame:
    return read_job_manifest(read_table(spark, d, "job_manifest"), DEFAULT_MANIFEST)


def infer_feed_schema(spark: SparkSession, d: str) -> DataFrame:
    """The type that fits all delivered values of each column, and where values break the raw schema."""
    return inference.infer_feed_schema(read_table(spark, d, "feed_lines"))


def ingest_monthly_feeds(spark: SparkSession, d: str) -> DataFrame:
    lake = _lake(spark, d, "ingest")
    before = {s["path"] for s in lake.segments(J.RAW)}
    J.land_feeds(lake, read_table(spark, d, "feed_lines"), _settings(spark, d), QUERY_RUN_TS)
    added = [s for s in lake.segments(J.RAW) if s["path"] not in before]
    return read_segments(spark, added, LANDED_SCHEMA)


def resume_monthly_ingest(spark: SparkSession, d: str) -> DataFrame:
    lake = _lake(spark, d, "resume")
    J.land_feeds(lake, read_table(spark, d, "feed_lines"), _settings(spark, d), QUERY_RUN_TS)
    return lake.read(J.RAW).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def clean_trips(spark: SparkSession, d: str) -> DataFrame:
    lake = Lake(spark, fresh_work_folder(spark, "clean"), new=True)
    lake.commit({J.RAW: J.external_table(spark, table_path(d, "trip_records"))})
    J.rebuild_clean_trips(lake, _years(spark, d))
    return lake.read(J.CLEAN)


def incremental_clean_trips(spark: SparkSession, d: str) -> DataFrame:
    lake = _lake(spark, d, "incremental")
    years = _years(spark, d)
    J.rebuild_clean_trips(lake, years)
    J.land_feeds(lake, read_table(spark, d, "feed_lines"), _settings(spark, d), QUERY_RUN_TS)
    J.extend_clean_trips(lake, years)
    return lake.read(J.CLEAN)


def refresh_serving_tables(spark: SparkSession, d: str) -> DataFrame:
    lake = _lake(spark, d, "refresh")
    return J.refresh_serving_tables(
        lake, read_table(spark, d, "feed_lines"), _settings(spark, d), QUERY_RUN_TS,
        database=_fresh_database(spark, "refresh"),
    )


def route_travel_estimates(spark: SparkSession, d: str) -> DataFrame:
    """Usual travel time and fare between each pair of zones, for arrival and price estimates."""
    return reports.route_travel_estimates(_clean(spark, d))


def audit_serving_tables(spark: SparkSession, d: str) -> DataFrame:
    """Serving summaries compared with the maxima of all trips: missing, surplus and wrong entries."""
    return reports.audit_serving_tables(
        _clean(spark, d), read_table(spark, d, "tip_summary"), read_table(spark, d, "speed_summary"), _years(spark, d)
    )


def review_speed_winners(spark: SparkSession, d: str) -> DataFrame:
    """Each hour's fastest trips beside the usual values of their hour and route, to expose recording errors."""
    clean = cut_lineage(_clean(spark, d))
    return reports.review_speed_winners(clean, insights.top_speed_trips(clean, _years(spark, d)))


def zone_hour_demand(spark: SparkSession, d: str) -> DataFrame:
    """The complete hourly series of pickups and drop-offs per zone, as input for demand forecasts."""
    return reports.zone_hour_demand(_clean(spark, d))


def forecast_zone_demand(spark: SparkSession, d: str) -> DataFrame:
    """Each zone's hourly pickups forecast for the coming week, and for the last known one to judge the forecast by."""
    return forecast.forecast_zone_demand(reports.zone_hour_demand(_clean(spark, d)))


def unusual_demand_hours(spark: SparkSession, d: str) -> DataFrame:
    """Hours in which a zone had far more or fewer pickups than usual at that hour of the week."""
    return disturbances.unusual_demand_hours(reports.zone_hour_demand(_clean(spark, d)))


def trips_under_way(spark: SparkSession, d: str) -> DataFrame:
    """The most trips under way at once in each hour, per pickup zone and city-wide, to judge the fleet needed."""
    return fleet.trips_under_way(_clean(spark, d))


def fare_outliers(spark: SparkSession, d: str) -> DataFrame:
    """Trips charged far more or less than trips of the same rate and length usually cost."""
    clean = _clean(spark, d).select(*KEY_COLUMNS, "RatecodeID", "trip_distance", "fare_amount")
    return suspects.fare_outliers(cut_lineage(clean))


# ---------------------------------------------------------------- streaming


def _stream_path(d: str, name: str) -> str:
    """A pattern that only the table's path matches; streams read a single file by a pattern only."""
    return f"{d.rstrip('/')}/{name}.parque[t]"


def _trip_stream(spark, d):
    return spark.readStream.schema(RAW_WITH_SOURCE_SCHEMA).parquet(_stream_path(d, "trip_records"))


def stream_feed_ingest(spark: SparkSession, d: str) -> DataFrame:
    """The raw trips that a stream of feed lines has landed."""
    folder = fresh_work_folder(spark, "feed-stream")
    lake = J.create_lake(spark, folder, landing_log=read_table(spark, d, "landed_files"))
    lines = (
        spark.readStream.schema(FEED_LINES_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(_stream_path(d, "feed_lines"))
    )
    feed_stream.start_feed_ingest(lines, lake, _settings(spark, d), f"{lake.root}/_checkpoint").awaitTermination()
    lake.refresh()
    return lake.read(J.RAW, keys=[J.STREAMED])


def _stream_winners(spark, d, kind):
    lake = Lake(spark, fresh_work_folder(spark, f"{kind}-stream"), new=True)
    winners_stream.start_winners(
        _trip_stream(spark, d), lake, _years(spark, d), kind, f"{lake.root}/_checkpoint"
    ).awaitTermination()
    return winners_stream.current_winners(lake, kind)


def stream_hourly_top_speed(spark: SparkSession, d: str) -> DataFrame:
    """The fastest trips of each hour, kept current from a stream of raw trips."""
    return _stream_winners(spark, d, "speed")


def stream_top_tip_trips(spark: SparkSession, d: str) -> DataFrame:
    """The best-tipped trips of each quarter, kept current from a stream of raw trips."""
    return _stream_winners(spark, d, "tip")


def stream_zone_demand(spark: SparkSession, d: str) -> DataFrame:
    """Each zone's pickups per hour, kept current from a stream of raw trips and corrected by late ones."""
    lake = Lake(spark, fresh_work_folder(spark, "demand-stream"), new=True)
    demand_stream.start_demand(_trip_stream(spark, d), lake, _years(spark, d), f"{lake.root}/_checkpoint").awaitTermination()
    return demand_stream.current_demand(lake)


def replace_corrected_files(spark: SparkSession, d: str) -> DataFrame:
    """Clean trips after landed files were replaced by their corrected redeliveries."""
    lake = J.bootstrap_lake(spark, fresh_work_folder(spark, "corrections"), d, hide_unfinished=False)
    J.replace_corrected_files(lake, read_table(spark, d, "feed_lines"), _years(spark, d), QUERY_RUN_TS)
    return lake.read(J.CLEAN)
