"""Physical plans have the shape the design relies on."""

from ridelake.operators import cleaning as C
from ridelake.operators import reports
from ridelake.plans import insights
from ridelake.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_dedup_limits_before_the_shuffle(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", "trip_records")
    plan = _plan(C.dedup_trips(raw))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_year_filter_reaches_the_scan(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", "trip_records")
    plan = _plan(C.filter_years(raw, [2020]))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan


def test_lazy_insight_ranks_with_partial_limit(spark, data_root):
    clean = C.clean_trips(read_table(spark, f"{data_root}/sf0.001", "trip_records"), [2020])
    plan = _plan(insights.top_tip_trips(clean))
    assert plan.count("WindowGroupLimit") >= 4  # dedup and top-k, each partial and final


def test_stored_insight_broadcasts_bounded_maxima(spark, data_root):
    clean = C.clean_trips(read_table(spark, f"{data_root}/sf0.001", "trip_records"), [2020])
    plan = _plan(insights.top_speed_trips(clean, [2020], materialized=True))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_no_python_evaluation_in_hot_paths(spark, data_root):
    d = f"{data_root}/sf0.001"
    raw = read_table(spark, d, "trip_records")
    for df in (C.clean_trips(raw, [2020]), reports.duplicate_trip_report(raw),
               reports.validity_by_month(raw, [2020])):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_scans_only_needed_columns(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", "trip_records")
    plan = _plan(reports.late_rows_by_file(raw))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,source_file:string>" in plan
