"""Reports over trips: data quality, audits, routes and demand.

Every report is a grouped aggregation with map-side partial aggregation, so
a source file or month holding a third of all rows still reduces to one
partial row per task before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import metrics as M
from ridelake.functions import rules as R
from ridelake.operators.cleaning import filter_years, kept_trips
from ridelake.operators.fleet import hour_start
from ridelake.schemas import HOUR_COLUMNS, KEY_COLUMNS, RAW_COLUMNS, SPEED_GROUP
from ridelake.session import cut_lineage

# Relative standard deviation asked of the distinct-trip sketch. At 0.5 % a
# 2 % error is four standard deviations.
DISTINCT_TRIPS_RSD = 0.005


def rejected_trip_reasons(raw: DataFrame, years) -> DataFrame:
    """Per validity rule: kept trips failing it, and those failing it alone."""
    kept = kept_trips(raw, years)
    rules = R.rule_columns()
    fails = {name: ~R.passes(rule) for name, rule in rules.items()}
    n_fail = sum(f.cast("int") for f in fails.values())
    aggs = []
    for name, fail in fails.items():
        aggs.append(F.count_if(fail).alias(f"{name}__trips"))
        aggs.append(F.count_if(fail & (n_fail == 1)).alias(f"{name}__only"))
    totals = kept.agg(*aggs)
    stacked = ", ".join(f"'{n}', `{n}__trips`, `{n}__only`" for n in R.RULE_NAMES)
    return totals.selectExpr(
        f"stack({len(R.RULE_NAMES)}, {stacked}) as (rule, trips, only_reason)"
    ).select("rule", F.col("trips").cast("long"), F.col("only_reason").cast("long"))


def validity_by_month(raw: DataFrame, years) -> DataFrame:
    """Per pickup month: raw rows, distinct trips and valid kept trips."""
    month_cols = [
        F.year("tpep_pickup_datetime").alias("trip_year"),
        F.month("tpep_pickup_datetime").alias("trip_month"),
    ]
    raw_counts = (
        filter_years(raw, years).groupBy(*month_cols).agg(F.count(F.lit(1)).alias("raw_rows"))
    )
    trip_counts = (
        kept_trips(raw, years)
        .groupBy("trip_year", "trip_month")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if("is_valid").alias("valid_trips"))
    )
    return raw_counts.join(trip_counts, ["trip_year", "trip_month"], "left").select(
        "trip_year",
        "trip_month",
        "raw_rows",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        F.coalesce("valid_trips", F.lit(0)).cast("long").alias("valid_trips"),
    )


def duplicate_trip_report(raw: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows, distinct trips and conflicting trips.

    Two aggregation levels: first per (file, trip, row), then per (file, trip),
    then per file. Each level hashes on a fine key and combines map-side.
    """
    per_row = raw.groupBy("source_file", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_trip = per_row.groupBy("source_file", *KEY_COLUMNS).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_trip.groupBy("source_file").agg(
        F.sum("rows").cast("long").alias("raw_rows"),
        F.sum("distinct_rows").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_trips"),
        F.count_if(F.col("distinct_rows") >= 2).cast("long").alias("conflicting_trips"),
    )


def shared_trips_between_files(raw: DataFrame) -> DataFrame:
    """Per source file and earlier one: how many of its trips the earlier file delivered first, and their share.

    File names sort by month and number, so the first name is the first delivery.
    A trip counts once for each later file that has it, not once for each pair of
    files, so trips that every file repeats do not multiply.
    """
    by_trip = Window.partitionBy(*KEY_COLUMNS)
    trips = raw.select(*KEY_COLUMNS, "source_file").distinct().withColumn("first_file", F.min("source_file").over(by_trip))
    counts = trips.groupBy("source_file", "first_file").agg(F.count("*").alias("shared_trips"))
    counts = counts.withColumn("file_trips", F.sum("shared_trips").over(Window.partitionBy("source_file")))
    shared = counts.where(~F.col("source_file").eqNullSafe(F.col("first_file")))
    return shared.withColumn("share", F.col("shared_trips") / F.col("file_trips"))


def late_rows_by_file(raw: DataFrame) -> DataFrame:
    """Per source file: rows before, after and without the month in its name.

    The month is the ``YYYY-MM`` after the first underscore of the file name.
    """
    after_underscore = F.expr("substring(source_file, instr(source_file, '_') + 1, 7)")
    start = F.try_to_date(F.concat(after_underscore, F.lit("-01")), "yyyy-MM-dd")
    start_ts = start.cast("timestamp_ntz")
    next_ts = F.add_months(start, 1).cast("timestamp_ntz")
    pickup = F.col("tpep_pickup_datetime")
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(pickup < start_ts).alias("rows_before"),
        F.count_if(pickup >= next_ts).alias("rows_after"),
        F.count_if(pickup.isNull()).alias("null_pickup"),
    )


def approx_distinct_trips_by_month(raw: DataFrame, rsd: float = DISTINCT_TRIPS_RSD) -> DataFrame:
    """Per pickup month: exact raw rows and a HyperLogLog++ estimate of distinct trips.

    Each key part is wrapped with its NULL flag so that NULL is one value and
    trips differing only in which part is NULL do not hash alike.
    """
    trip = F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in KEY_COLUMNS])
    pickup = F.col("tpep_pickup_datetime")
    return (
        raw.where(pickup.isNotNull())
        .groupBy(F.year(pickup).alias("trip_year"), F.month(pickup).alias("trip_month"))
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.approx_count_distinct(trip, rsd).cast("double").alias("approx_trips"),
        )
    )


def rejected_lines_by_file(lines: DataFrame) -> DataFrame:
    """Per feed file and rejection reason: how many lines were refused.

    A monitoring view of the landing quarantine, computed straight from the
    delivered lines with the landing parser.
    """
    from ridelake.sources.feeds import classify_feed_lines

    return (
        classify_feed_lines(lines)
        .where(F.col("kind") == F.lit("rejected"))
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def route_travel_estimates(clean: DataFrame) -> DataFrame:
    """Per pickup and drop-off zone: trips, exact median and 90th percentile of seconds, exact median fare.

    Percentiles are aggregated from counts of distinct values, which each task
    adds up before the shuffle, so a busy route stays small.
    """
    trips = clean.withColumn("seconds", M.duration_seconds())
    return trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count("*").alias("trips"),
        F.median("seconds").alias("median_seconds"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY seconds)").cast("bigint").alias("p90_seconds"),
        F.median("fare_amount").alias("median_fare"),
    )


def audit_serving_tables(clean: DataFrame, tip_summary: DataFrame, speed_summary: DataFrame, years) -> DataFrame:
    """Each summary entry beside the maximum recomputed from all clean trips.

    ``state`` is 'missing' (not in the summary), 'surplus' (no trip supports it),
    'equal' or 'different'. Summary rows of other years are left out.
    """
    hours = clean.groupBy("trip_year", "trip_quarter", *HOUR_COLUMNS).agg(
        F.max("tip_percentage").alias("tip"), F.max("trip_speed").alias("speed")
    )
    # Both summaries come from one pass: every hour offers a value to its quarter and to itself.
    offers = F.explode(
        F.array(
            F.struct(F.lit("tip").alias("summary"), M.tip_summary_key().alias("summary_key"), F.col("tip").alias("value")),
            F.struct(F.lit("speed").alias("summary"), M.speed_summary_key().alias("summary_key"), F.col("speed").alias("value")),
        )
    )
    expected = (
        hours.select(offers.alias("offer")).select("offer.*").where("value IS NOT NULL")
        .groupBy("summary", "summary_key").agg(F.max("value").alias("expected"))
        .withColumn("is_expected", F.lit(True))
    )

    def entries(summary, name, key, value):
        return summary.where(F.col("trip_year").isin(*years)).select(
            F.lit(name).alias("summary"), F.col(key).alias("summary_key"), F.col(value).alias("stored"), F.lit(True).alias("is_stored"),
        )

    stored = entries(tip_summary, "tip", "TipPctgID", "max_tip_pctg").unionByName(
        entries(speed_summary, "speed", "TripSpeedID", "max_trip_speed")
    )
    state = (
        F.when(F.col("is_stored").isNull(), "missing")
        .when(F.col("is_expected").isNull(), "surplus")
        .when(F.col("stored") == F.col("expected"), "equal")
        .otherwise("different")
    )
    return stored.join(expected, ["summary", "summary_key"], "full").select(
        "summary", "summary_key", "stored", "expected", state.alias("state")
    )


def review_speed_winners(clean: DataFrame, winners: DataFrame) -> DataFrame:
    """Each hour's fastest trips beside the usual values of their hour and route.

    ``clean`` is read three times, so pass stored trips. A winner far above the
    runner-up, or far from its route's median distance, is likely a recording error.
    """
    best = winners.select(*SPEED_GROUP, "max_trip_speed").distinct()
    hours = clean.join(best, SPEED_GROUP).groupBy(*SPEED_GROUP).agg(
        F.count("*").alias("hour_trips"),
        F.median("trip_speed").alias("hour_median_speed"),
        F.max(F.when(F.col("trip_speed") < F.col("max_trip_speed"), F.col("trip_speed"))).alias("runner_up_speed"),
    )
    routes = clean.groupBy("PULocationID", "DOLocationID").agg(
        F.count("*").alias("route_trips"), F.median("trip_distance").alias("route_median_distance")
    )
    return winners.join(hours, SPEED_GROUP).join(routes, ["PULocationID", "DOLocationID"]).select(
        *KEY_COLUMNS, "trip_distance", "trip_speed", "hour_trips", "hour_median_speed", "runner_up_speed",
        "route_trips", "route_median_distance",
    )


def zone_hour_demand(clean: DataFrame) -> DataFrame:
    """Pickups and drop-offs of every zone in every hour, quiet hours included.

    Hours run from the first to the last pickup hour of all zones. Trips are
    counted in one pass with partial counts before the shuffle; everything after
    works on one row per zone and hour.
    """
    ends = F.explode(
        F.array(
            F.struct(F.col("PULocationID").alias("zone_id"), hour_start(M.PICKUP).alias("hour_start"), F.lit(1).alias("pickup")),
            F.struct(F.col("DOLocationID").alias("zone_id"), hour_start(M.DROPOFF).alias("hour_start"), F.lit(0).alias("pickup")),
        )
    )
    # Read three times below, and small: one row per zone and busy hour.
    counts = cut_lineage(
        clean.select(ends.alias("end")).select("end.*").groupBy("zone_id", "hour_start").agg(
            F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs")
        )
    )
    span = counts.where("pickups > 0").agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last"))
    hours = F.sequence(span.select("first").scalar(), span.select("last").scalar(), F.expr("INTERVAL 1 HOUR"))
    series = counts.select("zone_id").distinct().select("zone_id", F.explode(hours).alias("hour_start"))
    filled = series.join(counts, ["zone_id", "hour_start"], "left").fillna(0, ["pickups", "dropoffs"])
    # The series has no gaps, so 24 rows back is 24 hours back.
    zone = Window.partitionBy("zone_id").orderBy("hour_start")
    return filled.withColumns(
        {
            "pickups_day_before": F.lag("pickups", 24).over(zone),
            "pickups_week_before": F.lag("pickups", 168).over(zone),
        }
    )
