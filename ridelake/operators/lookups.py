"""Lookups over the serving summaries, answered as JSON with a status.

Responses are precomputed per period with a grouped aggregation (a year has
at most four quarters and a day at most 24 hours, so each nested list is
small) and requests are joined to them. A whole table of requests is
answered in one job; a single lookup is the same job over one request.

Parameters arrive as text. A parameter is usable only when it is one or
more ASCII digits; digits compare by value, so '01' is 1. Status 1 (with a
NULL response) means a bad or missing parameter or no matching row.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.metrics import one_based_hour, round_to_int

DIGITS_PATTERN = r"^[0-9]+\z"
# More digits than this (after leading zeros) cannot match any stored value.
MAX_VALUE_DIGITS = 18

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("kind", T.StringType(), True),
        T.StructField("trip_year", T.StringType(), True),
        T.StructField("trip_quarter", T.StringType(), True),
        T.StructField("trip_month", T.StringType(), True),
        T.StructField("trip_day", T.StringType(), True),
    ]
)


def is_digits(p) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    p = F.col(p) if isinstance(p, str) else p
    return F.coalesce(p.rlike(DIGITS_PATTERN), F.lit(False))


def digits_value(p) -> Column:
    """Numeric value of a digits-only text as bigint; NULL when absent or not digits.

    Values too long for bigint become -1, which matches nothing.
    """
    p = F.col(p) if isinstance(p, str) else p
    stripped = F.regexp_replace(p, r"^0+(?=[0-9])", "")
    return F.when(
        is_digits(p),
        F.when(F.length(stripped) <= MAX_VALUE_DIGITS, stripped.cast("long")).otherwise(F.lit(-1)),
    )


def _optional_ok(p: str) -> Column:
    return F.col(p).isNull() | is_digits(p)


# ---------------------------------------------------------------- responses


def tip_entries(tip_summary: DataFrame) -> DataFrame:
    return tip_summary.select(
        "trip_year",
        "trip_quarter",
        round_to_int("max_tip_pctg").alias("maxTipPercentage"),
    )


def nest_tips_by_year(tip_summary: DataFrame) -> DataFrame:
    """One row per year with its quarters' rounded maxima in ascending quarter."""
    entry = F.struct(F.col("trip_quarter").alias("quarter"), "maxTipPercentage")
    return tip_entries(tip_summary).groupBy("trip_year").agg(
        F.sort_array(F.collect_list(entry)).alias("maxTipPercentages")
    )


def tip_year_responses(tip_summary: DataFrame) -> DataFrame:
    """Response per year: flat when the year has one row, nested otherwise."""
    nested = tip_entries(tip_summary).groupBy("trip_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(
            F.collect_list(F.struct(F.col("trip_quarter").alias("quarter"), "maxTipPercentage"))
        ).alias("maxTipPercentages"),
    )
    flat = F.to_json(F.struct(F.col("maxTipPercentages")[0]["maxTipPercentage"].alias("maxTipPercentage")))
    return nested.select(
        F.col("trip_year").cast("long").alias("year_v"),
        F.when(F.col("n") == 1, flat)
        .otherwise(F.to_json(F.struct("maxTipPercentages")))
        .alias("response"),
    )


def tip_quarter_responses(tip_summary: DataFrame) -> DataFrame:
    """Response per (year, quarter): the flat form."""
    return tip_entries(tip_summary).select(
        F.col("trip_year").cast("long").alias("year_v"),
        F.col("trip_quarter").cast("long").alias("quarter_v"),
        F.to_json(F.struct("maxTipPercentage")).alias("response"),
    )


def speed_entries(speed_summary: DataFrame) -> DataFrame:
    return speed_summary.select(
        "TripSpeedID",
        "trip_date",
        "trip_year",
        "trip_month",
        "trip_day_of_month",
        "trip_hour_of_day",
        one_based_hour().alias("hour"),
        round_to_int("max_trip_speed").alias("maxSpeed"),
    )


def nest_speeds_by_day(speed_summary: DataFrame) -> DataFrame:
    """One row per day with its hours' rounded maxima in ascending hour (1-24)."""
    return speed_entries(speed_summary).groupBy(
        "trip_date", "trip_year", "trip_month", "trip_day_of_month"
    ).agg(F.sort_array(F.collect_list(F.struct("hour", "maxSpeed"))).alias("tripSpeeds"))


def response_json(speed_summary: DataFrame) -> DataFrame:
    """The speed lookup's JSON document for every day of the summary."""
    return nest_speeds_by_day(speed_summary).select(
        "trip_date", F.to_json(F.struct("tripSpeeds")).alias("response")
    )


def speed_day_responses(speed_summary: DataFrame) -> DataFrame:
    nested = nest_speeds_by_day(speed_summary)
    return nested.select(
        F.col("trip_year").cast("long").alias("year_v"),
        F.col("trip_month").cast("long").alias("month_v"),
        F.col("trip_day_of_month").cast("long").alias("day_v"),
        F.to_json(F.struct("tripSpeeds")).alias("response"),
    )


def sort_speeds_by_hour(speed_summary: DataFrame) -> DataFrame:
    """Each summary row with its 1-based place among its day's rows by hour."""
    w = Window.partitionBy("trip_date").orderBy("trip_hour_of_day", "TripSpeedID")
    return speed_entries(speed_summary).select(
        "TripSpeedID",
        "trip_date",
        F.row_number().over(w).alias("position"),
        "hour",
        "maxSpeed",
    )


def rename_for_response(tip_summary: DataFrame, speed_summary: DataFrame) -> DataFrame:
    """Summary rows of both kinds under the names the responses use (unrounded)."""
    tips = tip_summary.select(
        F.lit("tip").alias("kind"),
        F.col("TipPctgID").alias("id"),
        F.col("trip_year").cast("string").alias("period"),
        F.col("trip_quarter").alias("quarter"),
        F.lit(None).cast("int").alias("hour"),
        F.col("max_tip_pctg").alias("value"),
    )
    speeds = speed_summary.select(
        F.lit("speed").alias("kind"),
        F.col("TripSpeedID").alias("id"),
        F.date_format("trip_date", "yyyy-MM-dd").alias("period"),
        F.lit(None).cast("int").alias("quarter"),
        F.col("trip_hour_of_day").alias("hour"),
        F.col("max_trip_speed").alias("value"),
    )
    return tips.unionByName(speeds)


def tip_documents(values: DataFrame, *by: str) -> DataFrame:
    """The tip response for each group of values (``key`` a quarter): flat for one, nested for several."""
    entry = F.struct(F.col("key").alias("quarter"), round_to_int("value").alias("maxTipPercentage"))
    nested = values.groupBy(*by).agg(F.sort_array(F.collect_list(entry)).alias("maxTipPercentages"))
    flat = F.to_json(F.struct(F.col("maxTipPercentages")[0]["maxTipPercentage"].alias("maxTipPercentage")))
    response = F.when(F.size("maxTipPercentages") == 1, flat).otherwise(F.to_json(F.struct("maxTipPercentages")))
    return nested.select(*by, response.alias("response"))


def speed_documents(values: DataFrame, *by: str) -> DataFrame:
    """The speed response for each group of values (``key`` an hour from 0 to 23)."""
    entry = F.struct(one_based_hour("key").alias("hour"), round_to_int("value").alias("maxSpeed"))
    nested = values.groupBy(*by).agg(F.sort_array(F.collect_list(entry)).alias("tripSpeeds"))
    return nested.select(*by, F.to_json(F.struct("tripSpeeds")).alias("response"))


# ----------------------------------------------------------------- requests


def usable_requests(requests: DataFrame, *keep: str) -> DataFrame:
    """Every request with the numbers it asks for: of a quarter (tq), a year (ty) or a day (sd); all NULL if unusable."""
    kind = F.col("kind")
    is_tip = F.coalesce(kind == F.lit("tip"), F.lit(False))
    is_speed = F.coalesce(kind == F.lit("speed"), F.lit(False))
    year_ok = F.col("trip_year").isNotNull() & is_digits("trip_year")
    tip_ok = is_tip & year_ok & _optional_ok("trip_quarter")
    speed_ok = is_speed & year_ok & _optional_ok("trip_month") & _optional_ok("trip_day")
    return requests.select(
        "request_id",
        *keep,
        F.when(tip_ok & F.col("trip_quarter").isNotNull(), digits_value("trip_year")).alias("tq_year"),
        F.when(tip_ok & F.col("trip_quarter").isNotNull(), digits_value("trip_quarter")).alias("tq_quarter"),
        F.when(tip_ok & F.col("trip_quarter").isNull(), digits_value("trip_year")).alias("ty_year"),
        F.when(speed_ok, digits_value("trip_year")).alias("sd_year"),
        F.when(speed_ok, F.coalesce(digits_value("trip_month"), F.lit(1).cast("long"))).alias("sd_month"),
        F.when(speed_ok, F.coalesce(digits_value("trip_day"), F.lit(1).cast("long"))).alias("sd_day"),
    )


def batch_lookup(requests: DataFrame, tip_summary: DataFrame, speed_summary: DataFrame) -> DataFrame:
    """Status and JSON response for every request, in one job.

    Kind must be exactly 'tip' or 'speed'. Tip requests use year and an
    optional quarter; speed requests use year, month and day, where an
    absent month or day means 1. Parameters of the other kind are ignored.
    """
    req = usable_requests(requests)
    tq = tip_quarter_responses(tip_summary).withColumnRenamed("response", "r_tq")
    ty = tip_year_responses(tip_summary).withColumnRenamed("response", "r_ty")
    sd = speed_day_responses(speed_summary).withColumnRenamed("response", "r_sd")
    joined = (
        req.join(tq, (req.tq_year == tq.year_v) & (req.tq_quarter == tq.quarter_v), "left")
        .drop("year_v", "quarter_v")
        .join(ty, req.ty_year == ty.year_v, "left")
        .drop("year_v")
        .join(
            sd,
            (req.sd_year == sd.year_v) & (req.sd_month == sd.month_v) & (req.sd_day == sd.day_v),
            "left",
        )
    )
    response = F.coalesce("r_tq", "r_ty", "r_sd")
    return joined.select(
        "request_id",
        F.when(response.isNull(), F.lit(1)).otherwise(F.lit(0)).alias("status"),
        response.alias("response"),
    )


def single_request(spark: SparkSession, kind: str, year=None, quarter=None, month=None, day=None) -> DataFrame:
    """A one-row request table for answering a single lookup."""
    return spark.createDataFrame([(0, kind, year, quarter, month, day)], REQUEST_SCHEMA)


def max_tip_lookup(spark: SparkSession, tip_summary: DataFrame, trip_year, trip_quarter=None) -> DataFrame:
    """Highest tip percentage of a quarter, or of each quarter of a year: (status, response)."""
    req = single_request(spark, "tip", year=trip_year, quarter=trip_quarter)
    empty_speed = tip_summary.sparkSession.createDataFrame([], _SPEED_SUMMARY_MIN_SCHEMA)
    return batch_lookup(req, tip_summary, empty_speed).select("status", "response")


def max_speed_lookup(spark: SparkSession, speed_summary: DataFrame, trip_year, trip_month=None,
                     trip_day=None) -> DataFrame:
    """Highest speed of each hour of a day: (status, response)."""
    req = single_request(spark, "speed", year=trip_year, month=trip_month, day=trip_day)
    empty_tip = speed_summary.sparkSession.createDataFrame([], _TIP_SUMMARY_MIN_SCHEMA)
    return batch_lookup(req, empty_tip, speed_summary).select("status", "response")


_TIP_SUMMARY_MIN_SCHEMA = T.StructType(
    [
        T.StructField("trip_year", T.IntegerType()),
        T.StructField("trip_quarter", T.IntegerType()),
        T.StructField("max_tip_pctg", T.DoubleType()),
    ]
)
_SPEED_SUMMARY_MIN_SCHEMA = T.StructType(
    [
        T.StructField("TripSpeedID", T.StringType()),
        T.StructField("trip_date", T.DateType()),
        T.StructField("trip_year", T.IntegerType()),
        T.StructField("trip_month", T.IntegerType()),
        T.StructField("trip_day_of_month", T.IntegerType()),
        T.StructField("trip_hour_of_day", T.IntegerType()),
        T.StructField("max_trip_speed", T.DoubleType()),
    ]
)


def non_empty_check(tip_summary: DataFrame, trip_year: int, trip_quarter: int | None = None) -> DataFrame:
    """One row: whether the tip summary has a row for the year (and quarter)."""
    cond = F.col("trip_year") == F.lit(int(trip_year))
    if trip_quarter is not None:
        cond = cond & (F.col("trip_quarter") == F.lit(int(trip_quarter)))
    return (
        tip_summary.where(cond)
        .select(F.lit(1).alias("one"))
        .limit(1)
        .agg((F.count(F.lit(1)) > 0).alias("has_rows"))
    )


def speed_rollup_lookup(requests: DataFrame, speed_summary: DataFrame) -> DataFrame:
    """Per speed request and hour: the highest speed over the requested period.

    The period is the year, narrowed to the month if given and to the day if
    the month is given too. Maxima are aggregated per period level first, so
    each request joins to at most 24 precomputed rows.
    """
    ok = (
        F.coalesce(F.col("kind") == F.lit("speed"), F.lit(False))
        & F.col("trip_year").isNotNull()
        & is_digits("trip_year")
        & _optional_ok("trip_month")
        & _optional_ok("trip_day")
    )
    req = requests.where(ok).select(
        "request_id",
        digits_value("trip_year").alias("y"),
        digits_value("trip_month").alias("m"),
        F.when(F.col("trip_month").isNotNull(), digits_value("trip_day")).alias("d"),
    )
    s = speed_summary.select(
        F.col("trip_year").cast("long").alias("y"),
        F.col("trip_month").cast("long").alias("m"),
        F.col("trip_day_of_month").cast("long").alias("d"),
        "trip_hour_of_day",
        "max_trip_speed",
    )

    def level(keys, req_filter):
        agg = s.groupBy(*keys, "trip_hour_of_day").agg(F.max("max_trip_speed").alias("mx"))
        return req.where(req_filter).select("request_id", *keys).join(agg, keys, "inner")

    by_year = level(["y"], F.col("m").isNull())
    by_month = level(["y", "m"], F.col("m").isNotNull() & F.col("d").isNull())
    by_day = level(["y", "m", "d"], F.col("d").isNotNull())
    cols = [
        "request_id",
        one_based_hour().alias("hour"),
        round_to_int("mx").alias("max_speed"),
    ]
    return by_year.select(*cols).unionByName(by_month.select(*cols)).unionByName(by_day.select(*cols))
