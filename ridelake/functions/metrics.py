"""Trip metrics and calendar parts as built-in Spark column expressions.

All functions return ``Column`` objects so Catalyst can fold them into one
projection inside whole-stage code generation. Times are wall-clock
``timestamp_ntz`` values, so nothing here depends on the session time zone.
Division uses ``try_divide`` so that a zero divisor yields NULL under ANSI
mode instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_key(vendor="VendorID", pickup=PICKUP, dropoff=DROPOFF,
             pu="PULocationID", do="DOLocationID") -> Column:
    """Text key of a trip: the five key parts joined without separator.

    Times are rendered as ``yyyy-MM-dd HH:mm:ss``; any NULL part makes the
    whole key NULL, as ``concat`` does.
    """
    return F.concat(
        _col(vendor).cast("string"),
        F.date_format(_col(pickup), TIME_TEXT_FORMAT),
        F.date_format(_col(dropoff), TIME_TEXT_FORMAT),
        _col(pu).cast("string"),
        _col(do).cast("string"),
    )


def trip_date(pickup=PICKUP) -> Column:
    """Calendar date of the pickup wall time."""
    return F.to_date(_col(pickup))


def calendar_parts(pickup=PICKUP) -> dict[str, Column]:
    """Year, quarter, month, day and hour (0-23) of the pickup wall time."""
    p = _col(pickup)
    return {
        "trip_year": F.year(p),
        "trip_quarter": F.quarter(p),
        "trip_month": F.month(p),
        "trip_day_of_month": F.dayofmonth(p),
        "trip_hour_of_day": F.hour(p),
    }


def tip_percentage(tip="tip_amount", total="total_amount") -> Column:
    """Tip as a percentage of the total, half-even to 2 places; NULL for a zero total."""
    return F.bround(F.try_divide(_col(tip), _col(total)) * F.lit(100), 2)


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * F.lit(3600) + F.minute(ts) * F.lit(60) + F.second(ts)


def duration_seconds(pickup=PICKUP, dropoff=DROPOFF) -> Column:
    """Whole seconds from pickup to drop-off; negative when the drop-off is earlier.

    Computed from calendar days and second of day of the two wall times, so
    the result does not depend on the session time zone or its DST rules.
    """
    p, d = _col(pickup), _col(dropoff)
    days = F.datediff(F.to_date(d), F.to_date(p)).cast("long")
    return days * F.lit(86400) + (_second_of_day(d) - _second_of_day(p)).cast("long")


def duration_hours(pickup=PICKUP, dropoff=DROPOFF) -> Column:
    """Duration in hours, half-even to 3 places."""
    return F.bround(duration_seconds(pickup, dropoff) / F.lit(3600), 3)


def trip_speed(distance="trip_distance", hours="trip_duration_in_hour") -> Column:
    """Miles per hour over the rounded duration, half-even to 2 places.

    NULL when the rounded duration is zero or either operand is NULL.
    """
    return F.bround(F.try_divide(_col(distance), _col(hours)), 2)


def tip_summary_key(year="trip_year", quarter="trip_quarter") -> Column:
    """Unpadded quarter key such as ``2020-1``."""
    return F.concat_ws("-", _col(year).cast("string"), _col(quarter).cast("string"))


def speed_summary_key(year="trip_year", month="trip_month",
                      day="trip_day_of_month", hour="trip_hour_of_day") -> Column:
    """Unpadded hour key such as ``2020-1-5-7`` (hour 0-23)."""
    return F.concat_ws(
        "-", *[_col(c).cast("string") for c in (year, month, day, hour)]
    )


def round_to_int(value) -> Column:
    """Round half to even to a whole number, as the lookup responses show values."""
    return F.bround(_col(value), 0).cast("int")


def one_based_hour(hour="trip_hour_of_day") -> Column:
    """Hour of day reported as 1 to 24."""
    return _col(hour) + F.lit(1)


def with_trip_metrics(df):
    """Append tip_percentage, trip_duration_in_hour and trip_speed."""
    return (
        df.withColumn("tip_percentage", tip_percentage())
        .withColumn("trip_duration_in_hour", duration_hours())
        .withColumn("trip_speed", trip_speed())
    )
