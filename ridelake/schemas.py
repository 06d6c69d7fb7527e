"""Column lists and schemas shared by every job.

Raw trips carry the 18 columns of the monthly feed, in feed order. Derived
tables append calendar columns, metrics, audit columns and keys in the order
the serving tables declare them.
"""

from pyspark.sql import types as T

# The five columns that identify one trip.
KEY_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
]

# The 18 raw feed columns in feed (and header) order, with their types.
RAW_FIELDS = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_TYPES = dict(RAW_FIELDS)

# The first three raw columns and the fifteen that follow them.
HEAD_COLUMNS = RAW_COLUMNS[:3]
BODY_COLUMNS = RAW_COLUMNS[3:]

# Raw columns that are not part of the trip key, in schema order.
NON_KEY_COLUMNS = [c for c in RAW_COLUMNS if c not in KEY_COLUMNS]

# Order that picks the kept copy of a repeated trip: the non-key columns,
# then the key columns, each ascending with NULLs first.
KEPT_COPY_ORDER = NON_KEY_COLUMNS + KEY_COLUMNS

# The header line of a monthly CSV file.
FEED_HEADER = ",".join(RAW_COLUMNS)

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_WITH_SOURCE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)]
)
LANDED_SCHEMA = T.StructType(
    RAW_WITH_SOURCE_SCHEMA.fields + [T.StructField("line_number", T.LongType(), True)]
)

QUARTER_COLUMNS = ["trip_date", "trip_year", "trip_quarter"]
HOUR_COLUMNS = ["trip_month", "trip_day_of_month", "trip_hour_of_day"]
CALENDAR_COLUMNS = QUARTER_COLUMNS + HOUR_COLUMNS
METRIC_COLUMNS = ["tip_percentage", "trip_duration_in_hour", "trip_speed"]

# Clean trips: 27 columns.
CLEAN_COLUMNS = HEAD_COLUMNS + CALENDAR_COLUMNS + BODY_COLUMNS + METRIC_COLUMNS

TIP_GROUP = ["trip_year", "trip_quarter"]
SPEED_GROUP = ["trip_year", "trip_month", "trip_day_of_month", "trip_hour_of_day"]

AUDIT_COLUMNS = ["LastUpdatedBy", "LastUpdatedTime"]
STATUS_COLUMN = "processed_status"

TIP_STAGING_COLUMNS = (
    HEAD_COLUMNS + QUARTER_COLUMNS + BODY_COLUMNS
    + ["tip_percentage", "max_tip_pctg", STATUS_COLUMN] + AUDIT_COLUMNS
)
SPEED_STAGING_COLUMNS = (
    HEAD_COLUMNS + CALENDAR_COLUMNS + BODY_COLUMNS
    + ["trip_duration_in_hour", "trip_speed", "max_trip_speed", STATUS_COLUMN]
    + AUDIT_COLUMNS
)
TIP_SUMMARY_COLUMNS = (
    ["TipPctgID", "trip_year", "trip_quarter", "tip_percentage", "max_tip_pctg"]
    + AUDIT_COLUMNS
)
SPEED_SUMMARY_COLUMNS = (
    ["TripSpeedID"] + CALENDAR_COLUMNS + ["trip_speed", "max_trip_speed"] + AUDIT_COLUMNS
)
TIP_HISTORY_COLUMNS = ["TipPctgID"] + [c for c in TIP_STAGING_COLUMNS if c != STATUS_COLUMN]
SPEED_HISTORY_COLUMNS = ["TripSpeedID"] + [
    c for c in SPEED_STAGING_COLUMNS if c != STATUS_COLUMN
]

# Columns the staging definition allows to be NULL.
NULLABLE_STAGING_COLUMNS = [
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
]

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

LANDING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("line_count", T.LongType(), True),
    ]
)

# Stamp written by promotion into summaries and histories.
PROMOTION_SOURCE = "sp_LoadFromStagingToDbo"
# Default LastUpdatedBy of rows exported to staging.
EXPORT_SOURCE = "insight_export"


def _struct(columns, types):
    return T.StructType([T.StructField(c, types[c], True) for c in columns])


COLUMN_TYPES = {
    **RAW_TYPES,
    "trip_date": T.DateType(),
    "trip_year": T.IntegerType(),
    "trip_quarter": T.IntegerType(),
    "trip_month": T.IntegerType(),
    "trip_day_of_month": T.IntegerType(),
    "trip_hour_of_day": T.IntegerType(),
    "tip_percentage": T.DoubleType(),
    "trip_duration_in_hour": T.DoubleType(),
    "trip_speed": T.DoubleType(),
    "max_tip_pctg": T.DoubleType(),
    "max_trip_speed": T.DoubleType(),
    STATUS_COLUMN: T.StringType(),
    "LastUpdatedBy": T.StringType(),
    "LastUpdatedTime": T.TimestampNTZType(),
    "TipPctgID": T.StringType(),
    "TripSpeedID": T.StringType(),
}
TIP_STAGING_SCHEMA = _struct(TIP_STAGING_COLUMNS, COLUMN_TYPES)
SPEED_STAGING_SCHEMA = _struct(SPEED_STAGING_COLUMNS, COLUMN_TYPES)
TIP_SUMMARY_SCHEMA = _struct(TIP_SUMMARY_COLUMNS, COLUMN_TYPES)
SPEED_SUMMARY_SCHEMA = _struct(SPEED_SUMMARY_COLUMNS, COLUMN_TYPES)
TIP_HISTORY_SCHEMA = _struct(TIP_HISTORY_COLUMNS, COLUMN_TYPES)
SPEED_HISTORY_SCHEMA = _struct(SPEED_HISTORY_COLUMNS, COLUMN_TYPES)
