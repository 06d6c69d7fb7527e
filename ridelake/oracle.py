"""DuckDB SQL stating what some queries return, used to test them.

Each statement runs over the input tables registered as views under their
own names. Half-even rounding is written out through exact decimals of the
value's shortest text form, because DuckDB's ``round_even`` on doubles
disagrees with Spark's ``bround`` on some values.
"""

RAW = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]
KEY = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
ORDER = [c for c in RAW if c not in KEY] + KEY
BODY = RAW[3:]
RAW_LIST = ", ".join(RAW)
BODY_LIST = ", ".join(BODY)
ORDER_LIST = ", ".join(f"{c} ASC NULLS FIRST" for c in ORDER)
CLEAN_LIST = ", ".join(
    RAW[:3]
    + ["trip_date", "trip_year", "trip_quarter", "trip_month", "trip_day_of_month", "trip_hour_of_day"]
    + BODY
    + ["tip_percentage", "trip_duration_in_hour", "trip_speed"]
)
YEARS = "(SELECT unnest(var_trip_year_lst) FROM job_manifest WHERE manifest_name = 'h1_2020')"
RUN_TS = "TIMESTAMP '2020-07-01 00:00:00'"


def bround(expr: str, places: int) -> str:
    """Spark's ``bround(expr, places)`` for a double, in DuckDB."""
    p = 10**places
    d = f"(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)) * {p})"
    return (
        f"(CAST(CASE WHEN {d} - floor({d}) = 0.5 THEN floor({d}) + abs(floor({d}) % 2) "
        f"ELSE round({d}) END AS DOUBLE) / {p})"
    )


SECONDS = "CAST(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) AS BIGINT)"
HOURS = bround(f"CAST({SECONDS} AS DOUBLE) / 3600", 3)
TIP_PCT = bround("tip_amount / nullif(total_amount, 0) * 100", 2)
SPEED_OF = bround("trip_distance / nullif(trip_duration_in_hour, 0)", 2)
VALID = (
    "coalesce(trip_duration_in_hour >= 0.0167, false) AND coalesce(fare_amount >= 0, false) "
    "AND coalesce(fare_amount > tip_amount, false) AND coalesce(trip_distance > 0, false) "
    "AND coalesce(PULocationID <> DOLocationID, false) AND coalesce(payment_type IN (1, 2), false)"
)

KEPT_RAW = f"""
SELECT {RAW_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(KEY)} ORDER BY {ORDER_LIST}) AS rn
  FROM trip_records
  WHERE year(tpep_pickup_datetime) IN {YEARS}
) WHERE rn = 1
"""

KEPT = f"""
SELECT *, {SPEED_OF} AS trip_speed FROM (
  SELECT {", ".join(RAW[:3])},
         CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         CAST(year(tpep_pickup_datetime) AS INT) AS trip_year,
         CAST(quarter(tpep_pickup_datetime) AS INT) AS trip_quarter,
         CAST(month(tpep_pickup_datetime) AS INT) AS trip_month,
         CAST(day(tpep_pickup_datetime) AS INT) AS trip_day_of_month,
         CAST(hour(tpep_pickup_datetime) AS INT) AS trip_hour_of_day,
         {BODY_LIST},
         {TIP_PCT} AS tip_percentage,
         {HOURS} AS trip_duration_in_hour
  FROM ({KEPT_RAW}) k
) d
"""

CLEAN = f"SELECT {CLEAN_LIST} FROM ({KEPT}) c WHERE {VALID}"


def _top(metric: str, out: str, keys: str) -> str:
    return f"""
SELECT {CLEAN_LIST}, mx AS {out} FROM (
  SELECT *, max({metric}) OVER (PARTITION BY {keys}) AS mx FROM ({CLEAN}) c
) t WHERE {metric} = mx
"""


def _window(metric: str, out: str, keys: str) -> str:
    return f"SELECT {CLEAN_LIST}, max({metric}) OVER (PARTITION BY {keys}) AS {out} FROM ({CLEAN}) c"


TIP_KEYS = "trip_year, trip_quarter"
SPEED_KEYS = "trip_year, trip_month, trip_day_of_month, trip_hour_of_day"
TIP_ID = "CAST(trip_year AS VARCHAR) || '-' || CAST(trip_quarter AS VARCHAR)"
SPEED_ID = (
    "CAST(trip_year AS VARCHAR) || '-' || CAST(trip_month AS VARCHAR) || '-' || "
    "CAST(trip_day_of_month AS VARCHAR) || '-' || CAST(trip_hour_of_day AS VARCHAR)"
)
TIP_VALUES = "trip_year, trip_quarter, tip_percentage, max_tip_pctg"
SPEED_VALUES = (
    "trip_date, trip_year, trip_quarter, trip_month, trip_day_of_month, trip_hour_of_day, "
    "trip_speed, max_trip_speed"
)


def _rule(name: str, cond: str) -> str:
    return f"SELECT * FROM trip_records WHERE {cond}"


def _upsert(staging: str, summary: str, key_expr: str, key: str, values: str, maximum: str,
            metric: str) -> str:
    return f"""
WITH chosen AS (
  SELECT {key_expr} AS {key}, {values},
         row_number() OVER (PARTITION BY {key_expr}
                            ORDER BY LastUpdatedTime DESC, {maximum} DESC, {metric} DESC) AS pick
  FROM {staging} WHERE processed_status = 'N'
)
SELECT {key}, {values}, LastUpdatedBy, LastUpdatedTime FROM {summary}
WHERE {key} NOT IN (SELECT {key} FROM chosen)
UNION ALL
SELECT {key}, {values}, 'sp_LoadFromStagingToDbo', {RUN_TS} FROM chosen WHERE pick = 1
"""


def _digits(p: str) -> str:
    return f"coalesce(regexp_full_match({p}, '[0-9]+'), false)"


def _value(p: str) -> str:
    return f"CASE WHEN {_digits(p)} THEN TRY_CAST(ltrim({p}, '0') || '0' AS HUGEINT) / 10 END"


TIP_YEAR_RESP = """
SELECT trip_year, CASE WHEN count(*) = 1 THEN '{"maxTipPercentage":' || CAST(min(n) AS VARCHAR) || '}'
  ELSE '{"maxTipPercentages":[' || string_agg('{"quarter":' || CAST(trip_quarter AS VARCHAR)
       || ',"maxTipPercentage":' || CAST(n AS VARCHAR) || '}', ',' ORDER BY trip_quarter) || ']}' END AS r
FROM (SELECT trip_year, trip_quarter, CAST(__ROUND__ AS INT) AS n FROM tip_summary) t GROUP BY trip_year
""".replace("__ROUND__", bround("max_tip_pctg", 0))
TIP_Q_RESP = """
SELECT trip_year, trip_quarter, '{"maxTipPercentage":' || CAST(CAST(__ROUND__ AS INT) AS VARCHAR) || '}' AS r
FROM tip_summary
""".replace("__ROUND__", bround("max_tip_pctg", 0))
SPEED_DAY_RESP = """
SELECT trip_year, trip_month, trip_day_of_month, trip_date,
  '{"tripSpeeds":[' || string_agg('{"hour":' || CAST(trip_hour_of_day + 1 AS VARCHAR) || ',"maxSpeed":'
   || CAST(CAST(__ROUND__ AS INT) AS VARCHAR) || '}', ',' ORDER BY trip_hour_of_day) || ']}' AS r
FROM speed_summary GROUP BY trip_year, trip_month, trip_day_of_month, trip_date
""".replace("__ROUND__", bround("max_trip_speed", 0))

BATCH_LOOKUP = f"""
WITH req AS (
  SELECT request_id,
    kind = 'tip' AND trip_year IS NOT NULL AND {_digits('trip_year')}
      AND (trip_quarter IS NULL OR {_digits('trip_quarter')}) AS tip_ok,
    kind = 'speed' AND trip_year IS NOT NULL AND {_digits('trip_year')}
      AND (trip_month IS NULL OR {_digits('trip_month')})
      AND (trip_day IS NULL OR {_digits('trip_day')}) AS speed_ok,
    trip_quarter IS NULL AS no_quarter,
    {_value('trip_year')} AS y, {_value('trip_quarter')} AS q,
    coalesce({_value('trip_month')}, 1) AS m, coalesce({_value('trip_day')}, 1) AS d
  FROM lookup_requests
), ans AS (
  SELECT request_id, CASE
    WHEN tip_ok AND no_quarter THEN (SELECT r FROM ({TIP_YEAR_RESP}) t WHERE t.trip_year = y)
    WHEN tip_ok THEN (SELECT r FROM ({TIP_Q_RESP}) t WHERE t.trip_year = y AND t.trip_quarter = q)
    WHEN speed_ok THEN (SELECT r FROM ({SPEED_DAY_RESP}) t
                        WHERE t.trip_year = y AND t.trip_month = m AND t.trip_day_of_month = d)
  END AS response FROM req
)
SELECT request_id, CAST(CASE WHEN response IS NULL THEN 1 ELSE 0 END AS INT) AS status, response FROM ans
"""

REJECTED_REASONS = f"""
WITH k AS ({KEPT}), f AS (
  SELECT NOT coalesce(trip_duration_in_hour >= 0.0167, false) AS min_duration,
         NOT coalesce(fare_amount >= 0, false) AS fare_nonnegative,
         NOT coalesce(fare_amount > tip_amount, false) AS fare_above_tip,
         NOT coalesce(trip_distance > 0, false) AS positive_distance,
         NOT coalesce(PULocationID <> DOLocationID, false) AS distinct_zones,
         NOT coalesce(payment_type IN (1, 2), false) AS payment_type
  FROM k
), n AS (
  SELECT *, CAST(min_duration AS INT) + CAST(fare_nonnegative AS INT) + CAST(fare_above_tip AS INT)
          + CAST(positive_distance AS INT) + CAST(distinct_zones AS INT) + CAST(payment_type AS INT) AS nf
  FROM f
)
SELECT 'min_duration' AS rule, count(*) FILTER (WHERE min_duration) AS trips,
       count(*) FILTER (WHERE min_duration AND nf = 1) AS only_reason FROM n
UNION ALL SELECT 'fare_nonnegative', count(*) FILTER (WHERE fare_nonnegative),
       count(*) FILTER (WHERE fare_nonnegative AND nf = 1) FROM n
UNION ALL SELECT 'fare_above_tip', count(*) FILTER (WHERE fare_above_tip),
       count(*) FILTER (WHERE fare_above_tip AND nf = 1) FROM n
UNION ALL SELECT 'positive_distance', count(*) FILTER (WHERE positive_distance),
       count(*) FILTER (WHERE positive_distance AND nf = 1) FROM n
UNION ALL SELECT 'distinct_zones', count(*) FILTER (WHERE distinct_zones),
       count(*) FILTER (WHERE distinct_zones AND nf = 1) FROM n
UNION ALL SELECT 'payment_type', count(*) FILTER (WHERE payment_type),
       count(*) FILTER (WHERE payment_type AND nf = 1) FROM n
"""

VALIDITY_BY_MONTH = f"""
WITH r AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INT) AS trip_year,
         CAST(month(tpep_pickup_datetime) AS INT) AS trip_month, count(*) AS raw_rows
  FROM trip_records WHERE year(tpep_pickup_datetime) IN {YEARS} GROUP BY 1, 2
), k AS (
  SELECT trip_year, trip_month, count(*) AS trips, count(*) FILTER (WHERE {VALID}) AS valid_trips
  FROM ({KEPT}) x GROUP BY 1, 2
)
SELECT r.trip_year, r.trip_month, raw_rows, coalesce(trips, 0) AS trips, coalesce(valid_trips, 0) AS valid_trips
FROM r LEFT JOIN k USING (trip_year, trip_month)
"""

DUPLICATE_TRIP_REPORT = f"""
WITH rows AS (SELECT source_file, {RAW_LIST}, count(*) AS n FROM trip_records GROUP BY ALL),
trips AS (SELECT source_file, {", ".join(KEY)}, sum(n) AS rows, count(*) AS distinct_rows
          FROM rows GROUP BY ALL)
SELECT source_file, CAST(sum(rows) AS BIGINT) AS raw_rows, CAST(sum(distinct_rows) AS BIGINT) AS distinct_rows,
       count(*) AS distinct_trips, count(*) FILTER (WHERE distinct_rows >= 2) AS conflicting_trips
FROM trips GROUP BY source_file
"""

SHARED_TRIPS_BETWEEN_FILES = f"""
WITH trips AS (SELECT DISTINCT {", ".join(KEY)}, source_file FROM trip_records),
firsts AS (SELECT source_file, min(source_file) OVER (PARTITION BY {", ".join(KEY)}) AS first_file FROM trips),
files AS (SELECT source_file, count(*) AS file_trips FROM trips GROUP BY ALL)
SELECT s.source_file, s.first_file, count(*) AS shared_trips, any_value(f.file_trips) AS file_trips, count(*) / any_value(f.file_trips) AS share
FROM firsts s JOIN files f ON f.source_file IS NOT DISTINCT FROM s.source_file
WHERE s.source_file IS DISTINCT FROM s.first_file GROUP BY s.source_file, s.first_file
"""

LATE_ROWS_BY_FILE = """
WITH f AS (
  SELECT *, TRY_CAST(substr(source_file, strpos(source_file, '_') + 1, 7) || '-01' AS DATE) AS m
  FROM trip_records
)
SELECT source_file, count(*) AS raw_rows,
  count(*) FILTER (WHERE tpep_pickup_datetime < CAST(m AS TIMESTAMP)) AS rows_before,
  count(*) FILTER (WHERE tpep_pickup_datetime >= CAST(m + INTERVAL 1 MONTH AS TIMESTAMP)) AS rows_after,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup
FROM f GROUP BY source_file
"""

AUDIT_SERVING_TABLES = f"""
WITH c AS ({CLEAN}),
expected AS (
  SELECT 'tip' AS summary, {TIP_ID} AS summary_key, max(tip_percentage) AS expected FROM c
  WHERE tip_percentage IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'speed', {SPEED_ID}, max(trip_speed) FROM c WHERE trip_speed IS NOT NULL GROUP BY ALL
),
stored AS (
  SELECT 'tip' AS summary, TipPctgID AS summary_key, max_tip_pctg AS stored FROM tip_summary WHERE trip_year IN {YEARS}
  UNION ALL
  SELECT 'speed', TripSpeedID, max_trip_speed FROM speed_summary WHERE trip_year IN {YEARS}
)
SELECT summary, summary_key, stored, expected,
       CASE WHEN stored IS NULL THEN 'missing' WHEN expected IS NULL THEN 'surplus'
            WHEN stored = expected THEN 'equal' ELSE 'different' END AS state
FROM stored FULL JOIN expected USING (summary, summary_key)
"""

REVIEW_SPEED_WINNERS = f"""
WITH c AS MATERIALIZED ({CLEAN}),
h AS (SELECT {SPEED_KEYS}, max(trip_speed) AS top, count(*) AS hour_trips, median(trip_speed) AS hour_median_speed
      FROM c GROUP BY ALL),
r AS (SELECT PULocationID, DOLocationID, count(*) AS route_trips, median(trip_distance) AS route_median_distance
      FROM c GROUP BY ALL),
u AS (SELECT {SPEED_KEYS}, max(trip_speed) AS runner_up_speed FROM c JOIN h USING ({SPEED_KEYS})
      WHERE trip_speed < top GROUP BY ALL)
SELECT {", ".join(KEY)}, trip_distance, trip_speed, hour_trips, hour_median_speed, runner_up_speed, route_trips,
       route_median_distance
FROM c JOIN h USING ({SPEED_KEYS}) JOIN r USING (PULocationID, DOLocationID) LEFT JOIN u USING ({SPEED_KEYS})
WHERE trip_speed = top
"""

ZONE_HOUR_DEMAND = f"""
WITH c AS MATERIALIZED ({CLEAN}),
p AS (SELECT PULocationID AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS n
      FROM c GROUP BY ALL),
o AS (SELECT DOLocationID AS zone_id, date_trunc('hour', tpep_dropoff_datetime) AS hour_start, count(*) AS n
      FROM c GROUP BY ALL),
zones AS (SELECT zone_id FROM p UNION SELECT zone_id FROM o),
hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM p)
SELECT z.zone_id, h.hour_start, coalesce(p.n, 0) AS pickups, coalesce(o.n, 0) AS dropoffs,
       CASE WHEN h.hour_start - INTERVAL 24 HOUR >= (SELECT min(hour_start) FROM p) THEN coalesce(d.n, 0) END
         AS pickups_day_before,
       CASE WHEN h.hour_start - INTERVAL 168 HOUR >= (SELECT min(hour_start) FROM p) THEN coalesce(w.n, 0) END
         AS pickups_week_before
FROM zones z CROSS JOIN hours h
LEFT JOIN p ON p.zone_id = z.zone_id AND p.hour_start = h.hour_start
LEFT JOIN o ON o.zone_id = z.zone_id AND o.hour_start = h.hour_start
LEFT JOIN p d ON d.zone_id = z.zone_id AND d.hour_start = h.hour_start - INTERVAL 24 HOUR
LEFT JOIN p w ON w.zone_id = z.zone_id AND w.hour_start = h.hour_start - INTERVAL 168 HOUR
"""

UNUSUAL_DEMAND_HOURS = f"""
WITH series AS (SELECT zone_id, hour_start, pickups, dayofweek(hour_start) AS day, hour(hour_start) AS hour FROM ({ZONE_HOUR_DEMAND}) z),
usual AS (SELECT *, median(pickups) OVER (PARTITION BY zone_id, day, hour) AS usual_pickups FROM series),
rated AS (SELECT *, median(abs(pickups - usual_pickups)) OVER (PARTITION BY zone_id, day, hour) AS usual_distance FROM usual),
unusual AS (
  SELECT *, (pickups - usual_pickups) / greatest(1.4826 * usual_distance, sqrt(greatest(usual_pickups, 1))) AS score
  FROM rated WHERE abs(score) >= 5
),
starts AS (
  SELECT u.* FROM unusual u LEFT JOIN unusual b
  ON b.zone_id = u.zone_id AND b.hour_start = u.hour_start - INTERVAL 1 HOUR AND sign(b.score) = sign(u.score)
  WHERE b.zone_id IS NULL
)
SELECT u.zone_id, u.hour_start, u.pickups, u.usual_pickups, u.usual_distance, u.score,
       (SELECT max(s.hour_start) FROM starts s
        WHERE s.zone_id = u.zone_id AND sign(s.score) = sign(u.score) AND s.hour_start <= u.hour_start) AS since
FROM unusual u
"""

TRIPS_UNDER_WAY = f"""
WITH trips AS (SELECT PULocationID AS zone_id, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM ({CLEAN}) c),
zones AS (SELECT zone_id, p, d FROM trips UNION ALL SELECT NULL, p, d FROM trips),
moments AS (
  SELECT zone_id, p AS t FROM zones
  UNION SELECT zone_id, t FROM (SELECT zone_id, d, unnest(generate_series(date_trunc('hour', p) + INTERVAL 1 HOUR, d, INTERVAL 1 HOUR)) AS t FROM zones) WHERE t < d
),
levels AS (
  SELECT m.zone_id, m.t, count(*) AS n, count(*) FILTER (WHERE z.p < m.t - INTERVAL 1 DAY) AS long
  FROM moments m JOIN zones z ON coalesce(m.zone_id, -1) = coalesce(z.zone_id, -1) AND z.p <= m.t AND m.t < z.d GROUP BY ALL
)
SELECT zone_id, date_trunc('hour', t) AS hour_start, n AS most_under_way, t AS peak_at, long AS over_a_day FROM levels
QUALIFY row_number() OVER (PARTITION BY zone_id, date_trunc('hour', t) ORDER BY n DESC, t) = 1
"""

FARE_OUTLIERS = f"""
SELECT {", ".join(KEY)}, RatecodeID, trip_distance, fare_amount, usual_fare, comparable_trips FROM (
  SELECT *, median(fare_amount) OVER kind AS usual_fare, count(*) OVER kind AS comparable_trips
  FROM (SELECT *, {bround("trip_distance", 1)} AS tenths FROM ({CLEAN}) c) t WINDOW kind AS (PARTITION BY RatecodeID, tenths)
) WHERE comparable_trips >= 10 AND (fare_amount > 2 * usual_fare OR fare_amount < usual_fare / 2)
"""

COLUMN_TYPES = ["int", "time", "time", "int", "double", "int", "text", "int", "int", "int"] + ["double"] * 8
INFER_FEED_SCHEMA = f"""
WITH lines AS (SELECT file_name, line_number, regexp_replace(line, '\\r\\z', '') AS line FROM feed_lines),
records AS (SELECT file_name, line_number, string_split(line, ',') AS f FROM lines WHERE line NOT IN ('', '{",".join(RAW)}') AND len(string_split(line, ',')) = 18),
fields AS (SELECT file_name, line_number, unnest(range(1, 19)) AS position, trim(unnest(f), ' ') AS v FROM records),
cleaned AS (SELECT * REPLACE (nullif(CASE WHEN len(v) >= 2 AND v LIKE '"%"' THEN trim(v[2:-2], ' ') ELSE v END, '') AS v) FROM fields),
typed AS (
  SELECT *, v IS NULL OR (regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS INT) IS NOT NULL) AS is_int,
    v IS NULL OR (regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL) AS is_bigint,
    v IS NULL OR regexp_full_match(v, '-?[0-9]+(\\.[0-9]+)?') AS is_double,
    v IS NULL OR (regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS is_time
  FROM cleaned
),
judged AS (SELECT *, NOT CASE {COLUMN_TYPES}[position] WHEN 'int' THEN is_int WHEN 'double' THEN is_double WHEN 'time' THEN is_time ELSE true END AS misfit FROM typed),
found AS (
  SELECT position, CASE WHEN count(v) = 0 THEN 'string' WHEN bool_and(is_int) THEN 'int' WHEN bool_and(is_bigint) THEN 'bigint'
      WHEN bool_and(is_double) THEN 'double' WHEN bool_and(is_time) THEN 'timestamp' ELSE 'string' END AS inferred_type,
    count(*) FILTER (WHERE v IS NULL) / count(*) AS null_share, count(*) FILTER (WHERE misfit) AS misfits,
    min((file_name, line_number)) FILTER (WHERE misfit) AS first
  FROM judged GROUP BY position
)
SELECT CAST(p AS INT) AS position, {RAW}[p] AS column_name, coalesce(inferred_type, 'string') AS inferred_type, null_share,
  coalesce(misfits, 0) AS misfits, first[1] AS misfit_file, first[2] AS misfit_line
FROM range(1, 19) r(p) LEFT JOIN found ON position = p
"""

ORACLE_SQL: dict[str, str] = {
    "trip_key": f"""SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
        CAST(VendorID AS VARCHAR) || strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')
        || strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') || CAST(PULocationID AS VARCHAR)
        || CAST(DOLocationID AS VARCHAR) AS trip_identifier FROM trip_records""",
    "trip_date": "SELECT tpep_pickup_datetime, CAST(tpep_pickup_datetime AS DATE) AS trip_date FROM trip_records",
    "calendar_parts": """SELECT tpep_pickup_datetime, CAST(year(tpep_pickup_datetime) AS INT) AS trip_year,
        CAST(quarter(tpep_pickup_datetime) AS INT) AS trip_quarter,
        CAST(month(tpep_pickup_datetime) AS INT) AS trip_month,
        CAST(day(tpep_pickup_datetime) AS INT) AS trip_day_of_month,
        CAST(hour(tpep_pickup_datetime) AS INT) AS trip_hour_of_day FROM trip_records""",
    "tip_percentage": f"SELECT tip_amount, total_amount, {TIP_PCT} AS tip_percentage FROM trip_records",
    "duration_seconds": f"""SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
        {SECONDS} AS trip_duration_in_seconds FROM trip_records""",
    "duration_hours": f"""SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
        {HOURS} AS trip_duration_in_hour FROM trip_records""",
    "trip_speed": f"""SELECT trip_distance, trip_duration_in_hour, {SPEED_OF} AS trip_speed
        FROM (SELECT trip_distance, {HOURS} AS trip_duration_in_hour FROM trip_records) t""",
    "filter_years": f"SELECT * FROM trip_records WHERE year(tpep_pickup_datetime) IN {YEARS}",
    "filter_min_duration": f"""SELECT * FROM (SELECT *, {HOURS} AS trip_duration_in_hour FROM trip_records) t
        WHERE trip_duration_in_hour >= 0.0167""",
    "filter_fare_nonnegative": _rule("fare_nonnegative", "fare_amount >= 0"),
    "filter_fare_above_tip": _rule("fare_above_tip", "fare_amount > tip_amount"),
    "filter_positive_distance": _rule("positive_distance", "trip_distance > 0"),
    "filter_distinct_zones": _rule("distinct_zones", "PULocationID <> DOLocationID"),
    "filter_payment_types": _rule("payment_type", "payment_type IN (1, 2)"),
    "valid_trips": f"""SELECT {RAW_LIST}, tip_percentage, trip_duration_in_hour, {SPEED_OF} AS trip_speed
        FROM (SELECT *, {TIP_PCT} AS tip_percentage, {HOURS} AS trip_duration_in_hour FROM trip_records) t
        WHERE {VALID}""",
    "dedup_trips": f"""SELECT {RAW_LIST} FROM (
        SELECT *, row_number() OVER (PARTITION BY {", ".join(KEY)} ORDER BY {ORDER_LIST}) AS rn
        FROM trip_records) t WHERE rn = 1""",
    "dedup_trips_concat_key": f"""SELECT {RAW_LIST}, trip_identifier FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_identifier ORDER BY {ORDER_LIST}) AS rn FROM (
          SELECT *, CAST(VendorID AS VARCHAR) || strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')
            || strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') || CAST(PULocationID AS VARCHAR)
            || CAST(DOLocationID AS VARCHAR) AS trip_identifier FROM trip_records) k) t WHERE rn = 1""",
    "normalize_trips": f"""SELECT {", ".join(RAW[:3])},
        CAST(tpep_pickup_datetime AS DATE) AS trip_date,
        CAST(year(tpep_pickup_datetime) AS INT) AS trip_year,
        CAST(quarter(tpep_pickup_datetime) AS INT) AS trip_quarter,
        CAST(month(tpep_pickup_datetime) AS INT) AS trip_month,
        CAST(day(tpep_pickup_datetime) AS INT) AS trip_day_of_month,
        CAST(hour(tpep_pickup_datetime) AS INT) AS trip_hour_of_day, {BODY_LIST},
        CAST(VendorID AS VARCHAR) || strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')
        || strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') || CAST(PULocationID AS VARCHAR)
        || CAST(DOLocationID AS VARCHAR) AS trip_identifier FROM trip_records""",
    "clean_trips": CLEAN,
    "top_tip_trips": _top("tip_percentage", "max_tip_pctg", TIP_KEYS),
    "top_speed_trips": _top("trip_speed", "max_trip_speed", SPEED_KEYS),
    "publish_tip_insight": _top("tip_percentage", "max_tip_pctg", TIP_KEYS),
    "publish_speed_insight": _top("trip_speed", "max_trip_speed", SPEED_KEYS),
    "window_max_tip": _window("tip_percentage", "max_tip_pctg", TIP_KEYS),
    "window_max_speed": _window("trip_speed", "max_trip_speed", SPEED_KEYS),
    "audit_serving_tables": AUDIT_SERVING_TABLES,
    "review_speed_winners": REVIEW_SPEED_WINNERS,
    "zone_hour_demand": ZONE_HOUR_DEMAND,
    "unusual_demand_hours": UNUSUAL_DEMAND_HOURS,
    "stream_zone_demand": f"SELECT zone_id, hour_start, pickups FROM ({ZONE_HOUR_DEMAND}) z WHERE pickups > 0",
    "trips_under_way": TRIPS_UNDER_WAY,
    "fare_outliers": FARE_OUTLIERS,
    "infer_feed_schema": INFER_FEED_SCHEMA,
    "rejected_trip_reasons": REJECTED_REASONS,
    "validity_by_month": VALIDITY_BY_MONTH,
    "duplicate_trip_report": DUPLICATE_TRIP_REPORT,
    "shared_trips_between_files": SHARED_TRIPS_BETWEEN_FILES,
    "late_rows_by_file": LATE_ROWS_BY_FILE,
    "pending_tip_rows": "SELECT * FROM tip_staging WHERE processed_status = 'N'",
    "pending_speed_rows": "SELECT * FROM speed_staging WHERE processed_status = 'N'",
    "mark_tip_processed": """SELECT * REPLACE (CASE WHEN processed_status = 'N' THEN 'Y'
        ELSE processed_status END AS processed_status) FROM tip_staging""",
    "mark_speed_processed": """SELECT * REPLACE (CASE WHEN processed_status = 'N' THEN 'Y'
        ELSE processed_status END AS processed_status) FROM speed_staging""",
    "distinct_tip_summary": f"""SELECT DISTINCT {TIP_ID} AS TipPctgID, {TIP_VALUES}
        FROM tip_staging WHERE processed_status = 'N'""",
    "distinct_speed_summary": f"""SELECT DISTINCT {SPEED_ID} AS TripSpeedID, {SPEED_VALUES}
        FROM speed_staging WHERE processed_status = 'N'""",
    "summary_keys": f"""SELECT trip_year, trip_quarter, trip_month, trip_day_of_month, trip_hour_of_day,
        {TIP_ID} AS TipPctgID, {SPEED_ID} AS TripSpeedID FROM speed_staging""",
    "duplicate_summary_keys": f"""
        SELECT 'tip' AS summary, k AS summary_key, count(DISTINCT v) AS distinct_values, count(*) AS pending_rows
        FROM (SELECT {TIP_ID} AS k, ({TIP_VALUES}) AS v FROM tip_staging WHERE processed_status = 'N') t
        GROUP BY k HAVING count(DISTINCT v) >= 2
        UNION ALL
        SELECT 'speed', k, count(DISTINCT v), count(*)
        FROM (SELECT {SPEED_ID} AS k, ({SPEED_VALUES}) AS v FROM speed_staging WHERE processed_status = 'N') t
        GROUP BY k HAVING count(DISTINCT v) >= 2""",
    "upsert_tip_summary": _upsert("tip_staging", "tip_summary", TIP_ID, "TipPctgID",
                                  "trip_year, trip_quarter, tip_percentage, max_tip_pctg",
                                  "max_tip_pctg", "tip_percentage"),
    "upsert_speed_summary": _upsert("speed_staging", "speed_summary", SPEED_ID, "TripSpeedID",
                                    SPEED_VALUES, "max_trip_speed", "trip_speed"),
    "promote_tip_staging": _upsert("tip_staging", "tip_summary", TIP_ID, "TipPctgID",
                                   "trip_year, trip_quarter, tip_percentage, max_tip_pctg",
                                   "max_tip_pctg", "tip_percentage"),
    "promote_speed_staging": _upsert("speed_staging", "speed_summary", SPEED_ID, "TripSpeedID",
                                     SPEED_VALUES, "max_trip_speed", "trip_speed"),
    "append_tip_details": f"""SELECT {TIP_ID} AS TipPctgID, * EXCLUDE (processed_status, LastUpdatedBy,
        LastUpdatedTime), 'sp_LoadFromStagingToDbo' AS LastUpdatedBy, {RUN_TS} AS LastUpdatedTime
        FROM tip_staging WHERE processed_status = 'N'""",
    "append_speed_details": f"""SELECT {SPEED_ID} AS TripSpeedID, * EXCLUDE (processed_status, LastUpdatedBy,
        LastUpdatedTime), 'sp_LoadFromStagingToDbo' AS LastUpdatedBy, {RUN_TS} AS LastUpdatedTime
        FROM speed_staging WHERE processed_status = 'N'""",
    "round_to_int": f"""SELECT TripSpeedID, max_trip_speed, CAST({bround('max_trip_speed', 0)} AS INT) AS maxSpeed
        FROM speed_summary""",
    "one_based_hour": "SELECT TripSpeedID, trip_hour_of_day, trip_hour_of_day + 1 AS hour FROM speed_summary",
    "sort_speeds_by_hour": f"""SELECT TripSpeedID, trip_date,
        CAST(row_number() OVER (PARTITION BY trip_date ORDER BY trip_hour_of_day) AS INT) AS position,
        trip_hour_of_day + 1 AS hour, CAST({bround('max_trip_speed', 0)} AS INT) AS maxSpeed FROM speed_summary""",
    "rename_for_response": """
        SELECT 'tip' AS kind, TipPctgID AS id, CAST(trip_year AS VARCHAR) AS period, trip_quarter AS quarter,
               CAST(NULL AS INT) AS hour, max_tip_pctg AS value FROM tip_summary
        UNION ALL
        SELECT 'speed', TripSpeedID, strftime(trip_date, '%Y-%m-%d'), CAST(NULL AS INT), trip_hour_of_day,
               max_trip_speed FROM speed_summary""",
    "response_json": "SELECT trip_date, r AS response FROM (" + SPEED_DAY_RESP + ") t",
    "batch_lookup": BATCH_LOOKUP,
    "fill_nulls": """SELECT * REPLACE (coalesce(VendorID, 0) AS VendorID, coalesce(passenger_count, 0) AS
        passenger_count, coalesce(trip_distance, 0) AS trip_distance, coalesce(RatecodeID, 0) AS RatecodeID,
        coalesce(store_and_fwd_flag, '0') AS store_and_fwd_flag, coalesce(PULocationID, 0) AS PULocationID,
        coalesce(DOLocationID, 0) AS DOLocationID, coalesce(payment_type, 0) AS payment_type,
        coalesce(fare_amount, 0) AS fare_amount, coalesce(extra, 0) AS extra, coalesce(mta_tax, 0) AS mta_tax,
        coalesce(tip_amount, 0) AS tip_amount, coalesce(tolls_amount, 0) AS tolls_amount,
        coalesce(improvement_surcharge, 0) AS improvement_surcharge, coalesce(total_amount, 0) AS total_amount,
        coalesce(congestion_surcharge, 0) AS congestion_surcharge,
        coalesce(trip_duration_in_hour, 0) AS trip_duration_in_hour, coalesce(trip_speed, 0) AS trip_speed,
        coalesce(max_trip_speed, 0) AS max_trip_speed, coalesce(processed_status, '0') AS processed_status,
        coalesce(LastUpdatedBy, '0') AS LastUpdatedBy) FROM speed_staging""",
}
