"""Preparing insight rows for the staging tables.

Staging rows carry a pending flag and an audit stamp. The row store's table
definition refuses NULLs in most columns and caps text lengths; instead of
losing refused rows silently, ``enforce_staging_schema`` marks each row with
the reasons it would be refused, so accepted and rejected rows together
always equal the input.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.schemas import (
    AUDIT_COLUMNS,
    EXPORT_SOURCE,
    NULLABLE_STAGING_COLUMNS,
    RAW_COLUMNS,
    SPEED_STAGING_COLUMNS,
    STATUS_COLUMN,
    TIP_STAGING_COLUMNS,
)

# Longest text the staging definition accepts per column.
TEXT_LIMITS = {"store_and_fwd_flag": 1, STATUS_COLUMN: 1, "LastUpdatedBy": 100}
PENDING = "N"
PROMOTED = "Y"


def stamp(run_ts) -> Column:
    """The audit stamp of a run: its wall time truncated to the second."""
    if isinstance(run_ts, Column):
        return F.date_trunc("second", run_ts).cast("timestamp_ntz")
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts)
    return F.lit(run_ts.replace(microsecond=0)).cast("timestamp_ntz")


def audit_columns(df: DataFrame, run_ts, source: str) -> DataFrame:
    """Append the pending flag, the source name and the run stamp."""
    return df.withColumns(
        {
            STATUS_COLUMN: F.lit(PENDING),
            "LastUpdatedBy": F.lit(source),
            "LastUpdatedTime": stamp(run_ts),
        }
    )


def fill_nulls(df: DataFrame) -> DataFrame:
    """Replace NULL with 0 in numeric columns and with '0' in text columns.

    Date and time columns are left as they are.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    # fillna would also replace NaN, which is not missing.
    filled = {c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in numeric}
    return df.withColumns(filled | {c: F.coalesce(F.col(c), F.lit("0")) for c in text})


def enforce_staging_schema(raw: DataFrame) -> DataFrame:
    """Raw rows with the reasons the staging definition refuses them.

    ``reasons`` lists ``null_<column>`` for each required column that is
    NULL and ``long_store_and_fwd_flag`` for a flag over one character, in
    column order; ``accepted`` is true when the list is empty.
    """
    checks = []
    for c in RAW_COLUMNS:
        if c not in NULLABLE_STAGING_COLUMNS:
            checks.append(F.when(F.col(c).isNull(), F.lit(f"null_{c}")))
        if c == "store_and_fwd_flag":
            checks.append(
                F.when(F.length(c) > TEXT_LIMITS[c], F.lit("long_store_and_fwd_flag"))
            )
    reasons = F.array_compact(F.array(*checks))
    return raw.select(*RAW_COLUMNS).withColumn("reasons", reasons).withColumn(
        "accepted", F.size("reasons") == 0
    )


def length_violations(df: DataFrame) -> Column:
    """Reasons a staged row breaks the text limits, as an array (empty when none)."""
    checks = [
        F.when(F.length(c) > n, F.lit(f"long_{c}")) for c, n in TEXT_LIMITS.items() if c in df.columns
    ]
    return F.array_compact(F.array(*checks))


def _stage(insight: DataFrame, columns: list[str], run_ts, source: str) -> DataFrame:
    body = [c for c in columns if c not in (STATUS_COLUMN, *AUDIT_COLUMNS)]
    staged = audit_columns(fill_nulls(insight.select(*body)), run_ts, source)
    return staged.withColumn("reasons", length_violations(staged))


def stage_tip_insight(insight: DataFrame, run_ts, source: str = EXPORT_SOURCE) -> DataFrame:
    """Tip insight rows as tip staging rows, with a ``reasons`` column.

    Rows with an empty ``reasons`` array are the ones to append; see
    ``accepted_rows`` and ``rejected_rows``.
    """
    return _stage(insight, TIP_STAGING_COLUMNS, run_ts, source)


def stage_speed_insight(insight: DataFrame, run_ts, source: str = EXPORT_SOURCE) -> DataFrame:
    """Speed insight rows as speed staging rows, with a ``reasons`` column."""
    return _stage(insight, SPEED_STAGING_COLUMNS, run_ts, source)


def accepted_rows(staged: DataFrame) -> DataFrame:
    return staged.where(F.size("reasons") == 0).drop("reasons")


def rejected_rows(staged: DataFrame) -> DataFrame:
    return staged.where(F.size("reasons") > 0)
