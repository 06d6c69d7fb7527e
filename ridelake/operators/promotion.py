"""Promoting pending staging rows into summaries and histories.

Promotion is a pure function from (staging, summary) to the next summary,
the history rows to append and the flagged staging table. The caller
publishes the three together (see ``ridelake.plans``).

Per summary key the pending row loaded last wins, then the higher maximum,
then the higher metric, so two loads that disagree on a key resolve the
same way on every run. ``duplicate_summary_keys`` reports such disagreements.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import metrics as M
from ridelake.operators.staging import PENDING, PROMOTED, stamp
from ridelake.schemas import (
    AUDIT_COLUMNS,
    PROMOTION_SOURCE,
    SPEED_HISTORY_COLUMNS,
    SPEED_STAGING_COLUMNS,
    SPEED_SUMMARY_COLUMNS,
    STATUS_COLUMN,
    TIP_HISTORY_COLUMNS,
    TIP_STAGING_COLUMNS,
    TIP_SUMMARY_COLUMNS,
)


@dataclass(frozen=True)
class SummaryKind:
    """What differs between the tip and the speed summaries."""

    name: str
    key: str
    value_columns: tuple[str, ...]
    maximum: str
    metric: str
    staging_columns: tuple[str, ...]
    summary_columns: tuple[str, ...]
    history_columns: tuple[str, ...]

    def key_column(self):
        if self.name == "tip":
            return M.tip_summary_key()
        return M.speed_summary_key()


TIP = SummaryKind(
    name="tip",
    key="TipPctgID",
    value_columns=("trip_year", "trip_quarter", "tip_percentage", "max_tip_pctg"),
    maximum="max_tip_pctg",
    metric="tip_percentage",
    staging_columns=tuple(TIP_STAGING_COLUMNS),
    summary_columns=tuple(TIP_SUMMARY_COLUMNS),
    history_columns=tuple(TIP_HISTORY_COLUMNS),
)
SPEED = SummaryKind(
    name="speed",
    key="TripSpeedID",
    value_columns=(
        "trip_date",
        "trip_year",
        "trip_quarter",
        "trip_month",
        "trip_day_of_month",
        "trip_hour_of_day",
        "trip_speed",
        "max_trip_speed",
    ),
    maximum="max_trip_speed",
    metric="trip_speed",
    staging_columns=tuple(SPEED_STAGING_COLUMNS),
    summary_columns=tuple(SPEED_SUMMARY_COLUMNS),
    history_columns=tuple(SPEED_HISTORY_COLUMNS),
)


def pending_rows(staging: DataFrame) -> DataFrame:
    """Staging rows not yet promoted (status exactly 'N')."""
    return staging.where(F.col(STATUS_COLUMN) == F.lit(PENDING))


def mark_processed(staging: DataFrame) -> DataFrame:
    """Every staging row, with 'N' turned into 'Y'; idempotent."""
    status = F.col(STATUS_COLUMN)
    return staging.withColumn(
        STATUS_COLUMN, F.when(status == F.lit(PENDING), F.lit(PROMOTED)).otherwise(status)
    )


def distinct_summary(staging: DataFrame, kind: SummaryKind) -> DataFrame:
    """Distinct summary values among pending rows, keyed; a key may repeat."""
    return (
        pending_rows(staging)
        .select(kind.key_column().alias(kind.key), *kind.value_columns)
        .distinct()
    )


def duplicate_summary_keys(tip_staging: DataFrame, speed_staging: DataFrame) -> DataFrame:
    """Summary keys that pending rows would set to two or more values."""

    def conflicts(staging, kind):
        keyed = pending_rows(staging).select(
            kind.key_column().alias("summary_key"), *kind.value_columns
        )
        per_value = keyed.groupBy("summary_key", *kind.value_columns).agg(
            F.count(F.lit(1)).alias("rows")
        )
        return (
            per_value.groupBy("summary_key")
            .agg(
                F.count(F.lit(1)).alias("distinct_values"),
                F.sum("rows").cast("long").alias("pending_rows"),
            )
            .where("distinct_values >= 2")
            .select(F.lit(kind.name).alias("summary"), "summary_key", "distinct_values", "pending_rows")
        )

    return conflicts(tip_staging, TIP).unionByName(conflicts(speed_staging, SPEED))


def chosen_pending(staging: DataFrame, kind: SummaryKind) -> DataFrame:
    """One pending row per key: latest load, then higher maximum, then higher metric."""
    keyed = pending_rows(staging).withColumn(kind.key, kind.key_column())
    w = Window.partitionBy(kind.key).orderBy(
        F.col("LastUpdatedTime").desc_nulls_last(),
        F.col(kind.maximum).desc_nulls_last(),
        F.col(kind.metric).desc_nulls_last(),
    )
    return keyed.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def upsert_summary(staging: DataFrame, summary: DataFrame, kind: SummaryKind, run_ts) -> DataFrame:
    """The next summary: pending keys replaced or inserted, other rows untouched."""
    chosen = chosen_pending(staging, kind).select(
        kind.key,
        *[c for c in kind.summary_columns if c not in (kind.key, *AUDIT_COLUMNS)],
        F.lit(PROMOTION_SOURCE).alias("LastUpdatedBy"),
        stamp(run_ts).alias("LastUpdatedTime"),
    )
    kept = summary.select(*kind.summary_columns).join(
        chosen.select(kind.key), on=kind.key, how="left_anti"
    )
    return kept.unionByName(chosen.select(*kind.summary_columns))


def history_rows(staging: DataFrame, kind: SummaryKind, run_ts) -> DataFrame:
    """Every pending row, repeats kept, with its key and the run stamp, no status."""
    return (
        pending_rows(staging)
        .withColumn(kind.key, kind.key_column())
        .withColumn("LastUpdatedBy", F.lit(PROMOTION_SOURCE))
        .withColumn("LastUpdatedTime", stamp(run_ts))
        .select(*kind.history_columns)
    )
