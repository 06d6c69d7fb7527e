"""Normalising, filtering and deduplicating raw trips.

The kept copy of a repeated trip is chosen by a total order over the raw
columns, so the result does not depend on row order or partitioning.
Deduplication is a ``row_number() == 1`` window: Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so even a trip repeated
millions of times reaches the reducer as one row per map task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import metrics as M
from ridelake.functions import rules as R
from ridelake.schemas import (
    BODY_COLUMNS,
    CLEAN_COLUMNS,
    KEPT_COPY_ORDER,
    KEY_COLUMNS,
    RAW_COLUMNS,
)

KEY_MODES = ("columns", "concat")


def normalize_trips(raw: DataFrame) -> DataFrame:
    """Typed raw trips with the text trip key and six calendar columns."""
    cal = M.calendar_parts()
    return raw.select(
        "VendorID",
        M.PICKUP,
        M.DROPOFF,
        M.trip_date().alias("trip_date"),
        *[cal[c].alias(c) for c in cal],
        *BODY_COLUMNS,
        M.trip_key().alias("trip_identifier"),
    )


def year_filter(years) -> Column:
    """Pickup year in ``years``.

    A redundant range on the pickup time is added so the Parquet scan can
    skip row groups; ``year(ts) IN (...)`` alone does not push down.
    """
    years = sorted({int(y) for y in years})
    if not years:
        return F.lit(False)
    pickup = F.col(M.PICKUP)
    lo = F.make_timestamp_ntz(F.lit(years[0]), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(years[-1] + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return (pickup >= lo) & (pickup < hi) & F.year(pickup).isin(*years)


def filter_years(raw: DataFrame, years) -> DataFrame:
    """Raw trips whose pickup year is listed."""
    return raw.where(year_filter(years))


def kept_copy_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in KEPT_COPY_ORDER]


def dedup_trips(raw: DataFrame, key_mode: str = "columns") -> DataFrame:
    """One row per trip: the first copy in the kept-copy order.

    ``key_mode="columns"`` groups on the five key columns, NULL equal to NULL.
    ``key_mode="concat"`` groups on the text key, which merges trips whose
    texts collide and puts every trip with a NULL key part in one group; the
    ``trip_identifier`` column is then kept in the output.
    """
    if key_mode not in KEY_MODES:
        raise ValueError(f"key_mode must be one of {KEY_MODES}")
    df = raw.select(*RAW_COLUMNS)
    if key_mode == "concat":
        df = df.withColumn("trip_identifier", M.trip_key())
        keys = ["trip_identifier"]
    else:
        keys = KEY_COLUMNS
    w = Window.partitionBy(*keys).orderBy(*kept_copy_order())
    return df.withColumn("_copy", F.row_number().over(w)).where("_copy = 1").drop("_copy")


def with_calendar(df: DataFrame) -> DataFrame:
    cal = M.calendar_parts()
    return df.withColumn("trip_date", M.trip_date()).withColumns(cal)


def valid_trips(raw: DataFrame) -> DataFrame:
    """Raw rows passing all six validity rules, with the three metrics appended."""
    return M.with_trip_metrics(raw).where(R.is_valid())


def kept_trips(raw: DataFrame, years, key_mode: str = "columns", checkpoint: bool = False) -> DataFrame:
    """Deduplicated trips of the listed years with calendar, metrics and ``is_valid``.

    This is the state from which clean trips are cut: every kept copy,
    valid or not, so that later copies can be merged in incrementally.
    ``checkpoint=True`` materialises the year-filtered raw rows in the
    shared checkpoint folder first; the filter is still pushed to the scan.
    """
    selected = filter_years(raw, years)
    if checkpoint:
        from ridelake.session import cut_lineage

        selected = cut_lineage(selected)
    kept = dedup_trips(selected, key_mode)
    derived = M.with_trip_metrics(with_calendar(kept))
    return derived.select(*CLEAN_COLUMNS, R.is_valid().alias("is_valid"))


def clean_trips(raw: DataFrame, years, key_mode: str = "columns", checkpoint: bool = False) -> DataFrame:
    """Deduplicated, validated trips of the listed years (27 columns)."""
    return kept_trips(raw, years, key_mode, checkpoint).where("is_valid").select(*CLEAN_COLUMNS)
