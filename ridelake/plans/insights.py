"""The two insights: best-tipped trips per quarter, fastest trips per hour."""

from pyspark.sql import DataFrame

from ridelake.operators.topk import attach_group_max, hour_bound, quarter_bound, top_per_group
from ridelake.schemas import SPEED_GROUP, TIP_GROUP


def top_tip_trips(clean: DataFrame, years=None, materialized: bool = True) -> DataFrame:
    """Clean trips at their quarter's highest tip percentage, ties included.

    For a stored clean table (``materialized``) with ``years``, the number
    of quarters is bounded, so the maxima are hash-aggregated and broadcast
    back: no trip row is shuffled for the insight, however many trips tie.
    For a lazy pipeline (``materialized=False``) one pass ranks within
    quarters with a partial limit before the shuffle, which avoids running
    the deduplication's reduce side twice (about a third cheaper measured).
    """
    bound = quarter_bound(years) if (materialized and years) else None
    return top_per_group(clean, TIP_GROUP, "tip_percentage", "max_tip_pctg", bound)


def top_speed_trips(clean: DataFrame, years=None, materialized: bool = True) -> DataFrame:
    """Clean trips at their calendar hour's highest speed, ties included."""
    bound = hour_bound(years) if (materialized and years) else None
    return top_per_group(clean, SPEED_GROUP, "trip_speed", "max_trip_speed", bound)


def window_max_tip(clean: DataFrame, years) -> DataFrame:
    """Every clean trip with its quarter's highest tip percentage."""
    return attach_group_max(clean, TIP_GROUP, "tip_percentage", "max_tip_pctg", quarter_bound(years))


def window_max_speed(clean: DataFrame, years) -> DataFrame:
    """Every clean trip with its calendar hour's highest speed."""
    return attach_group_max(clean, SPEED_GROUP, "trip_speed", "max_trip_speed", hour_bound(years))
