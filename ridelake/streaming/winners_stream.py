"""Keeping the winning trips of an insight up to date from a stream of raw trips.

Speed winners are per hour, so those of a date are final. Tip winners are per
quarter, which many dates share: the best trips of each date are stored, and the
quarter's winners are picked from these.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelake.operators.topk import top_per_group
from ridelake.plans import insights
from ridelake.schemas import CLEAN_COLUMNS
from ridelake.sources.lake import Lake
from ridelake.streaming.daily_stream import start_daily_results


def _day_winners(clean: DataFrame, kind: str) -> DataFrame:
    """The trips of each date that can still win: the fastest of each hour, or the best-tipped of the date."""
    if kind == "speed":
        return insights.top_speed_trips(clean)
    return top_per_group(clean, ["trip_date"], "tip_percentage", "max_tip_pctg")


def start_winners(trips: DataFrame, lake: Lake, years, kind: str, checkpoint_path: str,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start maintaining the 'speed' or 'tip' winners in ``lake`` from a stream of raw trips."""
    return start_daily_results(
        trips, lake, years, f"{kind}_stream_trips", f"{kind}_day_winners", f"{kind}_winners_batch",
        partial(_day_winners, kind=kind), checkpoint_path, processing_time,
    )


def current_winners(lake: Lake, kind: str) -> DataFrame:
    """The winning trips as of the last committed batch."""
    lake.refresh()
    days = lake.read(f"{kind}_day_winners")
    return days if kind == "speed" else insights.top_tip_trips(days.select(*CLEAN_COLUMNS))
