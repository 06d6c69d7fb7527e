"""Keeping results per pickup date up to date from a stream of raw trips.

Rows may be late by any amount, and a late copy of a trip can replace the kept
one and so bring back trips that it had beaten, or take one away. No watermark
can therefore close a date, and running totals are not enough state.

The state is one copy of every trip, stored by pickup date. A micro-batch adds
only its own trips to it. The results of the dates it touches are then computed
anew from their stored copies and replaced, in the same commit.
"""

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions import metrics as M
from ridelake.operators.cleaning import clean_trips, dedup_trips, filter_years
from ridelake.schemas import RAW_SCHEMA
from ridelake.sources.lake import Change, Lake, read_segments
from ridelake.streaming.batches import start_batches

# A date stored in more parts than this is rewritten as one.
MERGE_ABOVE = 20


def _copies(raw: DataFrame, years: list[int]) -> DataFrame:
    """One copy of each trip of the listed years, with its pickup date."""
    return dedup_trips(filter_years(raw, years)).withColumn("trip_date", M.trip_date())


def start_daily_results(trips: DataFrame, lake: Lake, years: Iterable[int], copies: str, results: str, progress_key: str,
                        of_days: Callable[[DataFrame], DataFrame], checkpoint_path: str,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start keeping table ``results`` of ``lake`` equal to ``of_days(clean trips)`` for all trips that have arrived.

    ``of_days`` must return a ``trip_date``, and its rows of a date may depend on
    the trips of that date only. ``copies`` names the table of stored trips.
    """
    years = list(years)
    if not lake.has_table(copies):
        none = lake.spark.createDataFrame([], RAW_SCHEMA)
        tables = {copies: _copies(none, years), results: of_days(clean_trips(none, years))}
        lake.commit({name: Change("replace", [], df.schema) for name, df in tables.items()})

    def fold(batch: DataFrame, progress: dict) -> None:
        added = lake.write(copies, _copies(batch, years), key_column="trip_date")
        dates = {x["key"] for x in added.segments}
        if not dates:
            lake.commit({}, progress)
            return
        parts = [x for x in lake.segments(copies) if x["key"] in dates] + added.segments
        crowded = {date for date, n in Counter(x["key"] for x in parts).items() if n > MERGE_ABOVE}
        if crowded:
            many = read_segments(lake.spark, [x for x in parts if x["key"] in crowded], added.schema)
            merged = lake.write(copies, _copies(many, years), key_column="trip_date")
            parts = [x for x in parts if x["key"] not in crowded] + merged.segments
        clean = clean_trips(read_segments(lake.spark, parts, added.schema), years)
        found = lake.write(results, of_days(clean), key_column="trip_date")
        lake.commit(
            {
                copies: Change("replace_keys", parts, keys=sorted(dates)),
                results: Change("replace_keys", found.segments, keys=sorted(dates)),
            },
            progress,
        )

    return start_batches(trips, lake, progress_key, fold, checkpoint_path, processing_time)
