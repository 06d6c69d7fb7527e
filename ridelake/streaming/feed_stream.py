"""Landing feed lines in the lake continuously as they arrive.

Each micro-batch is parsed once by the same projection as the batch landing.
Its accepted records, its rejected lines and its batch id are published in one
commit, so a stream restarted from its checkpoint neither loses nor repeats a
line, and cleaning sees streamed rows like all others.

A stream cannot know when a file is complete. A later batch landing settles
that: it lands the lines that are still missing and logs the file as complete.
From then on the stream passes over lines of that file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.plans import pipeline as J
from ridelake.sources import feeds
from ridelake.sources.lake import Lake
from ridelake.sources.manifest import JobSettings
from ridelake.streaming.batches import start_batches

PROGRESS = "feed_stream_batch"


def landable_lines(lines: DataFrame, landing_log: DataFrame, settings: JobSettings) -> DataFrame:
    """Lines of files that fit the manifest and are not logged as complete."""
    complete = landing_log.where(F.col("status") == F.lit("complete")).select("file_name")
    fitting = lines.where(feeds.feed_file_pattern(settings.base_file_name, settings.months))
    return fitting.join(complete, "file_name", "left_anti")


def start_feed_ingest(lines: DataFrame, lake: Lake, settings: JobSettings, checkpoint_path: str,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start landing a stream of feed lines in ``lake``."""

    def land(batch: DataFrame, progress: dict) -> None:
        waiting = landable_lines(batch, lake.read(J.LOG), settings)
        # A stream started anew, with another checkpoint, may deliver lines a second time.
        if any(key.startswith(PROGRESS) and key not in progress for key in lake.state.meta):
            waiting = J.without_streamed_lines(lake, waiting)
        # Parsing costs far more than moving lines, and a file may come as one piece that a single task reads.
        waiting = waiting.repartition(lake.spark.sparkContext.defaultParallelism, "file_name", "line_number")
        lake.commit(J.write_landing(lake, feeds.parse_feed_lines(waiting), J.STREAMED), progress)

    return start_batches(lines, lake, PROGRESS, land, checkpoint_path, processing_time)
