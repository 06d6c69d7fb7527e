"""Running a job once per micro-batch of a stream, with progress kept in the lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelake.sources.lake import Lake


def start_batches(rows: DataFrame, lake: Lake, name: str, job: Callable[[DataFrame, dict], None],
                  checkpoint_path: str, processing_time: str | None = None) -> StreamingQuery:
    """Start calling ``job(batch, progress)`` for every micro-batch of ``rows``.

    The job must publish ``progress`` in the commit of its data. A batch that is
    replayed after a restart is then skipped if it had committed, and runs again
    if it had not. Batch ids count per checkpoint, and so does the progress.
    Without ``processing_time`` the stream ends when it has read all present rows.
    """
    key = f"{name}:{checkpoint_path}"

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch_id > lake.refresh().meta.get(key, -1):
            job(batch, {key: batch_id})

    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    writer = rows.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_path)
    return writer.trigger(**trigger).start()
