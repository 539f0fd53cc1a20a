"""Shared helpers for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.times import HOUR_MS, to_epoch_ms

# A record is on time if its event time falls within its log hour or the two hours before it.
MAX_LOG_DELAY_MS = 2 * HOUR_MS


def is_on_time() -> Column:
    log_hour_ms = to_epoch_ms("log_hour")
    event_time_ms = F.col("createdtime")
    return event_time_ms.between(
        log_hour_ms - MAX_LOG_DELAY_MS, log_hour_ms + (HOUR_MS - 1)
    ).eqNullSafe(True)


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch. It must be idempotent, since a restart may replay a batch.

    ``every`` is the trigger interval, such as '5 minutes'. Without one, the query processes the available
    data and then stops. Its offsets and state are checkpointed under ``<folder>/progress``.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/progress")
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
