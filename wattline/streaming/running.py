"""Running reports: grouped aggregates kept up to date while messages stream in.

The aggregate state lives in Spark's state store under the query's own checkpoint,
so a restart neither loses nor repeats a message.  Each micro-batch emits the whole
current result (complete mode), which is small - one row per month, band or topic
partition - and is published as a new version, so a reader always finds a complete
result, also during a write.  Shares of a total are computed on that emitted result, since a
streaming plan cannot hold a window over all groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattline.sources.published import open_log, publish


def start_running_report(
    rows: DataFrame,
    report: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    trigger: str | None = "10 seconds",
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run ``report`` (a grouped aggregate) over a stream, in complete mode.

    After every batch the current result, passed through ``finish`` when given, is
    published under ``output``; read it with ``read_published``.  ``output`` and
    ``checkpoint`` belong together.
    """
    open_log(rows.sparkSession, output)

    def update(batch: DataFrame, batch_id: int) -> None:
        publish(finish(batch) if finish else batch, output, batch_id)

    writer = report(rows).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(update)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
