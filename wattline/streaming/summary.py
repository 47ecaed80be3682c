"""A small summary of all readings, kept up to date from new messages alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.measures import is_zero
from wattline.operators.readings import typed_partition_keys
from wattline.schema import ACTIVE_TOTAL, MONTH, REACTIVE_TOTAL, YEAR
from wattline.sources.published import latest_version, open_log, publish, read_published
from wattline.streaming.ingest import DEFAULT_TRIGGER, messages_to_readings

GROUP = [YEAR, MONTH, "tarifa", "provincia", "municipio"]
SUMS = ["readings", "active_readings", "reactive_readings", "zero_readings", "activo_wh", "reactivo_varh"]


def summarise(readings: DataFrame) -> DataFrame:
    """Counts and energy of the readings of each month, tariff and place.

    Every number is a sum over rows, so summaries of parts add up to that of the whole.
    """
    return readings.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(ACTIVE_TOTAL).alias("active_readings"),
        F.count(REACTIVE_TOTAL).alias("reactive_readings"),
        F.count_if(is_zero(F.col(ACTIVE_TOTAL))).alias("zero_readings"),
        F.sum(ACTIVE_TOTAL).alias("activo_wh"),
        F.sum(REACTIVE_TOTAL).alias("reactivo_varh"),
    )


def combine(first: DataFrame, second: DataFrame) -> DataFrame:
    """The summary of the rows behind both summaries."""
    return first.unionByName(second).groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in SUMS))


def start_summary(
    stored: DataFrame, envelopes: DataFrame, output: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Keep the summary under ``output`` up to date with a stream of envelopes; read it with ``read_published``.

    The first start reads the ``stored`` readings once.  Each batch then adds its own summary to the
    last one.  A batch that is interrupted starts again from the summary before it, and one that was
    published is not added again, so every message counts once.  ``output`` and ``checkpoint``
    belong together.
    """
    spark = stored.sparkSession
    open_log(spark, output)
    if latest_version(spark, output) is None:
        publish(summarise(stored), output, version=-1)

    def update(batch: DataFrame, batch_id: int) -> None:
        new = summarise(typed_partition_keys(messages_to_readings(batch)))
        publish(combine(read_published(batch.sparkSession, output), new), output, batch_id)

    writer = envelopes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
