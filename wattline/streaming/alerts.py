"""Alerts on readings that arrive far out of line with their meter's history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.text import decode_utf8
from wattline.operators.estimation import is_finite, outside_limits
from wattline.operators.readings import parse_readings, with_totals
from wattline.schema import ACTIVE_TOTAL
from wattline.streaming.ingest import DEFAULT_TRIGGER

PLACE = ("topic", "partition", "offset", "timestamp")
ALERT_COLUMNS = f"topic string, partition int, offset long, timestamp timestamp, cups string, periodo string, {ACTIVE_TOTAL} double, lower_limit double, upper_limit double"


def reading_alerts(envelopes: DataFrame, limits: DataFrame) -> DataFrame:
    """Messages whose finite daily total lies outside the ``limits`` of its meter.

    ``limits`` has ``cups``, ``lower_limit`` and ``upper_limit``; other meters raise no alert.
    """
    lines = envelopes.select(*PLACE, decode_utf8(F.col("value")).alias("value"))
    totals = with_totals(parse_readings(lines, keep=PLACE)).where(is_finite(ACTIVE_TOTAL)).select(*PLACE, "cups", "periodo", ACTIVE_TOTAL)
    return totals.join(limits, "cups").where(outside_limits()).select(*PLACE, "cups", "periodo", ACTIVE_TOTAL, "lower_limit", "upper_limit")


def start_alerts(
    envelopes: DataFrame, limits: DataFrame, output: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Append alerts to ``output`` while messages stream in.

    The file sink and the checkpoint together neither lose nor repeat an alert over a restart.
    Newer ``limits`` take effect with the next start.
    """
    writer = reading_alerts(envelopes, limits).writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
