"""Broker envelopes: decoding payloads into text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.text import decode_utf8

ENVELOPE_ID = ["topic", "partition", "offset"]


def decode_payload(envelopes: DataFrame, keep: list[str] | tuple[str, ...] = ENVELOPE_ID) -> DataFrame:
    """Message value as UTF-8 text in ``linea``; key, timestamp and the rest are dropped.

    ``keep`` names the envelope columns carried along to identify each message.
    """
    return envelopes.select(*keep, decode_utf8(F.col("value")).alias("linea"))
