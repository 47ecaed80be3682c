"""Checks on the topic and on the stored table: audit reads, message counts, replays, profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.text import decode_utf8


def topic_audit(envelopes: DataFrame) -> DataFrame:
    """Every message with its topic, partition and decoded line (invalid bytes as U+FFFD)."""
    return envelopes.select("topic", "partition", decode_utf8(F.col("value")).alias("linea"))


def topic_message_counts(envelopes: DataFrame) -> DataFrame:
    """Messages per topic partition, NULL values and replays included.

    On a stream this is the audit reader's running total (complete output mode).
    """
    return envelopes.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages"))


def message_replays(envelopes: DataFrame) -> DataFrame:
    """Message values sent more than once, compared byte for byte, with first and last send time.

    Grouped on the raw bytes, so values that differ only in invalid UTF-8 stay apart.
    """
    groups = (
        envelopes.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_sent"), F.max("timestamp").alias("last_sent"))
    )
    return groups.where(F.col("copies") > 1).select(
        decode_utf8(F.col("value")).alias("linea"), "copies", "first_sent", "last_sent"
    )


def late_messages(messages: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Messages whose month is older than the newest month sent before them on their topic partition.

    ``messages`` holds ``topic``, ``partition``, ``offset`` and integer ``anyo``/``mes``.
    Only messages with an offset and a valid month (``anyo`` present, ``mes`` 1-12) count.
    "Before" means a strictly lower offset, so repeated offsets never see each other.
    Returns each late message with the newest earlier month (``newest_anyo``/``newest_mes``)
    and ``months_late``, how many months it lags that month.

    The running maximum is taken in two levels so that no task holds a whole topic
    partition, however busy: each message sees the maximum of the earlier offsets in its
    own block of ``block`` offsets, and the maximum of the earlier blocks, which come from
    a per-block pre-aggregate with one row per block.
    """
    keys = ["topic", "partition", "block"]
    month_index = F.col("anyo").cast("long") * 12 + F.col("mes") - 1
    valid = messages.where(
        F.col("offset").isNotNull() & F.col("anyo").isNotNull() & F.col("mes").between(1, 12)
    ).select("topic", "partition", "offset", "anyo", "mes", month_index.alias("month_index"))
    # Any block number that never decreases as the offset grows keeps the two levels exact.
    blocked = valid.withColumn("block", F.expr(f"offset div {int(block)}"))

    per_block = blocked.groupBy(*keys).agg(F.max("month_index").alias("block_newest"))
    earlier_blocks = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before_block = per_block.select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.max("block_newest").over(earlier_blocks).alias("before_block")
    )

    joined = blocked.join(
        before_block,
        [blocked[k].eqNullSafe(before_block[f"_{k}"]) for k in keys],
        "inner",
    ).drop(*[f"_{k}" for k in keys])
    earlier_in_block = Window.partitionBy(*keys).orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.col("before_block"), F.max("month_index").over(earlier_in_block))
    with_newest = joined.withColumn("newest", newest)
    late = with_newest.where(F.col("month_index") < F.col("newest"))
    return late.select(
        "topic",
        "partition",
        "offset",
        "anyo",
        "mes",
        F.expr("(newest - pmod(newest, 12)) div 12").cast("int").alias("newest_anyo"),
        (F.pmod(F.col("newest"), F.lit(12)) + 1).cast("int").alias("newest_mes"),
        (F.col("newest") - F.col("month_index")).cast("int").alias("months_late"),
    )


def table_profile(readings: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, simple type name and the table's row count.

    The column list comes from the schema; the count is one global aggregate, and the
    columns are attached to its single row with ``inline`` - no join.
    """
    entries = [
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(readings.schema.fields, start=1)
    ]
    counted = readings.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(F.inline(F.array(*entries)), "rows")
