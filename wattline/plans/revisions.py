"""Corrections of readings over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.schema import ACTIVE_TOTAL, PARSED_COLUMNS, REACTIVE_TOTAL
from wattline.sources.workspace import written
from wattline.streaming.curated import KEY, VERSION, reading_versions


def reading_revisions(envelopes: DataFrame) -> DataFrame:
    """Every version of each reading with the time it held and the energy it changed.

    A message that repeats the current version adds none; a return to an earlier one does.
    ``valid_to`` and ``change_wh`` are NULL for a reading's last and first version.

    Messages are dealt by ranges of reading and time, so a reading sent very often is spread over
    many tasks.  Each reduces its part to the messages that change something; only these are then
    put in a row per reading.
    """
    content = F.struct(*(c for c in PARSED_COLUMNS if c not in KEY)).alias("content")
    sound = written(reading_versions(envelopes).select(*KEY, *VERSION, content, ACTIVE_TOTAL, REACTIVE_TOTAL), "sound-messages")
    dealt = written(sound.repartitionByRange(*KEY, *VERSION).withColumn("part", F.spark_partition_id()), "message-ranges")

    in_part, of_reading = Window.partitionBy("part", *KEY), Window.partitionBy(*KEY)
    in_time = in_part.orderBy(*VERSION)

    def changes(window):
        return ~F.lag("content").over(window).eqNullSafe(F.col("content"))

    placed = dealt.withColumns({"changes": changes(in_time), "place": F.row_number().over(in_time), "held": F.count(F.lit(1)).over(in_part)})
    following = F.coalesce(F.lead("place").over(in_time), F.col("held") + 1)
    runs = placed.where("changes").withColumn("messages", following - F.col("place"))

    ordered = of_reading.orderBy(*VERSION)
    version = F.sum(F.col("changes").cast("long")).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    numbered = runs.withColumn("changes", changes(ordered)).withColumn("version", version)
    versions = numbered.groupBy(*KEY, "version").agg(
        F.min("timestamp").alias("valid_from"), F.sum("messages").alias("messages"), *(F.min(t).alias(t) for t in (ACTIVE_TOTAL, REACTIVE_TOTAL))
    )
    by_version = of_reading.orderBy("version")
    return versions.select(
        *KEY, "version", "valid_from", F.lead("valid_from").over(by_version).alias("valid_to"), "messages", ACTIVE_TOTAL, REACTIVE_TOTAL,
        (F.col(ACTIVE_TOTAL) - F.lag(ACTIVE_TOTAL).over(by_version)).alias("change_wh"),
    )
