"""A clean readings table kept up to date from the topic: one current reading per meter and month.

Two streams read the topic.  One appends every sound reading, with the message it came in, to
a table of versions; the other sets invalid messages aside with the reason.  Both only append,
so late, repeated and corrected messages cost the same as new ones, and both are exactly-once
on their checkpoints.  The current reading of a meter and month is its newest version.  Which
one that is depends on the messages alone, not on their order of arrival or their batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattline.functions.text import decode_utf8
from wattline.operators.quality import line_faults
from wattline.operators.readings import parse_readings, with_totals
from wattline.schema import ENVELOPE_SCHEMA, PARTITION_KEYS, READING_COLUMNS, STORED_SCHEMA
from wattline.sources.tables import write_partitioned
from wattline.streaming.ingest import DEFAULT_TRIGGER

#: What makes one version newer than another, most significant first.
VERSION = ["timestamp", "partition", "offset", "topic"]
VERSIONS_SCHEMA = StructType([f for f in STORED_SCHEMA if f.name not in PARTITION_KEYS] + [ENVELOPE_SCHEMA[c] for c in VERSION] + [STORED_SCHEMA[k] for k in PARTITION_KEYS])
KEY = ["cups", "periodo"]


def judge_messages(envelopes: DataFrame) -> DataFrame:
    """Every message with its decoded ``linea`` and, if it is no complete reading, the ``reason``."""
    decoded = envelopes.select(*VERSION, "value", decode_utf8(F.col("value")).alias("linea"))
    judged = line_faults(decoded, "linea", (*VERSION, "value", "linea"))
    return judged.withColumn("reason", F.when(F.col("value").isNull(), "no_value").otherwise(F.col("reason"))).drop("fields", "bad_measures")


def reading_versions(envelopes: DataFrame) -> DataFrame:
    """The readings of all valid messages, with text partition keys and the message's place."""
    valid = judge_messages(envelopes).where(F.col("reason").isNull())
    return with_totals(parse_readings(valid, "linea", keep=tuple(VERSION))).select(*VERSIONS_SCHEMA.names)


def invalid_messages(envelopes: DataFrame) -> DataFrame:
    """Messages that are no complete reading, as they came, with the reason."""
    return judge_messages(envelopes).where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value", "reason")


def start_curation(
    envelopes: DataFrame, folder: str, trigger: str = DEFAULT_TRIGGER, available_now: bool = False
) -> list[StreamingQuery]:
    """Keep the versions and the quarantine table under ``folder`` up to date with a stream of envelopes."""
    started = []
    for name, rows, keys in (("versions", reading_versions(envelopes), PARTITION_KEYS), ("quarantine", invalid_messages(envelopes), [])):
        writer = rows.writeStream.format("parquet").partitionBy(*keys)
        writer = writer.option("path", f"{folder}/{name}").option("checkpointLocation", f"{folder}/checkpoints/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
        started.append(writer.start())
    return started


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per meter and month: that of the newest message.

    Each task sends only the newest version that it has read, however often a reading was repeated.
    """
    rest = [c for c in READING_COLUMNS if c not in KEY]
    newest = versions.groupBy(*KEY).agg(F.max_by(F.struct(*rest), F.struct(*VERSION)).alias("newest"))
    return newest.select(*KEY, "newest.*").select(*READING_COLUMNS)


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current readings under ``folder``, worked out at the time of reading; partition keys as text."""
    return newest_versions(spark.read.schema(VERSIONS_SCHEMA).parquet(f"{folder}/versions"))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The invalid messages under ``folder``."""
    schema = StructType([ENVELOPE_SCHEMA[c] for c in ("topic", "partition", "offset", "value")]).add("reason", "string")
    return spark.read.schema(schema).parquet(f"{folder}/quarantine")


def publish_current(spark: SparkSession, folder: str, output: str) -> None:
    """Write the current readings to the new folder ``output``, partitioned by month, for reports to read."""
    write_partitioned(read_current(spark, folder), output, mode="errorifexists")
