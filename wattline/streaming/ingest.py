"""Ingest streams: broker messages or export lines into the partitioned readings table.

The transforms are the batch ones (``decode_payload`` / ``clean_lines`` ->
``parse_readings`` -> ``with_totals``); the sink appends Parquet under
``anyo=``/``mes=`` with the keys as text.  The file sink and the checkpoint together
give exactly-once output: a restart on the same checkpoint continues from the saved
source offsets and never rewrites a committed batch.  An output folder and its
checkpoint belong together; a new checkpoint on an old output would skip batches
whose ids that output's log already holds.

The stream is stateless and has no event-time column: a reading for an old month is
simply appended to that month's folder, however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.text import decode_utf8
from wattline.operators.audit import topic_audit
from wattline.operators.lines import clean_lines
from wattline.operators.readings import lines_to_readings
from wattline.sources.tables import cluster_by_month
from wattline.schema import PARTITION_KEYS

DEFAULT_TRIGGER = "10 seconds"


def messages_to_readings(envelopes: DataFrame) -> DataFrame:
    """Envelopes to stored-table rows (text partition keys); one row per message.

    A NULL payload gives a row of NULLs; nothing is dropped or deduplicated.
    """
    lines = envelopes.select(decode_utf8(F.col("value")).alias("value"))
    return lines_to_readings(lines)


def export_lines_to_readings(lines: DataFrame, value: str = "value") -> DataFrame:
    """Raw export lines to stored-table rows: cleaned, empty lines dropped, every other line kept."""
    return lines_to_readings(clean_lines(lines, value).select(value), value)


def _start(
    rows: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str | None,
    available_now: bool,
    files_per_month: int | None,
    query_name: str | None,
) -> StreamingQuery:
    if files_per_month:
        # A few files per month folder and batch instead of one per task and month.
        rows = cluster_by_month(rows, files_per_month)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*PARTITION_KEYS)
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return writer.start()


def start_message_ingest(
    envelopes: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    files_per_month: int | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the ingest of a stream of broker envelopes into ``output``.

    ``trigger`` is the micro-batch interval; ``available_now`` processes what the
    source holds (in as many batches as its rate limit asks) and stops.
    ``files_per_month`` clusters each batch by month before writing, trading a shuffle
    for fewer, larger files.
    """
    return _start(messages_to_readings(envelopes), output, checkpoint, trigger, available_now, files_per_month, query_name)


def start_line_ingest(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    files_per_month: int | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the ingest of a stream of raw export lines into ``output``."""
    return _start(export_lines_to_readings(lines), output, checkpoint, trigger, available_now, files_per_month, query_name)


def start_topic_audit(
    envelopes: DataFrame, output: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Write every message of a topic, decoded, to ``output``.

    The audit reads beside the ingest.  Each has its own ``checkpoint``, so each sees every
    message, whatever the other has read.
    """
    writer = topic_audit(envelopes).writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def ingest_files(lines: DataFrame, output: str, mode: str = "append", files_per_month: int | None = None) -> None:
    """Batch backfill of export lines into a partitioned readings folder.

    Writes to a folder no stream sink owns: files a batch job adds to a stream sink's
    folder are invisible to readers, which follow the sink's log.
    """
    rows = cluster_by_month(export_lines_to_readings(lines), files_per_month)
    rows.write.mode(mode).partitionBy(*PARTITION_KEYS).parquet(output)


def start_kafka_ingest(
    spark,
    output: str,
    checkpoint: str,
    servers: str,
    topic: str,
    trigger: str | None = DEFAULT_TRIGGER,
    max_per_trigger: int | None = None,
    min_partitions: int | None = None,
    files_per_month: int | None = None,
    query_name: str | None = "meter-ingest",
) -> StreamingQuery:
    """The production ingest: the Kafka topic, from the earliest offset, into ``output``.

    ``max_per_trigger`` bounds the messages of one micro-batch; ``min_partitions`` splits
    a busy topic partition over several tasks so that one hot partition does not become
    one long task.  A restart on the same checkpoint resumes from its saved offsets.
    """
    from wattline.sources.broker import ingest_source_options

    options = ingest_source_options(servers, topic, max_per_trigger=max_per_trigger, min_partitions=min_partitions)
    envelopes = spark.readStream.format("kafka").options(**options).load()
    return start_message_ingest(envelopes, output, checkpoint, trigger=trigger, files_per_month=files_per_month, query_name=query_name)


def start_kafka_audit(
    spark, output: str, checkpoint: str, servers: str, topic: str, trigger: str | None = DEFAULT_TRIGGER, max_per_trigger: int | None = None
) -> StreamingQuery:
    """The audit of a Kafka topic: every message sent after its first start, decoded, into ``output``.

    A restart on the same checkpoint resumes from its saved offsets, so messages sent in between are audited too.
    """
    from wattline.sources.broker import audit_source_options

    options = audit_source_options(servers, topic, max_per_trigger=max_per_trigger)
    envelopes = spark.readStream.format("kafka").options(**options).load()
    return start_topic_audit(envelopes, output, checkpoint, trigger=trigger)
