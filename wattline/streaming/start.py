"""Start positions for the Parquet stand-in of a topic, as a Kafka source has them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.schema import ENVELOPE_SCHEMA
from wattline.sources.broker import read_envelope_stream, start_positions

POSITIONS_SCHEMA = "topic string, partition int, start long"


def read_envelope_stream_from(
    spark: SparkSession, path: str, progress: str, starting_offsets: str = "earliest", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Envelope files under ``path`` as a stream that begins at ``earliest`` or ``latest``.

    As on a broker, the option counts only on a reader's first run.  The positions found then
    are saved in the folder ``progress``, which belongs to the reader as its checkpoint does; a
    later run starts from them, whatever option it names.  Topic partitions that appear later
    are read from their beginning.  One row per topic partition is saved and broadcast.
    """
    if starting_offsets not in ("earliest", "latest"):
        raise ValueError(f"starting_offsets is 'earliest' or 'latest', not {starting_offsets!r}")
    if not _saved(spark, progress):
        sent = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
        found = start_positions(sent).select("topic", "partition", F.col(starting_offsets).alias("start"))
        # The row without a topic marks a complete save, also for an empty topic.
        mark = spark.range(1).select(F.lit(None).cast("string"), F.lit(-1), F.lit(0).cast("long"))
        found.union(mark).coalesce(1).write.mode("append").parquet(progress)
    starts = spark.read.schema(POSITIONS_SCHEMA).parquet(progress).where("partition >= 0")
    starts = starts.select(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "start")
    envelopes = read_envelope_stream(spark, path, max_files_per_trigger)
    same = F.col("topic").eqNullSafe(F.col("_topic")) & (F.col("partition") == F.col("_partition"))
    return (
        envelopes.join(F.broadcast(starts), same, "left")
        .where(F.col("start").isNull() | (F.col("offset") >= F.col("start")))
        .select(*envelopes.columns)
    )


def _saved(spark: SparkSession, progress: str) -> bool:
    try:
        return not spark.read.schema(POSITIONS_SCHEMA).parquet(progress).isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
