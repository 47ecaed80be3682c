"""Parquet tables: the raw export lines, broker messages and the partitioned readings table.

The readings table is written partitioned by ``anyo=YYYY/mes=MM`` with the keys as
text and read back with a declared schema: the partition folders are read as text
and converted to integers in a projection, so a stray non-numeric folder (a header
line, say) cannot change the column's type for the whole table, and a filter on
``anyo``/``mes`` still prunes folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.measures import digits_to_int
from wattline.schema import (
    DEFAULT_VIEW,
    ENVELOPE_SCHEMA,
    LINES_SCHEMA,
    MONTH,
    PARTITION_KEYS,
    READING_COLUMNS,
    READINGS_SCHEMA,
    STORED_SCHEMA,
    YEAR,
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw export file as ``(line_no, value)`` rows, from a Parquet copy of it."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A UTF-8 text file (or folder) as ``value`` rows, streamed, never held in memory whole.

    Lines end at ``\n`` only: a CR inside or at the end of a line stays part of it.
    Spark's line reader drops a byte-order mark at the very start of a file.
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files arriving in folder ``path`` as a stream of ``value`` rows, split on ``\n`` only."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.text(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Broker messages saved with the envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_readings(spark: SparkSession, path: str, partitioned: bool | None = None) -> DataFrame:
    """A readings table as reports read it: 57 columns, ``anyo``/``mes`` as integers.

    ``partitioned=False`` reads Parquet that holds ``anyo``/``mes`` as integer columns;
    ``partitioned=True`` reads the folder the ingest jobs write (``anyo=``/``mes=`` text
    partitions).  Left as None, the layout is found from the files' schema, which costs
    one more listing of the path.
    """
    if partitioned is None:
        types = dict(spark.read.parquet(path).dtypes)
        partitioned = not (types.get(YEAR) == "int" and types.get(MONTH) == "int")
    if partitioned:
        return read_stored_readings(spark, path)
    return spark.read.schema(READINGS_SCHEMA).parquet(path).select(*READING_COLUMNS)


def read_stored_readings(spark: SparkSession, path: str) -> DataFrame:
    """A partitioned readings folder read with the text-key schema, keys then made integers.

    Integer keys are NULL for the default partition (empty or NULL text) and for any
    value that is not an optionally signed integer; ``'09'`` becomes 9.
    """
    stored = spark.read.schema(STORED_SCHEMA).parquet(path)
    return stored.withColumns({YEAR: digits_to_int(F.col(YEAR)), MONTH: digits_to_int(F.col(MONTH))}).select(
        *READING_COLUMNS
    )


def read_partition_text(spark: SparkSession, path: str) -> DataFrame:
    """A partitioned readings folder with ``anyo``/``mes`` kept as the written text."""
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def cluster_by_month(readings: DataFrame, files_per_month: int | None = None) -> DataFrame:
    """Shuffle rows so that each ``anyo``/``mes`` folder is written as a few large files.

    By default a ``rebalance`` on the month keys: adaptive execution then splits a
    large or skewed month into tasks of ``spark.sql.adaptive.advisoryPartitionSizeInBytes``
    and merges small months, so the number of files follows the data.  Streaming
    queries run without adaptive execution; there ``files_per_month`` fixes the spread
    instead: rows go to (anyo, mes, bucket), the bucket a hash of the whole row, so a
    month is spread over that many tasks however hot one of its meters is, and a retried
    task sends every row to the same bucket again.
    """
    if files_per_month:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in readings.columns]), F.lit(int(files_per_month)))
        return readings.repartition(*[F.col(k) for k in PARTITION_KEYS], bucket)
    return readings.hint("rebalance", *PARTITION_KEYS)


def write_partitioned(
    readings: DataFrame, path: str, mode: str = "append", cluster: bool = True, files_per_month: int | None = None
) -> None:
    """Write readings as Parquet under ``anyo=``/``mes=`` with text keys.

    Integer keys are written as their decimal text.  With ``cluster`` the rows are first
    clustered by month (``cluster_by_month``), so each month folder gets a few large
    files instead of one small file per task.
    """
    out = readings.withColumns({k: F.col(k).cast("string") for k in PARTITION_KEYS})
    if cluster:
        out = cluster_by_month(out, files_per_month)
    out.write.mode(mode).partitionBy(*PARTITION_KEYS).parquet(path)


def partitioned_write(spark: SparkSession, readings: DataFrame, path: str) -> DataFrame:
    """Write ``readings`` to a new partitioned folder and read it back with the declared schema.

    Integer ``anyo``/``mes`` survive the round trip: NULL goes to the default partition
    and comes back NULL.
    """
    write_partitioned(readings, path, mode="errorifexists")
    return read_stored_readings(spark, path)


def register_view(readings: DataFrame, name: str = DEFAULT_VIEW) -> DataFrame:
    """Expose ``readings`` as a session view (``consumo`` by default) and return ``SELECT *`` of it."""
    readings.createOrReplaceTempView(name)
    return readings.sparkSession.sql(f"SELECT * FROM `{name}`")
