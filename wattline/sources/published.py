"""Small tables replaced as a whole while others read them.

Each version is written to a folder of its own.  A line in a log then makes it the current one,
so a reader finds the version before or after a change, never part of one, and a version in use
stays readable.  Old versions are kept; remove them with the storage's own expiry rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "version long, folder string"


def open_log(spark: SparkSession, path: str) -> None:
    """Make sure that ``path`` has a log, which may be empty."""
    spark.createDataFrame([], LOG).write.mode("append").parquet(f"{path}/log")


def latest_version(spark: SparkSession, path: str):
    """Number and folder of the current version under ``path``; None before the first."""
    return spark.read.schema(LOG).parquet(f"{path}/log").orderBy(F.desc("version")).first()


def publish(table: DataFrame, path: str, version: int) -> None:
    """Make ``table`` the current version under ``path``, unless ``version`` or a later one already is.

    Versions are numbered upwards, by the number of a stream's batch for instance.  A batch that
    is run again after it was published thus changes nothing.
    """
    spark = table.sparkSession
    latest = latest_version(spark, path)
    if latest and latest.version >= version:
        return
    folder = f"version-{version}-{uuid.uuid4().hex}"
    table.write.parquet(f"{path}/{folder}")
    line = spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"))
    line.coalesce(1).write.mode("append").parquet(f"{path}/log")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table under ``path``."""
    latest = latest_version(spark, path)
    if latest is None:
        raise FileNotFoundError(f"nothing has been published under {path} yet")
    return spark.read.parquet(f"{path}/{latest.folder}")
