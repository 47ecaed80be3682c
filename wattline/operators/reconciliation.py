"""Comparison of the stored table with the export file that it should come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.schema import PARSED_COLUMNS

KEY = ["cups", "periodo"]


def reconcile(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """Meters and months whose ``sent`` and ``stored`` readings differ.

    Each sent reading is paired with one stored reading that is equal in all codes and hourly
    values, so one sent once but stored twice leaves a stored one over.  ``paired`` counts the pairs,
    ``only_in_file`` and ``only_in_table`` the readings left over; a changed reading is in both.

    Equal readings are counted, not joined: each task sends a different reading once, with counts.
    """
    sides = [
        df.select(*PARSED_COLUMNS, F.lit(int(i == 0)).alias("in_file"), F.lit(int(i == 1)).alias("in_table"))
        for i, df in enumerate((sent, stored))
    ]
    equal = sides[0].unionByName(sides[1]).groupBy(*PARSED_COLUMNS).agg(F.sum("in_file").alias("in_file"), F.sum("in_table").alias("in_table"))
    pairs = F.least("in_file", "in_table")
    counted = equal.groupBy(*KEY).agg(
        F.sum(pairs).alias("paired"),
        F.sum(F.col("in_file") - pairs).alias("only_in_file"),
        F.sum(F.col("in_table") - pairs).alias("only_in_table"),
    )
    return counted.where(F.col("only_in_file") + F.col("only_in_table") > 0)
