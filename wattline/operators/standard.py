"""A clean copy of the stored readings: codes in one spelling, no header rows, no replays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.text import standard_code
from wattline.operators.quality import VALID_PERIOD
from wattline.operators.readings import with_totals
from wattline.schema import ACTIVE_HOURS, DIMENSIONS, PARSED_COLUMNS, PARTITION_KEYS, READING_COLUMNS, REACTIVE_HOURS


def _has_key() -> Column:
    """True for a row that names a meter and a month, in whatever spelling."""
    cups, periodo = (standard_code(F.col(c)) for c in ("cups", "periodo"))
    return F.coalesce((F.length(cups) > 0) & periodo.rlike(VALID_PERIOD), F.lit(False))


def unkeyed_readings(readings: DataFrame) -> DataFrame:
    """Rows without a meter or a valid month, such as header rows, unchanged."""
    return readings.where(~_has_key())


def standardised_readings(readings: DataFrame) -> DataFrame:
    """The other rows with standard codes, each different reading once.

    Two rows are the same reading if all codes and hourly values are equal, NULL and NaN included.
    Different readings of one meter and month all stay.  Totals and month keys are worked out anew.

    Copies are merged in each task before rows are moved, so a row repeated very often costs no more.
    """
    codes = [standard_code(F.col(c)).alias(c) for c in DIMENSIONS]
    distinct = readings.where(_has_key()).select(*codes, *ACTIVE_HOURS, *REACTIVE_HOURS).distinct()
    dated = with_totals(distinct.select(*PARSED_COLUMNS))
    return dated.withColumns({k: F.col(k).cast("int") for k in PARTITION_KEYS}).select(*READING_COLUMNS)
