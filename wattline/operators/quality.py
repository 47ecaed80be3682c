"""Line faults: which cleaned export lines do not give a complete, well-keyed reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.measures import lenient_double
from wattline.schema import ACTIVE_FIRST_TOKEN, ACTIVE_HOURS, LINE_FIELDS, REACTIVE_FIRST_TOKEN, REACTIVE_HOURS

VALID_PERIOD = r"\A[0-9]{4}(0[1-9]|1[0-2])\z"
_MEASURES = len(ACTIVE_HOURS) + len(REACTIVE_HOURS)


def line_faults(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Every line with its first fault in ``reason``, NULL for a sound line.

    ``fields`` counts the comma-separated tokens; ``bad_measures`` counts the 48 hourly
    measures that ``parse_readings`` would leave NULL - a missing token or one that is
    not a number (NaN is a number here).  Reasons, in order: ``field_count`` (not 55
    fields), ``bad_measure``, ``bad_periodo`` (not six ASCII digits with a month 01-12).
    ``keep`` names the columns carried along.

    Each fault is one expression over the token array.  Spark pushes a filter on the reason
    below the projection that splits the line, substituting the split into the filter,
    so the filter must mention the tokens a few times, not once per measure: the
    measures are tested inside one array ``filter`` instead of as 48 columns.
    """
    tokenised = lines.select(*keep, F.split(F.col(value), ",", -1).alias("_tokens"))
    tokens = F.col("_tokens")
    measures = F.concat(
        F.slice(tokens, ACTIVE_FIRST_TOKEN + 1, len(ACTIVE_HOURS)),
        F.slice(tokens, REACTIVE_FIRST_TOKEN + 1, len(REACTIVE_HOURS)),
    )
    numbers = F.size(F.filter(measures, lambda t: lenient_double(t).isNotNull()))
    faults = tokenised.select(
        *keep,
        F.size(tokens).alias("fields"),
        (F.lit(_MEASURES) - numbers).alias("bad_measures"),
        F.trim(F.get(tokens, 1)).alias("_periodo"),
    )
    reason = (
        F.when(F.col("fields") != LINE_FIELDS, "field_count")
        .when(F.col("bad_measures") > 0, "bad_measure")
        .when(~F.coalesce(F.col("_periodo").rlike(VALID_PERIOD), F.lit(False)), "bad_periodo")
    )
    return faults.withColumn("reason", reason).drop("_periodo")


def malformed_lines(lines: DataFrame, value: str = "value", key: str = "line_no") -> DataFrame:
    """Cleaned lines that have a fault, with its reason; sound lines are not listed."""
    return line_faults(lines, value, (key,)).where(F.col("reason").isNotNull()).select(key, "fields", "bad_measures", "reason")
