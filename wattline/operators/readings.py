"""From text lines to typed readings: tokenising, field extraction, totals and period keys.

The same column expressions serve batch and streaming inputs.  Nothing filters rows:
a short, long or garbled line still yields one reading, with NULL where a field is
missing or not a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.measures import (
    digits_to_int,
    is_zero,
    left_to_right_sum,
    lenient_double,
    period_month,
    period_year,
)
from wattline.schema import (
    ACTIVE_FIRST_TOKEN,
    ACTIVE_HOURS,
    ACTIVE_TOTAL,
    DIMENSIONS,
    MONTH,
    REACTIVE_FIRST_TOKEN,
    REACTIVE_HOURS,
    REACTIVE_TOTAL,
    READING_COLUMNS,
    YEAR,
)

_TOKENS = "_tokens"


def parse_readings(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Parse each line into 5 dimensions and 48 hourly measures, one row per line.

    Tokens are the comma-separated pieces of the line (no quoting, empty ones kept).
    Dimensions are tokens 0-4 with U+0020 spaces trimmed; a missing token gives NULL.
    ``h1..h24`` are tokens 5-28 and ``r1..r24`` tokens 30-53, parsed leniently (NULL when
    not a number).  Tokens 29 and 54 onward are ignored.  ``keep`` names input columns
    carried along (such as ``line_no``).

    The split happens in its own projection so that the plan computes it once per row.
    """
    tokenised = lines.select(*keep, F.split(F.col(value), ",", -1).alias(_TOKENS))
    tokens = F.col(_TOKENS)
    dims = [F.trim(F.get(tokens, i)).alias(name) for i, name in enumerate(DIMENSIONS)]
    active = [lenient_double(F.get(tokens, ACTIVE_FIRST_TOKEN + i)).alias(c) for i, c in enumerate(ACTIVE_HOURS)]
    reactive = [lenient_double(F.get(tokens, REACTIVE_FIRST_TOKEN + i)).alias(c) for i, c in enumerate(REACTIVE_HOURS)]
    return tokenised.select(*keep, *dims, *active, *reactive)


def with_totals(parsed: DataFrame) -> DataFrame:
    """Add the daily totals and the text period keys to parsed readings.

    ``consumo_activo_total_wh`` is h1 + ... + h24 added left to right (NULL if any hour is
    NULL); the reactive total likewise.  ``anyo`` and ``mes`` are characters 1-4 and 5-6
    of ``periodo`` as text, not validated: they are the partition values of the table.
    """
    return parsed.withColumns(
        {
            ACTIVE_TOTAL: left_to_right_sum(ACTIVE_HOURS),
            REACTIVE_TOTAL: left_to_right_sum(REACTIVE_HOURS),
            YEAR: period_year(F.col("periodo")),
            MONTH: period_month(F.col("periodo")),
        }
    )


def reading_totals(lines: DataFrame, value: str = "value", key: str = "line_no") -> DataFrame:
    """Daily totals and text period keys of each line, keyed by ``key``."""
    return with_totals(parse_readings(lines, value, keep=(key,))).select(key, ACTIVE_TOTAL, REACTIVE_TOTAL, YEAR, MONTH)


def lines_to_readings(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines to rows of the stored table, partition keys as text (how they are written)."""
    return with_totals(parse_readings(lines, value, keep=())).select(*READING_COLUMNS)


def typed_partition_keys(readings: DataFrame) -> DataFrame:
    """Text ``anyo``/``mes`` as integers: NULL when empty or not an (optionally signed) integer."""
    return readings.withColumns({YEAR: digits_to_int(F.col(YEAR)), MONTH: digits_to_int(F.col(MONTH))})


def hourly_long(
    readings: DataFrame,
    hours: list[str] = ACTIVE_HOURS,
    prefix: str = "h",
    value_name: str = "consumo",
    carry: tuple[str, ...] = ("cups", "periodo"),
) -> DataFrame:
    """Wide to long: one row per reading and hour, labelled ``h01``...``h24``.

    A single ``unpivot`` (one scan, a narrow expand) that keeps NULL and NaN values and
    duplicate input rows.
    """
    labelled = readings.select(*carry, *[F.col(c).alias(f"{prefix}{i:02d}") for i, c in enumerate(hours, start=1)])
    labels = [f"{prefix}{i:02d}" for i in range(1, len(hours) + 1)]
    return labelled.unpivot(list(carry), labels, "hora", value_name)


def reactive_hourly_long(readings: DataFrame) -> DataFrame:
    """The reactive profile in long form: one row per reading and hour ``r01``...``r24``."""
    return hourly_long(readings, REACTIVE_HOURS, prefix="r", value_name="consumo_reactivo")


def zero_consumption_rows(readings: DataFrame) -> DataFrame:
    """Readings whose daily active total is exactly zero (-0.0 too; NULL and NaN are not).

    A plain range, so Spark pushes it into the Parquet scan.
    """
    return readings.where(is_zero(F.col(ACTIVE_TOTAL)))


__all__ = [
    "parse_readings",
    "with_totals",
    "reading_totals",
    "lines_to_readings",
    "typed_partition_keys",
    "hourly_long",
    "reactive_hourly_long",
    "zero_consumption_rows",
]
