"""Numeric helpers: lenient measure parsing, totals, period keys, rounding and bands."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII control characters, space and DEL: the padding removed around a measure token.
_ASCII_PADDING = "".join(chr(c) for c in range(0x00, 0x21)) + "\x7f"


def lenient_double(token: Column) -> Column:
    """Parse one measure token into a double, or NULL when it is not a number.

    Surrounding ASCII white space and control characters are removed, then the text is
    cast leniently: a decimal numeral (sign, fraction, exponent) or NaN / inf / Infinity
    in any case gives its double; empty, missing (NULL) and other text give NULL, so a
    malformed line never fails the job.  Both steps are JVM built-ins inside code
    generation; no regular expression runs per token.
    """
    return F.btrim(token, F.lit(_ASCII_PADDING)).try_cast("double")


def left_to_right_sum(columns: list[str]) -> Column:
    """h1 + h2 + ... added left to right: NULL if any term is NULL, NaN propagates."""
    return reduce(lambda acc, c: acc + F.col(c), columns[1:], F.col(columns[0]))


def period_year(periodo: Column) -> Column:
    """Characters 1-4 of a YYYYMM period as text ('' when shorter, NULL stays NULL)."""
    return F.substring(periodo, 1, 4)


def period_month(periodo: Column) -> Column:
    """Characters 5-6 of a YYYYMM period as text ('' when shorter, NULL stays NULL)."""
    return F.substring(periodo, 5, 2)


def digits_to_int(text: Column) -> Column:
    """A partition key as an integer: optional sign and ASCII digits ('09' is 9).

    NULL for other text and for numbers outside the integer range.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def is_zero(number: Column) -> Column:
    """True for 0.0 and -0.0.

    A range rather than ``= 0``: Parquet skips row groups by their least and greatest value,
    and its equality test takes a group of only -0.0 as one without 0.0.
    """
    return number.between(F.lit(-0.0), F.lit(0.0))


def round_half_up(col: Column, places: int) -> Column:
    """Round half away from zero on the value's shortest decimal form (0.145 -> 0.15).

    Spark's ``round`` on doubles goes through the shortest decimal representation, so
    this is the built-in, kept in one place so that every report rounds the same way.
    NaN stays NaN and NULL stays NULL.
    """
    return F.round(col, places)


def kwh(total_wh: Column) -> Column:
    """A sum of Wh as kWh, rounded to 2 places after the division."""
    return round_half_up(total_wh / 1000, 2)


def exact_percent(part: Column, whole: Column) -> Column:
    """part * 100 / whole for non-negative counts, rounded half up to 1 decimal exactly.

    Integer arithmetic avoids any intermediate rounding: round(1000 * part / whole) is
    floor((2000 * part + whole) / (2 * whole)).  The result is a DECIMAL(26,1), the type
    the share columns have always had; NULL when ``whole`` is 0 or NULL.
    """
    numerator = part.cast("long") * 2000 + whole.cast("long")
    divisor = whole.cast("long") * 2
    # (n - n mod d) / d is an exact integer quotient, so the double division cannot round.
    tenths = ((numerator - F.pmod(numerator, divisor)) / divisor).cast("long")
    percent = (tenths.cast("decimal(25,0)") * F.lit(Decimal("0.1"))).cast("decimal(26,1)")
    return F.when(whole > 0, percent)


def ratio_percent(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator * 100 / denominator rounded; NULL when the denominator is 0 or NULL, NaN propagates."""
    return round_half_up(F.when(denominator != 0, numerator * 100 / denominator), places)


# Daily consumption bands; labels 1 and 3 carry two spaces before the bracket.
BAND_LABELS = (
    "0. Sin consumo",
    "1. Bajo  (<500 Wh)",
    "2. Medio (500-2000 Wh)",
    "3. Alto  (2000-5000 Wh)",
    "4. Muy alto (>5000 Wh)",
)
BAND_BOUNDS = (500, 2000, 5000)


def band_label(total: Column, bounds: tuple[float, float, float] = BAND_BOUNDS, labels=BAND_LABELS) -> Column:
    """First band that fits a daily total: zero, then below each bound; the rest, NULL and NaN last."""
    low, mid, high = bounds
    return (
        F.when(total == 0, labels[0])
        .when(total < low, labels[1])
        .when(total < mid, labels[2])
        .when(total < high, labels[3])
        .otherwise(labels[4])
    )
