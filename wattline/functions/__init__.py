"""Column expressions shared by the operators and reports (all JVM-side built-ins)."""

from wattline.functions.text import strip_outer_whitespace, decode_utf8, encode_utf8
from wattline.functions.measures import (
    lenient_double,
    left_to_right_sum,
    period_year,
    period_month,
    digits_to_int,
    round_half_up,
    kwh,
    exact_percent,
    ratio_percent,
    band_label,
    BAND_LABELS,
    BAND_BOUNDS,
)

__all__ = [
    "strip_outer_whitespace",
    "decode_utf8",
    "encode_utf8",
    "lenient_double",
    "left_to_right_sum",
    "period_year",
    "period_month",
    "digits_to_int",
    "round_half_up",
    "kwh",
    "exact_percent",
    "ratio_percent",
    "band_label",
    "BAND_LABELS",
    "BAND_BOUNDS",
]
