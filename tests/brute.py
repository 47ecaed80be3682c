"""Plain-Python versions of the line and message rules, one row at a time, for comparison."""

from __future__ import annotations

import codecs
import math
import re

import pyarrow.parquet as pq

_NUMERAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\Z")
_SPECIAL = re.compile(r"(?:nan|[+-]?inf|[+-]?infinity)\Z", re.IGNORECASE)
_ASCII_PADDING = "".join(chr(c) for c in range(0x21)) + "\x7f"
# Forms whose reading is not fixed (suffixed, hexadecimal or signed NaN); rows holding
# them are compared on the other fields only.
_OPEN = re.compile(r"(?:[0-9.][dDfF]|0[xX]|[+-]nan)\Z|0[xX]", re.IGNORECASE)


def table_rows(path: str, columns: list[str] | None = None) -> list[dict]:
    return pq.read_table(path, columns=columns).to_pylist()


def clean(value: str) -> str:
    """Python's str.strip removes exactly the Unicode white space and U+001C-U+001F."""
    return value.strip()


def tokens(value: str) -> list[str]:
    return value.split(",")


def measure(token: str | None):
    """A measure token as a float, None when it is not a number; ``...`` when left open."""
    if token is None:
        return None
    text = token.strip(_ASCII_PADDING)
    if _OPEN.search(text):
        return ...
    if _NUMERAL.match(text) or _SPECIAL.match(text):
        return float(text)
    return None


def parse(value: str) -> dict:
    parts = tokens(value)

    def get(i):
        return parts[i] if i < len(parts) else None

    row = {}
    for i, name in enumerate(["cups", "periodo", "tarifa", "provincia", "municipio"]):
        token = get(i)
        row[name] = None if token is None else token.strip(" ")
    for i in range(24):
        row[f"h{i + 1}"] = measure(get(5 + i))
        row[f"r{i + 1}"] = measure(get(30 + i))
    return row


def left_to_right(values: list):
    total = values[0]
    for v in values[1:]:
        if total is None or v is None:
            return None
        total = total + v
    return total


def totals(row: dict) -> dict:
    periodo = row["periodo"]
    return {
        "consumo_activo_total_wh": left_to_right([row[f"h{i}"] for i in range(1, 25)]),
        "consumo_reactivo_total_varh": left_to_right([row[f"r{i}"] for i in range(1, 25)]),
        "anyo": None if periodo is None else periodo[0:4],
        "mes": None if periodo is None else periodo[4:6],
    }


def fault(value: str) -> tuple[int, int, str] | None:
    parts = tokens(value)
    row = parse(value)
    bad = sum(1 for i in range(1, 25) for c in (f"h{i}", f"r{i}") if row[c] is None)
    periodo = row["periodo"]
    if len(parts) != 55:
        return len(parts), bad, "field_count"
    if bad > 0:
        return len(parts), bad, "bad_measure"
    if periodo is None or not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", periodo, re.ASCII):
        return len(parts), bad, "bad_periodo"
    return None


def _replace_each_byte(error: UnicodeDecodeError):
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("each_byte", _replace_each_byte)


def decode(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", errors="each_byte")


def same_value(actual, expected) -> bool:
    if expected is ...:
        return True
    if isinstance(expected, float) and isinstance(actual, float) and math.isnan(expected):
        return math.isnan(actual)
    return actual == expected
