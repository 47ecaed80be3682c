"""Upkeep of the readings table: curation from the topic, backfill and compaction, against plain Python."""

import random

import pytest

from tests import brute
from tests.compare import assert_same_rows, rows_of
from wattline import jobs
from wattline.schema import READING_COLUMNS


def number(text):
    if text is None:
        return None
    digits = text.removeprefix("-").removeprefix("+")
    return int(text) if digits.isascii() and digits.isdigit() else None


def stored_row(value):
    row = brute.parse(value)
    row |= brute.totals(row)
    return tuple(number(row[c]) if c in ("anyo", "mes") else row[c] for c in READING_COLUMNS)


def curated(messages):
    """Newest sound reading per meter and month, and the invalid messages."""
    newest, invalid = {}, []
    for m in messages:
        value = brute.decode(m["value"])
        fault = "no_value" if value is None else (brute.fault(value) or (None, None, None))[2]
        place = (m["topic"], m["partition"], m["offset"])
        if fault:
            invalid.append((*place, m["value"], fault))
            continue
        row, version = stored_row(value), (m["timestamp"], m["partition"], m["offset"], m["topic"])
        newest[row[:2]] = max(newest.get(row[:2], (version, row)), (version, row), key=lambda x: x[0])
    return [row for _, row in newest.values()], invalid


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_curated_readings_equal_plain_python(spark, data_root, scale):
    expected, _ = curated(brute.table_rows(str(data_root / scale / "meter_messages.parquet")))
    found = jobs.curated_readings(spark, str(data_root / scale))
    assert found.columns == READING_COLUMNS
    assert_same_rows(rows_of(found.collect()), rows_of(expected), ordered=False)
