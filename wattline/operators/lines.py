"""Raw export lines: cleaning, capping and tokenising.

A line is kept whole; nothing here looks at a prefix of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.text import strip_outer_whitespace

BLOCKS = 1 << 16


def clean_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Strip outer Unicode white space from each line and drop lines left empty.

    Other columns (such as ``line_no``) are carried along; repeated and header lines stay.
    """
    stripped = lines.withColumn(value, strip_outer_whitespace(F.col(value)))
    return stripped.where(F.length(value) > 0)


def nth_position(rows: DataFrame, n: int, order_by: str, low: int, high: int) -> int | None:
    """The ``n``-th smallest ``order_by`` between ``low`` and ``high``; None if there are fewer.

    Rows are counted in blocks of positions, then again inside the block that holds the
    ``n``-th, until a block is one position.  Each step cuts the range to a ``BLOCKS``-th, so
    that three steps do for 10^14 positions, and no row leaves its task.
    """
    while True:
        width = -(-(high - low + 1) // BLOCKS)
        block = F.floor((F.col(order_by) - low) / width).alias("block")
        counts = rows.where(F.col(order_by).between(low, high)).groupBy(block).agg(F.count(F.lit(1)).alias("held"))
        reached = counts.withColumn("upto", F.sum("held").over(Window.orderBy("block"))).where(F.col("upto") >= n)
        found = reached.orderBy("block").first()
        if found is None:
            return None
        low += found.block * width
        if width == 1:
            return low
        n, high = n - (found.upto - found.held), low + width - 1


def cap_records(lines: DataFrame, n: int | None = 50000, order_by: str = "line_no", value: str = "value") -> DataFrame:
    """The first ``n`` non-empty cleaned lines in file order; all of them, unordered, for None.

    The cap is the operator's purpose: a producer run sends at most ``n`` lines.  The position of
    the last line to keep is counted out first, so the cap is a filter that Parquet uses to
    skip the rest of the file, and no task gathers the lines.  Mostly the first ``2 n``
    positions hold enough lines, and only those are counted.  Positions are taken to be unique.
    """
    kept = clean_lines(lines, value)
    if n is None:
        return kept
    limits = lines.agg(F.min(order_by).alias("low"), F.max(order_by).alias("high")).first()
    if n < 1 or limits.low is None:
        return kept.limit(0)
    last = None
    if limits.low + 2 * n <= limits.high:
        last = nth_position(kept, n, order_by, limits.low, limits.low + 2 * n - 1)
    if last is None:
        last = nth_position(kept, n, order_by, limits.low, limits.high)
    return kept.where(F.col(order_by) <= F.lit(limits.high if last is None else last)).orderBy(order_by)


def tokenize_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Split each line on every comma, with no quoting; empty tokens (trailing too) are kept."""
    tokens = F.split(F.col(value), ",", -1)
    return lines.select(*keep, tokens.alias("tokens")).withColumn("fields", F.size("tokens"))
