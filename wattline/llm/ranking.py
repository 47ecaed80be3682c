"""Running totals over whole tables without a task that sees a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

BUCKET_BITS = 12


def with_starts(rows: DataFrame, group: list[str], value: str, order: str, start: str) -> DataFrame:
    """Add ``start``: the sum of ``value`` over the earlier rows of the same ``group``.

    Rows stand in the order of the 64-bit hash ``order``; equal hashes are ordered by the
    remaining columns, so that only rows that are equal throughout may change places.  The
    hash's leading bits cut each group into 4096 buckets.  Totals of whole buckets are summed
    first and single rows only within their bucket, so a group with a third of all rows is
    spread like any other.  ``group`` columns hold no nulls.
    """
    bucketed = rows.withColumn("_bucket", F.shiftrightunsigned(order, 64 - BUCKET_BITS))
    keys = [*group, "_bucket"]
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy(*keys)
        .agg(F.sum(value).alias("_total"))
        .select(*keys, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    )
    rest = [c for c in rows.columns if c not in (*group, order)]
    inside = Window.partitionBy(*keys).orderBy(order, *rest).rowsBetween(Window.unboundedPreceding, -1)
    summed = bucketed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(offsets, keys).select(*rows.columns, (F.col("_offset") + F.col("_inside")).alias(start))
