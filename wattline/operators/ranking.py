"""Exact ranks and quantiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.sources.workspace import written


def with_ranks(rows: DataFrame, group: str, order: list[str], weight: str | None = None) -> DataFrame:
    """Add ``rank`` (0, 1, ... within ``group``) and ``size`` (rows of the group).

    With ``weight`` a row stands for that many equal rows; its rank is that of the first of them.

    Rows are dealt by ranges of group and order, so a large group is spread over many tasks.
    Counts of whole ranges are summed first and single rows only ranked within theirs.  Nulls
    form a group and stand first.  ``rows`` is read twice, so pass a table, not a costly plan.
    """
    ranges = written(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    times = F.col(weight) if weight else F.lit(1)
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        ranges.groupBy(group, "_range")
        .agg(F.sum(times).alias("_n"))
        .select(
            F.col(group).alias("_group"),
            F.col("_range").alias("_of"),
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
            F.sum("_n").over(whole).alias("size"),
        )
    )
    place = Window.partitionBy(group, "_range").orderBy(*order)
    earlier = F.coalesce(F.sum(times).over(place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = earlier if weight else F.row_number().over(place) - 1
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of"))
    ranked = ranges.withColumn("_inside", inside).join(counts, same)
    return ranked.select(*rows.columns, (F.col("_before") + F.col("_inside")).alias("rank"), "size")


def exact_quantiles(rows: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """One row per ``group`` with the named quantiles of its non-NULL ``value``\\ s and their number, ``size``.

    A quantile f of n values is the one at 0-based position (n - 1) * f in ascending order,
    interpolated linearly between neighbours.  Only the neighbours themselves are gathered.
    """
    ranked = with_ranks(rows.select(group, value), group, [value])
    found = {}
    for name, fraction in quantiles.items():
        position = (F.col("size") - 1) * F.lit(float(fraction))
        low = F.max(F.when(F.col("rank") == F.floor(position), F.col(value)))
        high = F.max(F.when(F.col("rank") == F.ceil(position), F.col(value)))
        share = F.max(position - F.floor(position))
        found[name] = low + (high - low) * share
    return ranked.groupBy(group).agg(*(q.alias(name) for name, q in found.items()), F.max("size").alias("size"))
