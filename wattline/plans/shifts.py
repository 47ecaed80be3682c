"""Lasting changes in the consumption of meters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.months import month_text
from wattline.plans.forecast import monthly_means

ROUNDING = 1e-9


def consumption_level_shifts(readings: DataFrame, least_months: int = 3) -> DataFrame:
    """The month from which each meter's monthly mean differs most from before.

    The months with readings are cut into two parts of at least ``least_months`` so that the
    values lie as close to the mean of their part as possible; of equally good cuts the earliest
    counts.  ``strength`` is the share of the squared differences from the overall mean that the cut
    explains, between 0 and 1.  Meters with too few months or a constant series are not listed.

    What a cut explains follows from the sum of the values before it, so each meter takes one pass
    over its months, and the readings themselves are reduced to months first.
    """
    meter = Window.partitionBy("cups")
    months = meter.orderBy("month")
    n, before = F.count(F.lit(1)).over(meter), F.row_number().over(months) - 1
    centred = monthly_means(readings).select(
        "*", F.avg("wh").over(meter).alias("mean"), n.alias("n"), before.alias("before"),
        (F.max("wh").over(meter) - F.min("wh").over(meter)).alias("spread"), F.max(F.abs("wh")).over(meter).alias("most"),
    ).where((F.col("n") >= 2 * least_months) & (F.col("spread") > ROUNDING * F.col("most")))
    off = F.col("wh") - F.col("mean")
    summed = centred.select(
        "*", F.sum(off).over(months.rowsBetween(Window.unboundedPreceding, -1)).alias("sum"), F.sum(off * off).over(meter).alias("total")
    )
    after = F.col("n") - F.col("before")
    explained = F.col("sum") * F.col("sum") * F.col("n") / (F.col("before") * after)
    cuts = summed.where((F.col("before") >= least_months) & (after >= least_months)).withColumn("explained", explained)
    best = cuts.withColumn("best", F.max("explained").over(meter)).where(F.col("explained") >= F.col("best") - ROUNDING * F.col("total"))
    first = best.groupBy("cups").agg(F.min_by(F.struct("month", "mean", "sum", "before", after.alias("after"), "best", "total"), "month").alias("cut"))
    return first.select("cups", "cut.*").select(
        "cups",
        month_text(F.col("month")).alias("shift_month"),
        (F.col("mean") + F.col("sum") / F.col("before")).alias("before_wh"),
        (F.col("mean") - F.col("sum") / F.col("after")).alias("after_wh"),
        F.least(F.col("best") / F.col("total"), F.lit(1.0)).alias("strength"),
    )
