"""Forecasts of each meter's mean daily energy in a coming month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.months import month_number
from wattline.operators.estimation import is_finite
from wattline.schema import ACTIVE_TOTAL
from wattline.sources.workspace import written

TRIALS = 6


def monthly_means(readings: DataFrame) -> DataFrame:
    """Mean daily total ``wh`` of each meter and ``month`` (a month number), over its finite totals."""
    valid = readings.select("cups", month_number(F.col("periodo")).alias("month"), ACTIVE_TOTAL).where(
        F.col("cups").isNotNull() & F.col("month").isNotNull() & is_finite(ACTIVE_TOTAL)
    )
    return valid.groupBy("cups", "month").agg(F.avg(ACTIVE_TOTAL).alias("wh"))


def consumption_forecast(readings: DataFrame, periodo: str | None = None) -> DataFrame:
    """Predict every known meter's mean daily total in the month ``periodo``, by default the latest.

    A meter's months are first reduced to one mean each.  There are several simple forecasts:
    the latest month, the mean or median of the last months, the same month a year before, and
    the latest month moved half-way to the longer median.  Each is tried on the ``TRIALS`` months
    before the one to predict, with only what was known then.  The one with the least mean
    absolute error is used for all meters.  The latest month is among them, so on those months
    the choice is at least as good as repeating it.

    Returns ``cups``, ``predicted_wh`` and ``actual_wh`` (NULL if the month has no readings
    yet) for meters with an earlier reading.  Readings of the predicted month or later never
    change a prediction.
    """
    monthly = written(monthly_means(readings), "monthly-means")
    wanted = F.lit(periodo) if periodo else F.lit(None).cast("string")
    target = monthly.agg(F.coalesce(F.max(month_number(wanted)), F.max("month"))).first()[0]
    if target is None:
        target = 0
    earlier = monthly.where(F.col("month") < target)
    asked = earlier.select("cups").distinct().select("cups", F.lit(target).alias("month"), F.lit(None).cast("double").alias("wh"))

    known = written(earlier.unionByName(asked).select("*", *(f.alias(name) for name, f in _forecasts().items())), "forecasts")
    trials = known.where((F.col("month") >= target - TRIALS) & (F.col("month") < target) & F.col("latest").isNotNull())
    errors = trials.agg(*(F.avg(F.abs(F.col(name) - F.col("wh"))).alias(name) for name in _forecasts())).first()
    best = min(_forecasts(), key=lambda name: (errors[name] is None, errors[name] or 0.0))
    actual = monthly.where(F.col("month") == target).select("cups", F.col("wh").alias("actual_wh"))
    return known.where(F.col("month") == target).select("cups", F.col(best).alias("predicted_wh")).join(actual, "cups", "left")


def _forecasts() -> dict:
    """Forecasts of a month from the meter's earlier months; all are known once there is one."""
    months = Window.partitionBy("cups").orderBy("month")
    latest = F.lag("wh").over(months)

    def last(n: int):
        return months.rowsBetween(-n, -1)

    def middle(n: int):
        values = F.sort_array(F.collect_list("wh").over(last(n)))
        return (F.get(values, F.floor((F.size(values) - 1) / 2)) + F.get(values, F.floor(F.size(values) / 2))) / 2

    year_before = F.avg("wh").over(months.rangeBetween(-12, -12))
    return {
        "latest": latest,
        "mean_of_3": F.avg("wh").over(last(3)),
        "median_of_3": middle(3),
        "median_of_12": middle(12),
        "half_way": (latest + middle(12)) / 2,
        "year_before": F.coalesce(year_before, latest),
    }
