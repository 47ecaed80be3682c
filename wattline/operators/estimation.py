"""Estimates for missing hours, and readings out of line with the rest of their meter."""

from __future__ import annotations

from functools import reduce
from math import inf
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.measures import left_to_right_sum
from wattline.operators.ranking import exact_quantiles
from wattline.schema import ACTIVE_HOURS, ACTIVE_TOTAL, REACTIVE_HOURS, REACTIVE_TOTAL
from wattline.sources.workspace import written

MEASURES = ACTIVE_HOURS + REACTIVE_HOURS


def is_finite(column: str) -> Column:
    """True for a number; false for NULL, NaN and infinities."""
    return F.coalesce(F.abs(F.col(column)) < inf, F.lit(False))


def fill_missing_hours(readings: DataFrame) -> DataFrame:
    """Estimate missing hours from the meter's other readings, else from those of its tariff.

    A missing value (NULL, NaN or infinite) becomes the mean of the finite values of the same
    hour over all rows of the meter, or of the tariff where the meter has none; NULL remains
    where neither has one.  Totals are computed anew.  ``estimated_values`` counts the filled
    hours of a row.  Repeated rows stay.

    Complete rows pass straight through.  Only meters with a gap are averaged, and only rows
    with a gap are joined with the means.
    """
    complete = reduce(and_, (is_finite(c) for c in MEASURES))
    gaps = readings.where(~complete)
    measured = readings.join(gaps.select("cups").distinct(), "cups", "left_semi")
    of_meter, of_tariff = _means(measured, "cups", "_meter"), _means(readings, "tarifa", "_tariff")
    near = gaps.join(of_meter, F.col("cups") == F.col("_meter_key"), "left").join(of_tariff, F.col("tarifa") == F.col("_tariff_key"), "left")
    filled = {c: F.when(is_finite(c), F.col(c)).otherwise(F.coalesce(F.col(f"_meter.{c}"), F.col(f"_tariff.{c}"))) for c in MEASURES}
    estimated = reduce(add, ((~is_finite(c) & filled[c].isNotNull()).cast("int") for c in MEASURES))
    estimates = near.select(*(filled[c].alias(c) if c in filled else F.col(c) for c in readings.columns), estimated.alias("estimated_values"))
    totals = {ACTIVE_TOTAL: left_to_right_sum(ACTIVE_HOURS), REACTIVE_TOTAL: left_to_right_sum(REACTIVE_HOURS)}
    return readings.where(complete).withColumn("estimated_values", F.lit(0)).unionByName(estimates).withColumns(totals)


def _means(readings: DataFrame, key: str, name: str) -> DataFrame:
    """Per ``key`` a struct ``name`` with the mean of the finite values of each hour."""
    means = [F.avg(F.when(is_finite(c), F.col(c))).alias(c) for c in MEASURES]
    averaged = readings.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"{name}_key")).agg(*means)
    return averaged.select(f"{name}_key", F.struct(*MEASURES).alias(name))


def distinct_totals(readings: DataFrame) -> DataFrame:
    """Every finite daily total of each meter and month once, however often it was replayed."""
    total = (F.col(ACTIVE_TOTAL) + F.lit(0.0)).alias(ACTIVE_TOTAL)  # -0.0 becomes 0.0
    return written(readings.where(F.col("cups").isNotNull() & is_finite(ACTIVE_TOTAL)).select("cups", "periodo", total).distinct(), "distinct-totals")


def meter_limits(totals: DataFrame, reach: float = 1.5, least: int = 1) -> DataFrame:
    """Limits of each meter's usual daily totals, for meters with at least ``least`` totals.

    They lie ``reach`` interquartile ranges below the first and above the third quartile.
    """
    quartiles = exact_quantiles(totals, "cups", ACTIVE_TOTAL, {"q1": 0.25, "q3": 0.75}).where(F.col("size") >= least)
    width = reach * (F.col("q3") - F.col("q1"))
    return written(quartiles.select("cups", (F.col("q1") - width).alias("lower_limit"), (F.col("q3") + width).alias("upper_limit")), "meter-limits")


def outside_limits() -> Column:
    """True for a total below the lower or above the upper limit, not for one on a limit."""
    return (F.col(ACTIVE_TOTAL) < F.col("lower_limit")) | (F.col(ACTIVE_TOTAL) > F.col("upper_limit"))


def consumption_outliers(readings: DataFrame, reach: float = 1.5) -> DataFrame:
    """Daily totals far outside the middle half of their meter's totals (``meter_limits``).

    A replayed row counts once.
    """
    totals = distinct_totals(readings)
    # Written first, the limits and the totals meet in a join that Spark can split for a busy meter.
    return totals.join(meter_limits(totals, reach), "cups").where(outside_limits()).select("cups", "periodo", ACTIVE_TOTAL, "lower_limit", "upper_limit")
