"""What held for a meter in which months."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.months import month_number, month_text
from wattline.functions.text import strip_outer_whitespace


def meter_dimension_history(readings: DataFrame) -> DataFrame:
    """Each meter's tariff, province and municipality as periods of months.

    Codes are compared without outer white space and with a-z in upper case.  In a month with
    several combinations the one on the most rows holds, of equals the first by code point.
    A period ends in the month before the meter's next one begins (``valid_to``; NULL for the
    last), so periods neither overlap nor leave gaps.

    Rows are counted per meter, month and combination first, so that the windows see a few
    rows for every month of a meter, however busy it is.
    """
    plain = {c: F.translate(strip_outer_whitespace(F.col(c)), string.ascii_lowercase, string.ascii_uppercase) for c in ("cups", "tarifa", "provincia", "municipio")}
    dated = readings.select(month_number(F.col("periodo")).alias("month"), *(code.alias(c) for c, code in plain.items()))
    counted = dated.where(F.col("cups").isNotNull() & F.col("month").isNotNull()).groupBy("cups", "month", "tarifa", "provincia", "municipio").agg(F.count(F.lit(1)).alias("n"))
    place = F.struct("tarifa", "provincia", "municipio")
    held = counted.groupBy("cups", "month").agg(F.min(F.struct((-F.col("n")).alias("rank"), place.alias("place"))).alias("first"))
    months = Window.partitionBy("cups").orderBy("month")
    changed = F.lag("month").over(months).isNull() | ~F.lag("place").over(months).eqNullSafe(F.col("place"))
    starts = held.select("cups", "month", F.col("first.place").alias("place")).withColumn("changed", changed).where("changed")
    return starts.select(
        "cups", "place.*", month_text(F.col("month")).alias("valid_from"), month_text(F.lead("month").over(months) - 1).alias("valid_to")
    )
