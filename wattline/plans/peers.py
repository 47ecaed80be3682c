"""Consumption of customers beside that of others: comparisons and curves that expose no one."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.operators.estimation import is_finite
from wattline.operators.ranking import with_ranks
from wattline.operators.standard import standardised_readings
from wattline.schema import ACTIVE_HOURS, ACTIVE_TOTAL
from wattline.sources.workspace import written

PEERS = ["periodo", "tarifa", "provincia"]
PLACE = ["periodo", "provincia", "municipio", "tarifa"]
LEAST_METERS = 5


def peer_comparison(readings: DataFrame) -> DataFrame:
    """Each customer's mean daily energy in a month beside that of others with the same tariff and province.

    ``peers`` counts the customers of the group, this one included; ``peer_median_wh`` is their
    exact median, and ``position`` is 1 for the least consumption, the same for equal ones.

    Equal values of a group are counted before they are ranked, so a group in which very many
    customers used nothing is one value, and a large group is ranked by many tasks.
    """
    group = F.struct(*PEERS).alias("peer_group")
    means = standardised_readings(readings).where(is_finite(ACTIVE_TOTAL)).groupBy("cups", *PEERS).agg(F.avg(ACTIVE_TOTAL).alias("consumo_wh"))
    own = written(means.select("*", group), "own-consumption")
    levels = written(own.groupBy("peer_group", "consumo_wh").agg(F.count(F.lit(1)).alias("n")), "consumption-levels")
    ranked = written(with_ranks(levels, "peer_group", ["consumo_wh"], "n"), "ranked-levels")

    def value_at(position: Column) -> Column:
        return F.max(F.when((F.col("rank") <= position) & (position < F.col("rank") + F.col("n")), F.col("consumo_wh")))

    median = (value_at(F.floor((F.col("size") - 1) / 2)) + value_at(F.floor(F.col("size") / 2))) / 2
    medians = ranked.groupBy("peer_group").agg(median.alias("peer_median_wh"))
    levels = ranked.join(medians, "peer_group").select("peer_group", "consumo_wh", "size", "peer_median_wh", "rank")
    return own.join(levels, ["peer_group", "consumo_wh"]).select(
        "cups", *PEERS, "consumo_wh", F.col("size").alias("peers"), "peer_median_wh", (F.col("rank") + 1).alias("position")
    )


def publishable_load_curves(readings: DataFrame, least_meters: int = LEAST_METERS) -> DataFrame:
    """Mean monthly load curves by place and tariff, none of fewer than ``least_meters`` meters.

    Places with too few meters, and readings without a municipality, are pooled by province; a pool
    has no ``municipio``, and one that is still too small is left out.  Each meter counts once in
    its curve, with the mean of its readings, and no reading is in two curves.
    """
    complete = standardised_readings(readings).where(reduce(and_, map(is_finite, ACTIVE_HOURS)))
    sums = [F.sum(h).alias(h) for h in ACTIVE_HOURS]
    meters = written(complete.groupBy("cups", *PLACE).agg(F.count(F.lit(1)).alias("n"), *sums), "meter-curves")

    def curves(of_meters: DataFrame, keys: list[str]) -> DataFrame:
        means = [F.avg(F.col(h) / F.col("n")).alias(h) for h in ACTIVE_HOURS]
        return of_meters.groupBy(*keys).agg(F.count(F.lit(1)).alias("meters"), *means).where(F.col("meters") >= least_meters)

    places = written(curves(meters.where(F.col("municipio").isNotNull()), PLACE), "place-curves")
    shown = places.select(*(F.col(c).alias(f"_{c}") for c in PLACE))
    rest = meters.join(shown, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE)), "left_anti")
    wider = [c for c in PLACE if c != "municipio"]
    pooled = rest.groupBy("cups", *wider).agg(F.sum("n").alias("n"), *sums)
    pools = curves(pooled, wider).withColumn("municipio", F.lit(None).cast("string"))
    return places.unionByName(pools).select(*PLACE, "meters", *ACTIVE_HOURS)
