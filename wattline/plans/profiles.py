"""Groups of meters with similar daily load curves."""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.estimation import is_finite
from wattline.operators.ranking import exact_quantiles
from wattline.operators.readings import hourly_long
from wattline.schema import ACTIVE_HOURS
from wattline.sources.workspace import written

BUSY = 100_000
SETTLED = 0.995


def load_profiles(readings: DataFrame, busy: int = BUSY) -> DataFrame:
    """The shape of each meter's day: the median of each hour, divided by the sum of all 24.

    Only complete days count.  Meters whose medians do not sum to more than 0 are left out.
    The medians of a meter with more than ``busy`` days are found by ranking its hours over
    many tasks instead of holding them in one.
    """
    days = readings.where(F.col("cups").isNotNull() & reduce(and_, (is_finite(h) for h in ACTIVE_HOURS))).select("cups", *ACTIVE_HOURS)
    large = written(days.groupBy("cups").count().where(F.col("count") > busy).select("cups"), "busy-meters")
    medians = days.join(large, "cups", "left_anti").groupBy("cups").agg(*(F.median(h).alias(h) for h in ACTIVE_HOURS))
    if not large.isEmpty():
        hours = hourly_long(days.join(large, "cups", "left_semi"), carry=("cups",))
        keyed = written(hours.select(F.concat("hora", "cups").alias("key"), "consumo"), "busy-hours")
        found = exact_quantiles(keyed, "key", "consumo", {"median": 0.5})
        by_hour = [F.max(F.when(F.substring("key", 1, 3) == f"h{i:02d}", F.col("median"))).alias(h) for i, h in enumerate(ACTIVE_HOURS, 1)]
        medians = medians.unionByName(found.groupBy(F.expr("substring(key, 4)").alias("cups")).agg(*by_hour))
    total = reduce(add, (F.col(h) for h in ACTIVE_HOURS))
    return medians.withColumn("total", total).where("total > 0").select("cups", *((F.col(h) / F.col("total")).alias(h) for h in ACTIVE_HOURS))


def load_profile_clusters(profiles: DataFrame, k: int = 5, seed: int = 7, rounds: int = 100) -> tuple[DataFrame, DataFrame]:
    """Put meters into ``k`` groups of similar profiles.

    Returns the meters (``cups``, ``cluster``) and the groups' centres (``cluster``, ``meters``,
    ``h1`` to ``h24``), a mean profile each.  Starts from k-means centres.  Each further round
    moves the centres to the means of their meters, until nearly all meters (``SETTLED``) are in
    the group with the nearest centre.  A group left empty starts again at the profile that is
    furthest from its own centre, so that no number is unused while there are ``k`` profiles.
    """
    rows = written(profiles.select("cups", F.array(*ACTIVE_HOURS).alias("profile")), "load-profiles")
    vectors = rows.select(array_to_vector("profile").alias("features"))
    if rows.isEmpty():
        centres = []
    else:
        model = KMeans(k=k, seed=seed, maxIter=50).fit(vectors)
        centres = [[float(x) for x in c] for c in model.clusterCenters()]
    grouped = _assigned(rows, centres)
    for _ in range(rounds if centres else 0):
        means = {
            r.cluster: [r[h] for h in ACTIVE_HOURS]
            for r in grouped.groupBy("cluster").agg(*(F.avg(F.col("profile")[i]).alias(h) for i, h in enumerate(ACTIVE_HOURS))).collect()
        }
        missing = [i for i in range(k) if i not in means]
        if missing:
            furthest = grouped.orderBy(F.desc("distance"), "cups").first()
            if furthest.distance > 0:
                means[missing[0]] = list(furthest.profile)
        numbers = sorted(means)
        again = _assigned(grouped.select("cups", "profile", F.col("cluster").alias("was")), [means[i] for i in numbers], numbers)
        moved = again.agg(F.avg((F.col("cluster") == F.col("was")).cast("int"))).first()[0]
        if moved >= SETTLED and (not missing or missing[0] not in means):
            break
        grouped = again
    centre = [F.avg(F.col("profile")[i]).alias(h) for i, h in enumerate(ACTIVE_HOURS)]
    return grouped.select("cups", "cluster"), grouped.groupBy("cluster").agg(F.count(F.lit(1)).alias("meters"), *centre)


def _assigned(rows: DataFrame, centres: list[list[float]], numbers: list[int] | None = None) -> DataFrame:
    """Each profile with the number of its nearest centre and the squared distance to it."""
    numbers = numbers or list(range(len(centres)))
    apart = [
        F.struct(reduce(add, ((F.col("profile")[i] - x) * (F.col("profile")[i] - x) for i, x in enumerate(centre))).alias("distance"), F.lit(n).alias("cluster"))
        for n, centre in zip(numbers, centres)
    ] or [F.struct(F.lit(0.0).alias("distance"), F.lit(0).alias("cluster"))]
    nearest = rows.withColumn("nearest", F.array_min(F.array(*apart)))
    return written(nearest.select(*rows.columns, "nearest.distance", "nearest.cluster"), "grouped-profiles")
