"""Consumption reports over the stored readings table.

Every report is a ``DataFrame -> DataFrame`` function over rows with the stored
table's columns (batch or streaming), built from grouped aggregates that Spark
plans as a partial aggregate before the shuffle and a final one after it, so a hot
meter or province costs one partial row per task rather than a skewed shuffle.

Shared rules:

* counts are of rows (duplicates included), so a NULL total counts in ``n``;
* means and sums skip NULL, are NULL when every value is NULL and NaN when any is NaN;
* group keys compare exactly and NULL keys form their own group;
* rounding is half away from zero on the shortest decimal form (0.145 -> 0.15);
* descending orders put NaN first and NULL last; ascending orders put NULL first.

Top-k reports sort on the rounded measure, then on the group keys so that the
choice among ties is deterministic, and are planned as a per-task top-k.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.measures import (
    BAND_BOUNDS,
    band_label,
    exact_percent,
    is_zero,
    kwh,
    ratio_percent,
    round_half_up,
)
from wattline.schema import (
    ACTIVE_HOURS,
    ACTIVE_TOTAL,
    METER_GROUP,
    MONTH,
    REACTIVE_HOURS,
    REACTIVE_TOTAL,
    YEAR,
)

PERIOD = [YEAR, MONTH]


def _rows() -> Column:
    return F.count(F.lit(1))


def sample_readings(readings: DataFrame, n: int = 15, order_by: list[str] | None = None) -> DataFrame:
    """Preview ``n`` readings with their daily totals rounded to 2 places.

    Unordered by default, so Spark stops reading as soon as it has ``n`` rows; pass
    ``order_by`` for a repeatable choice (planned as a top-k, not a full sort).
    """
    out = readings.select(
        "cups",
        "periodo",
        "tarifa",
        "provincia",
        "municipio",
        round_half_up(F.col(ACTIVE_TOTAL), 2).alias("consumo_activo_wh"),
        round_half_up(F.col(REACTIVE_TOTAL), 2).alias("consumo_reactivo_varh"),
        YEAR,
        MONTH,
    )
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def monthly_consumption(readings: DataFrame) -> DataFrame:
    """Per (anyo, mes): rows, mean daily active Wh and total kWh, ordered by month."""
    agg = readings.groupBy(*PERIOD).agg(_rows().alias("num_contadores"), F.avg(F.col(ACTIVE_TOTAL)).alias("m"), F.sum(F.col(ACTIVE_TOTAL)).alias("s"))
    return agg.select(
        *PERIOD,
        "num_contadores",
        round_half_up(F.col("m"), 2).alias("consumo_activo_medio_wh"),
        kwh(F.col("s")).alias("consumo_activo_total_kwh"),
    ).orderBy(*PERIOD)


def yearly_consumption(readings: DataFrame) -> DataFrame:
    """Per anyo: rows, mean daily active Wh and total kWh, computed from the rows."""
    agg = readings.groupBy(YEAR).agg(_rows().alias("num_registros"), F.avg(F.col(ACTIVE_TOTAL)).alias("m"), F.sum(F.col(ACTIVE_TOTAL)).alias("s"))
    return agg.select(
        YEAR,
        "num_registros",
        round_half_up(F.col("m"), 2).alias("consumo_activo_medio_wh"),
        kwh(F.col("s")).alias("consumo_activo_total_kwh"),
    ).orderBy(YEAR)


def _group_consumption(readings: DataFrame, keys: list[str], mean_name: str = "consumo_medio_wh") -> DataFrame:
    agg = readings.groupBy(*keys).agg(_rows().alias("num_registros"), F.avg(F.col(ACTIVE_TOTAL)).alias("m"), F.sum(F.col(ACTIVE_TOTAL)).alias("s"))
    return agg.select(
        *keys,
        "num_registros",
        round_half_up(F.col("m"), 2).alias(mean_name),
        kwh(F.col("s")).alias("consumo_total_kwh"),
    )


def tariff_consumption(readings: DataFrame) -> DataFrame:
    """Per tariff: rows, mean daily active Wh and total kWh, largest total first."""
    out = _group_consumption(readings, ["tarifa"])
    return out.select("tarifa", "num_registros", "consumo_medio_wh", "consumo_total_kwh").orderBy(
        F.desc("consumo_total_kwh"), "tarifa"
    )


def tariff_consumption_in_period(readings: DataFrame, first: int = 202401, last: int = 202412) -> DataFrame:
    """``tariff_consumption`` over the months ``first``..``last`` (YYYYMM, inclusive).

    The range is stated on ``anyo`` and ``mes`` themselves so that on the partitioned
    table Spark prunes whole partition folders before reading any file: years outside
    the range are cut by ``anyo``, the edge years by ``mes``.  The exact
    ``anyo * 100 + mes`` test then keeps month 13 of a year inside the range.
    """
    first_year, first_month = divmod(first, 100)
    last_year, last_month = divmod(last, 100)
    year, month = F.col(YEAR), F.col(MONTH)
    in_years = year.between(first_year, last_year) & month.isNotNull()
    edge = (year > first_year) | (month >= first_month)
    edge = edge & ((year < last_year) | (month <= last_month))
    exact = (year * 100 + month).between(first, last)
    return tariff_consumption(readings.where(in_years & edge & exact))


def monthly_tariff_consumption(readings: DataFrame) -> DataFrame:
    """Per (anyo, mes, tarifa): rows, mean daily active Wh and total kWh."""
    out = _group_consumption(readings, [*PERIOD, "tarifa"])
    return out.select(*PERIOD, "tarifa", "num_registros", "consumo_medio_wh", "consumo_total_kwh").orderBy(
        *PERIOD, "tarifa"
    )


def province_monthly_consumption(readings: DataFrame) -> DataFrame:
    """Per (provincia, anyo, mes): rows, total kWh and mean daily active Wh."""
    out = _group_consumption(readings, ["provincia", *PERIOD])
    return out.select("provincia", *PERIOD, "num_registros", "consumo_total_kwh", "consumo_medio_wh").orderBy(
        "provincia", *PERIOD
    )


def municipality_consumption(readings: DataFrame) -> DataFrame:
    """Per (provincia, municipio) - municipality codes are local to a province."""
    out = _group_consumption(readings, ["provincia", "municipio"])
    return out.select("provincia", "municipio", "num_registros", "consumo_total_kwh", "consumo_medio_wh").orderBy(
        F.desc("consumo_total_kwh"), "provincia", "municipio"
    )


def top_provinces(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` provinces with the largest rounded total kWh."""
    out = _group_consumption(readings, ["provincia"])
    return (
        out.select("provincia", "num_registros", "consumo_total_kwh", "consumo_medio_wh")
        .orderBy(F.desc("consumo_total_kwh"), "provincia")
        .limit(k)
    )


def _meter_consumption(readings: DataFrame) -> DataFrame:
    agg = readings.groupBy(*METER_GROUP).agg(_rows().alias("meses_con_datos"), F.avg(F.col(ACTIVE_TOTAL)).alias("m"), F.sum(F.col(ACTIVE_TOTAL)).alias("s"))
    return agg.select(
        *METER_GROUP,
        "meses_con_datos",
        kwh(F.col("s")).alias("consumo_total_kwh"),
        round_half_up(F.col("m"), 2).alias("consumo_medio_diario_wh"),
    )


def top_consumers(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` meter groups (cups, tarifa, provincia, municipio) with the largest total kWh."""
    return _meter_consumption(readings).orderBy(F.desc("consumo_total_kwh"), *METER_GROUP).limit(k)


def top_consumers_per_province(readings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest meter groups of each province by rounded total kWh.

    A province can hold a large share of all meters.  Ranking with ``row_number() <= k``
    lets Spark insert a partial group limit before the shuffle: every aggregate task
    sends at most ``k`` rows per province, so the final ranking of a province sees at
    most ``k`` rows per task, however many meters it has.  The order breaks ties on the
    group keys, so the choice is deterministic.
    """
    groups = _meter_consumption(readings)
    order = [F.desc("consumo_total_kwh"), *[F.col(c).asc() for c in METER_GROUP]]
    ranked = groups.withColumn("_r", F.row_number().over(Window.partitionBy("provincia").orderBy(*order)))
    return ranked.where(F.col("_r") <= k).drop("_r")


def load_curve(readings: DataFrame, hours: list[str] = ACTIVE_HOURS, suffix: str = "h") -> DataFrame:
    """Mean daily load curve as one row: ``01h``..``24h`` = round(avg(hN), 1).

    A single global aggregate; each hour averages its own non-NULL values.  Returns one
    row (of NULLs) even for an empty input.
    """
    return readings.agg(
        *[round_half_up(F.avg(c), 1).alias(f"{i:02d}{suffix}") for i, c in enumerate(hours, start=1)]
    )


def reactive_load_curve(readings: DataFrame) -> DataFrame:
    """Mean daily reactive curve as one row: ``01r``..``24r``."""
    return load_curve(readings, REACTIVE_HOURS, suffix="r")


def monthly_load_curve(readings: DataFrame) -> DataFrame:
    """Mean daily load curve of each (anyo, mes)."""
    curves = readings.groupBy(*PERIOD).agg(
        *[round_half_up(F.avg(c), 1).alias(f"{i:02d}h") for i, c in enumerate(ACTIVE_HOURS, start=1)]
    )
    return curves.orderBy(*PERIOD)


def tariff_load_curve(readings: DataFrame) -> DataFrame:
    """Mean daily load curve of each tariff."""
    curves = readings.groupBy("tarifa").agg(
        *[round_half_up(F.avg(c), 1).alias(f"{i:02d}h") for i, c in enumerate(ACTIVE_HOURS, start=1)]
    )
    return curves.orderBy("tarifa")


def load_curve_peak_hour(readings: DataFrame) -> DataFrame:
    """The hours with the highest and the lowest unrounded mean active load.

    Hours whose mean is NULL or NaN are left out; ties go to the earliest hour.  One
    global aggregate of 24 means, then the 24 values are compared inside that single
    row with array functions - no second pass over the data.
    """
    means = readings.agg(
        F.array(
            *[F.struct(F.avg(c).alias("mean"), F.lit(i).alias("hour")) for i, c in enumerate(ACTIVE_HOURS, start=1)]
        ).alias("_hours")
    )
    valid = F.filter("_hours", lambda h: h["mean"].isNotNull() & ~F.isnan(h["mean"]))
    # Structs compare field by field: (mean, hour).  The peak takes the largest mean and,
    # among equal means, the smallest hour, so the hour is negated for the max.
    peak = F.array_max(F.transform(valid, lambda h: F.struct(h["mean"].alias("mean"), (-h["hour"]).alias("neg"))))
    valley = F.array_min(valid)
    out = means.select(
        (-peak["neg"]).cast("int").alias("peak_hour"),
        round_half_up(peak["mean"], 1).alias("peak_wh"),
        valley["hour"].cast("int").alias("valley_hour"),
        round_half_up(valley["mean"], 1).alias("valley_wh"),
    )
    return out.where(F.col("peak_hour").isNotNull())


def _peak_valley(
    readings: DataFrame,
    keys: list[str],
    hours: list[str],
    prefix: str,
    names: tuple[str, str, str],
) -> DataFrame:
    """Max, min and mean of every hour column per group, as one row per group and hour.

    The 72 aggregates run in one pass over the wide rows (partial aggregation before
    any shuffle); only the aggregated rows are reshaped into 24 rows each.  Tables
    with no rows give no rows.
    """
    aggs = [_rows().alias("_n")]
    for i, c in enumerate(hours, start=1):
        aggs += [F.max(c).alias(f"_max{i}"), F.min(c).alias(f"_min{i}"), F.avg(c).alias(f"_avg{i}")]
    wide = readings.groupBy(*keys).agg(*aggs)
    peak, valley, mean = names
    entries = [
        F.struct(
            F.lit(f"{prefix}{i:02d}").alias("hora"),
            round_half_up(F.col(f"_max{i}"), 1).alias(peak),
            round_half_up(F.col(f"_min{i}"), 1).alias(valley),
            round_half_up(F.col(f"_avg{i}"), 1).alias(mean),
        )
        for i in range(1, len(hours) + 1)
    ]
    long = wide.where(F.col("_n") > 0).select(*keys, F.inline(F.array(*entries)))
    return long.orderBy(*keys, "hora")


def hourly_peak_valley(readings: DataFrame) -> DataFrame:
    """Per hour ``h01``..``h24``: highest, lowest and mean single active reading (1 place)."""
    return _peak_valley(readings, [], ACTIVE_HOURS, "h", ("pico_wh", "valle_wh", "media_wh"))


def reactive_hourly_peak_valley(readings: DataFrame) -> DataFrame:
    """Per hour ``r01``..``r24``: highest, lowest and mean single reactive reading."""
    return _peak_valley(readings, [], REACTIVE_HOURS, "r", ("pico_varh", "valle_varh", "media_varh"))


def tariff_hourly_peak_valley(readings: DataFrame) -> DataFrame:
    """Per tariff and hour: highest, lowest and mean single active reading."""
    return _peak_valley(readings, ["tarifa"], ACTIVE_HOURS, "h", ("pico_wh", "valle_wh", "media_wh"))


def _ratio(readings: DataFrame, keys: list[str]) -> DataFrame:
    agg = readings.groupBy(*keys).agg(F.avg(F.col(ACTIVE_TOTAL)).alias("a1"), F.avg(F.col(REACTIVE_TOTAL)).alias("a2"))
    return agg.select(
        *keys,
        round_half_up(F.col("a1"), 2).alias("activo_medio_wh"),
        round_half_up(F.col("a2"), 2).alias("reactivo_medio_varh"),
        ratio_percent_of_means(F.col("a2"), F.col("a1")).alias("ratio_reactivo_pct"),
    )


def ratio_percent_of_means(reactive_mean: Column, active_mean: Column) -> Column:
    """round(A2 / A1 * 100, 2): divide first, then scale; NULL when A1 is 0 or NULL."""
    return round_half_up(F.when(active_mean != 0, reactive_mean / active_mean * 100), 2)


def reactive_ratio(readings: DataFrame) -> DataFrame:
    """Per tariff: mean active and reactive totals and their ratio in percent (a ratio of means)."""
    return _ratio(readings, ["tarifa"]).orderBy(F.desc("ratio_reactivo_pct"), "tarifa")


def reactive_ratio_by_province(readings: DataFrame) -> DataFrame:
    """Per province: mean active and reactive totals and their ratio in percent."""
    return _ratio(readings, ["provincia"]).orderBy(F.desc("ratio_reactivo_pct"), "provincia")


def monthly_reactive_ratio(readings: DataFrame) -> DataFrame:
    """Per (anyo, mes, tarifa): mean active and reactive totals and their ratio in percent."""
    return _ratio(readings, [*PERIOD, "tarifa"]).orderBy(*PERIOD, "tarifa")


def inactive_meters(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` meter groups with the most readings of zero daily active energy.

    The zero test is pushed into the Parquet scan.  One zero reading qualifies a group.
    """
    zero = readings.where(is_zero(F.col(ACTIVE_TOTAL)))
    counts = zero.groupBy(*METER_GROUP).agg(_rows().alias("registros_sin_consumo"))
    return counts.orderBy(F.desc("registros_sin_consumo"), *METER_GROUP).limit(k)


def monthly_inactive_rows(readings: DataFrame) -> DataFrame:
    """Per month with zero readings: how many there are and how many distinct meters have them.

    Distinct meters are counted in two grouped steps, (month, cups) then month, so no
    group of meter ids is ever held in one place.
    """
    zero = readings.where(is_zero(F.col(ACTIVE_TOTAL)))
    per_meter = zero.groupBy(*PERIOD, "cups").agg(_rows().alias("n"))
    out = per_meter.groupBy(*PERIOD).agg(
        F.sum("n").cast("long").alias("registros_sin_consumo"), F.count("cups").alias("meters")
    )
    return out.orderBy(*PERIOD)


def _bands(readings: DataFrame, bounds: tuple[float, float, float]) -> DataFrame:
    return readings.withColumn("tramo", band_label(F.col(ACTIVE_TOTAL), bounds))


def band_classifier(readings: DataFrame, bounds: tuple[float, float, float] = BAND_BOUNDS) -> DataFrame:
    """Every reading labelled with its band of daily active energy."""
    return _bands(readings, bounds).select("cups", "periodo", ACTIVE_TOTAL, "tramo")


def band_shares(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``porcentaje`` = count * 100 / the count of all bands within ``keys``.

    ``counts`` has one row per (keys, tramo): at most five per key value, so the window
    sees few rows; with no keys it is a five-row window.
    """
    total = F.sum("num_registros").over(Window.partitionBy(*keys))
    return counts.withColumn("porcentaje", exact_percent(F.col("num_registros"), total))


def band_counts(readings: DataFrame, keys: list[str] = (), bounds: tuple[float, float, float] = BAND_BOUNDS) -> DataFrame:
    """Rows per (keys, band); the grouped part of the band reports (also used by streams)."""
    return _bands(readings, bounds).groupBy(*keys, "tramo").agg(_rows().alias("num_registros"))


def consumption_bands(readings: DataFrame, bounds: tuple[float, float, float] = BAND_BOUNDS) -> DataFrame:
    """Share of readings in each band of daily active energy, ordered by band."""
    return band_shares(band_counts(readings, [], bounds), []).orderBy("tramo")


def monthly_consumption_bands(readings: DataFrame, bounds: tuple[float, float, float] = BAND_BOUNDS) -> DataFrame:
    """Share of each band within each month."""
    return band_shares(band_counts(readings, PERIOD, bounds), PERIOD).orderBy(*PERIOD, "tramo")


def tariff_consumption_bands(readings: DataFrame, bounds: tuple[float, float, float] = BAND_BOUNDS) -> DataFrame:
    """Share of each band within each tariff."""
    return band_shares(band_counts(readings, ["tarifa"], bounds), ["tarifa"]).orderBy("tarifa", "tramo")


def province_consumption_share(readings: DataFrame) -> DataFrame:
    """Each province's share of all readings and of all active energy.

    The table-wide totals come from a window over the per-province rows (a few dozen),
    not from a second scan or a join.
    """
    agg = readings.groupBy("provincia").agg(_rows().alias("num_registros"), F.sum(F.col(ACTIVE_TOTAL)).alias("s"))
    everything = Window.partitionBy()
    all_rows = F.sum("num_registros").over(everything)
    all_energy = F.sum("s").over(everything)
    out = agg.select(
        "provincia",
        "num_registros",
        kwh(F.col("s")).alias("consumo_total_kwh"),
        round_half_up(F.col("num_registros") * 100 / all_rows, 1).alias("pct_registros"),
        ratio_percent(F.col("s"), all_energy, 2).alias("pct_consumo"),
    )
    return out.orderBy(F.desc("consumo_total_kwh"), "provincia")


def tariff_monthly_share(readings: DataFrame) -> DataFrame:
    """Each tariff's share of its month's readings and active energy."""
    agg = readings.groupBy(*PERIOD, "tarifa").agg(_rows().alias("num_registros"), F.sum(F.col(ACTIVE_TOTAL)).alias("s"))
    month = Window.partitionBy(*PERIOD)
    out = agg.select(
        *PERIOD,
        "tarifa",
        "num_registros",
        round_half_up(F.col("num_registros") * 100 / F.sum("num_registros").over(month), 1).alias("pct_registros"),
        ratio_percent(F.col("s"), F.sum("s").over(month), 2).alias("pct_consumo"),
    )
    return out.orderBy(*PERIOD, "tarifa")


def meter_monthly_consumption(readings: DataFrame) -> DataFrame:
    """Per (cups, anyo, mes): readings and the unrounded sums of daily active and reactive energy."""
    return readings.groupBy("cups", *PERIOD).agg(
        _rows().alias("readings"), F.sum(F.col(ACTIVE_TOTAL)).alias("activo_wh"), F.sum(F.col(REACTIVE_TOTAL)).alias("reactivo_varh")
    )


def distinct_meters_per_month(readings: DataFrame) -> DataFrame:
    """Per month: rows and the exact number of distinct non-NULL meters.

    Two grouped steps, (month, cups) then month, both with partial aggregation.
    """
    per_meter = readings.groupBy(*PERIOD, "cups").agg(_rows().alias("n"))
    out = per_meter.groupBy(*PERIOD).agg(F.sum("n").cast("long").alias("rows"), F.count("cups").alias("meters"))
    return out.orderBy(*PERIOD)


def approx_distinct_meters_per_month(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per month: rows and an HLL estimate of distinct meters.

    A mergeable HyperLogLog sketch per partial aggregate; at ``lg_config_k = 14`` the
    relative standard error is under 1%, and small months are counted exactly by the
    sketch's list mode.  The sketch has a fixed size, whatever the month's size.
    """
    # The sketch skips empty strings, and '' is a meter id like any other; a one-character
    # prefix keeps ids distinct exactly when they were (NULL stays NULL and is skipped).
    sketched = F.concat(F.lit("#"), F.col("cups"))
    out = readings.groupBy(*PERIOD).agg(
        _rows().alias("rows"), F.hll_sketch_estimate(F.hll_sketch_agg(sketched, lg_config_k)).alias("meters")
    )
    return out.orderBy(*PERIOD)


def approx_consumption_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per tariff: approximate p50, p90 and p99 of the daily active totals.

    Only totals that are neither NULL nor NaN count.  ``percentile_approx`` keeps a
    bounded quantile summary per partial aggregate (rank error about 1 / accuracy).
    """
    valid = readings.where(F.col(ACTIVE_TOTAL).isNotNull() & ~F.isnan(F.col(ACTIVE_TOTAL)))
    agg = valid.groupBy("tarifa").agg(
        _rows().alias("rows"), F.percentile_approx(F.col(ACTIVE_TOTAL), [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return agg.select(
        "tarifa", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    ).orderBy("tarifa")


def incomplete_readings(readings: DataFrame) -> DataFrame:
    """Per month: rows, rows with a NULL active or reactive total, rows with a NaN active total."""
    out = readings.groupBy(*PERIOD).agg(
        _rows().alias("rows"),
        F.count_if(F.col(ACTIVE_TOTAL).isNull()).alias("null_active"),
        F.count_if(F.col(REACTIVE_TOTAL).isNull()).alias("null_reactive"),
        F.count_if(F.isnan(F.col(ACTIVE_TOTAL))).alias("nan_active"),
    )
    return out.orderBy(*PERIOD)


def meter_activity(readings: DataFrame) -> DataFrame:
    """Per meter group: rows, zero rows, rows with a NULL total and total kWh."""
    agg = readings.groupBy(*METER_GROUP).agg(
        _rows().alias("rows"),
        F.count_if(F.col(ACTIVE_TOTAL) == 0).alias("zero_rows"),
        F.count_if(F.col(ACTIVE_TOTAL).isNull()).alias("null_rows"),
        F.sum(F.col(ACTIVE_TOTAL)).alias("s"),
    )
    return agg.select(*METER_GROUP, "rows", "zero_rows", "null_rows", kwh(F.col("s")).alias("consumo_total_kwh"))


def always_inactive_meters(readings: DataFrame) -> DataFrame:
    """Meters (by cups alone) whose every reading has a daily active total of exactly 0.

    Grouped first by (cups, periodo) so that the distinct month count needs no second
    distinct aggregate; a NULL or NaN total disqualifies the meter.
    """
    zero = F.coalesce(F.col(ACTIVE_TOTAL) == 0, F.lit(False))
    per_month = (
        readings.where(F.col("cups").isNotNull())
        .groupBy("cups", "periodo")
        .agg(_rows().alias("n"), F.bool_and(zero).alias("all_zero"))
    )
    per_meter = per_month.groupBy("cups").agg(
        F.sum("n").cast("long").alias("readings"),
        F.count("periodo").alias("months"),
        F.bool_and("all_zero").alias("all_zero"),
    )
    return per_meter.where("all_zero").select("cups", "readings", "months")


def meter_dimension_changes(readings: DataFrame) -> DataFrame:
    """Meters seen under more than one (tarifa, provincia, municipio) combination.

    Reduced first to one row per (meter, combination), so the per-meter step sees only
    a handful of rows even for the busiest meter.
    """
    combos = (
        readings.where(F.col("cups").isNotNull())
        .groupBy("cups", "tarifa", "provincia", "municipio")
        .agg(F.min("periodo").alias("first_p"), F.max("periodo").alias("last_p"))
    )
    per_meter = combos.groupBy("cups").agg(
        _rows().alias("combinations"),
        F.size(F.collect_set("tarifa")).cast("long").alias("tariffs"),
        F.min("first_p").alias("first_periodo"),
        F.max("last_p").alias("last_periodo"),
    )
    return per_meter.where(F.col("combinations") > 1)


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings stored more than once: equal in all columns (NULL = NULL, NaN = NaN).

    Grouping on every column spreads a hot meter's rows across many shuffle partitions.
    """
    columns = readings.columns
    counts = readings.groupBy(*columns).agg(_rows().alias("copies"))
    return counts.where(F.col("copies") > 1).select("cups", "periodo", "tarifa", ACTIVE_TOTAL, "copies")


# Time-of-use periods of the day (hour N covers N-1:00 to N:00): P1 peak 10-14 h and
# 18-22 h, P2 flat 8-10 h, 14-18 h and 22-24 h, P3 valley 0-8 h.
TIME_OF_USE = (
    ("P1 punta", (11, 12, 13, 14, 19, 20, 21, 22)),
    ("P2 llano", (9, 10, 15, 16, 17, 18, 23, 24)),
    ("P3 valle", (1, 2, 3, 4, 5, 6, 7, 8)),
)


def time_of_use_consumption(readings: DataFrame, periods=TIME_OF_USE) -> DataFrame:
    """Per tariff and time-of-use period: kWh of the period's hours and its share of the day.

    One grouped pass sums each hour column per tariff (NULL hours skipped); a period is
    the sum of its hours' sums (NULL when one of its hours has no value in the tariff).
    ``pct_consumo`` = period * 100 / the three periods together, NULL when that is 0.
    The 24 sums per tariff are reshaped into one row per period after the aggregate.
    """
    sums = readings.groupBy("tarifa").agg(*[F.sum(f"h{i}").alias(f"_s{i}") for i in range(1, 25)])
    period_wh = {name: reduce(lambda a, b: a + b, [F.col(f"_s{h}") for h in hours]) for name, hours in periods}
    day_wh = reduce(lambda a, b: a + b, period_wh.values())
    entries = [
        F.struct(
            F.lit(name).alias("periodo_horario"),
            F.lit(len(hours)).alias("horas"),
            kwh(period_wh[name]).alias("consumo_kwh"),
            ratio_percent(period_wh[name], day_wh, 2).alias("pct_consumo"),
        )
        for name, hours in periods
    ]
    return sums.select("tarifa", F.inline(F.array(*entries))).orderBy("tarifa", "periodo_horario")


def power_factor(active: Column, reactive: Column) -> Column:
    """cos(phi) of a day: active / sqrt(active^2 + reactive^2); NULL unless active > 0 and reactive is a number."""
    defined = (active > 0) & ~F.isnan(active) & reactive.isNotNull() & ~F.isnan(reactive)
    return F.when(defined, active / F.sqrt(active * active + reactive * reactive))


def low_power_factor(readings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Per (anyo, mes, tarifa): readings, readings with a power factor, those below ``threshold``.

    ``pct_bajo`` is the share of the readings with a factor that fall below it; reactive
    energy is charged below 0.95.  ``factor_medio`` is the mean factor to 4 places.
    """
    pf = power_factor(F.col(ACTIVE_TOTAL), F.col(REACTIVE_TOTAL))
    agg = readings.withColumn("_pf", pf).groupBy(*PERIOD, "tarifa").agg(
        _rows().alias("num_registros"),
        F.count("_pf").alias("con_factor"),
        F.count_if(F.col("_pf") < threshold).alias("bajo_factor"),
        F.avg("_pf").alias("_m"),
    )
    return agg.select(
        *PERIOD,
        "tarifa",
        "num_registros",
        "con_factor",
        "bajo_factor",
        ratio_percent(F.col("bajo_factor"), F.col("con_factor"), 2).alias("pct_bajo"),
        round_half_up(F.col("_m"), 4).alias("factor_medio"),
    ).orderBy(*PERIOD, "tarifa")


def _month_index_to_period(index: Column) -> Column:
    """anyo * 12 + mes - 1 back to YYYYMM as an integer."""
    return (F.floor(index / 12) * 100 + F.pmod(index, 12) + 1).cast("int")


def meter_month_gaps(readings: DataFrame) -> DataFrame:
    """Meters with months missing between their first and last reading.

    Only readings with a valid month count (``anyo`` present and ``mes`` 1-12).  Per meter:
    first and last month as ``YYYYMM``, the months it has data for and how many months in
    between have none.  Reduced first to one row per (meter, month), so the busiest
    meter costs a few dozen rows in the second step.
    """
    valid = readings.where(F.col("cups").isNotNull() & F.col(YEAR).isNotNull() & F.col(MONTH).between(1, 12))
    months = valid.groupBy("cups", YEAR, MONTH).agg(_rows().alias("n")).select(
        "cups", (F.col(YEAR) * 12 + F.col(MONTH) - 1).alias("_m")
    )
    per_meter = months.groupBy("cups").agg(
        F.min("_m").alias("_first"), F.max("_m").alias("_last"), F.count(F.lit(1)).alias("months_with_data")
    )
    gaps = per_meter.select(
        "cups",
        _month_index_to_period(F.col("_first")).alias("first_month"),
        _month_index_to_period(F.col("_last")).alias("last_month"),
        "months_with_data",
        (F.col("_last") - F.col("_first") + 1 - F.col("months_with_data")).cast("long").alias("missing_months"),
    )
    return gaps.where(F.col("missing_months") > 0)


def meter_consumption_change(readings: DataFrame) -> DataFrame:
    """Per meter and month: summed daily active energy and the change from the meter's previous month.

    Only valid months count (``anyo`` present, ``mes`` 1-12).  ``previous_wh`` is the
    meter's sum in its latest earlier month with data, and ``change_pct`` =
    (activo_wh - previous_wh) * 100 / previous_wh, NULL when there is no earlier month or
    it summed to 0.  Readings are first reduced to one row per (meter, month), so the
    window over a meter's months sees a few dozen rows even for the busiest meter.
    """
    valid = readings.where(F.col("cups").isNotNull() & F.col(YEAR).isNotNull() & F.col(MONTH).between(1, 12))
    monthly = valid.groupBy("cups", *PERIOD).agg(F.sum(F.col(ACTIVE_TOTAL)).alias("activo_wh"))
    previous = F.lag("activo_wh").over(Window.partitionBy("cups").orderBy(*PERIOD))
    with_previous = monthly.withColumn("previous_wh", previous)
    return with_previous.withColumn(
        "change_pct",
        ratio_percent(F.col("activo_wh") - F.col("previous_wh"), F.col("previous_wh"), 2),
    )
