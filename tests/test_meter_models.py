"""Estimates, outliers, histories, forecasts and load profiles of meters, against plain Python."""

import math
import re
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_same_rows, rows_of
from wattline import jobs
from wattline.plans.forecast import consumption_forecast
from wattline.plans.profiles import load_profile_clusters, load_profiles
from wattline.schema import ACTIVE_HOURS, ACTIVE_TOTAL, REACTIVE_HOURS, READING_COLUMNS, READINGS_SCHEMA
from wattline.sources.tables import read_readings

SCALES = ["odd", "sf0.01"]


def finite(x):
    return x is not None and math.isfinite(x)


@pytest.fixture(scope="module", params=SCALES)
def table(request, spark, data_root):
    path = str(data_root / request.param / "meter_readings.parquet")
    return str(data_root / request.param), brute.table_rows(path), read_readings(spark, path, partitioned=False)


def test_missing_hours_are_estimated(spark, table):
    folder, rows, _ = table
    means = {}
    for key in ("cups", "tarifa"):
        values = defaultdict(list)
        for r in rows:
            for c in ACTIVE_HOURS + REACTIVE_HOURS:
                if r[key] is not None and finite(r[c]):
                    values[r[key], c].append(r[c])
        means[key] = {k: math.fsum(v) / len(v) for k, v in values.items()}
    expected = []
    for r in rows:
        row, n = dict(r), 0
        for c in ACTIVE_HOURS + REACTIVE_HOURS:
            if not finite(r[c]):
                row[c] = means["cups"].get((r["cups"], c), means["tarifa"].get((r["tarifa"], c)))
                n += row[c] is not None
        row["consumo_activo_total_wh"] = brute.left_to_right([row[c] for c in ACTIVE_HOURS])
        row["consumo_reactivo_total_varh"] = brute.left_to_right([row[c] for c in REACTIVE_HOURS])
        expected.append((*(row[c] for c in READING_COLUMNS), n))
    found = jobs.fill_missing_hours(spark, folder)
    assert found.columns == [*READING_COLUMNS, "estimated_values"]
    actual = [tuple(r) for r in found.collect()]
    assert len(actual) == len(rows)
    total = [Counter(tuple(f"{v:.1f}" if isinstance(v, float) else v for v in r) for r in side) for side in (rows_of(actual), rows_of(expected))]
    assert sum((total[0] - total[1]).values()) <= 3  # a mean may round the other way
    assert sum(r[-1] for r in actual) == sum(r[-1] for r in expected) > 0


def test_outliers_lie_outside_interpolated_quartiles(spark, table):
    folder, rows, _ = table
    totals = defaultdict(set)
    for r in rows:
        if r["cups"] is not None and finite(r[ACTIVE_TOTAL]):
            totals[r["cups"]].add((r["periodo"], r[ACTIVE_TOTAL] + 0.0))
    expected = []
    for cups, found in totals.items():
        q1, q3 = np.quantile([t for _, t in found], [0.25, 0.75])
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        expected += [(cups, p, t, float(low), float(high)) for p, t in found if t < low or t > high]
    found = [(*r[:3], round(r[3], 6), round(r[4], 6)) for r in jobs.consumption_outliers(spark, folder).collect()]
    assert_same_rows(rows_of(found), rows_of((*r[:3], round(r[3], 6), round(r[4], 6)) for r in expected), ordered=False)


def test_dimension_history_has_neither_gaps_nor_overlaps(spark, table):
    folder, rows, _ = table

    def plain(code):
        return None if code is None else re.sub("[a-z]", lambda m: m[0].upper(), code.strip())

    counts = defaultdict(Counter)
    for r in rows:
        if r["cups"] is not None and r["periodo"] and re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", r["periodo"]):
            counts[plain(r["cups"]), r["periodo"]][tuple(plain(r[c]) for c in ("tarifa", "provincia", "municipio"))] += 1
    runs = defaultdict(list)
    for (cups, periodo), places in sorted(counts.items()):
        place = min(places, key=lambda p: (-places[p], [(c is not None, c or "") for c in p]))
        if not runs[cups] or runs[cups][-1][1] != place:
            runs[cups].append((periodo, place))

    def before(periodo):
        year, month = int(periodo[:4]), int(periodo[4:])
        return f"{year - (month == 1):04}{(month - 2) % 12 + 1:02}"

    expected = [
        (cups, *place, start, before(held[i + 1][0]) if i + 1 < len(held) else None) for cups, held in runs.items() for i, (start, place) in enumerate(held)
    ]
    assert_same_rows(rows_of(jobs.meter_dimension_history(spark, folder).collect()), rows_of(expected), ordered=False)


def test_forecast_keeps_its_bound_and_ignores_later_months(spark, table):
    _, rows, readings = table
    months = defaultdict(list)
    for r in rows:
        if r["cups"] is not None and r["periodo"] and re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", r["periodo"]) and finite(r[ACTIVE_TOTAL]):
            months[r["cups"], r["periodo"]].append(r[ACTIVE_TOTAL])
    mean = {k: sum(v) / len(v) for k, v in months.items()}
    for target in (None, "202406"):
        month = target or max(p for _, p in mean)
        found = {r.cups: r for r in consumption_forecast(readings, target).collect()}
        latest = {}
        for cups, periodo in sorted(mean):
            if periodo < month:
                latest[cups] = mean[cups, periodo]
        assert found.keys() == latest.keys() and all(finite(r.predicted_wh) for r in found.values())
        assert {c: r.actual_wh for c, r in found.items()} == pytest.approx({c: mean.get((c, month)) for c in found})
        known = {c: r for c, r in found.items() if r.actual_wh is not None}
        error = sum(abs(r.predicted_wh - r.actual_wh) for r in known.values())
        assert error <= sum(abs(latest[c] - r.actual_wh) for c, r in known.items()) + 0.01 * sum(abs(r.actual_wh) for r in known.values())
    later = F.when(F.col("periodo") >= "202406", F.col(ACTIVE_TOTAL) * 7 + 1).otherwise(F.col(ACTIVE_TOTAL))
    changed = consumption_forecast(readings.withColumn(ACTIVE_TOTAL, later), "202406").collect()
    assert {r.cups: r.predicted_wh for r in changed} == pytest.approx({c: r.predicted_wh for c, r in found.items()})


def test_profiles_are_medians_and_meters_are_in_the_nearest_group(spark, table):
    _, rows, readings = table
    days = defaultdict(list)
    for r in rows:
        if r["cups"] is not None and all(finite(r[h]) for h in ACTIVE_HOURS):
            days[r["cups"]].append([r[h] for h in ACTIVE_HOURS])
    medians = {cups: [median(h) for h in zip(*d)] for cups, d in days.items()}
    expected = {cups: [x / sum(m) for x in m] for cups, m in medians.items() if sum(m) > 0}
    for busy in (100_000, 12):
        profiles = {r[0]: r[1:] for r in load_profiles(readings, busy).collect()}
        assert profiles.keys() == expected.keys()
        assert all(profiles[c] == pytest.approx(expected[c]) for c in expected)
    meters, centres = load_profile_clusters(load_profiles(readings))
    group = {r.cups: r.cluster for r in meters.collect()}
    assert group.keys() == expected.keys() and set(group.values()) == set(range(5))
    means = np.array([np.mean([expected[c] for c in group if group[c] == i], axis=0) for i in range(5)])
    apart = np.array([np.linalg.norm(means - np.array(expected[c]), axis=1) for c in group])
    own = apart[np.arange(len(group)), list(group.values())]
    assert np.mean(own <= apart.min(axis=1) + 1e-9) >= 0.98
    curves = {r.cluster: (r.meters, [r[h] for h in ACTIVE_HOURS]) for r in centres.collect()}
    assert {i: n for i, (n, _) in curves.items()} == Counter(group.values())
    assert all(curves[i][1] == pytest.approx(means[i].tolist()) for i in range(5))


def test_few_profiles_and_no_rows(spark):
    def reading(cups, hours):
        return {c: None for c in READING_COLUMNS} | {"cups": cups} | dict(zip(ACTIVE_HOURS, hours))

    shapes = [[float(i == j) for i in range(24)] for j in range(5)]
    rows = [reading(f"m{i}", [x * (i + 1) for x in shapes[i % 5]]) for i in range(40)]
    meters, _ = load_profile_clusters(load_profiles(spark.createDataFrame(rows, READINGS_SCHEMA)))
    assert len({(int(r.cups[1:]) % 5, r.cluster) for r in meters.collect()}) == 5
    empty = spark.createDataFrame([], READINGS_SCHEMA)
    assert load_profile_clusters(load_profiles(empty))[0].isEmpty()
    assert consumption_forecast(empty).isEmpty()
