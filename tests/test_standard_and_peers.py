"""Standardised readings, reconciliation, peers, published curves, shifts, revisions, alerts and the summary, against plain Python."""

import math
import re
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_same_rows, rows_of
from tests.test_upkeep import stored_row
from wattline import jobs
from wattline.operators.reconciliation import reconcile
from wattline.operators.standard import standardised_readings
from wattline.plans.peers import publishable_load_curves
from wattline.plans.revisions import reading_revisions
from wattline.plans.shifts import consumption_level_shifts
from wattline.schema import ACTIVE_HOURS, ACTIVE_TOTAL, DIMENSIONS, PARSED_COLUMNS, READING_COLUMNS, READINGS_SCHEMA, REACTIVE_HOURS, REACTIVE_TOTAL
from wattline.sources.tables import read_messages, read_readings

MONTH = re.compile("[0-9]{4}(0[1-9]|1[0-2])")


def finite(x):
    return x is not None and math.isfinite(x)


def same_value(x):
    """A value that equals another's exactly if the two count as equal."""
    return "nan" if isinstance(x, float) and math.isnan(x) else x + 0.0 if isinstance(x, float) else x


def standard_code(text):
    if text is None:
        return None
    plain = "".join(chr(ord(c) - 0xFEE0) if "！" <= c <= "～" else c for c in text.strip())
    return re.sub("[a-z]", lambda m: m[0].upper(), plain)


def standardised(rows):
    kept, rejected = {}, []
    for r in rows:
        row = r | {c: standard_code(r[c]) for c in DIMENSIONS}
        if not row["cups"] or not MONTH.fullmatch(row["periodo"] or ""):
            rejected.append(r)
            continue
        row |= {ACTIVE_TOTAL: brute.left_to_right([row[h] for h in ACTIVE_HOURS]), REACTIVE_TOTAL: brute.left_to_right([row[h] for h in REACTIVE_HOURS])}
        row |= {"anyo": int(row["periodo"][:4]), "mes": int(row["periodo"][4:])}
        kept[tuple(same_value(row[c]) for c in PARSED_COLUMNS)] = row
    return list(kept.values()), rejected


def local(time):
    """A stored time as Spark returns it."""
    return time.astimezone().replace(tzinfo=None)


def close(rows, keys):
    """Rows by their key, with numbers that may differ in the last places."""
    found = {}
    for r in rows:
        values = [float("nan") if v is None else v for v in r[keys:]]
        assert found.setdefault(tuple(r[:keys]), values) is values, "a key occurs twice"
    return found


def assert_close(actual, expected, keys):
    actual, expected = close(actual, keys), close(expected, keys)
    assert actual.keys() == expected.keys() and expected
    for key, values in expected.items():
        assert actual[key] == pytest.approx(values, rel=1e-9, abs=1e-9, nan_ok=True), key


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def table(request, data_root):
    folder = str(data_root / request.param)
    return folder, brute.table_rows(f"{folder}/meter_readings.parquet")


def test_standardised_table_and_rejected_rows(spark, table):
    folder, rows = table
    kept, rejected = standardised(rows)
    found = jobs.standardised_readings(spark, folder)
    assert found.columns == READING_COLUMNS
    assert_same_rows(rows_of(found.collect()), rows_of([r[c] for c in READING_COLUMNS] for r in kept), ordered=False)
    beside = read_readings(spark, found.inputFiles()[0].rpartition("/table/")[0] + "/rejected", partitioned=False)
    assert_same_rows(rows_of(beside.collect()), rows_of([r[c] for c in READING_COLUMNS] for r in rejected), ordered=False)
    again = standardised_readings(found)
    assert again.exceptAll(found).isEmpty() and found.exceptAll(again).isEmpty()


def test_spellings_and_replays_become_one_reading(spark):
    # Made-up rows: one reading in four spellings, a header row, and a row with another value.
    spellings = [("es1", "202401"), (" ES1　", "202401"), ("ｅＳ１", "２０02401"), ("Es1", "202401\t"), ("CUPS", "PERIODO"), ("es1", "202401")]
    rows = [{c: None for c in READING_COLUMNS} | {"cups": c, "periodo": p, "h1": float(i == 5), "h2": -0.0 if i else 0.0, "h3": math.nan} for i, (c, p) in enumerate(spellings)]
    found = standardised_readings(spark.createDataFrame(rows, READINGS_SCHEMA)).orderBy("h1").collect()
    assert [(r.cups, r.periodo, r.h1, r.anyo, r.mes) for r in found] == [("ES1", "202401", 0.0, 2024, 1), ("ES1", "202401", 1.0, 2024, 1)]


def test_reconciliation_pairs_equal_readings_once(spark, table):
    folder, rows = table

    def key(row):
        return tuple(same_value(row[c]) for c in PARSED_COLUMNS)

    lines = [brute.clean(r["value"]) for r in brute.table_rows(f"{folder}/meter_lines.parquet")]
    sent, stored = Counter(key(brute.parse(v)) for v in lines if v), Counter(map(key, rows))
    expected = defaultdict(lambda: [0, 0, 0])
    for reading in sent | stored:
        pairs = min(sent[reading], stored[reading])
        for i, n in enumerate((pairs, sent[reading] - pairs, stored[reading] - pairs)):
            expected[reading[:2]][i] += n
    found = jobs.reconcile_file_and_table(spark, folder).collect()
    assert_same_rows(rows_of(found), [(*k, *n) for k, n in expected.items() if n[1] or n[2]], ordered=False)


def test_a_file_and_its_own_table_agree(spark, data_root):
    folder = str(data_root / "odd")
    ingested = jobs.file_ingest(spark, folder)
    assert reconcile(jobs.export_lines_to_readings(jobs._lines(spark, folder)), ingested).isEmpty()


def test_peers_have_exact_medians_and_positions(spark, table):
    folder, rows = table
    totals = defaultdict(list)
    for r in standardised(rows)[0]:
        if finite(r[ACTIVE_TOTAL]):
            totals[r["cups"], r["periodo"], r["tarifa"], r["provincia"]].append(r[ACTIVE_TOTAL])
    means = {k: sum(v) / len(v) for k, v in totals.items()}
    groups = defaultdict(list)
    for k, v in means.items():
        groups[k[1:]].append(v)
    expected = [(*k, v, len(groups[k[1:]]), median(groups[k[1:]]), 1 + sum(x < v - 1e-9 for x in groups[k[1:]])) for k, v in means.items()]
    assert_close(jobs.peer_comparison(spark, folder).collect(), expected, 4)


def curves(rows, least):
    place, pool = defaultdict(lambda: defaultdict(list)), defaultdict(lambda: defaultdict(list))
    complete = [r for r in standardised(rows)[0] if all(finite(r[h]) for h in ACTIVE_HOURS)]
    for r in complete:
        place[r["periodo"], r["provincia"], r["municipio"], r["tarifa"]][r["cups"]].append([r[h] for h in ACTIVE_HOURS])
    shown = {k: m for k, m in place.items() if k[2] is not None and len(m) >= least}
    for k, meters in place.items():
        if k not in shown:
            for cups, days in meters.items():
                pool[k[0], k[1], None, k[3]][cups] += days
    shown |= {k: m for k, m in pool.items() if len(m) >= least}
    return [(*k, len(m), *np.mean([np.mean(days, axis=0) for days in m.values()], axis=0).tolist()) for k, m in shown.items()]


@pytest.mark.parametrize("least", [2, 5])
def test_published_curves_stand_for_enough_meters(spark, table, least):
    folder, rows = table
    expected = curves(rows, least)
    found = jobs.publishable_load_curves(spark, folder, least).collect()
    assert all(r.meters >= least for r in found)
    if expected:
        assert_close(found, expected, 4)
    else:
        assert not found


def test_small_places_are_pooled(spark):
    # Made-up rows: a place of three meters, two of one meter each, and a meter without a place.
    places = [("a", "M1"), ("b", "M1"), ("c", "M1"), ("d", "M2"), ("e", "M3"), ("f", None), ("d", "M3")]
    rows = [
        {c: None for c in READING_COLUMNS} | {"cups": c, "periodo": "202401", "provincia": "P", "municipio": m} | {h: float(i) for h in ACTIVE_HOURS}
        for i, (c, m) in enumerate(places)
    ]
    found = publishable_load_curves(spark.createDataFrame(rows, READINGS_SCHEMA), 3).collect()
    assert sorted(((r.municipio, r.meters, r.h1) for r in found), key=str) == [("M1", 3, 1.0), (None, 3, (4.5 + 4 + 5) / 3)]
    assert publishable_load_curves(spark.createDataFrame(rows, READINGS_SCHEMA), 4).collect()[0].meters == 6


def test_level_shifts_are_the_best_cuts(spark, table):
    folder, rows = table
    months = defaultdict(list)
    for r in rows:
        if r["cups"] is not None and MONTH.fullmatch(r["periodo"] or "") and finite(r[ACTIVE_TOTAL]):
            months[r["cups"], r["periodo"]].append(r[ACTIVE_TOTAL])
    series = defaultdict(list)
    for (cups, periodo), values in sorted(months.items()):
        series[cups].append((periodo, sum(values) / len(values)))

    def spread(values):
        return float(np.square(np.array(values) - np.mean(values)).sum())

    expected = []
    for cups, held in series.items():
        values = [v for _, v in held]
        cuts = [(spread(values[:i]) + spread(values[i:]), i) for i in range(3, len(values) - 2)]
        if cuts and max(values) > min(values):
            least, whole = min(cuts)[0], spread(values)
            i = min(i for s, i in cuts if s <= least + 1e-9 * whole)
            expected.append((cups, held[i][0], float(np.mean(values[:i])), float(np.mean(values[i:])), 1 - least / whole))
    found = [tuple(r) for r in jobs.consumption_level_shifts(spark, folder).collect()]
    assert all(0 <= r[-1] <= 1 for r in found)
    assert bool(found) == bool(expected)
    if expected:
        actual, wanted = ({r[:2]: r[2:] for r in side} for side in (found, expected))
        assert actual.keys() == wanted.keys()
        assert all(actual[k] == pytest.approx(wanted[k], rel=1e-6, abs=1e-6) for k in wanted)


def test_of_equal_cuts_the_earliest_counts(spark):
    # Made-up series: rising and falling steps that two cuts explain equally well, a constant one and a short one.
    series = {"tie": [0, 0, 0, 5, 0, 0, 0], "step": [1, 1, 1, 1, 9, 9, 9], "flat": [0.1] * 8, "short": [1, 2, 3, 4, 5]}
    rows = [{c: None for c in READING_COLUMNS} | {"cups": c, "periodo": f"2024{i + 1:02}", ACTIVE_TOTAL: float(v)} for c, s in series.items() for i, v in enumerate(s)]
    found = {r.cups: r for r in consumption_level_shifts(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()}
    assert found.keys() == {"tie", "step"}
    assert found["tie"].shift_month == "202404"
    assert tuple(found["step"])[1:] == pytest.approx(("202405", 1.0, 9.0, 1.0))


def revisions(messages):
    sound = defaultdict(list)
    for m in messages:
        value = brute.decode(m["value"])
        if value is not None and not brute.fault(value):
            row = stored_row(value)
            sound[row[:2]].append(((local(m["timestamp"]), m["partition"], m["offset"], m["topic"]), row))
    found = []
    for key, sent in sound.items():
        versions = []
        for place, row in sorted(sent, key=lambda x: x[0]):
            content = tuple(map(same_value, row[2:53]))
            if versions and versions[-1][0] == content:
                versions[-1][2] += 1
            else:
                versions.append([content, place[0], 1, row[53], row[54]])
        for i, (_, start, n, active, reactive) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            found.append((*key, i + 1, start, end, n, active, reactive, active - versions[i - 1][3] if i else None))
    return found


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_revisions_are_runs_of_equal_messages(spark, data_root, scale):
    path = str(data_root / scale / "meter_messages.parquet")
    expected = revisions(brute.table_rows(path))
    assert_same_rows(rows_of(reading_revisions(read_messages(spark, path)).collect()), rows_of(expected), ordered=False)


def test_a_return_to_an_earlier_version_is_a_new_one(spark, tmp_path):
    # Made-up messages: one reading sent 60 times, with changes in between, over many tasks.
    line = "7,202401,T1,P1,M1," + ",".join(["{}"] * 24) + ",," + ",".join(["0"] * 24) + ","
    sent = [1] * 20 + [2] * 15 + [1] * 20 + ["nan"] * 5
    rows = spark.createDataFrame([(i, line.replace("{}", str(v))) for i, v in enumerate(sent)], "offset long, line string")
    envelopes = rows.select(
        F.lit(None).cast("binary").alias("key"), F.encode("line", "UTF-8").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        "offset", F.timestamp_seconds("offset").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    found = reading_revisions(envelopes).orderBy("version").collect()
    assert [(r.version, r.messages, r.change_wh) for r in found[:3]] == [(1, 20, None), (2, 15, 24.0), (3, 20, -24.0)]
    assert len(found) == 4 and found[3].messages == 5 and math.isnan(found[3].change_wh)
    assert [r.valid_to for r in found] == [r.valid_from for r in found[1:]] + [None]
