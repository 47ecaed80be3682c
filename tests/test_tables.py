"""Stored-table jobs: round trips, reshaping, duplicates, the profile, the view and sketches."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute
from wattline import jobs
from wattline.operators.readings import lines_to_readings, typed_partition_keys
from wattline.operators.lines import clean_lines
from wattline.schema import READING_COLUMNS, READINGS_SCHEMA
from wattline.sources.tables import read_lines, read_readings

SOURCES = ["odd", "sf0.01"]


def same_multiset(a, b):
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def key(value):
    return ("nan",) if isinstance(value, float) and math.isnan(value) else value


@pytest.mark.parametrize("source", SOURCES)
def test_partitioned_write_round_trip(spark, data_root, source):
    data_dir = str(data_root / source)
    written = jobs.partitioned_write(spark, data_dir)
    same_multiset(written, read_readings(spark, jobs.table_path(data_dir, jobs.READINGS)))


def test_partitioned_write_folders(spark, data_root, tmp_path):
    from wattline.sources.tables import partitioned_write

    readings = read_readings(spark, f"{data_root}/odd/meter_readings.parquet")
    back = partitioned_write(spark, readings, str(tmp_path / "t"))
    folders = {p.name for p in (tmp_path / "t").iterdir() if p.is_dir()}
    assert all(f.startswith("anyo=") for f in folders)
    assert "anyo=__HIVE_DEFAULT_PARTITION__" in folders  # NULL years
    assert dict(back.dtypes)["anyo"] == "int" and dict(back.dtypes)["mes"] == "int"


@pytest.mark.parametrize("source", SOURCES)
@pytest.mark.parametrize("reactive", [False, True])
def test_hourly_long(spark, data_root, source, reactive):
    data_dir = str(data_root / source)
    result = (jobs.reactive_hourly_long if reactive else jobs.hourly_long)(spark, data_dir)
    prefix, value = ("r", "consumo_reactivo") if reactive else ("h", "consumo")
    assert result.columns == ["cups", "periodo", "hora", value]
    rows = brute.table_rows(f"{data_dir}/meter_readings.parquet")
    expected = Counter(
        (r["cups"], r["periodo"], f"{prefix}{i:02d}", key(r[f"{prefix}{i}"])) for r in rows for i in range(1, 25)
    )
    got = Counter((r.cups, r.periodo, r.hora, key(r[value])) for r in result.collect())
    assert got == expected


@pytest.mark.parametrize("source", SOURCES)
def test_duplicate_readings(spark, data_root, source):
    data_dir = str(data_root / source)
    rows = brute.table_rows(f"{data_dir}/meter_readings.parquet", READING_COLUMNS)
    counts = Counter(tuple(key(r[c]) for c in READING_COLUMNS) for r in rows)
    at = {c: i for i, c in enumerate(READING_COLUMNS)}
    expected = Counter(
        (t[at["cups"]], t[at["periodo"]], t[at["tarifa"]], t[at["consumo_activo_total_wh"]], n)
        for t, n in counts.items()
        if n > 1
    )
    result = jobs.duplicate_readings(spark, data_dir)
    assert result.columns == ["cups", "periodo", "tarifa", "consumo_activo_total_wh", "copies"]
    got = Counter((r.cups, r.periodo, r.tarifa, key(r.consumo_activo_total_wh), r.copies) for r in result.collect())
    assert got == expected


def test_table_profile(spark, data_root):
    data_dir = str(data_root / "odd")
    rows = brute.table_rows(f"{data_dir}/meter_readings.parquet", ["cups"])
    result = jobs.table_profile(spark, data_dir).orderBy("position").collect()
    assert [r.column_name for r in result] == READING_COLUMNS
    assert {r.rows for r in result} == {len(rows)}
    types = {r.column_name: r.data_type for r in result}
    assert types["cups"] == "string" and types["h1"] == "double" and types["anyo"] == "int"


def test_sql_view(spark, data_root):
    data_dir = str(data_root / "odd")
    result = jobs.sql_view(spark, data_dir)
    same_multiset(result, read_readings(spark, jobs.table_path(data_dir, jobs.READINGS)))
    by_sql = spark.sql("SELECT tarifa, count(*) AS n FROM consumo GROUP BY tarifa")
    assert by_sql.agg(F.sum("n")).first()[0] == result.count()


def test_sample_readings_is_a_sub_multiset(spark, data_root):
    data_dir = str(data_root / "odd")
    sample = jobs.sample_readings(spark, data_dir)
    assert sample.count() == 15
    readings = read_readings(spark, jobs.table_path(data_dir, jobs.READINGS))
    shown = readings.select(
        "cups", "periodo", "tarifa", "provincia", "municipio",
        F.round("consumo_activo_total_wh", 2).alias("consumo_activo_wh"),
        F.round("consumo_reactivo_total_varh", 2).alias("consumo_reactivo_varh"),
        "anyo", "mes",
    )
    assert sample.exceptAll(shown).count() == 0


@pytest.mark.parametrize("source", SOURCES)
def test_approx_distinct_meters_within_bound(spark, data_root, source):
    data_dir = str(data_root / source)
    exact = {(r.anyo, r.mes): (r.rows, r.meters) for r in jobs.distinct_meters_per_month(spark, data_dir).collect()}
    approx = jobs.approx_distinct_meters_per_month(spark, data_dir).collect()
    assert [(r.anyo, r.mes) for r in approx] == list(exact)
    for r in approx:
        rows, meters = exact[(r.anyo, r.mes)]
        assert r.rows == rows
        if meters < 100:
            assert r.meters == meters
        else:
            assert abs(r.meters - meters) <= 0.05 * meters


@pytest.mark.parametrize("source", SOURCES)
def test_approx_quantiles_within_rank_bound(spark, data_root, source):
    data_dir = str(data_root / source)
    rows = brute.table_rows(f"{data_dir}/meter_readings.parquet", ["tarifa", "consumo_activo_total_wh"])
    totals = {}
    for r in rows:
        v = r["consumo_activo_total_wh"]
        if v is not None and not math.isnan(v):
            totals.setdefault(r["tarifa"], []).append(v)
    result = {r.tarifa: r for r in jobs.approx_consumption_quantiles(spark, data_dir).collect()}
    assert result.keys() == totals.keys()
    for tarifa, values in totals.items():
        values.sort()
        n = len(values)
        assert result[tarifa].rows == n
        for q, got in ((0.5, result[tarifa].p50), (0.9, result[tarifa].p90), (0.99, result[tarifa].p99)):
            assert got in values
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("source", SOURCES)
def test_file_ingest_equals_parsed_lines(spark, data_root, source):
    data_dir = str(data_root / source)
    ingested = jobs.file_ingest(spark, data_dir)
    expected = typed_partition_keys(lines_to_readings(clean_lines(read_lines(spark, jobs.table_path(data_dir, jobs.LINES)))))
    same_multiset(ingested, expected.select(*READING_COLUMNS))


def test_notebook_reports_holds_the_rows_of_each_report(spark, data_root):
    folder = str(data_root / "odd")
    rows = jobs.notebook_reports(spark, folder).collect()
    assert len({r.report for r in rows}) == 11
    for name in ("monthly_consumption", "load_curve", "inactive_meters"):
        alone = getattr(jobs, name)(spark, folder).toJSON().collect()
        assert sorted(r.row for r in rows if r.report == name) == sorted(alone)


def test_files_with_only_negative_zeros_keep_their_rows(spark, tmp_path):
    row = {c: None for c in READING_COLUMNS} | {"cups": "7", "anyo": 2024, "mes": 1}
    values = [row | {"consumo_activo_total_wh": v} for v in (-0.0, -0.0, 5.0, None)]
    readings = spark.createDataFrame([tuple(v[c] for c in READING_COLUMNS) for v in values], READINGS_SCHEMA)
    readings.coalesce(1).write.parquet(str(tmp_path / "meter_readings.parquet"))
    assert jobs.zero_consumption_rows(spark, str(tmp_path)).count() == 2
    assert [r.registros_sin_consumo for r in jobs.inactive_meters(spark, str(tmp_path)).collect()] == [2]
    assert [tuple(r) for r in jobs.monthly_inactive_rows(spark, str(tmp_path)).collect()] == [(2024, 1, 2, 1)]


def test_every_integer_partition_key_survives(spark, tmp_path):
    from wattline.sources.tables import partitioned_write

    row = {c: None for c in READING_COLUMNS}
    keys = [(2_000_000_000, -1), (-2024, 12), (None, 3)]
    readings = spark.createDataFrame(
        [tuple((row | {"anyo": y, "mes": m})[c] for c in READING_COLUMNS) for y, m in keys], READINGS_SCHEMA
    )
    stored = partitioned_write(spark, readings, str(tmp_path / "stored"))
    assert sorted(((r.anyo, r.mes) for r in stored.collect()), key=str) == sorted(keys, key=str)


@pytest.mark.parametrize("files_per_month", [None, 3])
def test_month_clustering_keeps_rows_and_bounds_files(spark, data_root, tmp_path, files_per_month):
    from wattline.sources.tables import read_stored_readings, write_partitioned

    readings = read_readings(spark, f"{data_root}/sf0.01/meter_readings.parquet")
    out = tmp_path / "t"
    write_partitioned(readings.repartition(16), str(out), files_per_month=files_per_month)
    same_multiset(read_stored_readings(spark, str(out)), readings)
    for month in out.glob("anyo=*/mes=*"):
        files = list(month.glob("*.parquet"))
        assert 1 <= len(files) <= (files_per_month or 16)


def test_period_report_prunes_month_folders(spark, data_root, tmp_path):
    from wattline.plans import reports
    from wattline.sources.tables import write_partitioned

    flat = read_readings(spark, f"{data_root}/odd/meter_readings.parquet", partitioned=False)
    write_partitioned(flat, str(tmp_path / "t"))
    stored = jobs.tariff_consumption_in_period_of_table(spark, str(tmp_path / "t"), 202302, 202311)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    expected = reports.tariff_consumption_in_period(flat, 202302, 202311)
    assert stored.collect() == expected.collect()
    in_range = flat.where(((F.col("anyo") * 100 + F.col("mes")) >= 202302) & ((F.col("anyo") * 100 + F.col("mes")) <= 202311))
    assert stored.agg(F.sum("num_registros")).first()[0] == in_range.count()
