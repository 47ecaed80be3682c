"""Physical plans: one scan per report, filters in the scan, bounded top-k, no Python in the plan."""

import pytest

from wattline import jobs

BATCH_JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    and name not in {"table_path", "stream_path", "tariff_consumption_in_period_of_table"}
    # Jobs that write run their writes when called; their plans are covered elsewhere.
    and name
    not in {
        "partitioned_write",
        "file_ingest",
        "file_stream_ingest",
        "publish_lines",
        "end_to_end_monthly",
        "stream_ingest",
        "ingest_partition_counts",
        "stream_topic_counts",
        "stream_monthly_consumption",
        "stream_consumption_bands",
        "stream_load_curve",
        "notebook_reports",
        "sql_view",
    }
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return str(data_root / "odd")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, odd_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, odd_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_hourly_peak_valley_scans_once(spark, odd_dir):
    plan = plan_of(jobs.hourly_peak_valley(spark, odd_dir))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" not in plan


def test_inactive_meters_filter_reaches_the_scan(spark, odd_dir):
    plan = plan_of(jobs.inactive_meters(spark, odd_dir))
    assert "GreaterThanOrEqual(consumo_activo_total_wh,-0.0)" in plan
    assert "TakeOrderedAndProject" in plan


def test_reports_read_only_their_columns(spark, odd_dir):
    plan = plan_of(jobs.monthly_consumption(spark, odd_dir))
    assert "ReadSchema: struct<consumo_activo_total_wh:double,anyo:int,mes:int>" in plan


def test_top_k_is_planned_per_task(spark, odd_dir):
    assert "TakeOrderedAndProject" in plan_of(jobs.top_consumers(spark, odd_dir))
    assert "TakeOrderedAndProject" in plan_of(jobs.top_provinces(spark, odd_dir))
    per_province = plan_of(jobs.top_consumers_per_province(spark, odd_dir))
    assert per_province.count("WindowGroupLimit") == 2  # partial before the shuffle, final after


def test_aggregates_are_partial_before_the_shuffle(spark, odd_dir):
    for name in ("monthly_consumption", "meter_monthly_consumption", "message_replays", "approx_distinct_meters_per_month"):
        plan = plan_of(getattr(jobs, name)(spark, odd_dir))
        assert "partial_" in plan, name


def test_cap_records_cuts_the_scan(spark, odd_dir):
    assert "LessThanOrEqual(line_no," in plan_of(jobs.cap_records(spark, odd_dir, 100))


def test_no_join_in_reports(spark, odd_dir):
    for name in ("province_consumption_share", "tariff_monthly_share", "consumption_bands", "table_profile"):
        plan = plan_of(getattr(jobs, name)(spark, odd_dir))
        assert "Join" not in plan, name
