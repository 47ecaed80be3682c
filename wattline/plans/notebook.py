"""The analysis notebook as one job: load the table, register the view, profile it, run ten reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.audit import table_profile
from wattline.plans import reports
from wattline.sources.tables import read_readings, register_view

# The ten reports of the notebook, in the order it runs them.
NOTEBOOK_REPORTS = (
    ("sample_readings", reports.sample_readings),
    ("monthly_consumption", reports.monthly_consumption),
    ("tariff_consumption", reports.tariff_consumption),
    ("top_provinces", reports.top_provinces),
    ("load_curve", reports.load_curve),
    ("top_consumers", reports.top_consumers),
    ("reactive_ratio", reports.reactive_ratio),
    ("inactive_meters", reports.inactive_meters),
    ("hourly_peak_valley", reports.hourly_peak_valley),
    ("consumption_bands", reports.consumption_bands),
)


def run_notebook(
    spark: SparkSession, table: str, view: str = "consumo", partitioned: bool | None = None
) -> dict[str, DataFrame]:
    """Load ``table``, register it as ``view`` and build the profile and the ten reports.

    Reports read the registered view, as ad-hoc SQL would.  Nothing runs until a
    result is used.
    """
    readings = read_readings(spark, table, partitioned)
    register_view(readings, view)
    consumo = spark.table(view)
    results = {"table_profile": table_profile(consumo)}
    for name, report in NOTEBOOK_REPORTS:
        results[name] = report(consumo)
    return results


def notebook_summary(
    spark: SparkSession, table: str, view: str = "consumo", partitioned: bool | None = None
) -> DataFrame:
    """Every result row of the profile and the ten reports: ``step``, ``report`` and the row as JSON."""
    steps = [
        result.select(F.lit(i).alias("step"), F.lit(name).alias("report"), F.to_json(F.struct("*")).alias("row"))
        for i, (name, result) in enumerate(run_notebook(spark, table, view, partitioned).items(), start=1)
    ]
    return reduce(DataFrame.unionByName, steps)
