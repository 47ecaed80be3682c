"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds ``meter_readings.parquet`` (the stored readings table),
``meter_lines.parquet`` (the raw export file, one row per line) and
``meter_messages.parquet`` (the topic's messages in the broker envelope layout).
Every job reads whole tables and returns a DataFrame; jobs that write (ingest
streams, partitioned copies, the topic stand-in) do so in a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.measures import period_month, period_year
from wattline.functions.text import decode_utf8
from wattline.operators import audit
from wattline.operators.envelopes import decode_payload as _decode_payload
from wattline.operators.lines import cap_records as _cap_records
from wattline.operators.lines import clean_lines as _clean_lines
from wattline.operators.lines import tokenize_lines as _tokenize_lines
from wattline.operators.quality import malformed_lines as _malformed_lines
from wattline.operators.readings import hourly_long as _hourly_long
from wattline.operators.readings import parse_readings as _parse_readings
from wattline.operators.readings import reactive_hourly_long as _reactive_hourly_long
from wattline.operators.readings import reading_totals as _reading_totals
from wattline.operators.readings import typed_partition_keys
from wattline.operators.readings import zero_consumption_rows as _zero_consumption_rows
from wattline.operators.estimation import consumption_outliers as _consumption_outliers
from wattline.operators.estimation import distinct_totals, meter_limits
from wattline.operators.estimation import fill_missing_hours as _fill_missing_hours
from wattline.operators.reconciliation import reconcile
from wattline.plans import reports
from wattline.plans.forecast import consumption_forecast as _consumption_forecast
from wattline.plans.history import meter_dimension_history as _meter_dimension_history
from wattline.plans.peers import peer_comparison as _peer_comparison
from wattline.plans.peers import publishable_load_curves as _publishable_load_curves
from wattline.plans.revisions import reading_revisions as _reading_revisions
from wattline.plans.shifts import consumption_level_shifts as _consumption_level_shifts
from wattline.plans.profiles import load_profile_clusters as _load_profile_clusters
from wattline.plans.profiles import load_profiles
from wattline.plans.notebook import notebook_summary
from wattline.schema import DEFAULT_TOPIC, ENVELOPE_SCHEMA, LINES_SCHEMA
from wattline.sources.broker import publish_files, publish_kafka, read_envelope_stream, read_kafka
from wattline.sources.maintenance import missing_readings, write_completed, write_standardised
from wattline.sources.published import read_published
from wattline.sources.tables import (
    partitioned_write as _partitioned_write,
    read_lines,
    read_messages,
    read_partition_text,
    read_readings,
    read_stored_readings,
    register_view,
)
from wattline.sources.workspace import run_folder, written
from wattline.streaming.alerts import ALERT_COLUMNS, start_alerts
from wattline.streaming.curated import publish_current, start_curation
from wattline.streaming.ingest import export_lines_to_readings, ingest_files, messages_to_readings, start_line_ingest, start_message_ingest, start_topic_audit
from wattline.streaming.running import start_running_report

READINGS = "meter_readings"
LINES = "meter_lines"
MESSAGES = "meter_messages"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The same table as a file-stream source path.

    A file stream watches a folder; a one-name glob lets it watch a single file too.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, table_path(data_dir, READINGS), partitioned=False)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, LINES))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, MESSAGES))


# ---------------------------------------------------------------- reports on the table


def sample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sample_readings(_readings(spark, data_dir))


def monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_consumption(_readings(spark, data_dir))


def yearly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_consumption(_readings(spark, data_dir))


def tariff_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tariff_consumption(_readings(spark, data_dir))


def tariff_consumption_in_period(spark: SparkSession, data_dir: str, first: int = 202401, last: int = 202412) -> DataFrame:
    return reports.tariff_consumption_in_period(_readings(spark, data_dir), first, last)


def tariff_consumption_in_period_of_table(spark: SparkSession, table: str, first: int = 202401, last: int = 202412) -> DataFrame:
    """The period report over a stored table at ``table`` (a partitioned folder is pruned)."""
    return reports.tariff_consumption_in_period(read_readings(spark, table, partitioned=True), first, last)


def monthly_tariff_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_tariff_consumption(_readings(spark, data_dir))


def province_monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.province_monthly_consumption(_readings(spark, data_dir))


def municipality_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.municipality_consumption(_readings(spark, data_dir))


def top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_provinces(_readings(spark, data_dir))


def top_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_consumers(_readings(spark, data_dir))


def top_consumers_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_consumers_per_province(_readings(spark, data_dir))


def load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.load_curve(_readings(spark, data_dir))


def reactive_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reactive_load_curve(_readings(spark, data_dir))


def monthly_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_load_curve(_readings(spark, data_dir))


def tariff_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tariff_load_curve(_readings(spark, data_dir))


def load_curve_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.load_curve_peak_hour(_readings(spark, data_dir))


def hourly_peak_valley(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_peak_valley(_readings(spark, data_dir))


def reactive_hourly_peak_valley(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reactive_hourly_peak_valley(_readings(spark, data_dir))


def tariff_hourly_peak_valley(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tariff_hourly_peak_valley(_readings(spark, data_dir))


def reactive_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reactive_ratio(_readings(spark, data_dir))


def reactive_ratio_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reactive_ratio_by_province(_readings(spark, data_dir))


def monthly_reactive_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_reactive_ratio(_readings(spark, data_dir))


def inactive_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.inactive_meters(_readings(spark, data_dir))


def monthly_inactive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_inactive_rows(_readings(spark, data_dir))


def always_inactive_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.always_inactive_meters(_readings(spark, data_dir))


def zero_consumption_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _zero_consumption_rows(_readings(spark, data_dir))


def consumption_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.consumption_bands(_readings(spark, data_dir))


def monthly_consumption_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_consumption_bands(_readings(spark, data_dir))


def tariff_consumption_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tariff_consumption_bands(_readings(spark, data_dir))


def band_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.band_classifier(_readings(spark, data_dir))


def time_of_use_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.time_of_use_consumption(_readings(spark, data_dir))


def low_power_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.low_power_factor(_readings(spark, data_dir))


def meter_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.meter_month_gaps(_readings(spark, data_dir))


def meter_consumption_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.meter_consumption_change(_readings(spark, data_dir))


def hourly_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hourly_long(_readings(spark, data_dir))


def reactive_hourly_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reactive_hourly_long(_readings(spark, data_dir))


def province_consumption_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.province_consumption_share(_readings(spark, data_dir))


def tariff_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tariff_monthly_share(_readings(spark, data_dir))


def meter_monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.meter_monthly_consumption(_readings(spark, data_dir))


def distinct_meters_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_meters_per_month(_readings(spark, data_dir))


def approx_distinct_meters_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_meters_per_month(_readings(spark, data_dir))


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_consumption_quantiles(_readings(spark, data_dir))


def incomplete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.incomplete_readings(_readings(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_readings(_readings(spark, data_dir))


def meter_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.meter_activity(_readings(spark, data_dir))


def meter_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.meter_dimension_changes(_readings(spark, data_dir))


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fill_missing_hours(_readings(spark, data_dir))


def consumption_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _consumption_outliers(_readings(spark, data_dir))


def meter_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _meter_dimension_history(_readings(spark, data_dir))


def consumption_forecast(spark: SparkSession, data_dir: str, periodo: str | None = None) -> DataFrame:
    return _consumption_forecast(_readings(spark, data_dir), periodo)


def load_profile_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The group of each meter; the groups' mean curves go to a folder ``load-profile-centres-...``."""
    meters, centres = _load_profile_clusters(load_profiles(_readings(spark, data_dir)), k)
    written(centres, "load-profile-centres")
    return meters


def consumption_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _consumption_level_shifts(_readings(spark, data_dir))


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return _peer_comparison(_readings(spark, data_dir))


def publishable_load_curves(spark: SparkSession, data_dir: str, least_meters: int = 5) -> DataFrame:
    return _publishable_load_curves(_readings(spark, data_dir), least_meters)


def standardised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A clean copy of the stored table in a new folder, read back; rejected rows lie beside it."""
    folder = run_folder(spark, "standardised")
    write_standardised(_readings(spark, data_dir), folder)
    return read_stored_readings(spark, f"{folder}/table")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.table_profile(_readings(spark, data_dir))


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return register_view(_readings(spark, data_dir))


def notebook_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return notebook_summary(spark, table_path(data_dir, READINGS), partitioned=False)


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return _partitioned_write(spark, _readings(spark, data_dir), run_folder(spark, "partitioned-write"))


# ---------------------------------------------------------------- export lines


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_lines(_lines(spark, data_dir))


def cap_records(spark: SparkSession, data_dir: str, n: int = 50000) -> DataFrame:
    return _cap_records(_lines(spark, data_dir), n)


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokenize_lines(_clean_lines(_lines(spark, data_dir)))


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parse_readings(_clean_lines(_lines(spark, data_dir)))


def reading_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reading_totals(_clean_lines(_lines(spark, data_dir)))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _malformed_lines(_clean_lines(_lines(spark, data_dir)))


def file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch backfill of the export file into a new partitioned folder, read back."""
    output = run_folder(spark, "file-ingest")
    ingest_files(_lines(spark, data_dir), output)
    return read_stored_readings(spark, output)


def file_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export lines as a file stream into a new partitioned folder, read back."""
    folder = run_folder(spark, "file-stream-ingest")
    lines = spark.readStream.schema(LINES_SCHEMA).parquet(stream_path(data_dir, LINES))
    query = start_line_ingest(lines, f"{folder}/table", f"{folder}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_stored_readings(spark, f"{folder}/table")


def backfill_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that the table lacks, from the export file; the completed table goes to a new folder."""
    folder = run_folder(spark, "backfill")
    stored = _readings(spark, data_dir)
    missing_readings(_lines(spark, data_dir), stored).write.parquet(f"{folder}/added")
    added = read_readings(spark, f"{folder}/added", partitioned=False)
    write_completed(stored, added, f"{folder}/table")
    return added


def reconcile_file_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile(export_lines_to_readings(_lines(spark, data_dir)), _readings(spark, data_dir))


def publish_lines(
    spark: SparkSession, data_dir: str, n: int | None = 50000, servers: str | None = None, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Cap and send the export lines to a topic, then read what the topic holds.

    The topic is on the Kafka ``servers``, or in a new Parquet folder where none are given.
    """
    lines = _cap_records(_lines(spark, data_dir), n)
    if servers:
        publish_kafka(lines, servers, topic)
        sent = read_kafka(spark, servers, topic)
    else:
        folder = run_folder(spark, "topic")
        publish_files(lines, folder, topic)
        sent = read_messages(spark, folder)
    return sent.select("topic", "key", decode_utf8(F.col("value")).alias("linea"))


def end_to_end_monthly(spark: SparkSession, data_dir: str, n: int | None = 50000) -> DataFrame:
    """File -> topic -> ingest stream -> table -> monthly report."""
    folder = run_folder(spark, "end-to-end")
    publish_files(_cap_records(_lines(spark, data_dir), n), f"{folder}/topic")
    envelopes = read_envelope_stream(spark, f"{folder}/topic")
    query = start_message_ingest(envelopes, f"{folder}/table", f"{folder}/checkpoint", available_now=True)
    query.awaitTermination()
    return reports.monthly_consumption(read_stored_readings(spark, f"{folder}/table"))


# ---------------------------------------------------------------- broker messages


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decode_payload(_messages(spark, data_dir))


def topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message as the audit reader sees it: a stream with progress of its own."""
    folder = run_folder(spark, "topic-audit")
    start_topic_audit(_message_stream(spark, data_dir), f"{folder}/lines", f"{folder}/checkpoint", available_now=True).awaitTermination()
    return spark.read.schema("topic string, partition int, linea string").parquet(f"{folder}/lines")


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.topic_message_counts(_messages(spark, data_dir))


def message_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.message_replays(_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent after a newer month on their topic partition, and by how many months.

    Measures how much late data reaches the stream: such rows land in month folders the
    ingest has already written. The month is that of the payload's ``periodo``.
    """
    # The second field is enough, so the rest of the line stays unsplit.
    periodo = F.trim(F.get(F.split(decode_utf8(F.col("value")), ",", 3), 1))
    periods = (
        _messages(spark, data_dir)
        .select("topic", "partition", "offset", periodo.alias("periodo"))
        .select("topic", "partition", "offset", period_year(F.col("periodo")).alias("anyo"), period_month(F.col("periodo")).alias("mes"))
    )
    return audit.late_messages(typed_partition_keys(periods))


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.readStream.schema(ENVELOPE_SCHEMA).parquet(stream_path(data_dir, MESSAGES))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message stream ingested into a new partitioned folder, read back."""
    folder = run_folder(spark, "stream-ingest")
    query = start_message_ingest(_message_stream(spark, data_dir), f"{folder}/table", f"{folder}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_stored_readings(spark, f"{folder}/table")


def curated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current reading per meter and month of the message stream, published as a table and read back."""
    folder = run_folder(spark, "curated")
    for query in start_curation(_message_stream(spark, data_dir), folder, available_now=True):
        query.awaitTermination()
    publish_current(spark, folder, f"{folder}/table")
    return read_stored_readings(spark, f"{folder}/table")


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reading_revisions(_messages(spark, data_dir))


def stream_reading_alerts(spark: SparkSession, data_dir: str, least_totals: int = 4) -> DataFrame:
    """Alerts on all streamed messages, against limits from the stored readings."""
    folder = run_folder(spark, "reading-alerts")
    limits = meter_limits(distinct_totals(_readings(spark, data_dir)), least=least_totals)
    start_alerts(_message_stream(spark, data_dir), limits, f"{folder}/alerts", f"{folder}/checkpoint", available_now=True).awaitTermination()
    return spark.read.schema(ALERT_COLUMNS).parquet(f"{folder}/alerts")


def ingest_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per written ``anyo=``/``mes=`` folder of the ingest stream's table."""
    folder = run_folder(spark, "stream-ingest")
    query = start_message_ingest(_message_stream(spark, data_dir), f"{folder}/table", f"{folder}/checkpoint", available_now=True)
    query.awaitTermination()
    stored = read_partition_text(spark, f"{folder}/table")
    return stored.groupBy("anyo", "mes").agg(F.count(F.lit(1)).alias("rows"))


def _running(spark: SparkSession, rows: DataFrame, name: str, report, finish=None) -> DataFrame:
    folder = run_folder(spark, name)
    query = start_running_report(rows, report, f"{folder}/result", f"{folder}/checkpoint", finish=finish, available_now=True)
    query.awaitTermination()
    return read_published(spark, f"{folder}/result")


def stream_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _running(spark, _message_stream(spark, data_dir), "topic-counts", audit.topic_message_counts)


def stream_monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = typed_partition_keys(messages_to_readings(_message_stream(spark, data_dir)))
    return _running(spark, rows, "monthly-consumption", reports.monthly_consumption)


def stream_consumption_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = typed_partition_keys(messages_to_readings(_message_stream(spark, data_dir)))
    return _running(
        spark,
        rows,
        "consumption-bands",
        lambda df: reports.band_counts(df, []),
        finish=lambda counts: reports.band_shares(counts, []).orderBy("tramo"),
    )


def stream_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = typed_partition_keys(messages_to_readings(_message_stream(spark, data_dir)))
    return _running(spark, rows, "load-curve", reports.load_curve)
