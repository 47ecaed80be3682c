"""Streaming jobs: ingest, resume on a checkpoint, rate limits and running reports.

The topic is read through its file stand-in (envelope rows as Parquet files), so every
stream here is bounded; each check compares the stream's final output with the batch
computation over the same rows.
"""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from wattline import jobs
from wattline.operators import audit
from wattline.operators.lines import cap_records
from wattline.operators.readings import lines_to_readings, typed_partition_keys
from wattline.plans import reports
from wattline.schema import ENVELOPE_SCHEMA, READING_COLUMNS
from wattline.sources.published import publish, read_published
from wattline.sources.tables import read_lines, read_messages, read_stored_readings
from wattline.streaming.ingest import messages_to_readings
from wattline.streaming.start import read_envelope_stream_from


def same_multiset(a, b):
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def batch_readings(spark, data_dir):
    messages = read_messages(spark, jobs.table_path(data_dir, jobs.MESSAGES))
    return typed_partition_keys(messages_to_readings(messages)).select(*READING_COLUMNS)


def staged_topic(spark, data_dir, folder, per_file):
    """The message table split into files of at most ``per_file`` messages, in offset order."""
    messages = read_messages(spark, jobs.table_path(data_dir, jobs.MESSAGES))
    messages.orderBy("topic", "partition", "offset").coalesce(1).write.option("maxRecordsPerFile", per_file).parquet(folder)
    return folder


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return str(data_root / "odd")


def test_stream_ingest_equals_batch(spark, odd_dir):
    same_multiset(jobs.stream_ingest(spark, odd_dir), batch_readings(spark, odd_dir))


def test_ingest_partition_counts(spark, odd_dir):
    counts = jobs.ingest_partition_counts(spark, odd_dir)
    assert counts.columns == ["anyo", "mes", "rows"]
    assert counts.agg(F.sum("rows")).first()[0] == read_messages(spark, jobs.table_path(odd_dir, jobs.MESSAGES)).count()
    text = messages_to_readings(read_messages(spark, jobs.table_path(odd_dir, jobs.MESSAGES)))
    # An empty key goes to the default partition, which reads back as NULL.
    expected = (
        text.withColumns({k: F.when(F.col(k) != "", F.col(k)) for k in ("anyo", "mes")})
        .groupBy("anyo", "mes")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    same_multiset(counts, expected)


def rows_of(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_stream_monthly_consumption(spark, odd_dir):
    got = jobs.stream_monthly_consumption(spark, odd_dir)
    expected = reports.monthly_consumption(batch_readings(spark, odd_dir))
    assert got.columns == expected.columns
    assert rows_of(got, ["anyo", "mes"]) == rows_of(expected, ["anyo", "mes"])


def test_stream_consumption_bands(spark, odd_dir):
    got = jobs.stream_consumption_bands(spark, odd_dir)
    expected = reports.consumption_bands(batch_readings(spark, odd_dir))
    assert got.columns == expected.columns and got.dtypes == expected.dtypes
    assert rows_of(got, ["tramo"]) == rows_of(expected, ["tramo"])


def test_stream_load_curve(spark, odd_dir):
    got = jobs.stream_load_curve(spark, odd_dir)
    expected = reports.load_curve(batch_readings(spark, odd_dir))
    assert got.columns == expected.columns
    assert got.collect() == expected.collect()


def test_stream_topic_counts(spark, odd_dir):
    got = jobs.stream_topic_counts(spark, odd_dir)
    expected = audit.topic_message_counts(read_messages(spark, jobs.table_path(odd_dir, jobs.MESSAGES)))
    same_multiset(got, expected)


def test_file_stream_ingest_equals_file_ingest(spark, odd_dir):
    same_multiset(jobs.file_stream_ingest(spark, odd_dir), jobs.file_ingest(spark, odd_dir))


def test_end_to_end_monthly(spark, odd_dir):
    n = 700
    got = jobs.end_to_end_monthly(spark, odd_dir, n=n)
    capped = cap_records(read_lines(spark, jobs.table_path(odd_dir, jobs.LINES)), n)
    expected = reports.monthly_consumption(typed_partition_keys(lines_to_readings(capped)))
    assert got.collect() == expected.collect()
    assert got.agg(F.sum("num_contadores")).first()[0] == n


@pytest.mark.parametrize("first, then", [("earliest", "latest"), ("latest", "earliest")])
def test_saved_progress_wins_over_another_start_option(spark, tmp_path, first, then):
    # Made-up messages: two before the first start, and later more of them, some on a new partition.
    topic, progress, output = (str(tmp_path / n) for n in ("topic", "progress", "output"))

    def send(*places):
        rows = [(None, b"x", "t", p, o, dt.datetime(2024, 1, 1), 0) for p, o in places]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)

    def read(option):
        stream = read_envelope_stream_from(spark, topic, progress, option).select("partition", "offset")
        writer = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint"))
        writer.trigger(availableNow=True).start(output).awaitTermination()
        return sorted(map(tuple, spark.read.schema("partition int, offset long").parquet(output).collect()))

    early = [(0, 0), (0, 1)]
    send(*early)
    before = early if first == "earliest" else []
    assert read(first) == before
    send((0, 2), (1, 0))
    assert read(then) == [*before, (0, 2), (1, 0)]
    assert read(then) == [*before, (0, 2), (1, 0)]
    with pytest.raises(ValueError):
        read_envelope_stream_from(spark, topic, progress, "newest")


def test_text_file_backfill_and_stream(spark, odd_dir, tmp_path):
    from wattline.operators.lines import clean_lines
    from wattline.sources.tables import read_text_lines, read_text_stream
    from wattline.streaming.ingest import ingest_files, start_line_ingest

    # The text reader drops a byte-order mark at the start of a file, so the lines are
    # written without it and the expected rows are parsed from the same lines.
    lines = read_lines(spark, jobs.table_path(odd_dir, jobs.LINES)).withColumn(
        "value", F.regexp_replace("value", "^\ufeff", "")
    )
    text_dir = str(tmp_path / "export")
    lines.orderBy("line_no").select("value").coalesce(1).write.text(text_dir)
    expected = typed_partition_keys(lines_to_readings(clean_lines(lines))).select(*READING_COLUMNS)

    ingest_files(read_text_lines(spark, text_dir), str(tmp_path / "backfill"))
    same_multiset(read_stored_readings(spark, str(tmp_path / "backfill")), expected)

    stream = read_text_stream(spark, text_dir)
    query = start_line_ingest(stream, str(tmp_path / "table"), str(tmp_path / "checkpoint"), available_now=True)
    query.awaitTermination()
    same_multiset(read_stored_readings(spark, str(tmp_path / "table")), expected)


def test_readers_keep_a_complete_result_while_a_new_one_is_published(spark, tmp_path):
    from wattline.sources.published import open_log

    output = str(tmp_path / "result")
    open_log(spark, output)
    publish(spark.range(3), output, 0)
    held = read_published(spark, output)
    spark.range(99).write.parquet(f"{output}/version-1-interrupted")  # written, never made current
    assert read_published(spark, output).count() == 3
    publish(spark.range(5), output, 1)
    publish(spark.range(7), output, 1)  # the same batch run again
    assert (held.count(), read_published(spark, output).count()) == (3, 5)
