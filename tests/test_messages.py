"""Broker-message operators against plain-Python versions, on made-up and whole tables."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from tests import brute
from wattline import jobs
from wattline.operators.audit import late_messages, message_replays, topic_audit, topic_message_counts
from wattline.operators.envelopes import decode_payload
from wattline.schema import ENVELOPE_SCHEMA

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)

# Made-up envelopes: a replayed value, a NULL value, invalid UTF-8 (a lone byte and a
# truncated sequence), values that differ only in an invalid byte, two partitions.
MADE_UP = [
    (None, b"10000,202401,T1", "consumo_streaming", 0, 0, T0, 0),
    (None, b"10000,202401,T1", "consumo_streaming", 1, 0, T0 + dt.timedelta(minutes=5), 0),
    (None, b"10000,202401,T1", "consumo_streaming", 1, 1, T0 - dt.timedelta(minutes=2), 0),
    (None, None, "consumo_streaming", 0, 1, T0, 0),
    (None, None, "consumo_streaming", 0, 2, T0, 0),
    (None, b"bad \xff byte", "consumo_streaming", 0, 3, T0, 0),
    (None, b"bad \xfe byte", "consumo_streaming", 0, 4, T0, 0),
    (None, b"bad \xfe byte", "consumo_streaming", 0, 5, T0 + dt.timedelta(seconds=1), 0),
    (None, b"caf\xc3\xa9 ok", "consumo_streaming", 0, 6, T0, 0),
    (b"k", b"  outer space kept  ", "other_topic", 0, 0, T0, 0),
]


def envelopes(spark, data_root, source):
    if source == "made_up":
        rows = [dict(zip(ENVELOPE_SCHEMA.fieldNames(), r)) for r in MADE_UP]
        return spark.createDataFrame(MADE_UP, ENVELOPE_SCHEMA), rows
    path = f"{data_root}/{source}/meter_messages.parquet"
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path), brute.table_rows(path)


SOURCES = ["made_up", "odd", "sf0.01"]


@pytest.mark.parametrize("source", SOURCES)
def test_decode_payload(spark, data_root, source):
    df, rows = envelopes(spark, data_root, source)
    result = decode_payload(df)
    assert result.columns == ["topic", "partition", "offset", "linea"]
    got = Counter((r.topic, r.partition, r.offset, r.linea) for r in result.collect())
    expected = Counter((r["topic"], r["partition"], r["offset"], brute.decode(r["value"])) for r in rows)
    assert got == expected


@pytest.mark.parametrize("source", SOURCES)
def test_topic_audit(spark, data_root, source):
    df, rows = envelopes(spark, data_root, source)
    result = topic_audit(df)
    assert result.columns == ["topic", "partition", "linea"]
    got = Counter(tuple(r) for r in result.collect())
    assert got == Counter((r["topic"], r["partition"], brute.decode(r["value"])) for r in rows)


@pytest.mark.parametrize("source", SOURCES)
def test_topic_message_counts(spark, data_root, source):
    df, rows = envelopes(spark, data_root, source)
    got = {(r.topic, r.partition): r.messages for r in topic_message_counts(df).collect()}
    assert got == dict(Counter((r["topic"], r["partition"]) for r in rows))
    assert sum(got.values()) == len(rows)


@pytest.mark.parametrize("source", SOURCES)
def test_message_replays(spark, data_root, source):
    df, rows = envelopes(spark, data_root, source)
    result = message_replays(df)
    assert result.columns == ["linea", "copies", "first_sent", "last_sent"]
    groups = defaultdict(list)
    for r in rows:
        if r["value"] is not None:
            groups[bytes(r["value"])].append(r["timestamp"])
    expected = Counter(
        (brute.decode(v), len(ts), min(ts).timestamp(), max(ts).timestamp()) for v, ts in groups.items() if len(ts) > 1
    )
    got = Counter((r.linea, r.copies, r.first_sent.timestamp(), r.last_sent.timestamp()) for r in result.collect())
    assert got == expected


def test_made_up_replays(spark, data_root):
    df, _ = envelopes(spark, data_root, "made_up")
    got = {r.linea: r.copies for r in message_replays(df).collect()}
    # The two lone invalid bytes decode alike but are different values.
    assert got == {"10000,202401,T1": 3, "bad \ufffd byte": 2}


def test_truncated_sequence_is_replaced(spark):
    df = spark.createDataFrame([(None, b"a\xe2\x82c", "t", 0, 0, T0, 0)], ENVELOPE_SCHEMA)
    linea = decode_payload(df).first().linea
    assert linea.startswith("a\ufffd") and linea.endswith("c") and "\ufffd" in linea


def test_publish_lines_round_trip(spark, data_root):
    data_dir = str(data_root / "odd")
    sent = jobs.publish_lines(spark, data_dir, n=500)
    assert sent.columns == ["topic", "key", "linea"]
    capped = [r.value for r in jobs.cap_records(spark, data_dir, 500).collect()]
    rows = sent.collect()
    assert {r.topic for r in rows} == {"consumo_streaming"}
    assert all(r.key is None for r in rows)
    assert Counter(r.linea for r in rows) == Counter(capped)


def test_audit_and_ingest_each_see_every_message(spark, data_root):
    from wattline.sources.tables import read_messages

    data_dir = str(data_root / "odd")
    sent = read_messages(spark, jobs.table_path(data_dir, jobs.MESSAGES))
    assert jobs.stream_ingest(spark, data_dir).count() == sent.count()
    audited = Counter(map(tuple, jobs.topic_audit(spark, data_dir).collect()))
    assert audited == Counter(map(tuple, topic_audit(sent).collect()))


def brute_late(rows: list[tuple]) -> set[tuple]:
    """Plain-Python late messages: (topic, partition, offset, anyo, mes, newest_anyo, newest_mes, late)."""
    valid = [r for r in rows if r[2] is not None and r[3] is not None and r[4] is not None and 1 <= r[4] <= 12]
    out = set()
    for topic, part, offset, year, month in valid:
        earlier = [
            y * 12 + m - 1
            for t, p, o, y, m in valid
            if t == topic and p == part and o < offset
        ]
        index = year * 12 + month - 1
        if earlier and max(earlier) > index:
            newest = max(earlier)
            out.add((topic, part, offset, year, month, newest // 12, newest % 12 + 1, newest - index))
    return out


LATE_SCHEMA = "topic string, partition int, offset long, anyo int, mes int"

# Made-up periods: a month sent after a newer one, a repeated offset, invalid months,
# a NULL offset and a NULL topic, negative years, and two partitions that never see each other.
LATE_ROWS = [
    ("t", 0, 0, 2024, 3),
    ("t", 0, 1, 2024, 1),
    ("t", 0, 2, 2024, 5),
    ("t", 0, 3, 2023, 12),
    ("t", 0, 3, 2024, 6),
    ("t", 0, 4, 2024, 13),
    ("t", 0, 5, None, 2),
    ("t", 0, None, 2020, 1),
    ("t", 0, 6, 2024, 6),
    ("t", 0, 9, 2022, 7),
    ("t", 1, 0, 2019, 1),
    ("t", 1, 7, 2018, 12),
    (None, 0, 0, 2024, 2),
    (None, 0, 1, 2024, 1),
    ("u", 0, 0, -1, 12),
    ("u", 0, 1, -2, 1),
]


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 20])
def test_late_messages_made_up(spark, block):
    df = spark.createDataFrame(LATE_ROWS, LATE_SCHEMA)
    got = {tuple(r) for r in late_messages(df, block).collect()}
    assert got == brute_late(LATE_ROWS)
    assert len(got) == 6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_messages_whole_table(spark, data_root, scale):
    data_dir = str(data_root / scale)
    result = jobs.late_messages(spark, data_dir)
    inputs = result.sparkSession.read.parquet(jobs.table_path(data_dir, jobs.MESSAGES))
    periods = [
        (r.topic, r.partition, r.offset, *brute_period(brute.decode(r.value)))
        for r in inputs.select("topic", "partition", "offset", "value").collect()
    ]
    got = {tuple(r) for r in result.collect()}
    assert got == brute_late(periods)


def brute_period(line: str | None) -> tuple:
    if line is None:
        return (None, None)
    periodo = brute.parse(line)["periodo"]
    if periodo is None:
        return (None, None)

    def number(text: str):
        return int(text) if re.fullmatch(r"[+-]?[0-9]{1,9}", text) else None

    return (number(periodo[0:4]), number(periodo[4:6]))
