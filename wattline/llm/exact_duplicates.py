"""Documents with equal texts, found by content hash and proven by comparing bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from wattline.llm.staging import likely_among, staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE, "")


def md5_bytes(text: Column) -> Column:
    """128 bits that stand for a text."""
    return F.unhex(F.md5(text))


def mark_duplicates(
    documents: DataFrame,
    content: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = md5_bytes,
    filter_bits: int = 25,
) -> DataFrame:
    """Tell for every document which one of its equals stays.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored and a null text is an
    empty one.  Texts are equal where ``content`` makes the same bytes of them.  Of equal texts
    the longest original stays, then the smallest id (null last), then the row that the scan
    reads first.  Returns a row for each input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` (true once in every group) and ``text_sha256`` of the content.

    Groups form by ``digest``.  Texts that share one are then compared byte by byte, and where
    they differ, those rows are grouped again by the content itself.  Each task sends a repeated
    text once, however many copies it holds.  A bitmap of ``2 ** filter_bits`` bits (4 MB), sent
    to every task, keeps most unrepeated texts where they are.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("content", content(F.col("text")))
    keyed = texts.withColumn("key", digest(F.col("content")))
    rows = staged(_described(keyed), "text-digests")
    unlike = staged(_differing(keyed, rows, filter_bits), "digests-of-unlike-texts")
    if unlike.isEmpty():
        return _marked(rows)
    by_content = keyed.join(unlike, "key", "left_semi").withColumn("key", F.col("content").cast("binary"))
    return _marked(rows.join(unlike, "key", "left_anti")).unionByName(_marked(staged(_described(by_content), "text-digests")))


def _described(keyed: DataFrame) -> DataFrame:
    """Each row without its text.  The row number is fixed once the table is written."""
    return keyed.select(
        "doc_id", "key", F.length("text").alias("n_chars"), F.sha2("content", 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row_no"),
    )


def _differing(keyed: DataFrame, rows: DataFrame, filter_bits: int) -> DataFrame:
    """Keys that stand for two contents or more."""
    repeated = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = likely_among(keyed.select("key", "content"), repeated, "key", filter_bits)
    return shared.distinct().groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")


def _marked(rows: DataFrame) -> DataFrame:
    first = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row_no")
    groups = rows.groupBy("key").agg(F.min(first).alias("first"), F.count("*").alias("group_size"))
    groups = staged(groups, "groups-of-equals")  # between two plain shuffles Spark can split a large group
    return rows.join(groups, "key").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row_no") == F.col("first.row_no")).alias("kept"), "text_sha256"
    )
