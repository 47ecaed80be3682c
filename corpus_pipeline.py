"""Prepares ``documents`` for training: clean, distinct, free of benchmark text, mixed and sharded.

Every stage takes (spark, docs, folder) and works on all that the stage before it kept.  All
but the last return the columns of ``documents``; further columns pass through unchanged, whatever
their names.  The folder holds ``labels`` and ``benchmark``.  A null text is an empty one.  An
empty text is neither toxic nor similar to another, and holds no benchmark text, so it stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattline.llm import decontamination, jaccard_join, sharding, source_mix, toxicity
from wattline.llm.jobs import table
from wattline.llm.staging import staged

SHARDS = 16


def with_plain_names(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], used: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Apply ``stage`` while all columns but the ``used`` ones have names that it cannot clash with."""
    names = {c: c if c in used else f"kept_{i}" for i, c in enumerate(docs.columns)}
    done = stage(docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items())))
    return done.select(*(F.col(n).alias(c) for c, n in names.items()))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier toxic than not; the others stay whole."""
    weights = toxicity.fit_from_labels(docs, table(spark, folder, "labels"))
    return with_plain_names(docs, lambda plain: toxicity.score_toxicity(plain, weights).where("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of similar ones, and one of repeated rows.

    Documents without an id belong to no group and stay.
    """
    groups = jaccard_join.similar_groups(docs)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()

    def distinct(plain: DataFrame) -> DataFrame:
        kept = plain.join(others, "doc_id", "left_anti").withColumn("text_hash", F.xxhash64("text"))
        return kept.dropDuplicates(["doc_id", "text_hash"])

    return with_plain_names(docs, distinct)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words, or a whole short item, of the benchmark."""
    benchmark = table(spark, folder, "benchmark")
    return with_plain_names(docs, lambda plain: decontamination.find_passages(plain, benchmark).where("n_hit = 0"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights.

    A document stays as often as the mix takes it, to the nearest whole number.  Documents without
    words change no source's share and stay once.
    """
    times = F.when(F.max("size") == 0, 1).otherwise(F.round(F.avg("taken") / F.max("size")).cast("int"))
    taken = (
        source_mix.mix_sources(docs.select("doc_id", "text", "source"))
        .withColumn("row_key", F.xxhash64("doc_id", "text_hash"))
        .groupBy("row_key")
        .agg(times.alias("times"))
        .where("times > 0")
    )

    def repeat(plain: DataFrame) -> DataFrame:
        keyed = plain.withColumn("row_key", F.xxhash64("doc_id", F.xxhash64("text")))
        return keyed.join(taken, "row_key").withColumn("turn", F.explode(F.sequence(F.lit(1), "times")))

    return with_plain_names(docs, repeat)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle the rows reproducibly into shards and slots."""
    return sharding.shard_rows(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next stage."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
