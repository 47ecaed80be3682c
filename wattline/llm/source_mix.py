"""Mixes of sources with target weights, scheduled by a low-discrepancy sequence.

Each source's documents are shuffled and laid end to end, repeated as often as needed, and
cut into blocks of equal word counts.  The mix is a row of slots.  Slot i looks up the point
i x golden ratio (mod 1) in the sources' cumulative weights, so every stretch of the mix holds
the sources in nearly the right proportions, and takes the next block of the source it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wattline.llm.ranking import with_starts
from wattline.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0x9E3779B97F4A7C15  # 2**64 divided by the golden ratio
CHUNK = 1 << 16


def capped_targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, no target above ``most`` times its own size.

    What a capped source cannot take is shared again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3, block_words: int = 256, seed: int = 0
) -> DataFrame:
    """Tell how many words of every document the mix takes.

    ``documents`` has ``doc_id``, ``text`` and ``source``.  Sources in order of their names,
    null last, get the ``weights`` in turn.  The mix has as many words as the documents, and no
    document is taken more than ``most`` times.  Returns ``doc_id``, ``source``, ``text_hash``,
    ``size`` (words), ``source_size``, ``target`` and ``taken``, a row for each document;
    documents without words are taken 0 times.  Of rows that are equal throughout, either may
    be the one taken more often.

    The sizes of the sources, one row for each, pass through the driver.
    """
    spark = documents.sparkSession
    rows = staged(
        documents.select(
            "doc_id", "source", F.xxhash64("text").alias("text_hash"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "text_hash")),
        "mix-sizes",
    )
    sources = sorted(rows.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size in sources]
    targets = capped_targets(sizes, [w for _, w in zip(sources, cycle(weights))], most)
    known = spark.createDataFrame(
        [(i, s[0], s[1], t) for i, (s, t) in enumerate(zip(sources, targets))],
        "source_no int, source string, source_size long, target double",
    )
    placed = (
        rows.withColumnRenamed("source", "name")
        .join(known, F.col("name").eqNullSafe(F.col("source")))
        .drop("name")
    )
    lined = with_starts(placed.where("size > 0"), ["source_no"], "size", "order", "start")

    slots = _slots(spark, targets, block_words)
    last_pass = F.least(F.ceil(F.col("target") / F.col("source_size")) + 1, F.lit(int(most))) - 1
    first = F.col("start") + F.col("pass") * F.col("source_size")
    pieces = (
        lined.select("source_no", "start", "size", "source_size", F.explode(F.sequence(F.lit(0).cast("long"), last_pass)).alias("pass"))
        .select("source_no", "start", "size", first.alias("first"))
        .select("*", F.explode(F.sequence(F.floor(F.col("first") / block_words), F.floor((F.col("first") + F.col("size") - 1) / block_words))).alias("block"))
    )
    overlap = F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * block_words) - F.greatest("first", F.col("block") * block_words)
    taken = (
        pieces.join(slots.hint("merge"), ["source_no", "block"])
        .groupBy("source_no", "start")
        .agg(F.sum(overlap).alias("taken"))
    )
    columns = ("doc_id", "source", "text_hash", "size", "source_size", "target")
    return (
        lined.join(taken, ["source_no", "start"], "left")
        .select(*columns, F.coalesce("taken", F.lit(0)).alias("taken"))
        .unionByName(placed.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken")))
    )


def _slots(spark, targets: list[float], block_words: int) -> DataFrame:
    """The mix in order: ``slot``, its source, and which block of that source it takes."""
    total = sum(targets)
    count = max(1, round(total / block_words)) if total else 0
    bounds = np.array(list(accumulate(targets))) / (total or 1)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch["id"].to_numpy():
                slot = np.arange(chunk * CHUNK, min(count, (chunk + 1) * CHUNK), dtype=np.uint64)
                point = ((slot + np.uint64(1)) * np.uint64(GOLDEN) >> np.uint64(11)) / 2.0**53
                source = np.minimum(np.searchsorted(bounds, point, "right"), len(bounds) - 1)
                order = np.argsort(source, kind="stable")
                ranked = source[order]
                rank = np.arange(len(slot)) - np.searchsorted(ranked, ranked)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(slot), chunk)), pa.array(slot[order].astype(np.int64)), pa.array(ranked.astype(np.int32)), pa.array(rank)],
                    ["chunk", "slot", "source_no", "rank"],
                )

    chunks = -(-count // CHUNK)
    chosen = spark.range(chunks).mapInArrow(choose, "chunk long, slot long, source_no int, rank long")
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        chosen.groupBy("source_no", "chunk")
        .agg(F.count("*").alias("n"))
        .select("source_no", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    )
    # Spark takes the slots for few, whatever their number, and would broadcast them.
    return chosen.hint("merge").join(offsets, ["source_no", "chunk"]).select("slot", "source_no", (F.col("rank") + F.col("offset")).alias("block"))
