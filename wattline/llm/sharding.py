"""Reproducible shuffles into shards.

Every row gets a global row number, and a Feistel permutation of the numbers 0 to n-1 gives
its place in the shuffled order.  The place alone tells shard and slot, so any row's position
can be computed from its number, the number of rows and the seed, without a shuffled copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from wattline.llm.ranking import with_starts

ROUNDS = 4


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The place of each row number in a permutation of 0 to n-1 chosen by ``seed``.

    Numbers are split into two digits of base ceil(sqrt(n)), which Feistel rounds mix.  Where
    a result is n or more, it goes through the rounds again until it falls below n (cycle
    walking), which keeps the mapping one-to-one.
    """
    base = np.uint64(isqrt(max(n - 1, 0)) + 1)
    places = numbers.astype(np.uint64)
    walking = np.arange(len(places))
    while len(walking):
        left, right = np.divmod(places[walking], base)
        for step in range(ROUNDS):
            left, right = right, (left + _scramble(right, seed * ROUNDS + step) % base) % base
        places[walking] = left * base + right
        walking = walking[places[walking] >= n]
    return places.astype(np.int64)


def _scramble(x: np.ndarray, key: int) -> np.ndarray:
    """64-bit mixing (the SplitMix64 finaliser) of ``x`` with a round key."""
    x = x + np.uint64((key + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (0, 1, ... within the shard) to every row.

    Shards differ by one row at most.  The result depends only on the rows, ``shards`` and
    ``seed``, not on files or partitions.  Rows that are equal in every column are counted
    once before they are numbered and written out again after it; nulls count as values.
    An empty table gives an empty result.  Input columns named ``shard`` or ``slot`` are
    replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    inner = [f"c{i}" for i in range(len(kept))]
    counted = (
        rows.select(*(F.col(f"`{c}`").alias(i) for c, i in zip(kept, inner)))
        .groupBy(*inner)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_hash", F.xxhash64(*inner))
    )
    n = rows.count()

    @F.pandas_udf("long")
    def place(numbers: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in numbers:
            yield pd.Series(permute(batch.to_numpy(), n, seed))

    numbered = with_starts(counted.withColumn("_all", F.lit(0)), ["_all"], "_copies", "_hash", "_first")
    number = F.explode(F.sequence("_first", F.col("_first") + F.col("_copies") - 1))
    return (
        numbered.select(*inner, number.alias("_number"))
        .withColumn("_place", place("_number"))
        .select(
            *(F.col(i).alias(c) for c, i in zip(kept, inner)),
            (F.col("_place") % shards).cast("int").alias("shard"),
            F.floor(F.col("_place") / shards).cast("long").alias("slot"),
        )
    )
