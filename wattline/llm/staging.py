"""Tables written in the shared folder, so that later steps reread them instead of repeating work."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wattline.sources.workspace import run_folder


ROWS_PER_FILE = 20_000
PART_BITS = 15  # a bitmap of Spark's covers 2**15 numbers


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def in_few_files(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in partitions that suit a table of roughly ``rows`` rows, at least one for each core.

    Every file that is written costs time of its own, so a small table in many partitions is slow.
    """
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_FILE))


def likely_among(rows: DataFrame, wanted: DataFrame, key: str, filter_bits: int = 25) -> DataFrame:
    """All rows whose ``key`` also stands in ``wanted``, and by chance some others.

    A bitmap of ``2 ** filter_bits`` bits (4 MB) goes to every task, so that most other rows
    need not be moved to be ruled out.
    """
    slot = F.xxhash64(key).bitwiseAND((1 << filter_bits) - 1)
    part, low = F.shiftright(slot, PART_BITS), slot.bitwiseAND((1 << PART_BITS) - 1)
    bitmaps = wanted.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(low).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(low, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.pmod(F.floor(byte / F.pow(F.lit(2), low.bitwiseAND(7))), F.lit(2)) == 1
    return rows.withColumn("part", part).join(F.broadcast(bitmaps), "part").where(marked).select(*rows.columns)


def held_out(doc_id: str, folds: int):
    """True for the rows whose crc32 of the id, written as text, is divisible by ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))
