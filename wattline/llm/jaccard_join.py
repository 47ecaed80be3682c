"""Documents with similar sets of word n-grams, linked by a prefix-filter join.

The incidence matrix has a row for each distinct set and a column for each n-gram.  Two sets of
similarity t share one of the first ``n - ceil(t n) + 1`` n-grams of each, in any common order, so
only pairs that meet in these leading columns are candidates.  N-grams known to be frequent stand
last in that order, so that common passages lead to few candidates.  Sizes and sketches rule out
most of them; the full sets of the others are intersected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from wattline.llm.components import connected
from wattline.llm.fingerprints import Fingerprints, mix
from wattline.llm.staging import in_few_files, staged
from wattline.llm.words import LOWER, texts

SKETCH_WORDS = 16
FLUSH = 2_000_000
PARTNERS = 16
NARROW = 4 * PARTNERS  # sets in a column; comparing all pairs costs each set no more than two turns with PARTNERS
MARKS = 2
FEW = 1000  # a turn that links fewer than one set in so many is the last but one


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct fingerprints of all runs of ``width`` words; of all words if there are fewer."""
    words = text.translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1])
    width = min(width, len(words))
    return np.unique(Fingerprints(b" ".join(words) + b" ")(starts[: len(words) - width + 1], ends[width - 1 :]))


def _set_id(found: np.ndarray) -> int:
    """One number for a whole set; 0 for the empty set."""
    return int(mix(found + np.uint64(len(found))).sum().astype(np.int64)) if len(found) else 0


def _parities(found: np.ndarray, bits: int) -> np.ndarray:
    """Whether 0, 2, ... or 1, 3, ... members fall on each bit.

    Two sets differ in at least as many members as their parities in bits.
    """
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8))


def _sketch(found: np.ndarray) -> np.ndarray:
    return _parities(found, 64 * SKETCH_WORDS).view(np.int64)


def _long_sketch(found: np.ndarray) -> bytes | None:
    """Of large sets, a bit or two for each member, as the short sketch tells them apart no more."""
    return _parities(found, 1 << len(found).bit_length()).tobytes() if len(found) > 64 * SKETCH_WORDS else None


def _least_difference(x: bytes, y: bytes) -> int:
    """Bits in which two long sketches differ; the longer is folded to the length of the other."""
    x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def similar_groups(documents: DataFrame, percent: int = 75, width: int = 5, frequent: int = 100_000, filter_bits: int = 25) -> DataFrame:
    """Group documents whose n-gram sets are similar, directly or through others.

    ``documents`` has ``doc_id`` and ``text``.  Two documents link where the intersection of
    their sets is at least ``percent`` hundredths of the union.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links reach, for every
    document.  Documents without words link with nothing.  Equal sets are compared once.

    ``frequent`` bounds the list of frequent n-grams sent to every task.  It only sets their
    order, never which pairs are found.  ``2 ** filter_bits`` bits tell tasks which documents
    are in a pair to verify; more documents than that only mean that more sets are moved.
    """
    slot = F.xxhash64("doc_id").bitwiseAND((1 << filter_bits) - 1)
    rows = documents.select("doc_id", "text", slot.alias("slot"))
    described = staged(_describe(rows, width, percent, _frequent_shingles(rows, width, frequent)), "shingle-sets")
    distinct = (
        described.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("slot").alias("slot"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"), F.first("long_sketch").alias("long_sketch"))
    )
    sets = staged(in_few_files(distinct, described.count()), "distinct-sets")
    shared = staged(_shared_columns(described), "shared-shingles")
    size = shared.count()
    marked = staged(in_few_files(sets.select("set_id", "size", "sketch").join(_marks(shared), "set_id"), size), "marked-sets")

    def linked(pairs: DataFrame, sketched: bool) -> DataFrame:
        return staged(in_few_files(_verify(pairs, sketched, sets, rows, width, percent, filter_bits, size), size), "similar-pairs")

    def compare(columns: DataFrame, groups: DataFrame, partners: int | None, turn: int) -> tuple[DataFrame, int, int]:
        """Groups after comparing sets in ``columns``, how many sets that were, and how many new links."""
        entries = staged(in_few_files(_open_columns(columns, groups).join(marked, "set_id"), size), "open-columns")
        n_open = entries.select("set_id").distinct().count()
        if not n_open:
            return groups, 0, 0
        found = linked(_close_pairs(entries, percent, partners, turn), True)
        n_found = found.count()
        if n_found:  # each set's group stands for the links found earlier
            groups = _groups(groups.select(F.col("set_id").alias("a"), F.col("group").alias("b")).unionByName(found))
        return groups, n_open, n_found

    # First compare each set with one set of every column, then with all sets of narrow columns,
    # which are done with after that.  In wide columns compare it with some, as long as that joins
    # many groups.  Pairs within a group need no further look, so few are left in the end.
    sized = shared.join(sets.select("set_id", "size"), "set_id")
    groups = _groups(linked(_pairs_with_one(sized, percent), False))
    is_wide = F.col("column_id").bitwiseAND(1) == 1
    groups, _, _ = compare(shared.where(~is_wide), groups, None, 0)
    wide, partners, n_marked = shared.where(is_wide), PARTNERS, marked.count()
    for turn in count(1):
        groups, n_open, n_found = compare(wide, groups, partners, turn)
        if not n_open or partners is None:
            break
        partners = partners if n_found * FEW > n_marked else None
    labelled = described.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "set_id").alias("group"),
    )
    smallest = staged(labelled.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id")), "smallest-ids")
    return labelled.join(smallest, (F.col("n_shingles") > 0) & (labelled["group"] == smallest["group"]), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _groups(links: DataFrame) -> DataFrame:
    return connected(links).select(F.col("node").alias("set_id"), F.col("component").alias("group"))


def _frequent_shingles(rows: DataFrame, width: int, most: int) -> np.ndarray:
    """N-grams that many texts of a task share, rarest first."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in texts(batch["text"]):
                held.append(shingles(text, width))
                size += len(held[-1])
                if size > FLUSH:
                    yield often(held)
                    held, size = [], 0
        yield often(held)

    def often(held: list[np.ndarray]) -> pa.RecordBatch:
        values, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values[n > 4].view(np.int64)), pa.array(n[n > 4])], ["shingle", "n"])

    found = rows.select("text").mapInArrow(tally, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = found.orderBy(F.desc("n"), "shingle").limit(most).collect()
    return np.array([s for s, _ in reversed(top)], np.int64).view(np.uint64)


def _describe(rows: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """Size, number and sketch of each document's set, and the matrix's leading columns in it.

    A task gives the columns of equal sets once.
    """
    shared = rows.sparkSession.sparkContext.broadcast((np.sort(common), np.argsort(common)))

    def lead(found: np.ndarray) -> np.ndarray:
        ordered, ranks = shared.value
        at = np.minimum(np.searchsorted(ordered, found), max(len(ordered) - 1, 0))
        late = ordered[at] == found if len(ordered) else np.zeros(len(found), bool)
        first = np.concatenate((found[~late], found[late][np.argsort(ranks[at[late]])]))
        return first[: len(found) + (-percent * len(found) // 100) + 1].view(np.int64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = [shingles(t, width) for t in texts(batch["text"])]
            ids, leads = [_set_id(f) for f in found], []
            for set_id, members in zip(ids, found):
                leads.append(None if set_id in seen or not len(members) else lead(members))
                if len(seen) < FLUSH:
                    seen.add(set_id)
            columns = [
                pa.array(map(len, found), pa.int64()), pa.array(ids, pa.int64()),
                pa.array([_sketch(f) for f in found], pa.list_(pa.int64())), pa.array(map(_long_sketch, found), pa.binary()),
                pa.array(leads, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["slot"], *columns], [n.split()[0] for n in fields.split(", ")])

    kind = rows.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, slot long, n_shingles long, set_id long, sketch array<long>, long_sketch binary, lead array<long>"
    return rows.mapInArrow(describe, fields)


def _shared_columns(described: DataFrame) -> DataFrame:
    """Entries of the matrix's leading columns, for columns with two sets or more.

    Columns that hold the same sets become one.  Its number is made of its sets' numbers, so if
    two others ever share it, their sets are compared with each other as well, and no pair is lost.
    Columns of more than ``NARROW`` sets have odd numbers, the others even ones.
    """
    column = Window.partitionBy("shingle")
    entries = (
        described.select("set_id", F.explode("lead").alias("shingle"))
        .select("shingle", "set_id", F.min("set_id").over(column).alias("low"), F.max("set_id").over(column).alias("high"))
        .where("low <> high")
        .select("shingle", "set_id")
        .distinct()
    )
    number, wide = F.bit_xor(F.xxhash64("set_id")).over(column), F.count("*").over(column) > NARROW
    return entries.select("set_id", number.bitwiseAND(-2).bitwiseOR(wide.cast("long")).alias("column_id")).distinct()


def _mark(i: int) -> Column:
    """The column's place in the ``i``-th order; no two columns have the same."""
    return F.xxhash64(F.lit(i), "column_id")


def _marks(shared: DataFrame) -> DataFrame:
    """For each set its first column in each of ``MARKS`` random orders."""
    return shared.groupBy("set_id").agg(F.array(*(F.min(_mark(i)) for i in range(MARKS))).alias("marks"))


def _open_columns(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries of columns whose sets are in two groups or more."""
    column = Window.partitionBy("column_id")
    return (
        shared.join(groups, "set_id", "left")
        .withColumn("group", F.coalesce("group", "set_id"))
        .withColumns({"low": F.min("group").over(column), "high": F.max("group").over(column)})
        .where("low <> high")
        .select("column_id", "set_id", "group")
    )


def _pairs_with_one(entries: DataFrame, percent: int) -> DataFrame:
    """Pair each set with one set of its column, the same one for as many columns as possible.

    Pairs whose sizes rule out a link are left out, before any sketch is moved for them.
    """
    one = F.min(F.struct(F.xxhash64("set_id").alias("order"), "set_id", "size")).over(Window.partitionBy("column_id"))
    pairs = entries.withColumn("one", one).where(F.col("set_id") != F.col("one.set_id")).where(_like_sizes("size", "one.size", percent))
    return pairs.select(F.col("set_id").alias("a"), F.col("one.set_id").alias("b")).distinct()


def _close_pairs(entries: DataFrame, percent: int, partners: int | None, turn: int) -> DataFrame:
    """Pairs of one column and different groups whose sizes and sketches allow a link.

    Similar sets share many columns.  If their first columns are the same in one of the orders, they
    are paired in that column alone.  It is open, as sets of different groups are in it.

    Each set is paired with ``partners`` sets of the column, others in every ``turn``, or with all.
    """
    a, b, ordered = entries.alias("a"), entries, F.col("a.set_id") < F.col("b.set_id")
    if partners:
        nth = F.row_number().over(Window.partitionBy("column_id").orderBy(F.xxhash64(F.lit(turn), "set_id")))
        b, ordered = entries.withColumn("nth", nth).where(F.col("nth") <= partners), F.lit(True)
    close = (F.col("a.column_id") == F.col("b.column_id")) & ordered & (F.col("a.group") != F.col("b.group"))
    here = F.lit(True)
    for i in reversed(range(MARKS)):
        first = F.col("a.marks")[i]
        here = F.when(first == F.col("b.marks")[i], first == F.xxhash64(F.lit(i), "a.column_id")).otherwise(here)
    pairs = a.join(b.alias("b"), close & _may_link(percent) & here)
    return pairs.select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct()


def _like_sizes(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _may_link(percent: int) -> Column:
    """Bounds that every linked pair of sets ``a`` and ``b`` keeps."""
    bits = sum((F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    sizes = F.col("a.size") + F.col("b.size")
    return _like_sizes("a.size", "b.size", percent) & (bits * (100 + percent) <= sizes * (100 - percent))


def _verify(pairs: DataFrame, sketched: bool, sets: DataFrame, rows: DataFrame, width: int, percent: int, filter_bits: int, size: int) -> DataFrame:
    """Count the overlap of each pair and keep those that link.

    Sizes and sketches rule out most pairs, so that only sets of the others are moved.  Where the
    pairs are ``sketched``, the short sketches have had their say and stay where they are.
    ``size`` is the number of entries in shared columns.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                x is None or y is None or _least_difference(x, y) * (100 + percent) <= sizes * (100 - percent)
                for x, y, sizes in zip(*(batch[c].to_pylist() for c in ("x", "y", "sizes")))
            ]
            yield batch.select(["a", "b", "slots"]).filter(pa.array(keep, pa.bool_()))

    a, b, met = sets.alias("a"), sets.alias("b"), F.col("p.b") == F.col("b.set_id")
    described = (
        pairs.alias("p")
        .join(a, F.col("p.a") == F.col("a.set_id"))
        .join(b, met if sketched else met & _may_link(percent))
        .select(
            "p.a", "p.b", F.array("a.slot", "b.slot").alias("slots"), (F.col("a.size") + F.col("b.size")).alias("sizes"),
            F.col("a.long_sketch").alias("x"), F.col("b.long_sketch").alias("y"),
        )
    )
    close = staged(in_few_files(described.mapInArrow(compare, "a long, b long, slots array<long>"), size), "close-pairs")
    wanted = rows.sparkSession.sparkContext.broadcast(_bits(close.select(F.explode("slots").alias("slot")), filter_bits))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, seen = wanted.value, set()
        for batch in batches:
            slot = batch["slot"].to_numpy()
            part = batch.filter(pa.array(bits[slot >> 3] >> (slot & 7) & 1 == 1))
            found = {_set_id(f): f for f in (shingles(t, width) for t in texts(part["text"]))}
            new = {i: f for i, f in found.items() if i not in seen}
            if len(seen) < FLUSH:
                seen.update(new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(new, pa.int64()), pa.array([f.tobytes() for f in new.values()], pa.binary())], ["set_id", "members"]
            )

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    members = rows.select("slot", "text").mapInArrow(gather, "set_id long, members binary").dropDuplicates(["set_id"])
    both = (
        close.join(members.select(F.col("set_id").alias("a"), F.col("members").alias("x")), "a")
        .join(members.select(F.col("set_id").alias("b"), F.col("members").alias("y")), "b")
        .select("a", "b", "x", "y")
    )
    return both.mapInArrow(overlap, "a long, b long")


def _bits(slots: DataFrame, filter_bits: int) -> np.ndarray:
    """A bit for each of ``2 ** filter_bits`` numbers, set for those in ``slots``."""
    low = F.col("slot").bitwiseAND(32767)
    parts = slots.groupBy(F.shiftright("slot", 15).alias("part")).agg(F.bitmap_construct_agg(low).alias("bits")).collect()
    bits = np.zeros(max(1 << filter_bits, 32768) // 8, np.uint8)
    for part, found in parts:
        bits[part * 4096 : part * 4096 + 4096] = np.frombuffer(found, np.uint8)
    return bits
