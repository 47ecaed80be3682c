"""Long passages that occur more than once in a corpus, found by the anchors they share.

A passage of ``length`` bytes is known by its anchor, the least of its q-grams by fingerprint,
and by where the anchor stands in it.  Equal passages have equal anchors.  First, neighbouring
passages with one anchor go into the bucket of the bytes they all share.  A bucket with one
entry has no repeats.  Next, entries are told apart by the bytes that they cover together: if
all agree, every passage in the bucket is repeated.  Only the other buckets, which lie where
copies begin, end or differ, are refined down to single passages.  What a batch of documents
already holds twice is settled there, and one entry of it meets those of other batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wattline.llm.fingerprints import Fingerprints, mix
from wattline.llm.staging import likely_among, staged
from wattline.llm.words import texts

GRAM = 16
BLOCK = 48


def blocks(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages with one anchor: the bucket, the identifier within it, first and last start."""
    count = len(text) - length + 1
    if count < 1:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty
    parts = Fingerprints(text)
    places = np.arange(len(text) - GRAM + 1)
    # Fingerprint above, position below: the minimum is the leftmost least q-gram.
    least = parts(places, places + GRAM) >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64)
    wanted, width = length - GRAM + 1, 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    block = (anchor - np.arange(count)) // BLOCK
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (block[1:] != block[:-1])))
    last = np.append(first[1:], count) - 1
    anchor, block = anchor[first], block[first]
    near, far = block * BLOCK, np.minimum(block * BLOCK + BLOCK, wanted) - 1
    bucket = mix(parts(anchor - near, anchor - far + length) + block.astype(np.uint64))
    inside = mix(parts(first, last + length) + ((anchor - first) * length + anchor - last).astype(np.uint64))
    return bucket.view(np.int64), inside.view(np.int64), first, last


def _stacked(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    """One batch of the columns in ``parts``, of which ``row_key`` and others are 64-bit integers."""
    small = ("first", "last")
    columns = zip(*parts) if parts else ([] for _ in names)
    kinds = (np.int32 if name in small else np.int64 for name in names)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, k), *c]).astype(k)) for k, c in zip(kinds, columns)], names)


def _settle(ids: np.ndarray, keys: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Tell which entries of a batch have a twin in it, so that a common passage stays small.

    Returns a mask of the entries with twins, one entry for each group of them, and the places
    of all of them: the bucket, identifier, key, first and last start, and 2 as their number.
    Neighbouring places are joined, and each has a bucket of its own.
    """
    order = np.argsort(ids)
    same = ids[order[1:]] == ids[order[:-1]]
    twin = np.zeros(len(ids), bool)
    twin[order[1:]] |= same
    twin[order[:-1]] |= same
    one_each = np.flatnonzero(twin)[np.unique(ids[twin], return_index=True)[1]]

    keys, first, last = keys[twin], first[twin], last[twin]
    new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (first[1:] != last[:-1] + 1))[: len(keys)])
    keys, first, last = keys[new], first[new], last[np.append(new[1:], len(last))[: len(new)] - 1]
    own = mix(keys.view(np.uint64) + first.astype(np.uint64)).view(np.int64)
    return twin, one_each, (own, own, keys, first, last, np.full(len(new), 2))


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that stands in a passage of ``length`` bytes found elsewhere too.

    Passages are compared on the UTF-8 bytes of ``text`` as given and never cross documents;
    the other occurrence may be in the same document and may overlap.  Adds ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept`` (the remaining bytes) and
    ``kept_sha256`` to the other columns; ``text`` is dropped.  A null text is empty.  Repeated
    rows are documents of their own, so each one's text is found in the other.  ``kept`` is
    null where nothing is removed, so that whole texts are not copied.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")
    names = [c for c in documents.columns if c.lower() not in (*added, "text")]
    inner = [f"c{i}" for i in range(len(names))]
    rows = documents.select(
        *(F.col(f"`{c}`").alias(i) for c, i in zip(names, inner)),
        F.xxhash64(*(F.col(f"`{c}`") for c in names), "text").alias("row_key"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, text in zip(batch["row_key"].to_pylist(), batch["text"].to_pylist()):
                bucket, inside, first, last = blocks(text, length)
                found.append((bucket, inside, np.full(len(first), key), first, last, np.ones(len(first), np.int64)))
            if found:
                entries = [np.concatenate(c) for c in zip(*found)]
                twin, one_each, settled = _settle(*entries[1:5])
                # One of the twins stays in the bucket, to be compared with what other batches hold.
                twin[one_each] = False
                yield _stacked([tuple(c[~twin] for c in entries), settled], ["bucket", "inside", "row_key", "first", "last", "copies"])

    bucket = Window.partitionBy("bucket")
    entries = rows.select("row_key", "text").where(F.octet_length("text") >= length)
    shared = (
        entries.mapInArrow(cut, "bucket long, inside long, row_key long, first int, last int, copies long")
        .withColumns({"n": F.sum("copies").over(bucket), "low": F.min("inside").over(bucket), "high": F.max("inside").over(bucket)})
        .where("n > 1")
        .select("row_key", "first", "last", F.expr("low = high").alias("sure"))
    )
    shared = staged(shared, "shared-runs")
    runs = shared.groupBy("row_key").agg(F.collect_set(F.struct("first", "last", "sure")).alias("runs"))
    # Rows that are equal throughout share a key; they are read once and counted.  Most texts
    # that share nothing are left out before any text is moved.
    once = likely_among(entries, shared, "row_key").groupBy("row_key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    affected = staged(once.join(runs, "row_key"), "texts-with-repeats")

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, text, copies, places in zip(*(batch[c].to_pylist() for c in ("row_key", "text", "copies", "runs"))):
                starts = [np.arange(r["first"], r["last"] + 1) for r in places if not r["sure"]]
                if starts:
                    starts = np.unique(np.concatenate(starts))
                    passages = Fingerprints(text)(starts, starts + length).view(np.int64)
                    found.append((passages, np.full(len(starts), key), starts, starts, np.full(len(starts), min(copies, 2))))
            if found:
                entries = [np.concatenate(c) for c in zip(*found)]
                twin, one_each, (own, _, *settled) = _settle(*entries[:4])
                entries[4][one_each] = 2
                twin[one_each] = False
                yield _stacked([tuple(c[~twin] for c in entries), (own, *settled)], ["passage", "row_key", "first", "last", "copies"])

    single = (
        affected.mapInArrow(refine, "passage long, row_key long, first int, last int, copies long")
        .withColumn("n", F.sum("copies").over(Window.partitionBy("passage")))
        .where("n > 1")
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("first", "last")).alias("repeated"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, found, repeated in zip(*(batch[c].to_pylist() for c in ("row_key", "text", "runs", "repeated"))):
                edges = np.zeros(len(text) + 1, np.int64)
                sure = [(r["first"], r["last"] + length) for r in found if r["sure"]]
                sure += [(r["first"], r["last"] + length) for r in repeated or ()]
                if sure:
                    np.add.at(edges, [a for a, _ in sure], 1)
                    np.add.at(edges, [b for _, b in sure], -1)
                removed = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
                spans = np.count_nonzero(np.diff(np.append(False, removed).astype(np.int8)) == 1)
                rows.append(dict(zip(result.names, (key, len(text) - len(kept), int(spans), kept, sha256(kept).hexdigest()))))
            yield pa.RecordBatch.from_pylist(rows, result)

    result = pa.schema(
        {"row_key": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary(), "kept_hash": pa.string()}
    )
    changed = affected.join(single, "row_key", "left").mapInArrow(
        remove, "row_key long, n_removed long, n_spans long, kept binary, kept_hash string"
    ).where("n_removed > 0")
    whole = rows.select(*inner, "row_key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole_hash"))
    return whole.join(changed, "row_key", "left").select(
        *(F.col(i).alias(c) for c, i in zip(names, inner)),
        "n_bytes",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_removed", "n_spans")),
        "kept",
        F.coalesce("kept_hash", "whole_hash").alias("kept_sha256"),
    )
