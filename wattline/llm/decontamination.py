"""Benchmark passages in documents, found with Aho-Corasick automata.

An automaton holds every run of ``window`` consecutive words of the benchmark items.
Documents are normalised the same way and scanned once; word matches are mapped back to
character offsets of the original text.  A benchmark too large for one automaton is cut into
parts, and the matches of all parts are merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattline.llm.staging import staged
from wattline.llm.text_columns import add_from_text
from wattline.llm.words import PLAIN, plain_words

SPAN = [("start", pa.int64()), ("end", pa.int64())]
ADDED = {
    "n_words": ("long", pa.int64()), "n_hit": ("long", pa.int64()),
    "items": ("array<string>", pa.list_(pa.string())), "spans": ("array<struct<start:long,end:long>>", pa.list_(pa.struct(SPAN))),
}
#: Spans with the numbers of their first word and of the word after them.
RUNS = ("array<struct<first:long,last:long,start:long,end:long>>", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), *SPAN])))


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, part_chars: int = 500_000) -> DataFrame:
    """Mark the words of each document that stand in a passage of the benchmark.

    ``documents`` has a ``text`` column and ``benchmark`` has ``item_id`` and ``text``.  Words
    are lower-case runs of letters, digits and non-ASCII characters.  An item shorter than
    ``window`` words counts as one passage; items and documents without words match nothing.
    Every document comes back with its columns and ``n_words``, ``n_hit`` (words inside any
    passage), ``items`` (distinct ids found, as sorted text; null ids are left out) and
    ``spans`` (merged character ranges of the original text).  Input columns with those names
    are replaced.

    The benchmark is sent to the tasks in parts of about ``part_chars`` characters, each of which
    takes some 500 bytes of a worker's memory.  Every part is one scan of the documents.
    """
    parts = _parts(benchmark, window, part_chars)
    first, second = next(parts), next(parts, None)
    if second is None:
        return _scanned(documents, first, window, ADDED)

    keyed = documents.select(F.md5("text").alias("text_key"), "text")
    wanted = ADDED | {"spans": RUNS}
    found = [
        staged(_scanned(keyed, part, window, wanted).where("n_hit > 0").select("text_key", "items", "spans"), "passages")
        for part in chain((first, second), parts)
    ]
    merged = _merged(reduce(DataFrame.unionByName, found))
    kept = [f"`{c}`" for c in documents.columns if c.lower() not in ADDED or c == "text"]
    counted = add_from_text(documents.select(*kept), "text", {"n_words": ADDED["n_words"]}, lambda: lambda text: (len(plain_words(text)),))
    none = {name: F.array().cast(ADDED[name][0]) for name in ("items", "spans")} | {"n_hit": F.lit(0).cast("long")}
    return counted.join(merged, F.md5(counted["text"]) == merged["text_key"], "left").select(
        *(counted[c] for c in kept), counted["n_words"], *(F.coalesce(merged[c], none[c]).alias(c) for c in ("n_hit", "items", "spans"))
    )


def _parts(benchmark: DataFrame, window: int, part_chars: int) -> Iterator[list[tuple[str, str]]]:
    """Ids and texts of the benchmark in parts, of which the driver holds one or two at a time."""
    part, size = [], 0
    for item_id, text in benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        for piece in _pieces(text, window, part_chars):
            if part and size + len(piece) > part_chars:
                yield part
                part, size = [], 0
            part.append((item_id or "", piece))
            size += len(piece)
    yield part


def _pieces(text: str, window: int, most: int) -> Iterator[str]:
    """The text, or pieces of about ``most`` characters that hold each of its passages."""
    if len(text) <= most:
        yield text
        return
    words = plain_words(text.encode())
    start = size = 0
    for end, word in enumerate(words, 1):
        size += len(word) + 1
        if end == len(words) or (size >= most and end - start >= window):
            yield b" ".join(words[start:end]).decode()
            start = end - window + 1
            size = sum(len(w) + 1 for w in words[start:end])


def _scanned(documents: DataFrame, part: list[tuple[str, str]], window: int, added: dict) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(part)

    def start():
        automaton = _automaton(shared, window)
        return lambda text: _scan(text, automaton)

    return add_from_text(documents, "text", added, start)


def _merged(found: DataFrame) -> DataFrame:
    """One row for each text: the matches of all parts, with adjoining spans made one."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, spans = [], []
            for runs in batch["runs"].to_pylist():
                joined: list[dict] = []
                for run in sorted(runs, key=lambda r: r["first"]):
                    if joined and run["first"] <= joined[-1]["last"]:
                        joined[-1] |= {c: max(run[c], joined[-1][c]) for c in ("last", "end")}
                    else:
                        joined.append(run)
                hits.append(sum(r["last"] - r["first"] for r in joined))
                spans.append(joined)
            yield pa.RecordBatch.from_arrays(
                [batch["text_key"], batch["items"], pa.array(hits, pa.int64()), pa.array(spans, ADDED["spans"][1])],
                ["text_key", "items", "n_hit", "spans"],
            )

    return (
        found.groupBy("text_key")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
            F.flatten(F.collect_set("spans")).alias("runs"),
        )
        .mapInArrow(merge, f"text_key string, items array<string>, n_hit long, spans {ADDED['spans'][0]}")
    )


@lru_cache(maxsize=1)
def _automaton(shared, window: int) -> ahocorasick.Automaton | None:
    """One automaton in each worker; its values are (words in the passage, ids of its items)."""
    _automaton.cache_clear()  # frees the last part's automaton before this one is built
    owners: dict[str, set[str]] = defaultdict(set)
    lengths = {}
    for item_id, text in shared.value:
        words = plain_words(text.encode())
        for i in range(max(1, len(words) - window + 1) if words else 0):
            passage = words[i : i + window]
            key = _line(passage)
            owners[key].add(item_id)
            lengths[key] = len(passage)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for key, ids in owners.items():
        automaton.add_word(key, (lengths[key], ids))
    automaton.make_automaton()
    return automaton


def _line(words: list[bytes]) -> str:
    """Words between single spaces; each byte is one character, so that offsets stay simple."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _scan(text: bytes, automaton: ahocorasick.Automaton | None) -> tuple[int, int, list[str], list[dict]]:
    words = plain_words(text)
    matches = list(automaton.iter(_line(words))) if words and automaton else []
    if not matches:
        return len(words), 0, [], []
    # The space after word i stands at ends[i]; a match ends at such a space.
    ends = np.cumsum([len(w) + 1 for w in words])
    last = np.searchsorted(ends, [end for end, _ in matches])
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, last + 1 - [n for _, (n, _) in matches], 1)
    np.add.at(steps, last + 1, -1)
    hit = np.cumsum(steps[:-1]) > 0
    items = sorted(set().union(*(ids for _, (_, ids) in matches)) - {""})
    return len(words), int(hit.sum()), items, _spans(text, hit)


def _spans(text: bytes, hit: np.ndarray) -> list[dict]:
    """Runs of hit words, and the character ranges of the original text that they cover."""
    solid = np.frombuffer(b" " + text.translate(PLAIN) + b" ", np.uint8) > 32
    edges = np.flatnonzero(solid[1:] != solid[:-1]).reshape(-1, 2)
    runs = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])))).reshape(-1, 2)
    chars = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return [
        {"first": int(a), "last": int(b), "start": int(chars[edges[a, 0]]) - 1, "end": int(chars[edges[b - 1, 1] - 1])}
        for a, b in runs
    ]
