"""Probabilities of texts under a unigram model of subwords, summed over all segmentations.

The subwords come from an existing vocabulary; their probabilities are learnt from the corpus.
A word may be cut into subwords in many ways.  Forward recursion over the lattice of cuts adds
up the probabilities of all of them.  Subwords never cross words, so a text's probability is
the product over its words and an end mark.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import exp, log, log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from wattline.llm.staging import staged
from wattline.llm.words import LOWER, texts

END = b""  # no word is empty, so this stands for the end of a text
START = "▁"  # marks the start of a word in the vocabulary
SMOOTHING = 0.1
FLUSH = 500_000


def count_words(documents: DataFrame, training: str) -> DataFrame:
    """Every distinct word of ``text``, and the end mark, with its count in training rows.

    ``training`` names a boolean column.  Words found only in other rows have the count 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text, learn in zip(texts(batch["text"]), batch["training"].to_pylist()):
                words = [*text.translate(LOWER).split(), END]
                counts.update(words if learn else dict.fromkeys(words, 0))
                if len(counts) > FLUSH:
                    yield _columns(word=(counts.keys(), pa.binary()), n=(counts.values(), pa.int64()))
                    counts.clear()
        yield _columns(word=(counts.keys(), pa.binary()), n=(counts.values(), pa.int64()))

    rows = documents.select("text", F.coalesce(F.col(training), F.lit(False)).alias("training"))
    return rows.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_subwords(words: DataFrame, vocabulary: bytes) -> dict[str, float]:
    """Log probabilities of the subwords, from their counts in the words as the vocabulary cuts them.

    ``words`` comes from :func:`count_words`.  One number for each subword passes through the
    driver.  The end mark is the empty subword.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=vocabulary)
        counts: Counter[int] = Counter()
        for batch in batches:
            known = [w.decode(errors="replace") for w in batch["word"].to_pylist()]
            for word, pieces, n in zip(known, processor.encode(known, num_threads=1), batch["n"].to_pylist()):
                for piece in pieces if word else [-1]:
                    counts[piece] += n
        yield _columns(piece=(counts.keys(), pa.int64()), n=(counts.values(), pa.int64()))

    found = words.where("n > 0").mapInArrow(cut, "piece long, n long").groupBy("piece").agg(F.sum("n"))
    counts = dict(found.collect())
    processor = SentencePieceProcessor(model_proto=vocabulary)
    size = processor.get_piece_size()
    total = log(sum(counts.values()) + SMOOTHING * (size + 1))
    pieces = {"": -1} | {processor.id_to_piece(i): i for i in range(size) if not processor.is_control(i) and not processor.is_unknown(i)}
    return {piece: log(counts.get(i, 0) + SMOOTHING) - total for piece, i in pieces.items()}


class Lattice:
    """Log10 probabilities of words under subword probabilities."""

    def __init__(self, subwords: dict[str, float]):
        self.end = subwords[""] / log(10)
        self.bytes = [subwords.get(f"<0x{b:02X}>", log(1e-9)) for b in range(256)]
        # A word has its start mark in front only, so subwords with other marks never fit.
        self.subwords = {p: v for p, v in subwords.items() if p and START not in p[1:] and not re.fullmatch(r"<0x..>", p)}
        self.longest = max(map(len, self.subwords), default=1)
        self.spelled: dict[str, float] = {}

    def score(self, word: bytes) -> float:
        """Forward recursion: ``reached[j]`` sums over all ways to cut the first j characters."""
        if not word:
            return self.end
        text = START + word.decode(errors="replace")
        reached = [0.0]
        for end in range(1, len(text) + 1):
            ways = [
                reached[start] + self.subwords[piece]
                for start in range(max(0, end - self.longest), end)
                if (piece := text[start:end]) in self.subwords
            ]
            ways.append(reached[-1] + self._spell(text[end - 1]))
            most = max(ways)
            reached.append(most + log(sum([exp(w - most) for w in ways])))
        return reached[-1] / log(10)

    def _spell(self, character: str) -> float:
        """Any character can be written as its bytes."""
        if character not in self.spelled:
            self.spelled[character] = sum(self.bytes[b] for b in character.encode())
        return self.spelled[character]


def score_texts(documents: DataFrame, training: str, vocabulary: bytes, frequent: int = 200_000) -> DataFrame:
    """Score every ``text`` with the subword model and with plain smoothed word frequencies.

    Both learn from the rows where the boolean column ``training`` is true.  ``vocabulary`` is
    the content of a sentencepiece model file.  Adds ``n_tokens`` (words and one end mark),
    ``n_known`` (of those, tokens of training rows), ``train_tokens``, ``base_score`` and
    ``score`` (log10 probabilities) to all other columns but ``text``.  A null text is empty.

    Up to ``frequent`` of the most frequent words are scored where the texts are read; each
    other word of a text is joined to the table of all words.
    """
    spark = documents.sparkSession
    counted = staged(count_words(documents, training), "word-counts")
    lattice = Lattice(learn_subwords(counted, vocabulary))
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    below = log10(total + SMOOTHING * (distinct + 1))

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([lattice.score(w) for w in batch["word"].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], ["word", "n", "score"])

    words = staged(counted.mapInArrow(score_words, "word binary, n long, score double"), "word-scores")
    known = spark.sparkContext.broadcast(
        {bytes(w): (n > 0, log10(n + SMOOTHING) - below, score) for w, n, score in _most_frequent(words, frequent).collect()}
    )

    names = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in documents.columns if c.lower() not in (*names, "text")]
    inner = [f"c{i}" for i in range(len(kept))]
    rows = documents.select(*(F.col(f"`{c}`").alias(i) for c, i in zip(kept, inner)), F.xxhash64(*(F.col(f"`{c}`") for c in kept), "text").alias("row_key"), "text")
    partial = "n_tokens long, n_known long, base_score double, score double, rare array<struct<word:binary,n:long>>"
    columns = [f.split()[0] for f in partial.split(", ")]
    schema = rows.drop("text").limit(0).select("*", *(F.lit(None).cast(t).alias(n) for n, t in (f.split(" ", 1) for f in partial.split(", ")))).schema
    rare_type = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))

    def score_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known.value
        for batch in batches:
            found = [_split_sums(t, table) for t in texts(batch["text"])]
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), rare_type)
            added = [pa.array([f[i] for f in found], t) for i, t in enumerate(types)]
            before = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*before.columns, *added], [*before.schema.names, *columns])

    scored = staged(rows.mapInArrow(score_frequent, schema), "frequent-scores")
    base = F.log10(F.col("w.n") + SMOOTHING) - below
    rest = (
        scored.select("row_key", F.inline("rare"))
        .alias("r")
        .join(words.alias("w"), "word")
        .groupBy("row_key")
        .agg(
            F.sum("r.n").alias("_n"),
            F.sum(F.when(F.col("w.n") > 0, F.col("r.n")).otherwise(0)).alias("_known"),
            F.sum(F.col("r.n") * base).alias("_base"),
            F.sum(F.col("r.n") * F.col("w.score")).alias("_score"),
        )
    )
    # Repeated rows share a key, so their sums are a multiple of one row's.
    own = F.aggregate("rare", F.lit(0).cast("long"), lambda n, r: n + r["n"]) / F.col("_n")
    add = lambda name, more: F.col(name) + F.coalesce(F.col(more) * own, F.lit(0.0))
    return scored.join(rest, "row_key", "left").select(
        *(F.col(i).alias(c) for c, i in zip(kept, inner)),
        "n_tokens", F.round(add("n_known", "_known")).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        add("base_score", "_base").alias("base_score"), add("score", "_score").alias("score"),
    )


def _most_frequent(words: DataFrame, most: int) -> DataFrame:
    """The most frequent words, ``most`` at the utmost, cut at a level of frequency."""
    level = F.floor(8 * F.log2(F.col("n")))
    taken, lowest = 0, None
    for at, n in sorted(words.where("n > 0").groupBy(level).count().collect(), reverse=True):
        taken += n
        if taken > most:
            break
        lowest = at
    return words.where((F.col("n") > 0) & (level >= lowest)) if lowest is not None else words.limit(0)


def _split_sums(text: bytes, table: dict[bytes, tuple[bool, float, float]]) -> tuple:
    """Sums over a text's frequent words, and its other words with their counts."""
    words = text.translate(LOWER).split()
    words.append(END)
    rare, found = Counter(), []
    for word in words:
        if entry := table.get(word):
            found.append(entry)
        else:
            rare[word] += 1
    known, base, score = map(sum, zip(*found)) if found else (0, 0.0, 0.0)
    return len(words), known, base, score, [{"word": w, "n": n} for w, n in rare.items()]


def _columns(**columns: tuple) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(v), t) for v, t in columns.values()], list(columns))
