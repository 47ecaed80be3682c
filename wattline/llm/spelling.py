"""Spelling variants: words one edit apart, found by pivotal bigrams.

All bigrams have one order, rarest first.  A word's prefix is its three rarest bigrams, and
its pivots are two of them that do not overlap.  One edit lies right of the first pivot or left
of the second, and leaves that pivot and the letters on its other side whole.  So of two words
one edit apart, a pivot of the one whose prefix ends earlier in the order stands in the prefix of
the other, moved by one place at most.  Only words that meet so are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wattline.llm.staging import staged

RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX = 3  # a letter's edit breaks two bigrams at most
BESIDE = 8  # letters beside a bigram that are compared at once
RARER = 4  # times that a letter beside a bigram makes it rarer, roughly


def count_words(texts: DataFrame, run: str = RUN, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and its occurrences ``n`` over the column ``text``, with A-Z in lower case.

    Words are the longest matches of ``run`` with ``shortest`` letters or more.  Those with fewer
    than ``least`` occurrences are left out.  Null and empty texts have no words.
    """
    runs = texts.select(F.explode(F.regexp_extract_all("text", F.lit(run), F.lit(0))).alias("run")).where(F.length("run") >= shortest)
    counted = runs.groupBy("run").agg(F.count("*").alias("n"))
    return counted.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def group_variants(words: DataFrame, times: float = 2) -> DataFrame:
    """Find for every word the more frequent word that it is a variant of.

    ``words`` has distinct ``word`` of four letters or more, and ``n``.  Words are near if one
    inserted, deleted or replaced letter turns one into the other.  A word's ``form`` is its near
    word of largest ``n``, the first in code-point order of equals, if that is at least ``times``
    (above 1) its own; else null.  ``root`` follows forms to the last one and is the word itself if it has
    none.  ``n_near`` counts near words and ``form_n`` is the form's ``n``.
    """
    words = staged(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    wins = -F.col("best.rank") >= times * F.col("n")
    formed = staged(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(wins, F.col("best.other")).alias("form"), F.when(wins, -F.col("best.rank")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of near words: ``word``, ``other`` and ``other_n``."""
    signed = staged(_signatures(words), "word-signatures")
    before, after = _beside(F.col("word"), F.col("place"))
    changes = F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("change")  # of the length
    pivots = (
        signed.select("word", "n", "last", F.posexplode("pivots").alias("side", "pivot"))
        .select("word", "n", "last", "side", "pivot.*", changes)
        .select(
            "word", "n", "last", "id", (F.col("place") + F.col("side") * F.col("change")).alias("at"),
            (F.length("word") + F.col("change")).alias("size"), F.when(F.col("side") == 0, before).otherwise(after).alias("beside"),
        )
    )
    prefixes = (
        signed.select("word", "n", "last", F.inline("prefix"))
        .select("word", "n", "last", "id", F.col("place").alias("at"), F.length("word").alias("size"), F.explode(F.array(before, after)).alias("beside"))
        .withColumnsRenamed({"word": "other", "n": "other_n", "last": "other_last"})
    )
    met = pivots.join(prefixes, ["id", "at", "size", "beside"]).where((F.col("last") <= F.col("other_last")) & (F.levenshtein("word", "other", 1) == 1))
    found = met.select("word", "n", "other", "other_n")
    turned = F.inline(F.array(F.struct("word", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return found.select(turned).distinct()


def _beside(word: Column, place: Column) -> tuple[Column, Column]:
    """The letters before and after the bigram at ``place``, marked by side."""
    before = F.substring(word, F.greatest(place + 1 - BESIDE, F.lit(1)), F.least(place, F.lit(BESIDE)))
    return F.concat(F.lit("<"), before), F.concat(F.lit(">"), F.substring(word, place + 3, F.lit(BESIDE)))


def _signatures(words: DataFrame) -> DataFrame:
    """Prefix and pivots of each word, and where its prefix ends in the order of bigrams."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))
    # At most the square of the alphabet, so the counts fit every task.
    counts = words.select(F.explode(pairs).alias("gram")).groupBy("gram").agg(F.count("*").alias("n")).orderBy("n", "gram").collect()
    order = words.sparkSession.sparkContext.broadcast({r.gram: (i, r.n) for i, r in enumerate(counts)})

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = order.value
        for batch in batches:
            signed = [signature(w, known) for w in batch["word"].to_pylist()]
            new = [pa.array([s[i] for s in signed], t) for i, t in enumerate((grams, grams, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], *new], ["word", "n", "prefix", "pivots", "last"])

    grams = pa.list_(pa.struct([("id", pa.int32()), ("place", pa.int32())]))
    sql = "array<struct<id: int, place: int>>"
    return words.select("word", F.col("n").cast("long")).mapInArrow(sign, f"word string, n long, prefix {sql}, pivots {sql}, last int")


def signature(word: str, known: dict[str, tuple[int, int]]) -> tuple[list[dict], list[dict], int]:
    """Prefix, pivots and the prefix's last bigram; ``known`` has each bigram's rank and count.

    The prefix takes in every place of its last bigram.  Of all disjoint pairs in it, the pivots
    are the pair that the fewest words are likely to hold with the same letters before the first
    and after the second.  From left to right, each bigram is paired with the best first one
    that ends before it.
    """
    found = [(known[word[i : i + 2]], i) for i in range(len(word) - 1)]
    last = sorted(found)[:PREFIX][-1][0][0]
    prefix = [(rank, n, place) for (rank, n), place in found if rank <= last]
    best, first, waiting = (inf,), (inf,), []
    for rank, n, place in prefix:
        while waiting and waiting[0][2] <= place - 2:
            first = min(first, waiting.pop(0))
        if first[0] < inf:
            second = (n / RARER ** min(len(word) - 2 - place, BESIDE), rank, place)
            best = min(best, (first[0] + second[0], first, second))
        waiting.append((n / RARER ** min(place, BESIDE), rank, place))
    entries = [{"id": rank, "place": place} for rank, _, place in prefix]
    return entries, [{"id": rank, "place": place} for _, rank, place in best[1:]], last


def _roots(steps: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` to its end; every round doubles the way covered."""
    roots = staged(steps, "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots
