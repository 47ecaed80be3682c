"""Quality rules whose cutoffs are proven to reject few good documents.

Each rule rejects documents in which one measure exceeds a cutoff.  A labelled holdout gives
the cutoffs: for every stratum, cutoffs are tested from lenient to strict with the exact
binomial tail, and only those proven to reject a limited share of good documents may be used.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from math import exp, lgamma, log, log1p

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattline.llm.text_columns import add_from_text

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")

#: Measures in parts per thousand: numerator and denominator.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
}


def measure_texts(documents: DataFrame) -> DataFrame:
    """Add the counts that the rules use to every document; a null text has none.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_capitals`` (A to Z), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier one) and ``n_repeat_words`` (words in runs of three that occur twice or more in the
    text).  Input columns with those names are replaced.
    """
    return add_from_text(documents, "text", {c: ("long", pa.int64()) for c in COUNTS}, lambda: _counts)


def _counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(joined.decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(text) - len(text.translate(None, CAPITALS)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeat_words(words),
    )


def _repeat_words(words: list[bytes]) -> int:
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    covered, end = 0, 0
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def rule_value(rule: str):
    """The measure of a rule, in whole parts per thousand from 0 to 1000."""
    part, whole = RULES[rule]
    return F.least(F.lit(1000), F.coalesce(F.floor(1000 * F.col(part) / F.nullif(F.col(whole), F.lit(0))), F.lit(0))).cast("int")


def certified_cutoffs(
    measured: DataFrame, labels: DataFrame, stratum: str, risk: float = 0.02, doubt: float = 0.05
) -> dict[tuple[str | None, str], int]:
    """Find a cutoff for every (stratum, rule) that the holdout supports.

    ``measured`` comes from :func:`measure_texts` and has ``doc_id``; ``labels`` has ``doc_id``
    and ``quality`` (1 good, 0 bad).  With probability ``1 - doubt``, the rules together reject
    at most the share ``risk`` of the good documents in every stratum.  The doubt is divided
    among all strata and rules (Bonferroni).  Within one of them, cutoffs are tested in a fixed
    order until one fails, which needs no further correction.  Of the proven cutoffs, the one
    that tells bad from good best is taken.  Strata with too few labels, or rules that catch
    nothing, get no cutoff, so they reject nothing.

    Only counts for each stratum, rule and value from 0 to 1000 pass through the driver.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("_quality"))
    values = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), rule_value(r).alias("value")) for r in RULES)))
    counts = (
        measured.join(known, "doc_id")
        .select(F.col(stratum).alias("stratum"), "_quality", values.alias("v"))
        .groupBy("stratum", "v.rule", "v.value")
        .agg(F.sum("_quality").alias("good"), F.sum(1 - F.col("_quality")).alias("bad"))
        .collect()
    )
    by_test = defaultdict(list)
    for name, rule, value, good, bad in counts:
        by_test[name, rule].append((value, good, bad))
    cutoffs = {}
    for test, rows in by_test.items():
        cutoff = _best_cutoff(sorted(rows), risk / len(RULES), doubt / len(by_test))
        if cutoff is not None:
            cutoffs[test] = cutoff
    return cutoffs


def _best_cutoff(rows: list[tuple[int, int, int]], risk: float, doubt: float) -> int | None:
    """The best proven cutoff over (value, good, bad) rows in ascending order of value."""
    all_good, all_bad = sum(r[1] for r in rows), sum(r[2] for r in rows)
    good = bad = 0
    best, gain = None, 0.0
    for (value, _, _), (_, more_good, more_bad) in zip(reversed(rows[:-1]), reversed(rows)):
        good, bad = good + more_good, bad + more_bad
        if binomial_tail(good, all_good, risk) > doubt:
            break
        now = bad / max(all_bad, 1) - 10 * good / max(all_good, 1)
        if now > gain:
            best, gain = value, now
    return best


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of ``k`` or fewer successes in ``n`` trials."""
    if k >= n:
        return 1.0
    terms = (lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p) for i in range(k + 1))
    return min(1.0, sum(map(exp, terms)))


def apply_rules(measured: DataFrame, cutoffs: dict[tuple[str | None, str], int], stratum: str) -> DataFrame:
    """Add ``rejected_by``: the sorted names of the rules that reject each document."""
    checks = []
    for rule in sorted(RULES):
        broken = F.lit(False)
        for (name, r), cutoff in sorted(cutoffs.items(), key=str):
            if r == rule:
                broken = broken | (F.col(stratum).eqNullSafe(F.lit(name)) & (rule_value(rule) > cutoff))
        checks.append(F.when(broken, F.lit(rule)))
    return measured.withColumn("rejected_by", F.array_compact(F.array(*checks)))
