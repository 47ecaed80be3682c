"""Toxic documents and the sentences that make them toxic, learnt from document labels only.

This is multiple-instance learning: a document is a bag of sentences.  A linear model over
words gives each sentence a probability, and noisy-or combines them: a document is clean only
if every sentence is.  Gradients of the documents' likelihood reach the sentences through that
formula, so no sentence has to be labelled.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattline.llm.text_columns import add_from_text
from wattline.llm.words import PLAIN

#: Lower-cases A-Z and turns punctuation into spaces, but for the marks that end sentences.
WORDS = bytes(b if chr(b) in ".!?\n" else c for b, c in enumerate(PLAIN))
SENTENCE_END = re.compile(rb"[.!?\n]+")
STEM_BYTES = 5
STEM = b" "


class Weights(dict):
    """Weight of each word: its own and that of its first bytes.  Words seen are remembered."""

    def __init__(self, words: dict[bytes, float], stems: dict[bytes, float], bias: float, remembered: int = 500_000):
        super().__init__()
        self.words, self.stems, self.bias, self.remembered = words, stems, bias, remembered

    def __missing__(self, word: bytes) -> float:
        weight = self.words.get(word, 0.0) + self.stems.get(word[:STEM_BYTES], 0.0)
        if len(self) < self.remembered:
            self[word] = weight
        return weight

    def __reduce__(self):
        return Weights, (self.words, self.stems, self.bias, self.remembered)


def fit(labelled: list[tuple[str, int]], features: int = 1000, steps: int = 300, rate: float = 0.1, decay: float = 1e-5) -> Weights:
    """Fit the model to (text, 0 or 1) pairs by full-batch gradient steps (Adam).

    Only the ``features`` words and stems that tell toxic from clean texts best take part.
    Without any positive text the result gives every sentence the same small probability.
    """
    bags = [_sentences(t.encode()) for t, _ in labelled]
    toxic = np.array([bool(y) for _, y in labelled])
    number = {f: i for i, f in enumerate(_telling(bags, toxic, features))}
    document = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    rows = [[number[f] for f in _features(s) if f in number] for bag in bags for s in bag]
    sentence = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.fromiter((i for r in rows for i in r), np.int64, len(sentence))
    values = np.zeros(len(number) + 1)
    values[-1] = -5.0
    if toxic.any():
        slow, fast = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1):
            z = values[-1] + np.bincount(sentence, values[feature], len(rows))
            clean = np.exp(-np.bincount(document, np.logaddexp(0, z), len(bags)))
            pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-9), 1.0)[document] / (1 + np.exp(-z))
            gradient = np.append(np.bincount(feature, pull[sentence], len(number)), pull.sum()) / len(bags)
            gradient[:-1] += decay * values[:-1]
            slow += 0.1 * (gradient - slow)
            fast += 0.01 * (gradient**2 - fast)
            values -= rate * (slow / (1 - 0.9**step)) / (np.sqrt(fast / (1 - 0.99**step)) + 1e-8)
    words = {f: float(values[i]) for f, i in number.items() if not f.startswith(STEM)}
    stems = {f[1:]: float(values[i]) for f, i in number.items() if f.startswith(STEM)}
    return Weights(words, stems, float(values[-1]))


def fit_from_labels(documents: DataFrame, labels: DataFrame, max_documents: int = 5000) -> Weights:
    """Fit to a bounded sample of the labelled documents.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic``.  About
    ``max_documents`` labels are drawn by a hash of their id, all of them if there are fewer.
    Rows without id, text or label are not used.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_documents / max(known.count(), max_documents)
    drawn = known.where(F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 33) < int(share * 2**31))
    rows = documents.join(F.broadcast(drawn), "doc_id").where("text is not null").select("text", "toxic", "doc_id")
    return fit([(t, y) for t, y, _ in sorted(rows.collect(), key=lambda r: (r[2], r[0]))])


def score_toxicity(documents: DataFrame, weights: Weights) -> DataFrame:
    """Add ``score`` (0 to 1) and ``offending`` to every document.

    ``offending`` lists the sentences whose own probability is 0.5 or more, as start and end
    character positions with that probability.  An empty or null text counts as one empty
    sentence.  Input columns with those names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    added = {"score": ("double", pa.float64()), "offending": ("array<struct<start:long,end:long,score:double>>", kind)}

    def start():
        model = shared.value
        return lambda text: _score(text, model)

    return add_from_text(documents, "text", added, start)


def _sentences(text: bytes) -> list[bytes]:
    return SENTENCE_END.split(text.translate(WORDS))


def _telling(bags: list[list[bytes]], toxic: np.ndarray, most: int) -> list[bytes]:
    """Features of three texts or more by how surely their share differs between the classes."""
    found = {y: Counter() for y in (False, True)}
    for bag, y in zip(bags, toxic.tolist()):
        found[y].update(_features(b" ".join(bag)))
    share = toxic.mean() if len(toxic) else 0.0
    surprise = {}
    for f in found[True] | found[False]:
        n = found[True][f] + found[False][f]
        if n >= 3:
            surprise[f] = abs(found[True][f] - n * share) / (n * share * (1 - share) + 1) ** 0.5
    return sorted(surprise, key=lambda f: (-surprise[f], f))[:most]


def _features(sentence: bytes) -> set[bytes]:
    """Words, and their first bytes behind a space."""
    words = set(sentence.split())
    return words | {STEM + w[:STEM_BYTES] for w in words}


def _score(text: bytes, model: Weights) -> tuple[float, list[dict]]:
    sentences = _sentences(text)
    z = np.array([sum(map(model.__getitem__, set(s.split()))) for s in sentences]) + model.bias
    score = -np.expm1(-np.logaddexp(0, z).sum())
    if z.max() < 0:
        return score, []
    starts = [0, *(m.end() for m in SENTENCE_END.finditer(text))]
    spans = []
    for i in np.flatnonzero(z >= 0):
        start = len(text[: starts[i]].decode(errors="replace"))
        length = len(sentences[i].decode(errors="replace"))
        spans.append({"start": start, "end": start + length, "score": 1 / (1 + np.exp(-z[i]))})
    return score, spans
