"""Passages that are common within one batch of documents and across many."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from wattline.llm import repeats
from wattline.llm.repeats import remove_repeats


@pytest.mark.parametrize("partitions", [1, 9])
def test_common_and_shifted_passages_equal_all_windows(spark, partitions):
    # Made-up texts: copies, parts of a common passage, edited copies, and text that repeats itself.
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    common, period = text(150), text(37)
    texts = [text(rng.randint(0, 90)) + common[rng.randint(0, 60) : rng.randint(90, 150)] + text(rng.randint(0, 90)) for _ in range(60)]
    texts += [common] * 12 + [common[:70] + "X" + common[71:]] * 2 + [period * 5, text(400), None, ""]
    rows = [(i % 70, t) for i, t in enumerate(texts)] + [(100, common), (100, common), (101, texts[-3]), (102, "only once" * 3)]
    encoded = [(i, (t or "").encode()) for i, t in rows]
    times = Counter(t[i : i + 50] for _, t in encoded for i in range(len(t) - 49))
    expected = []
    for key, whole in encoded:
        removed = {b for i in range(len(whole) - 49) if times[whole[i : i + 50]] > 1 for b in range(i, i + 50)}
        spans = sum(b - 1 not in removed for b in removed)
        kept = bytes(c for b, c in enumerate(whole) if b not in removed)
        expected.append((key, len(whole), len(removed), spans, sha256(kept).hexdigest()))
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    found = remove_repeats(documents, 50).drop("kept").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_texts_that_share_nothing_are_not_moved(spark, monkeypatch):
    moved, likely_among = [], repeats.likely_among
    monkeypatch.setattr(repeats, "likely_among", lambda *a: moved.append(likely_among(*a)) or moved[-1])
    # Made-up texts: 200 that share nothing, and two with a common end.
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    end = text(80)
    documents = spark.createDataFrame([(i, text(120) + end * (i < 2)) for i in range(202)], "doc_id long, text string")
    found = remove_repeats(documents, 50).where("n_removed > 0").collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(0, 80), (1, 80)]
    assert 2 <= moved[0].count() < 10
