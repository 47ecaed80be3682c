"""Equal documents against a plain-Python grouping, also where digests collide."""

import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wattline.llm.exact_duplicates import mark_duplicates, md5_bytes

TEXTS = ["a b", "ab", " a\tb\n", "a b", None, "", " \r\n", "ba", "x" * 90_000, "x" * 45_000 + "\f" + "x" * 45_000, "é", "é", *["hot copy"] * 40, "AB"]


def expected(rows):
    """Per row: id that stays, size of the group, digest."""
    plain = [re.sub(r"[\x20\x09-\x0D]+", "", t or "") for _, t in rows]
    groups = {}
    for (doc_id, text), p in zip(rows, plain):
        groups.setdefault(p, []).append((-len(text or ""), doc_id is None, doc_id))
    return sorted((repr(i), repr(min(groups[p])[2]), len(groups[p]), sha256(p.encode()).hexdigest()) for (i, _), p in zip(rows, plain))


@pytest.mark.parametrize("digest", [md5_bytes, lambda text: F.length(text) % 3], ids=["md5", "colliding"])
def test_groups_equal_plain_python(spark, digest):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "a b"), (1, "ab"), (1, "ab"), (None, None)]
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, key int, `odd.name` string").repartition(3)
    found = mark_duplicates(documents, digest=digest).collect()
    assert sorted((repr(r.doc_id), repr(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected(rows)
    kept = [r for r in found if r.kept]
    assert all(r.doc_id == r.keep_id for r in kept)
    assert len(kept) == len({r.text_sha256 for r in kept}) == len({r.text_sha256 for r in found})


def test_empty_table_gives_no_rows(spark):
    assert mark_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
