"""The hash tree against one built node by node in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wattline.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def build(nodes):
    """Root of a list of digests, and the siblings of each, level by level."""
    siblings, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for m in members[i]:
                    siblings[m] += [nodes[j] for j in run if j != i]
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 244, "b": 729, "é": 1, "z": 3, "": 4, "ab": 250}, {f"s{i:03}": 1 + i % 2 for i in range(250)}])
def test_roots_and_proofs_equal_plain_python(spark, sizes):
    rows = [(i * 7 + len(str(s)) * 10_000 + k * 100_000, f"text {i}\n" if i % 5 else None, s, "en", i) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int").repartition(5)
    trees = {s: sorted((r[0], leaf(r[0], r[2], r[3], r[4], r[1])) for r in rows if r[2] == s) for s in sizes}
    built = {s: build([d for _, d in tree]) for s, tree in trees.items()}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    root, above = build([built[s][0] for s in order])
    expected = {
        i: (d, built[s][0], root, digest(*built[s][1][place], *above[order.index(s)]))
        for s, tree in trees.items()
        for place, (i, d) in enumerate(tree)
    }
    proven = merkle.manifest(documents)
    found = proven.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")), merkle.fold(F.col("leaf"), F.col("proof")), merkle.fold(F.lit("0" * 64), F.col("proof"))).collect()
    assert {r[0]: tuple(r[1:5]) for r in found} == expected
    assert len(found) == len(rows)
    assert all(r[5] == root and (r[6] != root or len(rows) == 1) for r in found)


def test_null_and_repeated_ids_and_further_columns_are_kept(spark):
    rows = [(None, None, "a", 1), (None, "a", "b", 2), (3, "a", "c", 3), (3, "a", "c", 4), (3, "a", "d", 5)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, rank int")
    leaves = leaves.withColumn("leaf", F.sha2("leaf", 256)).withColumn("odd.name", F.lit(1)).withColumn("proof", F.lit(1))
    found = merkle.prove(leaves)
    assert found.columns == ["doc_id", "source", "leaf", "rank", "odd.name", "subroot", "root", "proof"]
    rows = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4, 5] and all(r.folded == r.root for r in rows)


def test_empty_table_gives_no_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], "doc_id long, text string, source string, lang string, n_chars int")).count() == 0
