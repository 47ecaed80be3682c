"""A tamper-evident manifest of a dataset: a hash tree over the documents of every source.

Every ``WIDTH`` consecutive digests are hashed into one of the level above, until one is left.
The tree is built in aligned blocks of ``BLOCK`` digests.  A block keeps each of its levels as
one string of hexadecimal digests, in which a node's place tells where its parent and its
siblings stand.  The digests that blocks end in are blocked again, so that no task ever holds
more than one block, however many documents a source has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from wattline.llm.staging import staged
from wattline.operators.ranking import with_ranks

WIDTH = 3
LEVELS = 5
BLOCK = WIDTH**LEVELS
HEX = 64  # characters of a digest
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each written as its UTF-8 length, a colon and its text; ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from leaf to root and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def manifest(documents: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Digest, roots and inclusion proof of every document.

    A copy of the document is genuine if ``fold(leaf_digest(<its fields>), proof)`` is the root.
    """
    return prove(documents.select("doc_id", "source", leaf_digest(*(F.col(f"`{f}`") for f in fields)).alias("leaf")))


def prove(leaves: DataFrame) -> DataFrame:
    """Add ``subroot`` (of the source), ``root`` (of all sources) and ``proof`` to every leaf.

    ``leaves`` has ``source``, ``doc_id`` and ``leaf``; other columns stay.  A source's leaves
    stand in order of ``doc_id``, null first, and repeated ids in order of their digests.
    Sources stand in order of their names, null first.  A proof has a pair for each level: the
    digests before and after the node in its run, each as one string, empty if there are none.
    An empty table gives an empty result.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = leaves.select(F.col("source").alias("tree"), F.col("doc_id").alias("place"), F.col("leaf").alias("digest"), F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"))
    proven = _proven(with_ranks(staged(rows, "leaves"), "tree", ["place", "digest"]), _proven_sources)
    return proven.select("row.*", "subroot", "root", "proof")


def _proven_sources(subroots: DataFrame) -> DataFrame:
    """Proofs of the sources' own roots in the tree over all sources."""
    named = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), "digest", F.struct("tree", "rank", F.col("digest").alias("subroot")).alias("row"))
    nodes = with_ranks(staged(named, "subroots"), "tree", ["place"])
    top = _proven(nodes, lambda roots: roots.select("tree", "rank", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof")))
    return top.select("row.*", "root", "proof")


def _proven(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Prove nodes (``tree``, ``rank``, ``size`` of the tree, ``digest``, ``row``) up to the overall root.

    ``above`` gets every tree's root (``tree``, ``rank`` 0, ``digest``) and returns ``tree``,
    ``rank``, ``subroot``, ``root`` and the ``proof`` of what lies above it.
    """
    member = F.struct("rank", "digest", "row")
    blocks = staged(
        nodes.groupBy("tree", F.floor(F.col("rank") / BLOCK).alias("block"), "size").agg(F.sort_array(F.collect_list(member)).alias("members")),
        "tree-blocks",
    )
    levelled = blocks.withColumn("level0", F.array_join("members.digest", ""))
    for level in range(LEVELS):
        levelled = levelled.withColumn(f"level{level + 1}", F.when(F.col("size") > WIDTH**level, _parents(F.col(f"level{level}"))))
    top = F.coalesce(*(f"level{level}" for level in range(LEVELS, -1, -1)))
    ends = levelled.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), top.alias("digest"), F.lit(None).cast("string").alias("row"))
    if (blocks.agg(F.max("size")).first()[0] or 0) > BLOCK:
        ends = _proven(ends, above)
    else:
        ends = above(ends)
    upper = ends.select(F.col("tree").alias("of_tree"), F.col("rank").alias("of_block"), "subroot", "root", F.col("proof").alias("upper"))

    def steps(member: Column, place: Column) -> Column:
        found = [F.when(F.col(f"level{i + 1}").isNotNull(), _siblings(F.col(f"level{i}"), F.floor(place / WIDTH**i).cast("int"))) for i in range(LEVELS)]
        return F.struct(member["rank"].alias("rank"), member["row"].alias("row"), F.filter(F.array(*found), lambda s: s.isNotNull()).alias("own"))

    same = F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("block") == F.col("of_block"))
    return (
        levelled.join(upper, same)
        .select("tree", "subroot", "root", "upper", F.explode(F.transform("members", steps)).alias("m"))
        .select("tree", "m.rank", "m.row", "subroot", "root", F.concat("m.own", "upper").alias("proof"))
    )


def _parents(level: Column) -> Column:
    """The level above: a digest for every ``WIDTH`` digests, the last run may be shorter."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (HEX * WIDTH)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * HEX * WIDTH + 1, F.lit(HEX * WIDTH)), 256)), "")


def _siblings(level: Column, place: Column) -> Column:
    """What stands before and after the digest at ``place`` in its run."""
    nth = F.pmod(place, F.lit(WIDTH))
    return F.struct(
        F.substring(level, (place - nth) * HEX + 1, nth * HEX).alias("before"),
        F.substring(level, (place + 1) * HEX + 1, (WIDTH - 1 - nth) * HEX).alias("after"),
    )
