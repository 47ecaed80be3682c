"""Every stage of the corpus pipeline, on made-up documents with columns of awkward names."""

import random

import corpus_pipeline
from wattline.llm.jobs import table

ITEM = "which of these twelve plainly written words stands last in this question"


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n))
    clean = [text(60) for _ in range(150)] + [None, "", " \n"]
    toxic = [f"{text(10)}. You vile nasty wretch. {text(10)}" for _ in range(60)]
    copies = [clean[0], clean[1].replace(" ", "  "), clean[2] + " end"]
    leaked = [f"{text(30)} {ITEM} {text(30)}"]
    texts = [*clean, *toxic, *copies, *leaked]
    rows = [(i, t, "en", f"s{i % 4}", len(t or ""), i, i, i, i, i) for i, t in enumerate(texts)]
    columns = ["doc_id", "text", "lang", "source", "n_chars", "score", "times", "odd.name", "n_hit", "text_hash"]
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    first = len(clean)
    labels = [(i, 1, int(first <= i < first + len(toxic))) for i in range(first + len(toxic)) if i % 7]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept, stages = set(range(len(texts))), dict(corpus_pipeline.STAGES)
    docs = table(spark, str(tmp_path), "documents")
    gone = [range(first, first + len(toxic)), range(first + len(toxic), first + len(toxic) + 3), [len(texts) - 1]]
    for stage, dropped in zip(("toxicity", "near duplicates", "benchmark text"), gone):
        docs = stages[stage](spark, docs, str(tmp_path))
        kept -= set(dropped)
        assert docs.columns == columns
        assert {r.doc_id for r in docs.collect()} == kept, stage
    docs = stages["source mix"](spark, docs, str(tmp_path))
    found = docs.collect()
    assert docs.columns == columns and {r.doc_id for r in found} <= kept
    assert all(tuple(r) == rows[r.doc_id] for r in found)
    shards = stages["sharding"](spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in shards) == sorted(r.doc_id for r in found)
    assert len({(r.shard, r.slot) for r in shards}) == len(found)
