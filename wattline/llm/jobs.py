"""Jobs over the text tables in a folder: ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each job takes (spark, folder), applies one operator to the whole table and returns its
result with the columns that downstream reports read.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattline.llm import decontamination, exact_duplicates, jaccard_join, lattice, licenses, main_text, quality_rules, repeats, sharding, source_mix, toxicity
from wattline.llm.staging import held_out, staged


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the documents is held out from training."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held_out("doc_id", 5))
    weights = toxicity.fit_from_labels(documents, labels)
    return toxicity.score_toxicity(documents, weights).select(
        "doc_id", held_out("doc_id", 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 16 shards of nearly equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shard_rows(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share three quarters of their five-word runs."""
    return jaccard_join.similar_groups(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 400 bytes that occur elsewhere, and describe what is left."""
    return repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text")).drop("kept")


def certified_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count faults in every document and tell which documents the proven rules keep."""
    documents = table(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = staged(quality_rules.measure_texts(documents).drop("text"), "text-measures")
    cutoffs = quality_rules.certified_cutoffs(measured, table(spark, folder, "labels"), "lang")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_rules.apply_rules(measured, cutoffs, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by",
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """List the licenses that every document names or contains."""
    documents = table(spark, folder, "documents").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    place = F.when(F.col("whole"), F.col("first_word")).cast("long")
    found = (
        licenses.license_spans(documents, "row_key")
        .groupBy("row_key")
        .agg(
            F.count(place).alias("n_base"),
            F.min(place).alias("first_word"),
            F.max(place).alias("last_word"),
            F.array_join(F.sort_array(F.collect_set(F.when(F.col("whole"), F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
            F.max("share").alias("score"),
        )
    )
    rows = documents.select("doc_id", "row_key", F.size(licenses.plain_words(F.col("text"))).cast("long").alias("n_words"))
    return rows.join(found, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Tell how many words of every document a mix of the sources by weight takes."""
    mix = source_mix.mix_sources(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def text_likelihoods(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Score every text by a subword model learnt from nine tenths of the documents.

    ``vocabulary`` is a sentencepiece model file, by default ``piece_bpe_32k.model`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    if not (vocabulary or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("name a sentencepiece model in the parameter vocabulary, or its folder in TOKENIZER_DIR")
    model = Path(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()
    documents = table(spark, folder, "documents").select("doc_id", held_out("doc_id", 10).alias("held_out"), "text")
    learning = documents.withColumn("training", ~F.col("held_out"))
    return lattice.score_texts(learning, "training", model).drop("training")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = main_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of ten words or more that documents share with benchmark items."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(documents, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tell which document stays of those that are equal but for white space."""
    return exact_duplicates.mark_duplicates(table(spark, folder, "documents"))
