"""License texts and phrases in documents, found by diagonal voting.

Every pair of neighbouring words in a document is joined to its positions in the templates.
Matches of one occurrence share the difference of the two positions, their diagonal, so
counting matches by diagonal finds occurrences without comparing texts.  Inserted or missing
words shift the diagonal a little; neighbouring diagonals are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that count only where all their words stand consecutively.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

#: Longer notices, of which a part may be changed or missing.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc", "licensed under CC BY"),
    ("cc", "licensed under a Creative Commons Attribution"),
)

SLACK = 3


def plain_words(text: Column) -> Column:
    """Lower-case words of letters, digits and non-ASCII characters, in order; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def word_pairs(words: Column) -> Column:
    """A hash of each word and the next one."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))


def template_pairs(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """The word pairs of all templates with their positions, a few hundred rows."""
    rows = [(i, label, text, i < len(phrases)) for i, (label, text) in enumerate((*phrases, *notices))]
    names = ("template", "label", "text", "whole")
    templates = spark.range(1).select(F.inline(F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, r))) for r in rows))))
    words = templates.withColumn("words", plain_words(F.col("text")))
    return words.select(
        "template", "label", "whole", (F.size("words") - 1).alias("pairs"), F.posexplode(word_pairs(F.col("words"))).alias("at", "pair")
    ).where("at < pairs")


def license_spans(documents: DataFrame, key: str, min_share: float = 0.6, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Find license phrases and notices in the ``text`` of documents.

    Returns a row for each occurrence: ``key``, ``label``, ``whole`` (a phrase of which every
    word matched), ``first_word`` and ``last_word`` (positions counted from 0) and ``share``
    (matched word pairs of the template).  Notices count from ``min_share`` on.  Null and empty
    texts have none.  Documents with equal ``key`` and text are reported once.

    Only Spark's own functions are used.  The templates are a fixed list, so they are broadcast.
    """
    templates = F.broadcast(template_pairs(documents.sparkSession, phrases, notices))
    matches = (
        documents.select(F.col(key).alias("key"), plain_words(F.col("text")).alias("words"))
        .select("key", F.posexplode(word_pairs(F.col("words"))).alias("word", "pair"))
        .join(templates, "pair")
        .select("key", "template", "label", "whole", "pairs", "at", "word", (F.col("word") - F.col("at")).alias("diagonal"))
    )
    votes = matches.groupBy("key", "template", "label", "whole", "pairs", "diagonal").agg(
        F.collect_set("at").alias("ats"), F.min("word").alias("first_word"), (F.max("word") + 1).alias("last_word")
    )
    line = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.col("whole") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(line) > SLACK, F.lit(True))
    merged = (
        votes.withColumn("_new", apart.cast("int"))
        .withColumn("_span", F.sum("_new").over(line))
        .groupBy("key", "template", "label", "whole", "pairs", "_span")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("found"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
    )
    # A true occurrence is about as long as its template; scattered matches are not.
    return (
        merged.withColumn("share", F.col("found") / F.col("pairs"))
        .where(F.when(F.col("whole"), F.col("found") == F.col("pairs")).otherwise(F.col("share") >= min_share))
        .where(F.col("last_word") - F.col("first_word") <= F.col("pairs") + 2 * SLACK)
        .select(F.col("key").alias(key), "label", "whole", "first_word", "last_word", "share")
    )
