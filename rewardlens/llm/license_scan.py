"""License notices in documents, found by the words they share with known notices.

All runs of two and three words of all texts are joined by hash with the runs of the known notices. A hit
says at which word a notice would begin; hits that agree on that lie on one diagonal. Diagonals that lie
close together are one notice with words put in or left out. A hit counts only if its words are the notice's own,
and a notice only if such hits cover enough of it. No row ever holds more of a text than three words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that count only if all their words stand next to each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices that may differ in some words.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is released into the public domain": "public-domain",
    "this is free and unencumbered software released into the public domain": "public-domain",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this software is provided as is without any express or implied warranty": "zlib",
    "under the terms of the gnu affero general public license": "agpl",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this font software is licensed under the sil open font license": "ofl",
    "made available under the terms of the eclipse public license": "epl",
}
# Words that may be put in or left out between neighbouring diagonals; the least share of a notice's runs, and then of its words.
GAP, VOTES, COVER = 3, 0.3, 0.8

SEPARATORS = "".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z lower-cased."""
    spaced = F.trim(F.translate(F.coalesce(text, F.lit("")), UPPER + SEPARATORS, LOWER + " " * len(SEPARATORS)))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " +"))


def runs(first: Column, second: Column, third: Column) -> Column:
    """Hashes of the two-word and the three-word run that begin at a word."""
    return F.array(F.xxhash64(F.lit(2), first, second), F.xxhash64(F.lit(3), first, second, third))


def followed(words: Column) -> Column:
    """Each word with the two after it, which are NULL beyond the end."""
    size = F.greatest(F.size(words), F.lit(1))
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, size).alias("b"), F.slice(words, 3, size).alias("c"))


def known_notices(spark: SparkSession) -> DataFrame:
    """The phrases and notices above: text, label and phrase (whether all words must stand next to each other)."""
    rows = [(text, label, text in PHRASES) for text, label in [*PHRASES.items(), *NOTICES.items()]]
    return spark.createDataFrame(rows, "text string, label string, phrase boolean")


def templates(notices: DataFrame) -> DataFrame:
    """Each run of each notice: run (its hash), notice, label, phrase, size (words), width (words in a run), at (place) and its words."""
    split = notices.select(F.xxhash64("text", "label").alias("notice"), "label", "phrase", words(F.col("text")).alias("words"))
    split = split.withColumn("size", F.size("words")).withColumn("width", F.least("size", F.lit(3))).filter("size > 1")
    placed = split.select("*", F.posexplode(followed(F.col("words"))).alias("at", "own")).drop("words").filter("at <= size - width")
    hashes = runs(F.col("own.a"), F.col("own.b"), F.col("own.c"))
    return placed.withColumn("run", hashes[F.col("width") - 2])


def license_spans(docs: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """Every document with its notices: doc_id, text_key, n_words and spans (label, phrase, start, cover).

    ``start`` is the notice's first word, counted from 0, and ``cover`` the share of its words that are there, in
    runs of three. Rows that are equal in doc_id and text are one document. A NULL or empty text has no words and no
    spans. ``notices`` is a table like :func:`known_notices`, also of whole license texts; those of one word never match.
    """
    # The built-in list is small whatever the documents; a table of one's own is joined as its size allows.
    known = F.broadcast(templates(known_notices(docs.sparkSession))) if notices is None else templates(notices)
    split = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
    placed = split.select("doc_id", "text_key", F.posexplode(followed(F.col("words"))).alias("place", "word"))
    hashed = placed.select("*", F.explode(runs(F.col("word.a"), F.col("word.b"), F.col("word.c"))).alias("run"))
    same = F.expr("word.a = own.a AND word.b = own.b AND (width = 2 OR word.c = own.c)")
    hits = hashed.join(known, "run").filter(same).withColumn("start", F.col("place") - F.col("at"))
    notice = ["doc_id", "text_key", "notice", "label", "phrase", "size", "width"]
    diagonals = hits.groupBy(*notice, "start").agg(F.collect_set("at").alias("at"))
    in_notice = Window.partitionBy("doc_id", "text_key", "notice").orderBy("start")
    fresh = F.col("phrase") | (F.col("start") - F.lag("start", 1, -(10**9)).over(in_notice) > GAP)
    merged = diagonals.withColumn("fresh", fresh.cast("int")).withColumn("group", F.sum("fresh").over(in_notice)).withColumn("at", F.explode("at"))
    there = F.expr("size(array_distinct(flatten(transform(at, i -> sequence(i, i + width - 1)))))")
    spans = (
        merged.groupBy(*notice, "group")
        .agg(F.min("start").alias("start"), F.collect_set("at").alias("at"))
        .withColumns({"votes": F.size("at") / (F.col("size") - F.col("width") + 1), "cover": there / F.col("size")})
        .filter((F.col("votes") >= VOTES) & (F.col("cover") >= F.when(F.col("phrase"), 1.0).otherwise(COVER)))
    )
    found = spans.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("label", "phrase", F.greatest("start", F.lit(0)).alias("start"), "cover")).alias("spans"))
    every = split.select("doc_id", "text_key", F.size("words").alias("n_words")).distinct()
    return every.alias("d").join(found.alias("f"), F.expr("d.doc_id <=> f.doc_id AND d.text_key = f.text_key"), "left").select("d.doc_id", "d.text_key", "n_words", F.coalesce("spans", F.array()).alias("spans"))


def license_labels(docs: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """For each document: n_words, its exact phrases (n_base, first_word, last_word, base_labels), all labels, and a score.

    The score is the best cover of any notice, 0 without one. Labels are distinct, sorted and joined by commas.
    A NULL or empty text has no words and no labels, and repeated rows give one row.
    """
    base = F.filter("spans", lambda span: span["phrase"])
    starts = F.transform(base, lambda span: span["start"].cast("long"))

    def label(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")

    return license_spans(docs, notices).select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        label(base).alias("base_labels"),
        label(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda span: span["cover"])), F.lit(0.0)).alias("score"),
    )
