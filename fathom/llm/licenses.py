"""Licence phrases and notices in texts, found by diagonal voting.

Every run of two words of a text is looked up among the runs of the templates.  A hit votes for
the diagonal on which the text's position minus the template's lies: an unchanged copy puts all
its votes on one diagonal, and a copy with inserted or missing words spreads them over neighbouring
ones.  A phrase must fill one diagonal.  For a notice, neighbouring diagonals are merged, and the
span is then checked against the notice: the share of its places met in order is the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.common import small_table, text, word_grams
from fathom.sources.tables import read_table

# Phrases that name a licence, with the label each gives.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Opening sentences of common licence notices, with the label each gives.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "licensed under cc by": "cc-by",
    "this work is licensed under a creative commons attribution": "cc-by",
}

_RUN = 2
# Words by which neighbouring diagonals of one notice may lie apart.
DRIFT = 8
# Share of a notice's runs that a text must have; of a notice with fewer runs than SHORT also the last
# one, which names the licence.
COVERAGE, SHORT = 0.6, 10
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(column):
    """Lower-cased words: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(column), _SEPARATORS), "")


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = [(i, t, label, kind) for i, (t, label, kind) in enumerate(
        [(t, label, True) for t, label in phrases.items()] + [(t, label, False) for t, label in notices.items()])]
    table = small_table(spark, rows, "template int, words string, label string, phrase boolean")
    table = table.select("template", "label", "phrase", F.split("words", " ").alias("words"))
    return word_grams(table.withColumn("runs", F.greatest(F.size("words") - 1, F.lit(1))), "words", _RUN,
                      "template", "label", "phrase", "runs").withColumnRenamed("at", "place")


def _met_in_order(hits: Column, runs: Column) -> Column:
    """The most template places that ``hits`` (at, place) meet with both numbers rising."""
    # longest[p]: places met by the best way that ends at place p; of hits at one word the last place
    # comes first, so that a word counts once
    ordered = F.array_sort(F.transform(hits, lambda h: F.struct(h["at"].alias("at"), (-h["place"]).alias("back"))))

    def extend(longest: Column, hit: Column) -> Column:
        before = F.coalesce(F.array_max(F.slice(longest, F.lit(1), -hit["back"])), F.lit(0))
        return F.transform(longest, lambda n, p: F.when(p == -hit["back"], F.greatest(n, before + 1)).otherwise(n))

    return F.array_max(F.aggregate(ordered, F.array_repeat(F.lit(0), runs), extend))


def license_places(docs: DataFrame, phrases: dict[str, str] | None = None,
                   notices: dict[str, str] | None = None) -> DataFrame:
    """(row, label, phrase, start, score) of each phrase and each notice found in ``docs`` (row, words).

    ``start`` is the word at which the template would begin.  Phrases have two words at least.
    """
    spark = docs.sparkSession
    templates = _templates(spark, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    votes = (word_grams(docs, "words", _RUN, "row").join(F.broadcast(templates), "gram")  # a fixed list
             .groupBy("row", "template", (F.col("at") - F.col("place")).alias("start"))
             .agg(F.collect_set(F.struct("at", "place")).alias("hits"), F.first("label").alias("label"), F.first("phrase").alias("phrase"),
                  F.first("runs").alias("runs")).withColumn("votes", F.size("hits")))
    whole = votes.filter(F.col("phrase") & (F.col("votes") == F.col("runs")))
    # merge diagonals that follow each other within DRIFT words; stray votes of common word pairs
    # are too few to matter
    order = Window.partitionBy("row", "template").orderBy("start")
    partial = (votes.filter(~F.col("phrase") & (F.col("votes") > F.col("runs") / (2 * DRIFT)))
               .withColumn("new", F.coalesce((F.col("start") - F.lag("start").over(order) > DRIFT).cast("int"), F.lit(0)))
               .withColumn("merged", F.sum("new").over(order))
               .groupBy("row", "template", "merged")
               .agg(F.first("label").alias("label"), F.min("start").alias("start"),
                    F.flatten(F.collect_list("hits")).alias("hits"), F.first("runs").cast("int").alias("runs"))
               .withColumn("score", _met_in_order(F.col("hits"), F.col("runs")) / F.col("runs"))
               .filter((F.col("score") >= COVERAGE) & (
                   (F.col("runs") >= SHORT) | F.exists("hits", lambda h: h["place"] == F.col("runs") - 1))))
    return (whole.select("row", "label", "phrase", "start", F.lit(1.0).alias("score"))
            .unionByName(partial.select("row", "label", F.lit(False).alias("phrase"), "start", "score")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs`` with the licences it names.

    Columns: doc_id; n_words; n_base, the number of places of the phrases; first_word and
    last_word, the first and last word at which one starts (counted from 0, else NULL);
    base_labels from the phrases and labels from phrases and notices, each distinct, sorted and
    joined by commas (none: empty); score, the largest share of a template found.  NULL texts
    count as empty; other columns are ignored, whatever their names.  An empty table gives no rows.
    """
    # rows are known by what they hold, which stays the same when a lost task reads them again; equal rows
    # have equal results
    rows = docs.select(F.struct(F.xxhash64(id_col, text(text_col)).alias("a"), F.xxhash64(text(text_col), id_col).alias("b"))
                       .alias("row"), F.col(id_col).alias("doc_id"), _words(text(text_col)).alias("words"))
    places = license_places(rows.select("row", "words"), phrases, notices)
    found = places.groupBy("row").agg(
        F.count_if("phrase").alias("n_base"), F.min(F.when(F.col("phrase"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("start"))).alias("last_word"),
        F.collect_set(F.when(F.col("phrase"), F.col("label"))).alias("base"), F.collect_set("label").alias("all"),
        F.max("score").alias("score"))
    joined = lambda c: F.coalesce(F.array_join(F.array_sort(c), ","), F.lit(""))
    return (rows.select("row", "doc_id", F.size("words").cast("long").alias("n_words")).join(found, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
                    F.col("first_word").cast("long"), F.col("last_word").cast("long"), joined("base").alias("base_labels"),
                    joined("all").alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licences it names."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
