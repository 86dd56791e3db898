"""Prepares a corpus for training: drops toxic, repeated and leaked documents and tokenises the rest.

Every stage takes (spark, docs, data_dir) and returns a table.  All but the last return the
documents they keep, with all columns; ``data_dir`` holds the labels and the benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm import bpe, decontamination, exact_dedup, near_dedup, toxicity
from fathom.llm.common import unused_name
from fathom.session import materialize
from fathom.sources.tables import read_table


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number per row, written once: numbers given while reading change with the partitions."""
    key = unused_name(docs, "row_key")
    return materialize(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-rows"), key


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose numbers ``dropped`` lists, and without the number."""
    return docs.join(materialize(dropped, "dropped-rows"), key, "left_anti").drop(key)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, as learnt from the labelled ones that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~toxicity.held_out("doc_id"))
    score = unused_name(docs, "toxicity")
    return toxicity.with_score(docs, toxicity.train(docs, labels), score).filter(F.col(score) < 0.5).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per text: the one with the largest id."""
    docs, key = _keyed(docs)
    return _without(docs, key, exact_dedup.exact_duplicates(docs, carry=(key,)).filter("not kept").select(key))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the first, per group of near copies."""
    docs, key = _keyed(docs)
    groups = near_dedup.near_duplicates(docs, id_col=key)
    return _without(docs, key, groups.filter("doc_id != component_id").select(F.col("doc_id").alias(key)))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    docs, key = _keyed(docs)
    leaks = decontamination.contaminated(docs, read_table(spark, data_dir, "benchmark"), carry=(key,))
    return _without(docs, key, leaks.select(key).distinct())


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document (doc_id, ids, n_tokens) and the digest of the text decoded from them."""
    codec = bpe.Codec(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    return codec.encode(docs, decoded=True).select("doc_id", "ids", F.size("ids").alias("n_tokens"),
                                                   F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("tokenising", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
