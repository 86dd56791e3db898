"""Benchmark items that training texts contain.

Items are short and texts long, so the share of an item's shingles found in a text (containment)
is compared, not the likeness of the two.  Items are partitioned by size.  Each size class has a
sketch length: the number of smallest shingle hashes of an item (its min-hashes) of which a text
that contains enough of the item must hold at least one.  All shingles of all texts are looked up
in the sketches; the few texts with a hit are then compared exactly.  An item shorter than a
shingle is looked up among the runs of its own length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.common import broadcast_if_small, text, word_grams
from fathom.session import materialize
from fathom.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def _words(column: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(column), r"[^\p{L}\p{N}]+"), "")


def item_shingles(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                  shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(item, item_id, run, gram, n_grams, rank): distinct shingles of each item, ranked by hash from 1.

    ``item`` numbers the rows of ``items``, which may share an id, and ``run`` is the number of words
    of a shingle.  Items without words have none; a NULL id is like any other.  Write the result before
    reading it twice, as the numbers may change.
    """
    words = (items.select(F.monotonically_increasing_id().alias("item"), F.col(id_col).alias("item_id"),
                          _words(text(text_col)).alias("words"))
             .filter(F.size("words") > 0)
             .withColumn("run", F.least(F.size("words"), F.lit(shingle_words))))
    grams = word_grams(words, "words", shingle_words, "item", "item_id", "run").drop("at").distinct()
    item = Window.partitionBy("item")
    return grams.select("item", "item_id", "run", "gram", F.count("gram").over(item).alias("n_grams"),
                        F.row_number().over(item.orderBy("gram")).alias("rank"))


def sketches(shingles: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The min-hashes (item, gram) that stand for each item in the search.

    An item of n shingles that is contained to the given share misses at most (1 - share) n of
    them, so one more than that many always meet.  Items of a size class, up to twice the size of
    the class below, share the length that its largest size needs.
    """
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.col("n_grams"))))
    return shingles.filter(F.col("rank") <= F.floor(largest * (1 - containment) + 1e-9) + 1).select("item", "gram")


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 carry: tuple[str, ...] = (), shingle_words: int = SHINGLE_WORDS,
                 containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment, ``carry``) of every text and benchmark item it contains.

    ``containment`` is the share of the item's distinct shingles that the text has, from the given
    share on.  An item shorter than a shingle is one shingle, which a text has where the same words
    follow each other.  Texts or items that are empty or NULL match nothing; rows of ``docs`` and of
    ``items`` that repeat or share an id are compared and reported once each.  Other columns are
    ignored, whatever their names.
    """
    index = materialize(item_shingles(items, text_col="text", shingle_words=shingle_words), "item-shingles")
    sketch = broadcast_if_small(sketches(index, containment))
    short = [r["run"] for r in index.filter(F.col("run") < shingle_words).select("run").distinct().collect()]

    def grams(texts: DataFrame, *keep: str) -> DataFrame:
        """The runs of a shingle's length and of each length that a shorter item has."""
        found = [word_grams(texts, "words", n, *keep) for n in (shingle_words, *sorted(short))]
        return reduce(DataFrame.union, found)

    # written once, as a second reading may number the rows another way
    rows = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        F.struct(F.lit(0).alias("none"), *carry).alias("carried"), text(text_col).alias("text")), "texts-to-search")
    candidates = materialize(grams(rows.select("row", _words(F.col("text")).alias("words")), "row")
                             .join(sketch, "gram").select("row", "item").distinct(), "leak-candidates")
    suspects = rows.join(candidates.select("row").distinct(), "row", "left_semi")
    exact = (grams(suspects.select("row", "doc_id", "carried", _words(F.col("text")).alias("words")),
                   "row", "doc_id", "carried")
             .join(broadcast_if_small(index), "gram")
             .groupBy("row", "item").agg(F.count_distinct("gram").alias("met"), F.first("n_grams").alias("n_grams"),
                                         F.first("item_id").alias("item_id"),
                                         F.first("doc_id").alias("doc_id"), F.first("carried").alias("carried"))
             .join(candidates, ["row", "item"], "left_semi"))
    share = F.col("met") / F.col("n_grams")
    return exact.filter(share >= containment).select(
        "doc_id", "item_id", share.alias("containment"), *[F.col("carried")[c].alias(c) for c in carry])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
