"""Where the sources of a corpus differ in the words they use, language by language.

Each source's share of every common word is compared with that of the other sources of its language and
with the language as a whole, all in whole numbers.  Only some words of a source can be among those that
set it apart most: a word that is no more frequent there than another, no rarer in the language and later
in the alphabet never comes before it.  So every partition keeps the words that fewer than ``k`` others
beat in this way, the partitions' words are merged by the same rule, and only these are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.common import split_bytes, text, text_slices
from fathom.session import materialize, ship_package
from fathom.sources.tables import read_table

# A word counts if it is in this many documents of the language.
MIN_DOCUMENTS = 3
# Ranks given for the words of a source.
RANKS = 200
# Shares are in parts of this.
WHOLE = 1_000_000_000
# Words taken together, and sources compared with sources, by one task.
BLOCK_WORDS, BLOCK_SOURCES = 20_000, 256
# Blocks whose remaining words are merged at one time.
MERGED = 16

# Lower-cases A-Z and blanks the other ASCII characters that are not letters.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(lang, source, term, n, docs): how often each term occurs in each source, and in how many documents.

    Terms are runs of letters and non-ASCII characters, with A-Z lower-cased; NULL counts as empty everywhere.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 2):
            lists = split_bytes(part.column(2), _LETTERS)
            owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            words = lists.flatten().dictionary_encode()
            n_words = max(1, len(words.dictionary))
            in_text, n = np.unique(owner * n_words + words.indices.to_numpy(), return_counts=True)
            owner, word = np.divmod(in_text, n_words)
            lang, source = part.column(0).dictionary_encode(), part.column(1).dictionary_encode()
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            # one row per group and term instead of one per text and term
            key = group[owner] * n_words + word
            order = np.argsort(key, kind="stable")
            key, first = np.unique(key[order], return_index=True)
            group, word = np.divmod(key, n_words)
            lang_code, source_code = np.divmod(group, len(source.dictionary))
            out = pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(lang_code)), source.dictionary.take(pa.array(source_code)),
                 words.dictionary.take(pa.array(word)), pa.array(np.add.reduceat(n[order], first) if len(key) else n),
                 pa.array(np.diff(np.append(first, len(order))))], ["lang", "source", "term", "n", "docs"])
            yield out.filter(pc.not_equal(out.column("term"), ""))

    texts = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    return (texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: str, total: str, terms: str) -> Column:
    """Parts of WHOLE that ``count`` of ``total`` makes if every term is counted once more, and one on top."""
    # in decimals the product is exact for any count; without terms there is no share
    return F.expr(f"1 + (cast({count} + 1 as decimal(19, 0)) * {WHOLE}BD)"
                  f" div nullif(cast({total} + {terms} as decimal(19, 0)), 0BD)")


def distance(p: str, q: str) -> Column:
    """The squared difference of two shares in parts of the second, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def skyband(table: pa.Table, k: int) -> pa.Table:
    """Rows (n, lang_n, term) that fewer than ``k`` others beat: no fewer ``n``, no more ``lang_n``, an earlier term.

    A row that ``k`` others beat is also beaten by ``k`` rows that stay, so rows are compared with these only.
    """
    term = np.empty(len(table), np.int64)
    term[pc.sort_indices(table["term"].cast(pa.binary())).to_numpy()] = np.arange(len(table))
    n, lang_n = table["n"].to_numpy(), table["lang_n"].to_numpy()
    order = np.lexsort((term, lang_n, -n))  # nobody is beaten by a later row
    kept = np.empty(0, np.int64)
    for rows in np.array_split(order, len(order) // 512 + 1):
        others = np.concatenate([kept, rows])
        beats = (lang_n[others] <= lang_n[rows, None]) & (term[others] < term[rows, None])
        beats[:, len(kept):] &= np.tri(len(rows), k=-1, dtype=bool)
        kept = np.concatenate([kept, rows[beats.sum(axis=1) < k]])
    return table.take(pa.array(np.sort(kept)))


def _pair_sums(key: tuple, table: pa.Table) -> pa.Table:
    """For each two sources, the distances over the table's words, less what words foreign to both would give."""
    sources, words = table["source"].combine_chunks().dictionary_encode(), table["term"].combine_chunks().dictionary_encode()
    at, tile, n = sources.indices.to_numpy(), np.empty(len(sources.dictionary), np.int64), len(sources.dictionary)
    foreign = np.empty(n, np.int64)
    foreign[at], tile[at] = table["p0"].to_numpy(), table["tile"].to_numpy()
    shares = np.repeat(foreign[:, None], len(words.dictionary), axis=1)
    real = words.indices.is_valid().to_numpy(zero_copy_only=False)
    shares[at[real], words.indices.drop_null().to_numpy()] = table["p"].to_numpy()[real]
    # two tiles are compared with each other here, and each with itself elsewhere
    across = key[2] != key[3]
    left, right, value = [], [], []
    for i in range(n):
        others = np.flatnonzero((tile != tile[i]) if across else (np.arange(n) != i))
        plain = (foreign[i] - foreign[others]) ** 2 // foreign[others]
        value.append(np.array([((shares[i] - shares[j]) ** 2 // shares[j]).sum() for j in others], np.int64)
                     - plain * shares.shape[1])
        left.append(np.full(len(others), i))
        right.append(others)
    take = lambda codes: sources.dictionary.take(pa.array(np.concatenate(codes).astype(np.int64)))
    return pa.table({"lang": pa.repeat(table["lang"][0], sum(map(len, left))), "source": take(left), "item": take(right),
                     "value": np.concatenate(value)})


def divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
               min_documents: int = MIN_DOCUMENTS, ranks: int = RANKS, block_words: int = BLOCK_WORDS,
               block_sources: int = BLOCK_SOURCES) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source is from others, and by which words.

    In part ``pair`` an item is another source of the language and the value its distance summed over all
    terms that ``min_documents`` documents of the language have.  In part ``term`` it is a term that is more
    frequent in the source than in the language; only the first ``ranks`` are given.  Higher values come
    first, equal ones in bytewise order of the item.  NULL languages, sources and texts count as empty, a
    source without terms still has its pairs, and an empty table gives no rows.
    """
    counts = term_counts(docs, lang_col, source_col, text_col)
    in_lang = Window.partitionBy("lang", "term")
    kept = materialize(counts.withColumn("lang_n", F.sum("n").over(in_lang)).withColumn("lang_docs", F.sum("docs").over(in_lang))
                       .filter(F.col("lang_docs") >= min_documents).drop("docs", "lang_docs"), "term-counts")
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    places = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source")).distinct()
    tiles = Window.partitionBy("lang")
    groups = (places.join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
              .withColumn("none", F.lit(0)).withColumn("p0", share("none", "total", "terms"))
              .withColumn("tiles", F.ceil(F.count(F.lit(1)).over(tiles) / block_sources))
              .withColumn("tile", F.pmod(F.xxhash64("source"), "tiles"))
              .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / block_words))).drop("none"))
    groups = materialize(groups, "corpus-sources")
    rows = (kept.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "terms"))
            .withColumn("q", share("lang_n", "lang_total", "terms"))
            .withColumn("block", F.pmod(F.xxhash64("term"), "blocks")))
    return _pairs(groups, rows).unionByName(_terms(groups, rows, ranks))


def _pairs(groups: DataFrame, rows: DataFrame) -> DataFrame:
    # a source takes part in every block of words, with a row that names no word
    columns = ["lang", "source", "term", "p", "p0", "tile", "tiles", "block"]
    everywhere = groups.filter("terms > 0").withColumns({
        "block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "term": F.lit(None).cast("string"), "p": F.col("p0")})
    dealt = rows.select(columns).unionByName(everywhere.select(columns)).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    sums = (dealt.groupBy("lang", "block", F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"))
            .applyInArrow(_pair_sums, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("more")))
    left = groups.select("lang", "source", "p0", "terms")
    right = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    pairs = left.join(right, "lang").filter("source != item").join(sums, ["lang", "source", "item"], "left")
    value = F.coalesce(F.col("terms") * distance("p0", "q0") + F.col("more"), F.lit(0))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value")).withColumn(
        "rank", F.row_number().over(order))


def _terms(groups: DataFrame, rows: DataFrame, ranks: int) -> DataFrame:
    best = rows.filter("p > q").select("lang", "source", "block", "term", "n", "lang_n", "p", "q")
    schema = best.schema

    def reduce(table: pa.Table) -> pa.Table:
        return skyband(table, ranks)

    blocks = groups.agg(F.max("blocks")).first()[0] or 1
    best = best.groupBy("lang", "source", "block").applyInArrow(reduce, schema)
    while blocks > 1:
        blocks = -(-blocks // MERGED)
        best = (best.withColumn("block", F.floor(F.col("block") / MERGED))
                .groupBy("lang", "source", "block").applyInArrow(reduce, schema))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (best.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance("p", "q").alias("value"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= ranks))


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source of the documents' corpus against the others of its language."""
    return divergence(read_table(spark, data_dir, "documents"))
