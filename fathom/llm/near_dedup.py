"""Near duplicates by SimHash, matched through the bit counts of fingerprint segments.

A fingerprint is cut into two-bit segments.  The counts of set bits, one per segment, place it in
a space where the Manhattan distance never exceeds the number of differing bits.  Counts are held
in unary (0: 00, 1: 01, 2: 11), so the distance of two places is the number of differing bits of
their codes.  The space is cut into parts: fingerprints within the allowed distance lie, in at
least one part, in the same unit cell or in neighbouring ones.  That grid join gives few
candidates; the bound and then the fingerprints themselves are checked in the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.common import text, text_slices
from fathom.operators.graph import connected_components
from fathom.session import ensure_checkpoint_dir, materialize, ship_package
from fathom.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_BYTES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def simhash(value: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of one text in UTF-8; a text without words has fingerprint 0.

    A-Z are lower-cased, words end at ASCII white space, and a shingle is hashed with XXH64.
    A bit is set if it is set in over half of the shingles' hashes.  A text with fewer words
    than a shingle is one shingle.
    """
    words = value.lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else (words,)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(g), _SEED) for g in grams), np.uint64)
    # count bit b of every byte in eight one-byte counters at once, which hold 255 hashes
    lanes = np.add.reduceat((hashes >> _SHIFTS) & _BYTES, np.arange(0, len(hashes), 255), axis=1)
    counts = np.ascontiguousarray(lanes).view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    return int(np.packbits(counts.T.ravel() * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) per row; NULL texts count as empty."""
    ship_package(docs.sparkSession)

    def fingerprint(batches):
        for part in text_slices(batches):
            values = [simhash(t, shingle_words) for t in part.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), text(text_col).alias("text"))
            .mapInArrow(fingerprint, "doc_id long, fingerprint long"))


def _unary_counts(fingerprint: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each in unary."""
    low, high = F.lit(0x5555555555555555), F.lit(-0x5555555555555556)
    either = fingerprint.bitwiseOR(F.shiftrightunsigned(fingerprint, 1)).bitwiseAND(low)
    both = fingerprint.bitwiseAND(F.shiftleft(fingerprint, 1)).bitwiseAND(high)
    return either.bitwiseOR(both)


def _part(code: Column, part: int, parts: int) -> Column:
    """The code with the segments outside one of ``parts`` parts cleared."""
    first, end = 64 * part // parts // 2 * 2, 64 * (part + 1) // parts // 2 * 2
    mask = ((1 << end) - (1 << first))
    return code.bitwiseAND(F.lit(mask - (1 << 64) if mask >= 1 << 63 else mask))


def _cells_above(code: Column, part: int, parts: int) -> Column:
    """The cell itself and every neighbour with one more set bit in one segment."""
    first, end = 64 * part // parts // 2 * 2, 64 * (part + 1) // parts // 2 * 2
    bit = lambda i: F.shiftleft(F.lit(1).cast("long"), i)
    # unary codes grow from the low bit: 00 -> 01 -> 11
    steps = [F.when((code.bitwiseAND(bit(i)) == 0) if i % 2 == 0
                    else (code.bitwiseAND(bit(i)) == 0) & (code.bitwiseAND(bit(i - 1)) != 0),
                    _part(code, part, parts).bitwiseOR(bit(i))) for i in range(first, end)]
    return F.array_compact(F.array(_part(code, part, parts), *steps))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst) of all distinct fingerprints that differ in at most ``max_bits`` bits, src < dst.

    ``prints`` has distinct values in ``fingerprint``.  Each pair appears at least once.
    """
    parts = max_bits // 2 + 1  # in one of them the distance is at most 1
    coded = prints.select("fingerprint", _unary_counts(F.col("fingerprint")).alias("code"))
    cells = coded.select("fingerprint", "code", F.explode(F.array(*[
        F.struct(F.lit(p).alias("part"), _part(F.col("code"), p, parts).alias("cell")) for p in range(parts)])).alias("at"))
    probes = coded.select("fingerprint", "code", F.explode(F.array(*[
        F.struct(F.lit(p).alias("part"), _cells_above(F.col("code"), p, parts).alias("cells"))
        for p in range(parts)])).alias("near"))
    probes = probes.select(F.col("fingerprint").alias("other"), F.col("code").alias("other_code"), "near.part",
                           F.explode("near.cells").alias("cell"))
    cells = cells.select("fingerprint", "code", "at.part", "at.cell")
    return (probes.join(cells, ["part", "cell"])
            .filter((F.col("fingerprint") != F.col("other"))
                    & (F.bit_count(F.col("code").bitwiseXOR(F.col("other_code"))) <= max_bits)
                    & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits))
            .select(F.least("fingerprint", "other").alias("src"), F.greatest("fingerprint", "other").alias("dst")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked; component_id is the
    smallest id reachable over links, the row's own included.  Texts without words have
    fingerprint 0 and are linked like any other.  NULL ids never name a component unless it has
    no other.  An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "fingerprint-classes")
    links = fingerprint_links(classes, max_bits)
    ends = materialize(links.distinct(), "fingerprint-links")
    linked = ends.select(F.col("src").alias("node")).union(ends.select("dst"))
    groups = connected_components(linked, ends).withColumnRenamed("node", "fingerprint")
    labelled = classes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    reach = labelled.groupBy("component").agg(F.min("smallest").alias("component_id"))
    labels = labelled.join(reach, "component").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
