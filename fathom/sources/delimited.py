"""Arity-checked reading of provider delimited text, typed by position.

Providers deliver UTF-8 text with a header, quoted fields and, in places, line breaks inside quotes.
Files are read line by line, so that large ones split over tasks; whether a line begins inside quotes
follows from the number of quotes before it, summed per block of a file and then over the blocks.  A
record is kept only when it has exactly as many fields as the schema; then each field is cast to the
schema's type by position, empty text becoming NULL.  Values that do not cast raise under ANSI mode
(strict) or become NULL (lenient).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from fathom.session import materialize, ship_package

CORRUPT = "_corrupt_record"


@dataclass
class DelimitedScan:
    rows: DataFrame      # typed rows with exactly the schema's field count
    rejected: DataFrame  # raw text of records with the wrong field count


class HeaderMismatch(ValueError):
    """A file's header has a different field count than the schema."""


@arrow_udf(T.StructType([T.StructField("opens", T.BooleanType()),
                         *[T.StructField(n, T.LongType()) for n in ("quotes_before", "last_even", "last_odd")]]))
def _within_block(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """From (file, block, line, quotes), in the order of the files: whether a line is the first of its block, the
    quotes before it in its block, and the last line up to it, itself included, that an even and that an odd number of them precedes.

    A task reads a block from its start to its end, so running figures are all it holds.
    """
    at, total, last = None, 0, [-1, -1]
    for file, block, line, quotes in columns:
        line, quotes = line.to_numpy(zero_copy_only=False), quotes.to_numpy(zero_copy_only=False)
        file, block = file.dictionary_encode(), block.to_numpy(zero_copy_only=False)
        code = file.indices.to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(code) != 0) | (np.diff(block) != 0)) + 1
        opens = np.zeros(len(line), bool)
        before, lasts = np.zeros(len(line), np.int64), np.zeros((2, len(line)), np.int64)
        for lo, hi in zip([0, *cuts], [*cuts, len(line)]):
            if lo == hi:
                continue
            here = file.dictionary[code[lo]].as_py(), block[lo]
            if here != at:
                at, total, last = here, 0, [-1, -1]
                opens[lo] = True
            upto = total + np.cumsum(quotes[lo:hi])
            before[lo:hi] = upto - quotes[lo:hi]
            for odd in (0, 1):
                found = np.where(before[lo:hi] % 2 == odd, line[lo:hi], -1)
                lasts[odd, lo:hi] = np.maximum(np.maximum.accumulate(found), last[odd])
                last[odd] = lasts[odd, hi - 1]
            total = upto[-1]
        yield pa.StructArray.from_arrays([pa.array(opens), pa.array(before), *(pa.array(x, mask=x < 0) for x in lasts)],
                                         names=["opens", "quotes_before", "last_even", "last_odd"])


def read_records(spark: SparkSession, path: str, quoting: bool = True) -> DataFrame:
    """(file, header, record): every record of the files as text, and whether it is the first of its file.

    Without ``quoting`` every line is a record.  Empty lines between records are left out.
    """
    ship_package(spark)
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.col("value").alias("record"))
    # copying a text without its quotes takes longer than finding that it has none
    quotes = F.when(F.col("record").contains('"'), F.octet_length("record") - F.octet_length(
        F.replace("record", F.lit('"'), F.lit("")))).otherwise(0)
    raw = raw.withColumn("quotes", (quotes if quoting else F.lit(0)).cast("long"))
    # written once: how a file is cut into blocks may differ when it is read again
    lines = materialize(raw.withColumn("at", _within_block("file", "block", "line", "quotes")), "delimited-lines",
                        compression="zstd")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("n")).select(
        "file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("quotes_before"))
    # one row per block, so the text stays where it is
    placed = lines.join(F.broadcast(blocks), ["file", "block"])
    placed = placed.withColumn("outside", (F.col("quotes_before") + F.col("at.quotes_before")) % 2 == 0)
    start = F.when(F.col("quotes_before") % 2 == 0, F.col("at.last_even")).otherwise(F.col("at.last_odd"))
    placed = placed.withColumn("start", F.when(start.isNotNull(), F.struct("block", start.alias("line"))))
    placed = placed.withColumn("header", F.col("at.opens") & (F.col("block") == 0))
    whole = placed.filter(F.col("outside") & (F.col("quotes") % 2 == 0)).select("file", "header", "record")
    # a record that goes on in another block began at the last start before it
    starts = placed.groupBy("file", "block").agg(F.max("start").alias("last_start")).select(
        "file", "block", F.last("last_start", True).over(earlier).alias("carried"))
    broken = (placed.filter(~F.col("outside") | (F.col("quotes") % 2 == 1)).join(F.broadcast(starts), ["file", "block"])
              .groupBy("file", F.coalesce("start", "carried").alias("start"))
              .agg(F.array_sort(F.collect_list(F.struct("block", "line", "record"))).alias("parts"), F.max("header").alias("header"))
              .select("file", "header", F.array_join(F.col("parts.record"), "\n").alias("record")))
    # trimming a text takes long even if there is nothing to trim
    trimmed = F.when(F.col("record").endswith("\r"), F.rtrim("record", F.lit("\r"))).otherwise(F.col("record"))
    return whole.unionByName(broken).select("file", "header", trimmed.alias("record")).filter("record != '' or header")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", quoting: bool = True,
                   strict: bool = True, header_check: bool = True) -> DelimitedScan:
    """Read delimited files at ``path``, each with its own header, against ``schema``.

    A header with another field count fails: a provider adding a column would otherwise make every
    record the wrong length, and the load would silently keep nothing.  ``quoting=False`` treats quotes
    as plain text.
    """
    names = [f.name for f in schema.fields]
    options = {"sep": sep, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "nullValue": "", "emptyValue": "",
               "quote": '"' if quoting else "\u0000", "escape": '"' if quoting else "\\", "maxCharsPerColumn": "-1"}
    text_schema = ", ".join(f"`{n}` string" for n in (*names, CORRUPT))
    # unfolding a list of one parses a record once for all its fields, and every field is counted
    parsed = read_records(spark, path, quoting).select(
        F.col("file").alias("_file"), F.col("header").alias("_header"), F.col("record").alias("_record"),
        F.inline(F.array(F.from_csv("record", text_schema, options))))
    good = F.col(CORRUPT).isNull()
    if header_check:
        # not the first one found, as looking for it reads a few parts of the files at a time
        wrong = parsed.filter(F.col("_header") & ~good).agg(F.min("_file")).first()[0]
        if wrong is not None:
            raise HeaderMismatch(f"{wrong}: header does not have {len(names)} fields")
    records = parsed.filter(~F.col("_header"))
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if not isinstance(f.dataType, T.StringType):
            c = c.cast(f.dataType) if strict else c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return DelimitedScan(rows=records.filter(good).select(*cols),
                         rejected=records.filter(~good).select(F.col("_record").alias("record"), F.col(f"`{names[0]}`").alias("first_field")))
