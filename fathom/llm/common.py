"""Small helpers shared by the text operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text held as Python objects at one time, per task.
SLICE_BYTES = 4 << 20


def text(column: str | Column) -> Column:
    """The text with NULL counted as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about SLICE_BYTES of text, or one longer text."""
    for batch in batches:
        texts = batch.column(column)
        lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """Words of each text after replacing its bytes by ``table``, in one pass over the Arrow buffer.

    A text that begins or ends with a blank has an empty word there.
    """
    compact = pa.concat_arrays([texts.cast(pa.string())])
    _, offsets, data = compact.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(table))
    return pc.ascii_split_whitespace(pa.Array.from_buffers(pa.string(), len(compact), [None, offsets, plain],
                                                           offset=compact.offset))


def word_grams(docs: DataFrame, words: str, size: int, *keep: str) -> DataFrame:
    """One row per run of ``size`` words: ``keep``, its position ``at`` and its hash ``gram``.

    A text with fewer words is one run of all its words.  The hash of a run without words is 42.
    """
    # explode_outer: for explode, Spark would infer a filter that splits every text a second time
    runs = docs.select(*keep, words, F.explode_outer(F.sequence(
        F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))).alias("at"))
    return runs.select(*keep, "at", F.xxhash64(*[F.get(words, F.col("at") + i) for i in range(size)]).alias("gram"))


# Rows of a side table that may be sent to every executor; at under 100 bytes each, about 25 MB.
BROADCAST_ROWS = 250_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast after counting that it is small, otherwise as it is."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def small_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A table of a few given rows that Spark holds in its plan."""
    names = [c.split()[0] for c in schema.split(",")]
    values = json.dumps([dict(zip(names, r)) for r in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(values), f"array<struct<{schema.replace(' ', ':').replace(',:', ',')}>>")))
