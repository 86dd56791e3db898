"""Exact duplicates through a cuckoo-filter index of live text digests.

The index is split into buckets of digests, each small enough for one task.  In a bucket, a cuckoo
table holds a 16-bit fingerprint per digest next to the place of the whole digest; a fingerprint
hit counts only when the stored digest agrees, so results are exact.  Digests leave the table when
their last copy is deleted, and a table that overflows is rebuilt at twice the size from the
stored digests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.common import text
from fathom.session import materialize, ship_package
from fathom.sources.tables import read_table

# Digests per bucket that the number of buckets aims at.
BUCKET_ROWS = 50_000
_SLOTS = 4
_MAX_TURNS = 200
_LOWEST = np.iinfo(np.int64).min


class CuckooIndex:
    """Digests (rows of four 64-bit words) with their places, found through a cuckoo filter."""

    def __init__(self, capacity: int = 1024):
        self.keys = np.empty((0, 4), np.uint64)
        self.live = np.empty(0, bool)
        self._table(capacity)

    def _table(self, capacity: int) -> None:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, capacity) / (_SLOTS * 0.8)))))
        self.mask = np.uint64(buckets - 1)
        self.prints = np.zeros((buckets, _SLOTS), np.uint16)
        self.places = np.full((buckets, _SLOTS), -1, np.int64)

    def _homes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint, first and second bucket of each digest."""
        prints = (keys[:, 0] >> np.uint64(48)).astype(np.uint16)
        first = keys[:, 1] & self.mask
        return prints, first, first ^ self._step(prints)

    def _step(self, prints: np.ndarray) -> np.ndarray:
        """Distance between the two buckets of a fingerprint; it leads back from either one."""
        return ((prints.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) & self.mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each digest, or -1; every fingerprint hit is checked against the stored digest."""
        found = np.full(len(keys), -1, np.int64)
        prints, *buckets = self._homes(keys)
        for bucket in buckets:
            for slot in range(_SLOTS):
                place = self.places[bucket, slot]
                hit = np.flatnonzero((self.prints[bucket, slot] == prints) & (place >= 0))
                same = (self.keys[place[hit]] == keys[hit]).all(axis=1)
                found[hit[same]] = place[hit[same]]
        return found

    def insert(self, keys: np.ndarray) -> np.ndarray:
        """Add distinct digests that are not in the index; returns their places."""
        places = np.arange(len(self.keys), len(self.keys) + len(keys))
        self.keys = np.concatenate([self.keys, keys])
        self.live = np.concatenate([self.live, np.ones(len(keys), bool)])
        if not self._seat(places):
            capacity = 2 * self.places.size
            while True:  # rebuild from the stored digests
                self._table(capacity)
                if self._seat(np.flatnonzero(self.live)):
                    break
                capacity *= 2
        return places

    def delete(self, places: np.ndarray) -> None:
        """Take digests out of the filter."""
        _, *buckets = self._homes(self.keys[places])
        for bucket in buckets:
            for slot in range(_SLOTS):
                mine = self.places[bucket, slot] == places
                self.places[bucket[mine], slot] = -1
        self.live[places] = False

    def _seat(self, waiting: np.ndarray) -> bool:
        """Put digests into free slots, moving others to their second bucket; False on overflow."""
        prints, at, _ = self._homes(self.keys[waiting])
        for turn in range(_MAX_TURNS):
            if not len(waiting):
                return True
            bucket, first = np.unique(at, return_index=True)  # one digest per bucket and turn
            free = self.places[bucket] < 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % _SLOTS)
            moved, moved_prints = self.places[bucket, slot], self.prints[bucket, slot]
            self.places[bucket, slot], self.prints[bucket, slot] = waiting[first], prints[first]
            rest = np.ones(len(waiting), bool)
            rest[first] = False
            out = moved >= 0
            waiting = np.concatenate([waiting[rest], moved[out]])
            at = np.concatenate([at[rest] ^ self._step(prints[rest]), bucket[out] ^ self._step(moved_prints[out])])
            prints = np.concatenate([prints[rest], moved_prints[out]])
        return not len(waiting)


_ENTRY = "digest binary, top_id long, top_row long, copies long"


def _columns(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    digests = b"".join(table["digest"].to_pylist())
    keys = np.frombuffer(digests, np.uint64).reshape(-1, 4)
    ids = table["top_id"].fill_null(_LOWEST).to_numpy(zero_copy_only=False)
    return keys, ids, table["top_row"].to_numpy(zero_copy_only=False), table["copies"].to_numpy(zero_copy_only=False)


def _merge(places: np.ndarray, size: int, ids, rows, copies):
    """Per place: largest (id, row) and the sum of copies."""
    order = np.lexsort((rows, ids, places))
    last = order[np.flatnonzero(np.append(np.diff(places[order]) != 0, True))] if len(order) else order
    total = np.zeros(size, np.int64)
    np.add.at(total, places, copies)
    top = np.full((size, 2), _LOWEST, np.int64)
    top[places[last]] = np.stack([ids[last], rows[last]], axis=1)
    return top, total


def _entries(keys: np.ndarray, top: np.ndarray, copies: np.ndarray) -> dict:
    digests = np.ascontiguousarray(keys).view("V32").ravel()
    return {"digest": pa.array([d.tobytes() for d in digests], pa.binary()),
            "top_id": pa.array(top[:, 0], pa.int64(), mask=top[:, 0] == _LOWEST),
            "top_row": pa.array(top[:, 1], pa.int64()), "copies": pa.array(copies, pa.int64())}


def _fold(batches):
    """One entry per digest and batch, so that a text with countless copies sends few rows on."""
    for batch in batches:
        if not len(batch):
            continue
        keys, ids, rows, copies = _columns(batch)
        _, first, places = np.unique(np.ascontiguousarray(keys).view("V32").ravel(), return_index=True,
                                     return_inverse=True)
        top, total = _merge(places.ravel(), len(first), ids, rows, copies)
        bucket = batch["bucket"].to_numpy(zero_copy_only=False)[first]
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(bucket, pa.int64()), **_entries(keys[first], top, total)})


def _index_bucket(table: pa.Table) -> pa.Table:
    """Run the changes of one bucket through its index; returns the digests that are live at the end."""
    index = CuckooIndex()
    top, copies = np.empty((0, 2), np.int64), np.empty(0, np.int64)
    for batch in table.to_batches(max_chunksize=16_384):
        keys, ids, rows, n = _columns(batch)
        _, first, local = np.unique(np.ascontiguousarray(keys).view("V32").ravel(), return_index=True,
                                    return_inverse=True)
        places = index.find(keys[first])
        new = places < 0
        places[new] = index.insert(keys[first[new]])
        grown = len(index.keys) - len(copies)
        top = np.concatenate([top, np.full((grown, 2), _LOWEST, np.int64)])
        copies = np.concatenate([copies, np.zeros(grown, np.int64)])
        best, total = _merge(local.ravel(), len(first), ids, rows, n)
        better = (best[:, 0] > top[places, 0]) | ((best[:, 0] == top[places, 0]) & (best[:, 1] > top[places, 1]))
        top[places[better]] = best[better]
        copies[places] += total
    index.delete(np.flatnonzero(copies <= 0))
    live = index.live
    return pa.table(_entries(index.keys[live], top[live], copies[live]))


def index_digests(changes: DataFrame) -> DataFrame:
    """Apply changes (digest, top_id, top_row, copies) to an index and return its live entries.

    ``copies`` is positive for insertions; a digest without copies in the end leaves the index.  An
    entry has the largest id under its digest (ties: the largest row) and the number of live
    copies.  To take rows out again later, keep the rows and use :func:`update_index`.
    """
    ship_package(changes.sparkSession)
    buckets = max(64, -(-changes.count() // BUCKET_ROWS))
    dealt = changes.select(F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket"), "digest",
                           F.col("top_id").cast("long"), F.col("top_row").cast("long"), F.col("copies").cast("long"))
    return (dealt.mapInArrow(_fold, f"bucket long, {_ENTRY}")
            .groupBy("bucket").applyInArrow(_index_bucket, _ENTRY))


def update_index(rows: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert rows into an index and delete others: the rows that are live now, and their entries.

    ``rows`` are those of the last update, or an empty table; ``changes`` has 1 in ``copies`` to insert a
    row (digest, top_id, top_row) and -1 to delete it.  When the row that stands for a text goes, the
    next largest takes its place.  Deleting a row that is not there changes nothing.
    """
    summed = rows.unionByName(changes).groupBy("digest", "top_id", "top_row").agg(
        F.greatest(F.sum("copies"), F.lit(0)).alias("copies"))
    after = materialize(summed, "index-rows")
    live = F.col("copies") > 0
    # a deleted row still names its digest, so that the filter drops it, but cannot stand for it
    entries = index_digests(after.select("digest", F.when(live, F.col("top_id")).alias("top_id"),
                                         F.when(live, F.col("top_row")).otherwise(int(_LOWEST)).alias("top_row"), "copies"))
    return after.filter(live), entries


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256 and ``carry``.

    Texts are equal when their characters are; NULL counts as empty.  Of equal texts the row with
    the largest id stays (NULL ids are smallest); of rows that repeat this id too, one stays.
    An empty table gives an empty result.  Other columns are ignored, whatever their names.
    """
    rows = materialize(docs.select(
        F.monotonically_increasing_id().alias("top_row"), F.col(id_col).cast("long").alias("top_id"),
        F.unhex(F.sha2(text(text_col), 256)).alias("digest"),
        F.struct(F.lit(0).alias("none"), *carry).alias("carried")), "text-digests")
    entries = index_digests(rows.select("digest", "top_id", "top_row", F.lit(1).alias("copies")))
    groups = entries.select("digest", F.col("top_id").alias("keep_id"), F.col("top_row").alias("keep_row"), "copies")
    return rows.join(groups, "digest").select(
        F.col("top_id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"),
        (F.col("top_row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
        *[F.col("carried")[c].alias(c) for c in carry])


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
