"""A Merkle tree over a table, for proving which rows of a copy are still what they were.

Every row is a leaf, the digest of its fields.  The leaves of a group (a source, say) are put in order
and hashed in runs of ``fan`` until one digest is left, and the groups' digests likewise give the root.
Whoever holds a row, the digests beside its path and the root can check the row on its own.

Rows get gapless positions, so that the digests beside a node lie at fixed distances: its siblings are
lag and lead columns, masked by the node's slot in its run.  Only rows at the start of a run carry the
digest above.  Windows cover blocks of at most BLOCK rows, in which several levels are worked out; the
blocks' digests are the next table of nodes.  So one group with most of the rows is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.session import materialize
from fathom.sources.tables import read_table

# Most rows of a window; a power of the fan-out is taken that does not exceed it.
BLOCK = 2187
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: list[Column]) -> Column:
    """Digest of a row's values: byte count, colon and text of each, or a dash for NULL, in a row."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` (a written table) with ``pos``, from 0 in each group by ``order``, and the group's ``size``."""
    # range partitions follow the order, so a row's number is its place in the partition plus the
    # rows of its group in earlier ones; equal rows may change places, which changes no digest
    placed = materialize(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                         .withColumn("_at", F.monotonically_increasing_id()), "ordered-nodes")
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    runs = placed.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select(group, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_n").over(Window.partitionBy(group)).alias("size"))
    return (placed.join(shifts, [group, "_part"]).withColumn("pos", F.col("_at") + F.col("_shift"))
            .drop("_at", "_part", "_shift"))


def _levels(nodes: DataFrame, group: str, fan: int, levels: int) -> tuple[DataFrame, list[str]]:
    """``nodes`` with their block, the digest ``above`` on each block's first row, and the siblings on their way there.

    The second value names a column per level: the digests before and after the path, joined.
    """
    nodes = nodes.withColumn("block", F.floor(F.col("pos") / fan ** levels))
    by_pos = Window.partitionBy(group, "block").orderBy("pos")
    here, siblings = F.col("digest"), []
    for level in range(levels):
        step = fan ** level
        first, slot = F.col("pos") % step == 0, F.floor(F.col("pos") / step) % fan
        nodes = nodes.withColumn("_here", here)

        def beside(move, slots, inside):
            return F.concat(*[F.coalesce(F.when(inside(slot, s), move("_here", s * step).over(by_pos)), F.lit(""))
                              for s in slots])

        before = beside(F.lag, range(fan - 1, 0, -1), lambda slot, s: slot >= s)
        after = beside(F.lead, range(1, fan), lambda slot, s: slot + s < fan)
        # a group that is down to one node is done
        more = F.col("size") > step
        nodes = nodes.withColumn(f"_beside{level}", F.when(first & more, F.struct(before.alias("before"), after.alias("after"))))
        siblings.append(f"_beside{level}")
        here = F.when(F.col("pos") % (step * fan) == 0, F.when(
            more, F.sha2(F.concat("_here", F.col(f"_beside{level}.after")), 256)).otherwise(F.col("_here")))
    return nodes.withColumn("above", here).drop("_here"), siblings


def _climb(nodes: DataFrame, group: str, fan: int, levels: int) -> DataFrame:
    """The digests of all blocks, as the nodes of the next table."""
    width = fan ** levels
    tops, _ = _levels(nodes.select(group, "pos", "size", "digest"), group, fan, levels)
    return materialize(tops.filter(F.col("pos") % width == 0).select(
        group, (F.col("pos") / width).cast("long").alias("pos"), F.ceil(F.col("size") / width).alias("size"),
        F.col("above").alias("digest")), "upper-nodes")


def with_paths(nodes: DataFrame, group: str, fan: int = 3, block: int = BLOCK) -> DataFrame:
    """Numbered ``nodes`` (``group``, pos, size, digest) with their ``path`` and their group's digest ``top``.

    A path has, from the node upwards, the joined digests before and after it in every run.
    """
    levels = 1
    while fan ** (levels + 1) <= block:
        levels += 1
    tables = [nodes]
    while tables[-1] is nodes or not tables[-1].filter("pos > 0").isEmpty():
        tables.append(_climb(tables[-1], group, fan, levels))
    paths = tables.pop().select(group, "pos", F.col("digest").alias("top"),
                                F.expr("cast(array() as array<struct<before:string, after:string>>)").alias("path"))
    for table in reversed(tables):
        rows, siblings = _levels(table, group, fan, levels)
        # the sibling columns stand where their node begins; rows below take the last one before them
        below = Window.partitionBy(group, "block").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.select(*table.columns, "block", *[F.last(s, ignorenulls=True).over(below).alias(s) for s in siblings])
        upper = paths.select(group, F.col("pos").alias("block"), "top", F.col("path").alias("_upper"))
        own = F.filter(F.array(*siblings), lambda s: s.isNotNull())
        paths = rows.join(upper, [group, "block"]).withColumn("path", F.concat(own, "_upper")).drop(
            "block", "_upper", *siblings)
    return paths


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest for all digests beside a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def manifest(rows: DataFrame, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id", group_col: str = "source",
             carry: dict[str, Column] | None = None, fan: int = 3, block: int = BLOCK) -> DataFrame:
    """(id_col, leaf, subroot, root, path) per row, and the columns ``carry`` worked out from ``rows``.

    ``fields`` go into the leaves, in this order; other columns don't matter, whatever their names.  Groups
    are ordered bytewise, NULL being a group of its own and the first, and rows in a group by id, a NULL
    id first and rows of one id by their leaves.  An empty table gives no rows.
    """
    carry = carry or {}
    leaves = materialize(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("_group"),
        F.col(id_col).alias("_id"), row_digest([F.col(c) for c in fields]).alias("digest"),
        *[value.alias(f"_carried_{name}") for name, value in carry.items()]), "leaves")
    leaves = with_paths(numbered(leaves, "_group", "_id", "digest"), "_group", fan, block)
    # a group's digest is the same on all its rows; the written tops are few
    groups = materialize(leaves.filter("pos = 0").select(F.lit(0).alias("_all"), "_group", F.col("top").alias("digest")), "subroots")
    tree = with_paths(numbered(groups, "_all", "_group"), "_all", fan, block).select(
        "_group", F.col("top").alias("root"), F.col("path").alias("_upper"))
    return leaves.join(tree, "_group").select(
        F.col("_id").alias(id_col), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("path", "_upper").alias("path"), *[F.col(f"_carried_{name}").alias(name) for name in carry])


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and a check of a copy in which about half have lost their line breaks.

    Returns doc_id, leaf, subroot, root, a digest of the row's proof, the root that follows from the copy's
    row, and whether it is the root of the original.
    """
    docs = read_table(spark, data_dir, "documents")
    damaged = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    copied = [F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
              if c == "text" else F.col(c) for c in FIELDS]
    rows = manifest(docs, carry={"received": row_digest(copied)})
    checked = rows.withColumn("folded_root", folded(F.col("received"), F.col("path")))
    return checked.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
