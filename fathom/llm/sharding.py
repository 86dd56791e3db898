"""Shards of nearly equal size from a k-d tree over text metadata.

The tree starts with all rows in one node.  A node that is too large is split along the metadata
dimension in which its rows are spread widest, at the weighted median, until every leaf is one
shard of the target size.  A median is found without sorting or gathering rows: sizes are summed
over ranges of the dimension, the range that holds the median is divided again, and so on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.common import small_table, text
from fathom.session import materialize
from fathom.sources.tables import read_table

SHARDS = 8
# A median may be off by this share of a shard's size.
TOLERANCE = 0.001
# Rows numbered by one task at a time.
SLOT_ROWS = 50_000

# A row's place on a split dimension: 20 bits of the value, then 42 bits of the text's hash, so
# that many rows with one value can still be divided while equal texts stay together.
_VALUE_BITS, _TIE_BITS, _STEP_BITS = 20, 42, 12


def _place(low: Column, width: Column, dimension: Column) -> Column:
    value = F.get("dims", dimension)
    part = F.when(width > 0, (value - low) / width).otherwise(F.lit(0.0))
    return F.shiftleft(F.round(part * ((1 << _VALUE_BITS) - 1)).cast("long"), _TIE_BITS) + F.col("tie")


def _medians(rows: DataFrame, targets: dict[int, float], slack: float) -> dict[int, int]:
    """For each node, the place below which rows of about the target size lie.

    ``rows`` has node, place and size.  Every round sums sizes over 4096 ranges per node and
    returns one range per node, so the driver sees as many rows as there are nodes.
    """
    spark = rows.sparkSession
    shift = _VALUE_BITS + _TIE_BITS - _STEP_BITS
    state = {n: (0, 0.0, t) for n, t in targets.items()}  # start of the range, size before it, target
    cuts: dict[int, int] = {}
    while state:
        ranges = small_table(spark, [(n, lo, before, t) for n, (lo, before, t) in state.items()],
                                       "node long, low long, before double, target double")
        order = Window.partitionBy("node").orderBy("step")
        step = F.shiftright(F.col("place") - F.col("low"), shift)
        found = (rows.join(F.broadcast(ranges), "node")  # one row per node
                 .filter((F.col("place") >= F.col("low")) & (step < (1 << _STEP_BITS)))
                 .groupBy("node", step.alias("step")).agg(
                     F.sum("size").alias("held"), F.first("low").alias("low"), F.first("before").alias("before"),
                     F.first("target").alias("target"))
                 .withColumn("until", F.col("before") + F.sum("held").over(order))
                 .filter(F.col("until") >= F.col("target"))
                 .groupBy("node").agg(F.min(F.struct("step", "low", "held", "until")).alias("at")).collect())
        at = {r["node"]: r["at"] for r in found}
        for node, (low, _, target) in list(state.items()):
            r = at.get(node)
            start = low + (r["step"] << shift) if r else low
            if r is None or shift == 0 or r["held"] <= slack:
                over = r is not None and r["until"] - target < target - (r["until"] - r["held"])
                cuts[node] = start + (1 << shift) if over else start
                del state[node]
            else:
                state[node] = (start, r["until"] - r["held"], target)
        shift = max(0, shift - _STEP_BITS)
    return cuts


def _split(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` (dims, tie, size) with the leaf of the tree in ``shard``, numbered from 0."""
    spark = rows.sparkSession
    n_dims = len(rows.select("dims").first()["dims"])
    rows = rows.withColumn("node", F.lit(0).cast("long"))
    first, spans = {0: 0}, {0: shards}  # per open node: its first shard and its number of shards
    extent: list[float] = []
    total = 0
    while spans:
        stats = {r["node"]: r for r in rows.filter(F.col("node") >= 0).groupBy("node").agg(
            F.sum("size").alias("size"), F.array(*[F.min(F.get("dims", F.lit(i))) for i in range(n_dims)]).alias("low"),
            F.array(*[F.max(F.get("dims", F.lit(i))) for i in range(n_dims)]).alias("high")).collect()}
        extent = extent or [h - lo for lo, h in zip(stats[0]["low"], stats[0]["high"])]
        total = total or stats[0]["size"]
        plan, targets = [], {}
        for node, n in spans.items():
            if n > 1 and node in stats:
                s = stats[node]
                width = [h - lo for lo, h in zip(s["low"], s["high"])]
                d = max(range(n_dims), key=lambda i: width[i] / extent[i] if extent[i] else 0.0)
                plan.append((node, d, float(s["low"][d]), float(width[d])))
                targets[node] = s["size"] * (n // 2) / n
        if not plan:
            break
        nodes = F.broadcast(small_table(spark, plan, "node long, dim int, low double, width double"))
        placed = rows.join(nodes, "node", "left").withColumn(
            "place", F.when(F.col("dim").isNotNull(), _place(F.col("low"), F.col("width"), F.col("dim"))))
        cuts = _medians(placed.filter("place is not null").select("node", "place", "size"), targets,
                        TOLERANCE * total / shards)
        bounds = F.broadcast(small_table(spark, cuts.items(), "node long, cut long"))
        rows = (placed.join(bounds, "node", "left").withColumn("node", F.when(F.col("cut").isNull(), F.col("node"))
                .otherwise(2 * F.col("node") + 1 + (F.col("place") >= F.col("cut")).cast("int")))
                .drop("dim", "low", "width", "place", "cut"))
        left = {n: (2 * n + 1, first[n], spans[n] // 2) for n in cuts}
        right = {n: (2 * n + 2, first[n] + spans[n] // 2, spans[n] - spans[n] // 2) for n in cuts}
        leaves = {n: first[n] for n in spans if n not in cuts}
        first = leaves | {c: f for c, f, _ in [*left.values(), *right.values()]}
        spans = {n: 1 for n in leaves} | {c: k for c, _, k in [*left.values(), *right.values()]}
    names = F.broadcast(small_table(spark, first.items(), "node long, shard int"))
    return rows.join(names, "node").drop("node")


def shard(docs: DataFrame, shards: int | None = SHARDS, target_bytes: int | None = None, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, shard and slot.

    ``size`` is the text's bytes in UTF-8 plus one; NULL counts as empty.  Give the number of
    shards or the ``target_bytes`` of a shard.  Sizes of shards are nearly equal, and equal texts
    share a shard, so a text whose copies outweigh a shard makes that one larger.  ``slot``
    numbers the rows of a shard from 0 without gaps.  The dimensions are the text's length and its
    bytes per character, which tells scripts apart.  Other columns are ignored.
    """
    value = text(text_col)
    size = (F.octet_length(value) + 1).cast("long")
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"), size.alias("size"), F.crc32(value.cast("binary")).alias("text_crc32"),
        F.array(F.log2(size.cast("double")), F.octet_length(value) / (F.char_length(value) + 1)).alias("dims"),
        F.xxhash64(value).bitwiseAND(F.lit((1 << _TIE_BITS) - 1)).alias("tie")), "shard-metadata")
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    if target_bytes:
        shards = max(1, -(-total // target_bytes))
    if n:
        placed = _split(rows, shards)
    else:
        placed = rows.withColumn("shard", F.lit(0))
    # number the rows in many small groups per shard, then shift each group by those before it
    groups = max(16, -(-n // SLOT_ROWS))
    placed = materialize(placed.select("doc_id", "size", "text_crc32", "shard",
                                       F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(groups)).alias("part")), "shard-rows")
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = counts.select("shard", "part", (F.sum("rows").over(
        Window.partitionBy("shard").orderBy("part")) - F.col("rows")).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return (placed.withColumn("number", number - 1).join(F.broadcast(before), ["shard", "part"])  # a row per group
            .select("doc_id", "size", "text_crc32", "shard", (F.col("number") + F.col("before")).alias("slot")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard and its place there."""
    return shard(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
