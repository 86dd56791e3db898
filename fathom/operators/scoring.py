"""Scoring grid cells by the observation types they contain, and rolling scores up.

Presence is one aggregation: every layer contributes (cell, layer) rows, grouped by cell
with a ``max`` per layer, so each cell is scored in a single shuffle however many layers
there are; the grid then left-joins that small per-cell table.  Roll-ups group by the
parent id computed with bit arithmetic and divide by the parent's full child count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions import cells

# Score columns in table order, and the layer each one scores.
SCORE_LAYERS = ("mapping", "occurrence", "chemistry", "geology", "edna", "wcsd")
SCORE_COLUMNS = tuple(f"{name}_score" for name in SCORE_LAYERS)

# Mapping codes graded by band: direct measurement scores 1, indirect a tenth.
MAPPING_BANDS = ((9, 18, 1.0), (39, 47, 0.1))


def grade(code: Column, bands=MAPPING_BANDS) -> Column:
    """Score of a mapping code by inclusive bands; NULL outside every band."""
    expr = None
    for lo, hi, score in bands:
        cond = code.between(lo, hi)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr


def combine(score_cols: Sequence[str] = SCORE_COLUMNS) -> Column:
    """Mean of the type scores with NULL counted as 0; never NULL."""
    total = None
    for c in score_cols:
        term = F.coalesce(F.col(c), F.lit(0.0))
        total = term if total is None else total + term
    return (total / F.lit(float(len(score_cols)))).alias("combined_score")


def presence(layers: dict[str, DataFrame], cell_col: str = "hex_05") -> DataFrame:
    """Per cell, one column per layer: the layer's score (1 for presence, or a graded value).

    Each layer DataFrame has ``cell_col`` and optionally ``score`` (default 1.0).  The
    union is aggregated per cell; partial aggregation absorbs hot cells before the shuffle.
    """
    parts = []
    for name, df in layers.items():
        score = F.col("score") if "score" in df.columns else F.lit(1.0)
        parts.append(df.select(F.col(cell_col), F.lit(name).alias("layer"), score.cast("double").alias("score"))
                     .filter(F.col(cell_col).isNotNull()))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    aggs = [F.max(F.when(F.col("layer") == name, F.col("score"))).alias(f"{name}_score") for name in layers]
    return union.groupBy(cell_col).agg(*aggs)


def score_cells(grid: DataFrame, layers: dict[str, DataFrame], cell_col: str = "hex_05") -> DataFrame:
    """One row per grid cell with the six type scores (NULL when absent) and the combined score."""
    present = presence(layers, cell_col)
    scored = grid.select(cell_col).join(present, cell_col, "left")
    for c in SCORE_COLUMNS:
        if c not in scored.columns:
            scored = scored.withColumn(c, F.lit(None).cast("double"))
    return scored.select(cell_col, *SCORE_COLUMNS, combine())


def rollup(scores: DataFrame, res: int, cell_col: str = "hex_05", child_res: int = 5) -> DataFrame:
    """Scores of resolution-``res`` parents: sums over children over all children, then combined.

    A type stays NULL when every child has NULL for it.  The divisor counts every
    descendant at ``child_res``, land included (7^d, fewer under a pentagon), so a parent
    with some land children scores below 1 even when fully observed.
    """
    pcol = f"hex_{res:02d}"
    sums = (scores.withColumn(pcol, cells.parent(cell_col, res))
            .groupBy(pcol)
            .agg(*[F.sum(c).alias(c) for c in SCORE_COLUMNS]))
    n = cells.child_count(pcol, child_res).cast("double")
    out = sums.select(pcol, *[(F.col(c) / n).alias(c) for c in SCORE_COLUMNS])
    return out.select(pcol, *SCORE_COLUMNS, combine())


def with_lineage(df: DataFrame, cell_col: str = "hex_05", res: int = 5) -> DataFrame:
    """Add the ancestors hex_{res-1} .. hex_00."""
    return df.select(cell_col, *[cells.parent(cell_col, r).alias(f"hex_{r:02d}") for r in range(res - 1, -1, -1)])
