"""Jobs over the score tables: assembly, roll-ups and views of what each cell contains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions import cells
from fathom.operators import scoring
from fathom.plans.coverage import LAYER_NAMES, coverage_run
from fathom.session import prepare, scratch_path


def _write(df: DataFrame, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or scratch_path(df.sparkSession, "scores")
    df.write.mode("overwrite").parquet(out_dir)
    return df.sparkSession.read.parquet(out_dir)


def score_assembly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per grid cell: six type scores (NULL when absent) and their mean."""
    prepare(spark)
    return _write(coverage_run(spark, data_dir).scores, out_dir)


def score_rollup(spark: SparkSession, data_dir: str, res: int, out_dir: str | None = None) -> DataFrame:
    """Scores of resolution-``res`` parents, summed over children and divided by all children."""
    prepare(spark)
    return _write(coverage_run(spark, data_dir).rollup(res), out_dir)


def score_rollup_res4(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores of resolution-4 parents (sums over children divided by 7, or 6 under a pentagon)."""
    return score_rollup(spark, data_dir, 4, out_dir)


def score_rollup_res3(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores of resolution-3 parents (sums over children divided by 49, or 41 under a pentagon)."""
    return score_rollup(spark, data_dir, 3, out_dir)


def layer_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cell, layer, rows) for every cell with observations, before grid masking."""
    prepare(spark)
    run = coverage_run(spark, data_dir)
    parts = [run.layer(name).select("hex_05").filter(F.col("hex_05").isNotNull())
             .withColumn("layer", F.lit(name)) for name in LAYER_NAMES]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("hex_05", "layer").agg(F.count(F.lit(1)).alias("n_rows"))


def unobserved_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells with no observation of any type, with their resolution-4 and 3 parents."""
    prepare(spark)
    scores = coverage_run(spark, data_dir).scores
    return (scores.filter(F.col("combined_score") == 0)
            .select("hex_05", cells.parent("hex_05", 4).alias("hex_04"), cells.parent("hex_05", 3).alias("hex_03")))


def layer_overlap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells by the number of observation types they contain, 0 to 6, empty bins included."""
    prepare(spark)
    scores = coverage_run(spark, data_dir).scores
    n_types = sum((F.col(c).isNotNull().cast("int") for c in scoring.SCORE_COLUMNS), F.lit(0))
    counted = scores.groupBy(n_types.alias("n_types")).agg(F.count(F.lit(1)).alias("cells"))
    bins = spark.range(0, len(scoring.SCORE_COLUMNS) + 1).select(F.col("id").cast("int").alias("n_types"))
    return (bins.join(F.broadcast(counted), "n_types", "left")
            .select("n_types", F.coalesce("cells", F.lit(0)).cast("long").alias("cells")))


def cell_observation_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each layer in every grid cell (0 when none) and their total."""
    prepare(spark)
    run = coverage_run(spark, data_dir)
    parts = [run.layer(name).select("hex_05").filter(F.col("hex_05").isNotNull())
             .withColumn("layer", F.lit(name)) for name in LAYER_NAMES]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    per_cell = union.groupBy("hex_05").agg(
        *[F.count_if(F.col("layer") == name).alias(f"n_{name}") for name in LAYER_NAMES])
    counts = [F.coalesce(F.col(f"n_{name}"), F.lit(0)).cast("long").alias(f"n_{name}") for name in LAYER_NAMES]
    out = run.grid_cells.join(per_cell, "hex_05", "left").select("hex_05", *counts)
    total = sum((F.col(f"n_{name}") for name in LAYER_NAMES), F.lit(0))
    return out.withColumn("n_total", total.cast("long"))
