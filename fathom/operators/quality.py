"""Data checks: key violations, reference violations and removal of orphan rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.session import make_folder


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or appear on more than one row, with their row counts."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = counted.filter(F.col(key).isNull() | (F.col("n_rows") > 1))
    return bad.select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                      "n_rows")


def reference_violations(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                         relation: str) -> DataFrame:
    """Count of child rows whose non-NULL key is absent from the parent (NULL keys pass).

    Child rows are first counted per key (partial aggregation collapses a hot key in each
    task), so the anti-join moves one row per distinct key rather than every child row.
    """
    keys = parent.select(F.col(parent_key).alias(child_key)).distinct()
    per_key = (child.select(child_key).filter(F.col(child_key).isNotNull())
               .groupBy(child_key).agg(F.count(F.lit(1)).alias("n")))
    missing = per_key.join(keys, child_key, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(relation).alias("relation"), "violations")


def split_orphans(layer: DataFrame, grid: DataFrame, cell_col: str = "hex_05"):
    """(kept, removed): rows whose cell is in the grid, and all other rows (NULL cells included)."""
    cells_ = grid.select(cell_col)
    kept = layer.join(cells_, cell_col, "left_semi")
    removed = layer.join(cells_, cell_col, "left_anti")
    return kept, removed


def kept_path(path: str) -> str:
    """Folder with the rows that :func:`write_split` kept; the others lie beside it."""
    return f"{path}/in_grid=true"


def write_split(layer: DataFrame, grid: DataFrame, path: str, cell_col: str = "hex_05") -> DataFrame:
    """Write a layer once, its orphans apart from its other rows, and return (kept_rows, removed_rows)."""
    cells_ = grid.select(cell_col).withColumn("in_grid", F.lit(True))
    tagged = layer.join(cells_, cell_col, "left").select(*layer.columns, F.coalesce("in_grid", F.lit(False)).alias("in_grid"))
    tagged.write.mode("overwrite").partitionBy("in_grid").parquet(path)
    make_folder(layer.sparkSession, kept_path(path))  # a layer may have no such rows
    return split_counts(layer.sparkSession, path)


def split_counts(spark: SparkSession, path: str) -> DataFrame:
    """(kept_rows, removed_rows) of a layer written by :func:`write_split`."""
    written = spark.read.schema("in_grid boolean").parquet(path)
    return written.agg(F.count_if("in_grid").alias("kept_rows"), F.count_if(~F.col("in_grid")).alias("removed_rows"))


def read_split(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a layer written by :func:`write_split`, orphans too."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def table_difference(expected: DataFrame, found: DataFrame) -> DataFrame:
    """(missing_rows, extra_rows) of ``found``: whole rows are compared, repeats counted, order ignored."""
    both = expected.withColumn("_n", F.lit(1)).unionByName(found.withColumn("_n", F.lit(-1)))
    per_row = both.groupBy(*expected.columns).agg(F.sum("_n").alias("_n"))
    return per_row.agg(F.coalesce(F.sum(F.greatest("_n", F.lit(0))), F.lit(0)).alias("missing_rows"),
                       F.coalesce(F.sum(F.greatest(-F.col("_n"), F.lit(0))), F.lit(0)).alias("extra_rows"))
