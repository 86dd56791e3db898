"""Clean-up, checks and coverage metrics of a run."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.operators import metrics, quality, raster
from fathom.plans.coverage import LAYER_NAMES, CoverageRun, coverage_run
from fathom.session import path_exists, prepare, scratch_path
from fathom.sources import tables as T


def _as_of(as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        return dt.date.today()
    return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def orphan_cleanup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kept and removed rows per layer; each layer is written with its orphans apart from its other rows."""
    prepare(spark)
    run = coverage_run(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "orphan-cleanup")
    counts = [quality.write_split(run.layer(name), run.grid_for_join, f"{out_dir}/{name}")
              .select(F.lit(name).alias("layer"), "kept_rows", "removed_rows") for name in LAYER_NAMES]
    return reduce(DataFrame.unionByName, counts)


def layer_observation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations per layer after clean-up (tracks for sonar, cells for mapping) and their total."""
    prepare(spark)
    obs = coverage_run(spark, data_dir).obs_counts()
    names = {"mapped": "mapping"}
    parts = [obs[g].select(F.lit(names.get(g, g)).alias("layer"), F.col("n").cast("long").alias("n_obs"))
             for g in ("mapped", "occurrence", "chemistry", "geology", "edna", "wcsd")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.cache()
    total = out.agg(F.sum("n_obs").cast("long").alias("n_obs")).select(F.lit("total").alias("layer"), "n_obs")
    return out.unionByName(total)


def monthly_metrics(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The dated 25-column metrics row from the scores and the cleaned layers."""
    prepare(spark)
    run = coverage_run(spark, data_dir)
    return metrics.metrics_row(run.scores, run.obs_counts(), _as_of(as_of))


def layer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group (combined and the six types): grid cells observed and their share."""
    prepare(spark)
    return metrics.coverage(coverage_run(spark, data_dir).scores)


def sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with a physical sample (occurrence, chemistry, geology or eDNA), share and rows."""
    prepare(spark)
    run = coverage_run(spark, data_dir)
    # the same counts as the metrics row; its date is not part of this result
    row = metrics.metrics_row(run.scores, run.obs_counts(), dt.date.today())
    return row.select(F.col("hexs_mapexempt_explored").alias("cells"),
                      F.col("hexperc_mapexempt_explored").alias("share"),
                      F.col("obs_mapexempt_explored").alias("n_obs"))


def metrics_history_upsert(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """History without rows for ``as_of``, plus the new row; written partitioned by date.

    Writing with dynamic partition overwrite replaces only the dates present, so running
    again for one date leaves the same table.
    """
    history = T.read_table(spark, data_dir, T.METRICS_HISTORY)
    new_row = monthly_metrics(spark, data_dir, as_of)
    out = metrics.upsert_history(history, new_row)
    out_dir = out_dir or scratch_path(spark, "metrics-history-upsert")
    write_history(out, out_dir)
    out = spark.read.parquet(out_dir).select(*metrics.METRICS_COLUMNS)
    return out


def write_history(history: DataFrame, path: str) -> None:
    """Write the history partitioned by date, replacing only the dates present in ``history``."""
    (history.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def referential_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each foreign key between loaded and derived tables (NULL keys pass)."""
    prepare(spark)
    return reference_checks(coverage_run(spark, data_dir))


def reference_checks(run: CoverageRun) -> DataFrame:
    """(relation, violations) over the tables of a run, before clean-up."""
    checks = [quality.reference_violations(run.layer(name), "hex_05", run.scores, "hex_05",
                                           f"{name}.hex_05->scores.hex_05") for name in LAYER_NAMES]
    checks.append(quality.reference_violations(run.scores, "hex_05", run.grid, "hex_05", "scores.hex_05->grid.hex_05"))
    checks.append(quality.reference_violations(run.footprints, "objectid", run.tracks, "objectid",
                                               "footprints.objectid->tracks.objectid"))
    regions = raster.tile_regions(run.pixels, run.geo).select("rid")
    tiles = raster.tiles(run.pixels, run.geo).select("rid")
    checks.append(quality.reference_violations(regions, "rid", tiles, "rid", "regions.rid->tiles.rid"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated primary-key values in the raw keyed tables, with their row counts."""
    keyed = ((T.OCCURRENCES, "gbifid"), (T.EDNA, "id"), (T.CELL_LIST, "h3_index"), (T.WATER, "polygon_id"))
    parts = [quality.key_violations(T.read_table(spark, data_dir, table).select(key), key, table)
             for table, key in keyed if path_exists(spark, T.table_path(data_dir, table))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _known_depth(c):
    return F.when(c.isNotNull() & ~F.isnan(c) & (c != -9999), c)


def deep_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample layer: grid cells with any kept row, and with a kept row deeper than 200 m."""
    prepare(spark)
    run = coverage_run(spark, data_dir)
    depth = {"occurrence": F.col("depth_m"), "chemistry": F.col("depth").cast("double"),
             "geology": F.col("depth").cast("double"), "edna": F.col("depth").cast("double")}
    parts = []
    for name in ("occurrence", "chemistry", "geology", "edna"):
        kept = run.kept(name).select("hex_05", _known_depth(depth[name]).alias("d"))
        parts.append(kept.groupBy("hex_05").agg(F.max("d").alias("d"))
                     .agg(F.count(F.lit(1)).alias("cells_any"), F.count_if(F.col("d") > 200).alias("cells_deep"))
                     .select(F.lit(name).alias("layer"), "cells_any", "cells_deep"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layer: distinct non-NULL cells touched, and how many are grid cells."""
    prepare(spark)
    run = coverage_run(spark, data_dir)
    grid = run.grid_cells.withColumn("_in", F.lit(True))
    parts = []
    for name in LAYER_NAMES:
        distinct = run.layer(name).select("hex_05").filter(F.col("hex_05").isNotNull()).distinct()
        parts.append(distinct.join(grid, "hex_05", "left")
                     .agg(F.count(F.lit(1)).alias("cells"), F.count_if(F.col("_in").isNotNull()).alias("grid_cells"))
                     .select(F.lit(name).alias("layer"), "cells", "grid_cells"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



# Reference SQL (DuckDB dialect) for the key check.
KEY_CHECKS_SQL = " union all ".join(
    f"select '{table}' as table_name, {key}::VARCHAR as key_value, count(*) as n_rows from {table} "
    f"group by {key} having {key} is null or count(*) > 1"
    for table, key in (("occurrences", "gbifid"), ("edna_records", "id"), ("ocean_cells", "h3_index"),
                       ("water_polygons", "polygon_id")))


def history_trend(history: DataFrame) -> DataFrame:
    """Per (date, group): cells explored, share, and the change in cells since the previous date.

    A date run more than once keeps its largest count for each group.  The change is NULL
    for a group's first date.  One window per group, ordered by date, over at most one row
    per run date.
    """
    groups = [g for g, _ in metrics.GROUPS] + ["mapexempt"]
    stack = ", ".join(f"'{g}', hexs_{g}_explored, hexperc_{g}_explored" for g in groups)
    long = history.selectExpr("date", f"stack({len(groups)}, {stack}) as (group_name, cells, share)")
    per_date = long.groupBy("date", "group_name").agg(F.max("cells").alias("cells"), F.max("share").alias("share"))
    w = Window.partitionBy("group_name").orderBy("date")
    return per_date.select("date", "group_name", F.col("cells").cast("long"), "share",
                           (F.col("cells") - F.lag("cells").over(w)).cast("long").alias("change"))


def coverage_trend(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Month-over-month coverage per group from the metrics history after adding ``as_of``'s row."""
    return history_trend(metrics_history_upsert(spark, data_dir, as_of))
