"""The coverage run: every derived table of one refresh, built from an input folder.

``coverage_run(spark, data_dir)`` names the steps of a refresh - grid, raster mapping, the
six observation layers, scores, roll-ups and clean-up - as DataFrames.  Each step is
built once per application and reused by the steps that follow.  The grid and the score
table are written once to the shared checkpoint folder and read back, so every job that
needs them starts from a short, fault-tolerant lineage instead of rebuilding the polygon
cover; the point layers stay lazy so their filters and column pruning reach the scans.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions import cells
from fathom.operators import polygons, quality, raster, scoring, tracks
from fathom.plans import layers as L
from fathom.session import file_stamps, materialize, prepare
from fathom.sources import tables as T

RES = 5
LAYER_NAMES = ("mapping", "occurrence", "chemistry", "geology", "edna", "wcsd")

_RUNS: dict[tuple, "CoverageRun"] = {}
_GRIDS: dict[tuple, "CoverageRun"] = {}

# Bytes a broadcast cell id takes in the hash relation, with headroom, and the share of the
# driver's memory a broadcast grid may take.
BROADCAST_BYTES_PER_CELL = 64
BROADCAST_MEMORY_SHARE = 0.1


def broadcast_limit_rows(spark: SparkSession) -> int:
    """Largest cell table broadcast to executors; larger ones are joined by shuffling."""
    text = spark.sparkContext.getConf().get("spark.driver.memory", "1g").strip().lower()
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    value = float(text[:-1]) * units[text[-1]] if text[-1] in units else float(text)
    return int(value * BROADCAST_MEMORY_SHARE / BROADCAST_BYTES_PER_CELL)


def coverage_run(spark: SparkSession, data_dir: str, res: int = RES, raster: tuple[str, str] = (T.PIXELS, T.RASTER_GRID),
                 interpreted_before: str | None = None) -> "CoverageRun":
    """The run for the present files of ``data_dir`` in this application, created on first use.

    When an input file is added, removed or rewritten, the next call starts a new run.
    """
    prepare(spark)
    run = CoverageRun(spark, data_dir, res, raster, interpreted_before)
    return _RUNS.setdefault((spark.sparkContext.applicationId, *run.inputs), run)


class CoverageRun:
    """The steps of one run as DataFrames.

    ``raster`` names the pixel table and its georeference; ``interpreted_before`` leaves out occurrence
    records interpreted later.  Runs over the same water polygons share one grid.
    """

    def __init__(self, spark: SparkSession, data_dir: str, res: int = RES,
                 raster: tuple[str, str] = (T.PIXELS, T.RASTER_GRID), interpreted_before: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.res = res
        self.raster = raster
        self.interpreted_before = interpreted_before
        files = tuple(f for name in T.INPUT_TABLES for f in file_stamps(spark, T.table_path(data_dir, name)))
        # what the run's results depend on
        self.inputs = (data_dir, res, raster, interpreted_before, files)
        self.cell = f"hex_{res:02d}"

    def use(self, **tables: DataFrame) -> None:
        """Take written tables for steps of this run instead of working them out."""
        self.__dict__.update(tables)

    @functools.cached_property
    def _grid_owner(self) -> "CoverageRun":
        """The first run of this application over the same water polygons."""
        water = tuple(file_stamps(self.spark, T.table_path(self.data_dir, T.WATER)))
        return _GRIDS.setdefault((self.spark.sparkContext.applicationId, self.res, water), self)

    def read(self, name: str) -> DataFrame:
        return T.read_table(self.spark, self.data_dir, name)

    # ---- grid -------------------------------------------------------------------------
    @functools.cached_property
    def polygons(self) -> DataFrame:
        """Water polygons in lon/lat degrees."""
        return polygons.to_wgs84(self.read(T.WATER).select("polygon_id", "rings"))

    @functools.cached_property
    def polygon_cover(self) -> DataFrame:
        """(polygon_id, cell, centre_inside) for every cell overlapping a polygon, written once."""
        if self._grid_owner is not self:
            return self._grid_owner.polygon_cover
        return materialize(polygons.cover(self.polygons, self.res), "polygon-cover")

    @functools.cached_property
    def grid(self) -> DataFrame:
        """Distinct overlap-cover cells with their ancestors, written once and clustered by cell."""
        if self._grid_owner is not self:
            return self._grid_owner.grid
        cells_ = self.polygon_cover.select(self.cell).distinct()
        return materialize(scoring.with_lineage(cells_, self.cell, self.res), "grid", sort_by=self.cell)

    @functools.cached_property
    def grid_cells(self) -> DataFrame:
        """The grid's cell column, joined by shuffling on the cell, never broadcast by size.

        The grid holds up to 2 + 120 * 7^res cells (about 2 million at resolution 5 and
        grows sevenfold per resolution), so its joins partition both sides by cell and
        sort-merge them, which spills rather than failing when a partition is large.
        """
        return self.grid.select(self.cell).hint("merge")

    @functools.cached_property
    def grid_rows(self) -> int:
        """Cells in the grid (read from the written table)."""
        return self.grid.count()

    @functools.cached_property
    def grid_for_join(self) -> DataFrame:
        """The grid's cells for joins with observation layers.

        When the grid fits the checked bound it is broadcast, so a layer (where one place may
        hold a large share of all rows) is filtered where it is read, without a shuffle;
        beyond the bound both sides are hash-partitioned by cell.
        """
        if self.grid_rows <= broadcast_limit_rows(self.spark):
            return F.broadcast(self.grid.select(self.cell))
        return self.grid_cells

    @functools.cached_property
    def grid_edges(self) -> DataFrame:
        """(src, dst) for every pair of grid cells sharing an edge, both directions, written once."""
        nbrs = self.grid_cells.select(F.col(self.cell).alias("src"),
                                      F.explode(cells.edge_neighbours(self.cell)).alias("dst"))
        inside = nbrs.join(self.grid_for_join.withColumnRenamed(self.cell, "dst"), "dst", "left_semi")
        return materialize(inside.select("src", "dst"), "grid-edges")

    # ---- raster -----------------------------------------------------------------------
    @functools.cached_property
    def geo(self) -> dict:
        return raster.georef(self.read(self.raster[1]))

    @functools.cached_property
    def pixels(self) -> DataFrame:
        return self.read(self.raster[0]).select("row", "col", "val")

    @functools.cached_property
    def mapping(self) -> DataFrame:
        small = self.grid_rows <= broadcast_limit_rows(self.spark)
        return materialize(raster.map_cells(self.grid.select(self.cell) if small else self.grid_cells, self.pixels,
                                            self.geo, self.cell, broadcast_cells=small), "mapping")

    # ---- point layers -----------------------------------------------------------------
    @functools.cached_property
    def occurrence(self) -> DataFrame:
        return L.occurrence_layer(self.spark, self.data_dir, L.OCCURRENCE_RUN_COLUMNS, self.interpreted_before)

    @functools.cached_property
    def edna(self) -> DataFrame:
        return L.edna_layer(self.spark, self.data_dir)

    @functools.cached_property
    def chemistry(self) -> DataFrame:
        return L.chemistry_layer(self.spark, self.data_dir)

    @functools.cached_property
    def geology(self) -> DataFrame:
        return L.geology_layer(self.spark, self.data_dir)

    # ---- tracks -----------------------------------------------------------------------
    @functools.cached_property
    def tracks(self) -> DataFrame:
        return tracks.load_tracks(self.read(T.SONAR))

    @functools.cached_property
    def footprints(self) -> DataFrame:
        return tracks.footprints(self.tracks, "literal", 500.0, "objectid", "geom", self.res)

    # ---- scores -----------------------------------------------------------------------
    def layer(self, name: str) -> DataFrame:
        return {"mapping": self.mapping, "occurrence": self.occurrence, "chemistry": self.chemistry,
                "geology": self.geology, "edna": self.edna, "wcsd": self.footprints}[name]

    def layer_cells(self, name: str) -> DataFrame:
        """The layer reduced to its cell column (plus the graded score for mapping)."""
        if name == "mapping":
            return self.mapping.select(self.cell, scoring.grade(F.col("val")).alias("score"))
        return self.layer(name).select(self.cell)

    @functools.cached_property
    def scores(self) -> DataFrame:
        layers = {name: self.layer_cells(name) for name in LAYER_NAMES}
        return materialize(scoring.score_cells(self.grid_cells, layers, self.cell), "scores", sort_by=self.cell)

    def rollup(self, res: int) -> DataFrame:
        return scoring.rollup(self.scores, res, self.cell, self.res)

    # ---- clean-up ---------------------------------------------------------------------
    def kept(self, name: str) -> DataFrame:
        return quality.split_orphans(self.layer(name), self.grid_for_join, self.cell)[0]

    def removed(self, name: str) -> DataFrame:
        return quality.split_orphans(self.layer(name), self.grid_for_join, self.cell)[1]

    @functools.cached_property
    def kept_counts(self) -> DataFrame:
        """(layer, kept_rows, removed_rows) for the six layers.

        Rows are counted per cell before the grid lookup, so a cell holding a large share of
        a layer is reduced inside each task and the join moves one row per distinct cell.
        """
        parts = []
        for name in LAYER_NAMES:
            per_cell = self.layer(name).groupBy(self.cell).agg(F.count(F.lit(1)).alias("_n"))
            tagged = per_cell.join(self.grid_for_join.withColumn("_in", F.lit(True)), self.cell, "left")
            kept = F.sum(F.when(F.col("_in").isNotNull(), F.col("_n")).otherwise(0))
            removed = F.sum(F.when(F.col("_in").isNull(), F.col("_n")).otherwise(0))
            parts.append(tagged.agg(F.coalesce(kept, F.lit(0)).cast("long").alias("kept_rows"),
                                    F.coalesce(removed, F.lit(0)).cast("long").alias("removed_rows"))
                         .select(F.lit(name).alias("layer"), "kept_rows", "removed_rows"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def obs_counts(self) -> dict[str, DataFrame]:
        """Observation counts for the metrics row: kept rows, mapped cells, and tracks."""
        kc = self.kept_counts
        obs = {g: kc.filter(F.col("layer") == g).select(F.col("kept_rows").alias("n"))
               for g in ("occurrence", "chemistry", "geology", "edna")}
        obs["mapped"] = kc.filter(F.col("layer") == "mapping").select(F.col("kept_rows").alias("n"))
        obs["wcsd"] = self.tracks.agg(F.count(F.lit(1)).alias("n"))
        return obs
