"""Readers for the input tables of an observation-coverage run.

Each input is one Parquet table in a data folder, named as below.  Readers select only
the columns a job needs, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

OCCURRENCES = "occurrences"
CHEMISTRY = "chemistry_samples"
GEOLOGY = "geology_samples"
EDNA = "edna_records"
SONAR = "sonar_tracks"
PIXELS = "type_pixels"
RASTER_GRID = "raster_grid"
SURVEY_PIXELS = "survey_pixels"
SURVEY_GRID = "survey_grid"
WATER = "water_polygons"
CELL_LIST = "ocean_cells"
METRICS_HISTORY = "metrics_history"

INPUT_TABLES = (METRICS_HISTORY, WATER, PIXELS, RASTER_GRID, SURVEY_PIXELS, SURVEY_GRID, OCCURRENCES, CHEMISTRY, GEOLOGY, EDNA,
                SONAR, CELL_LIST)


@dataclass(frozen=True)
class Inputs:
    """A data folder of which some tables lie elsewhere; it can stand wherever a data folder is expected."""

    folder: str
    other: str
    in_other: tuple[str, ...]


def table_path(data_dir: str | Inputs, name: str) -> str:
    """Path of input table ``name`` in ``data_dir``."""
    if isinstance(data_dir, Inputs):
        data_dir = data_dir.other if name in data_dir.in_other else data_dir.folder
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str | Inputs, name: str) -> DataFrame:
    """Input table ``name`` of ``data_dir`` (columns are pruned by the jobs that read it)."""
    return spark.read.parquet(table_path(data_dir, name))


def table_pattern(data_dir: str, name: str) -> str:
    """Path pattern of input table ``name`` for file streams.

    A stream reads a plain path only if it is a folder, but a pattern may match one file or a folder
    of part files.
    """
    return os.path.join(data_dir, f"{name}.parque[t]")
