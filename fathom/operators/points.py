"""Point observations: indexing to cells and quarantine of unplaceable positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions import cells


def index_points(df: DataFrame, lon: str, lat: str, res: int = 5, cell_col: str | None = None) -> DataFrame:
    """Add ``location`` struct<lon, lat> and the containing cell at ``res``.

    A NULL or non-finite coordinate, or |lat| > 90, gives a NULL cell; longitudes
    outside [-180, 180] wrap.  No shuffle: one Arrow batch per task slice.
    """
    cell_col = cell_col or f"hex_{res:02d}"
    return (df
            .withColumn("location", F.struct(F.col(lon).cast("double").alias("lon"),
                                             F.col(lat).cast("double").alias("lat")))
            .withColumn(cell_col, cells.point_to_cell(F.col(lat).cast("double"),
                                                      F.col(lon).cast("double"), res)))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def quarantine_reason(lon: Column, lat: Column) -> Column:
    """Why a position cannot be placed correctly; NULL when it can.

    First match wins: null (a coordinate NULL or non-finite), lat_range (|lat| > 90),
    lon_wrapped (|lon| > 180), zero (0, 0).
    """
    return (F.when(~(_finite(lon) & _finite(lat)), F.lit("null"))
            .when(F.abs(lat) > 90, F.lit("lat_range"))
            .when(F.abs(lon) > 180, F.lit("lon_wrapped"))
            .when((lon == 0) & (lat == 0), F.lit("zero")))
