"""Planning of expeditions: which survey lines add most unexplored ocean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import tracks
from fathom.plans.coverage import coverage_run
from fathom.session import materialize, prepare
from fathom.sources import tables as T

# A cell counts as explored once one of these types was observed in it; a passing survey ship is not enough.
EXPLORED_BY = ("mapping", "occurrence", "chemistry", "geology", "edna")


def largest_additions(visits: DataFrame, n: int) -> list[tuple[int, int]]:
    """Up to ``n`` lines, each the one that adds most cells to those before it, as (line, cells added).

    ``visits`` has (line, cell) without repeats.  Of lines that add equally many, the smallest comes first.
    Only the chosen line of each step reaches the driver.
    """
    picks = []
    left = materialize(visits.select("line", "cell"), "line-visits")
    while len(picks) < n:
        best = left.groupBy("line").count().orderBy(F.desc("count"), "line").first()
        if best is None:
            break
        picks.append((best["line"], best["count"]))
        added = left.filter(F.col("line") == best["line"]).select("cell")
        left = materialize(left.join(added, "cell", "left_anti"), "line-visits")
    return picks


def expedition_plan(spark: SparkSession, data_dir: str, n: int = 25, step: float = 500.0) -> DataFrame:
    """The ``n`` planned survey lines to sail first, by the unexplored grid cells each adds to those before.

    Lines are sampled every ``step`` metres and take the short way across longitude 180.  The plan ends early
    when no line adds a cell.
    """
    prepare(spark)
    run = coverage_run(spark, data_dir, raster=(T.SURVEY_PIXELS, T.SURVEY_GRID))
    explored = F.greatest(*[F.coalesce(F.col(f"{name}_score"), F.lit(0.0)) for name in EXPLORED_BY]) > 0
    points = tracks.footprints(run.tracks, "spaced", step, short_way=True)
    visits = points.select(F.col("objectid").alias("line"), F.col(run.cell).alias("cell")).distinct()
    unexplored = run.scores.filter(~explored).select(F.col(run.cell).alias("cell"))
    picks = largest_additions(visits.join(unexplored, "cell", "left_semi"), n)
    rows, total = [], 0
    for rank, (line, added) in enumerate(picks, 1):
        total += added
        rows.append((rank, line, added, total))
    plan = spark.createDataFrame(rows, "rank int, objectid long, new_cells long, total_cells long")
    return plan.join(run.tracks.select("objectid", "cruise_name"), "objectid").select(
        "rank", "objectid", "cruise_name", "new_cells", "total_cells")
