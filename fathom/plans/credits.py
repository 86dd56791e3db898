"""Jobs that explain the scores: who contributed to them, and what changed between two refreshes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import scoring
from fathom.plans.coverage import coverage_run
from fathom.sources import tables as T

# The column that names an observation's source, and the one with its licence if there is one.
CREDITED = {"occurrence": ("datasetkey", "license"), "chemistry": ("doi", None), "geology": ("repository", None),
            "edna": ("dataset_id", "license"), "wcsd": ("citation_link", None)}


def contributor_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source with observations inside the grid: its rows, distinct cells and licences.

    Sources are compared exactly as given.  Observations without a source share one row per layer, so that
    missing credits show.
    """
    run = coverage_run(spark, data_dir)
    parts = []
    for name, (source, licence) in CREDITED.items():
        kept = run.kept(name)
        if name == "wcsd":
            kept = kept.join(run.tracks.select("objectid", source), "objectid", "left")
        # rows of one source in one cell are counted in each task first, so a large source is spread
        per_cell = kept.groupBy(F.col(source).alias("source"), "hex_05",
                                (F.col(licence) if licence else F.lit(None).cast("string")).alias("licence")).count()
        parts.append(per_cell.groupBy("source").agg(
            F.sum("count").alias("n_rows"), F.count_distinct("hex_05").alias("cells"),
            F.array_sort(F.collect_set("licence")).alias("licences")).select(F.lit(name).alias("layer"), "*"))
    return reduce(DataFrame.unionByName, parts)


def changed_cells(before: DataFrame, after: DataFrame, cell_col: str = "hex_05") -> DataFrame:
    """Cells of which some type's score is above 0 in one of two score tables only, with the types gained and lost."""
    def side(scores: DataFrame, name: str) -> DataFrame:
        found = [F.coalesce(F.col(c) > 0, F.lit(False)) for c in scoring.SCORE_COLUMNS]
        return scores.select(cell_col, F.col("combined_score").alias(f"combined_{name}"), F.array(*found).alias(name))

    both = side(before, "before").join(side(after, "after"), cell_col, "full")
    types = F.array(*[F.lit(n) for n in scoring.SCORE_LAYERS])

    def only(here: str, there: str):
        """Types found on one side; a cell that the other side lacks has none there."""
        return F.filter(types, lambda t, i: F.coalesce(F.get(here, i), F.lit(False)) & ~F.coalesce(F.get(there, i), F.lit(False)))

    out = both.select(cell_col, "combined_before", "combined_after", only("after", "before").alias("gained"),
                      only("before", "after").alias("lost"))
    return out.filter((F.size("gained") > 0) | (F.size("lost") > 0))


def score_changes(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01") -> DataFrame:
    """What a newer delivery changed: ocean cells that gained or lost an observation type.

    The earlier scores see the occurrences interpreted before ``cutoff`` and the older raster, the later ones
    all occurrences and the newer raster.
    """
    before = coverage_run(spark, data_dir, interpreted_before=cutoff)
    after = coverage_run(spark, data_dir, raster=(T.SURVEY_PIXELS, T.SURVEY_GRID))
    return changed_cells(before.scores, after.scores)
