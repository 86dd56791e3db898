"""Analyses of where and when the ocean was observed, built on the layers of a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.plans.coverage import coverage_run
from fathom.session import prepare

# Buckets of the cardinality sketch as a power of two; the standard error is then about 0.8%.
SKETCH_BITS = 14
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _species_key(c):
    """Species name compared without case and with white space runs collapsed; NULL when empty."""
    k = F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))
    return F.when(F.length(k) > 0, k)


def species_richness_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct species per grid cell among occurrences, among eDNA records, and in both."""
    prepare(spark)
    run = coverage_run(spark, data_dir)
    rows = _union([run.kept(name).select("hex_05", _species_key(F.col("species")).alias("sp"))
                   .withColumn("src", F.lit(name)) for name in ("occurrence", "edna")])
    pairs = rows.filter(F.col("sp").isNotNull()).groupBy("hex_05", "sp").agg(
        F.max((F.col("src") == "occurrence").cast("int")).alias("in_occ"),
        F.max((F.col("src") == "edna").cast("int")).alias("in_edna"))
    return pairs.groupBy("hex_05").agg(
        F.sum("in_occ").cast("long").alias("n_species_occurrence"),
        F.sum("in_edna").cast("long").alias("n_species_edna"),
        F.count(F.lit(1)).alias("n_species_total"))


def dataset_cell_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occurrence data set: records, grid cells, and cells no other data set observed.

    Cells are first reduced to (cell, data set) pairs; a cell's number of data sets comes
    from a grouping of those pairs, so a data set holding a large share of all rows is
    absorbed by partial aggregation rather than landing in one task.
    """
    prepare(spark)
    kept = coverage_run(spark, data_dir).kept("occurrence").select("datasetkey", "hex_05")
    pairs = kept.groupBy("hex_05", "datasetkey").agg(F.count(F.lit(1)).alias("n"))
    per_cell = pairs.groupBy("hex_05").agg(F.count(F.lit(1)).alias("n_sets"))
    tagged = pairs.join(per_cell, "hex_05")
    return tagged.groupBy("datasetkey").agg(
        F.sum("n").cast("long").alias("n_records"),
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("n_sets") == 1).alias("unique_cells"))


def _year(text):
    y = F.trim(text)
    v = F.when(y.rlike(r"^[+-]?[0-9]+$"), y.try_cast("int"))
    return F.when(v.between(1800, 2100), v)


def coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells first observed in each year per layer, with the running total."""
    prepare(spark)
    run = coverage_run(spark, data_dir)
    chem_year = F.col("year").cast("double")
    chem_year = F.when((chem_year != -9999) & (chem_year == F.floor(chem_year)), chem_year.cast("int"))
    years = {
        "occurrence": run.kept("occurrence").select("hex_05", _year(F.col("year")).alias("year")),
        "chemistry": run.kept("chemistry").select("hex_05", F.when(chem_year.between(1800, 2100), chem_year)
                                                   .alias("year")),
        "geology": run.kept("geology").select("hex_05", _year(F.substring("date", 1, 4)).alias("year")),
        "edna": run.kept("edna").select("hex_05", _year(F.col("year")).alias("year")),
        "wcsd": run.kept("wcsd").join(run.tracks.select("objectid", "start_date"), "objectid")
                   .select("hex_05", _year(F.substring("start_date", 1, 4)).alias("year")),
    }
    firsts = _union([df.filter(F.col("year").isNotNull()).groupBy("hex_05").agg(F.min("year").alias("year"))
                     .withColumn("layer", F.lit(name)) for name, df in years.items()])
    per_year = firsts.groupBy("layer", "year").agg(F.count(F.lit(1)).alias("new_cells"))
    running = Window.partitionBy("layer").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.select("layer", F.col("year").cast("int"), "new_cells",
                           F.sum("new_cells").over(running).cast("long").alias("cumulative_cells"))


def cruise_chemistry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cruise: casts, bottles, distinct cells sampled and first and last year."""
    prepare(spark)
    chem = coverage_run(spark, data_dir).chemistry.select("expocode", "station", "castnumber", "year", "hex_05")
    year = F.when(F.col("year") != -9999, F.col("year"))
    return chem.groupBy("expocode").agg(
        F.count_distinct(F.struct("station", "castnumber")).alias("n_casts"),
        F.count(F.lit(1)).alias("n_bottles"),
        F.count_distinct("hex_05").alias("cells"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"))


def approx_dataset_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occurrence data set: exact records and a sketch estimate of distinct cells, in one pass."""
    prepare(spark)
    occ = coverage_run(spark, data_dir).occurrence.select("datasetkey", "hex_05").filter(F.col("hex_05").isNotNull())
    return occ.groupBy("datasetkey").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("hex_05", F.lit(SKETCH_BITS))).alias("approx_cells"))


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layer: count of finite depths of at least 0, and sketch estimates of p50 and p90."""
    prepare(spark)
    run = coverage_run(spark, data_dir)
    depth = {"occurrence": (run.occurrence, "depth_m"), "chemistry": (run.chemistry, "depth"),
             "geology": (run.geology, "depth"), "edna": (run.edna, "depth")}
    parts = []
    for name, (df, col) in depth.items():
        d = F.col(col).cast("double")
        vals = df.select(F.when(~F.isnan(d) & (F.abs(d) != float("inf")) & (d >= 0), d).alias("d"))
        q = F.percentile_approx("d", [0.5, 0.9], QUANTILE_ACCURACY)
        parts.append(vals.agg(F.count("d").alias("n_values"), q.alias("q"))
                     .select(F.lit(name).alias("layer"), "n_values", F.col("q")[0].alias("p50"),
                             F.col("q")[1].alias("p90")))
    return _union(parts)
