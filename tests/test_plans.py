"""Plan checks: scoring stays in the JVM, has no Cartesian product, and is partition-count stable."""

from pyspark.sql import functions as F

from fathom.operators import scoring

CELLS = [0x85283473fffffff, 0x85283477fffffff, 0x8528340bfffffff, 0x85283447fffffff]


def _inputs(spark):
    grid = spark.createDataFrame([(c,) for c in CELLS], "hex_05 long")
    rows = [(CELLS[i % 3], name) for i, name in enumerate(scoring.SCORE_LAYERS * 3)]
    obs = spark.createDataFrame(rows, "hex_05 long, layer string")
    layers = {name: obs.filter(F.col("layer") == name).select("hex_05") for name in scoring.SCORE_LAYERS}
    return grid, layers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_and_rollup_plans_stay_in_the_jvm(spark):
    grid, layers = _inputs(spark)
    for df in (scoring.score_cells(grid, layers), scoring.rollup(scoring.score_cells(grid, layers), 4)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "ArrowEval" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_results_do_not_depend_on_partition_count(spark):
    grid, layers = _inputs(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in scoring.rollup(scoring.score_cells(grid, layers), 4).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
