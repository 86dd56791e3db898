"""A whole run on the smallest tables: roll-ups, clean-up and metrics against DuckDB, and reruns."""

import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from fathom.functions import cells
from fathom.operators import metrics as M
from fathom.plans import metrics, refresh
from fathom.plans.coverage import LAYER_NAMES, coverage_run


def _rows(rows):
    return Counter(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in r) for r in rows)


@pytest.fixture(scope="module")
def exported(spark, small_dir, tmp_path_factory):
    run = coverage_run(spark, small_dir)
    out = str(tmp_path_factory.mktemp("run"))
    run.scores.write.parquet(os.path.join(out, "scores"))
    run.grid.write.parquet(os.path.join(out, "grid"))
    for name in LAYER_NAMES:
        run.layer(name).select("hex_05").write.parquet(os.path.join(out, name))
    con = duckdb.connect()
    for t in ("scores", "grid", *LAYER_NAMES):
        con.sql(f"create view {t} as select * from '{out}/{t}/*.parquet'")
    return run, con


def test_cleanup_and_metrics_match_sql(spark, exported, small_dir):
    run, con = exported
    kept = {r["layer"]: (r["kept_rows"], r["removed_rows"]) for r in run.kept_counts.collect()}
    for name in LAYER_NAMES:
        k = con.sql(f"select count(*) filter (where hex_05 in (select hex_05 from grid)), "
                    f"count(*) filter (where hex_05 is null or hex_05 not in (select hex_05 from grid)) from {name}"
                    ).fetchall()[0]
        assert kept[name] == tuple(k), name
    row = metrics.monthly_metrics(spark, small_dir, "2026-01-31").first().asDict()
    n_cells = con.sql("select count(*) from scores").fetchall()[0][0]
    for group, col in M.GROUPS:
        hexs = con.sql(f"select count(*) from scores where {col} > 0").fetchall()[0][0]
        assert row[f"hexs_{group}_explored"] == hexs
        assert row[f"hexperc_{group}_explored"] == pytest.approx(hexs / n_cells)
    assert row["obs_occurrence"] == kept["occurrence"][0]
    assert row["obs_wcsd"] == run.tracks.count()
    assert row["obs_combined"] == sum(row[f"obs_{g}"] for g in ("mapped", "occurrence", "chemistry", "geology",
                                                               "edna", "wcsd"))


def test_scores_cover_the_grid_once(exported):
    run, con = exported
    assert run.scores.count() == run.grid.count() == run.scores.select("hex_05").distinct().count()
    assert run.grid.filter(~cells.is_valid_cell("hex_05", 5)).count() == 0
    bad = run.scores.filter(F.abs(F.col("combined_score") - (
        sum(F.coalesce(F.col(c), F.lit(0.0)) for c in ("mapping_score", "occurrence_score", "chemistry_score",
                                                        "geology_score", "edna_score", "wcsd_score")) / 6)) > 1e-12)
    assert bad.count() == 0


def test_refresh_rerun_gives_the_same_history(spark, small_dir, tmp_out):
    first = refresh.monthly_refresh(spark, small_dir, "2026-01-31", root=tmp_out)
    once = _rows(first.collect())
    again = refresh.monthly_refresh(spark, small_dir, "2026-01-31", root=tmp_out)
    assert _rows(again.collect()) == once
    upsert = metrics.metrics_history_upsert(spark, small_dir, "2026-01-31")
    assert _rows(upsert.collect()) == once
    dated = [r for r in again.collect() if str(r["date"]) == "2026-01-31"]
    assert len(dated) == 1


def test_sketch_estimates_hold_their_bounds(spark, small_dir, tmp_out):
    from fathom.plans import analysis

    run = coverage_run(spark, small_dir)
    run.occurrence.select("datasetkey", "hex_05", "depth_m").write.parquet(os.path.join(tmp_out, "occ"))
    con = duckdb.connect()
    exact = dict(con.sql(f"select datasetkey, count(distinct hex_05) from '{tmp_out}/occ/*.parquet' "
                         "where hex_05 is not null group by 1").fetchall())
    got = {r["datasetkey"]: r["approx_cells"] for r in analysis.approx_dataset_cells(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert got[key] == n if n <= 100 else abs(got[key] - n) <= 0.05 * n
    depths = sorted(v for (v,) in con.sql(f"select depth_m from '{tmp_out}/occ/*.parquet' "
                                          "where isfinite(depth_m) and depth_m >= 0").fetchall())
    row = [r for r in analysis.approx_depth_quantiles(spark, small_dir).collect() if r["layer"] == "occurrence"][0]
    assert row["n_values"] == len(depths)
    for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
        ranks = [i for i, d in enumerate(depths) if d == v]
        assert ranks and min(abs(i - q * len(depths)) for i in ranks) <= 0.01 * len(depths) + 1


def test_history_survives_a_stop_in_its_first_write(spark, small_dir, tmp_out):
    whole = _rows(refresh.monthly_refresh(spark, small_dir, "2026-02-28", root=os.path.join(tmp_out, "a")).collect())
    os.makedirs(os.path.join(tmp_out, "b", "metrics_history", "date=2026-02-28"))  # what such a stop leaves
    assert _rows(refresh.monthly_refresh(spark, small_dir, "2026-02-28", root=os.path.join(tmp_out, "b")).collect()) == whole


def test_a_new_run_starts_when_inputs_change(spark, small_dir, tmp_out):
    for name in os.listdir(small_dir):
        os.symlink(os.path.join(small_dir, name), os.path.join(tmp_out, name))
    first = coverage_run(spark, tmp_out)
    assert coverage_run(spark, tmp_out) is first
    extra = spark.read.parquet(os.path.join(small_dir, "chemistry_samples.parquet")).limit(0)
    os.remove(os.path.join(tmp_out, "chemistry_samples.parquet"))
    extra.write.parquet(os.path.join(tmp_out, "chemistry_samples.parquet"))
    assert coverage_run(spark, tmp_out) is not first
