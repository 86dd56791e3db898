"""Live tables, restarts, undo and deliveries, over a small part of the ocean."""

import os

import pytest
from pyspark.sql import functions as F

from fathom.operators import quality
from fathom.plans import credits, deliveries, layers, refresh
from fathom.plans.live import LiveTables
from fathom.sources import tables as T


@pytest.fixture(scope="module")
def corner(spark, small_dir, tmp_path_factory):
    """The smallest tables with only the polygons that hold most geology samples' part of the sea."""
    root = str(tmp_path_factory.mktemp("corner"))
    for name in os.listdir(small_dir):
        if name != "water_polygons.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(root, name))
    T.read_table(spark, small_dir, T.WATER).orderBy("polygon_id").limit(12).write.parquet(T.table_path(root, T.WATER))
    return root


def test_live_tables_switch_and_restore(spark, tmp_out):
    live = LiveTables(spark, tmp_out)

    def publish(name, values):
        table = spark.createDataFrame([(v,) for v in values], "v int")
        path = os.path.join(tmp_out, f"{name}-{len(values)}")
        table.write.parquet(path)
        live.publish({name: (path, table.schema)})

    publish("a", [1, 2])
    publish("b", [5])
    live.snapshot("before")
    old = live.read("a")
    publish("a", [1, 2, 3])
    assert (live.read("a").count(), live.read("b").count(), old.count()) == (3, 1, 2)
    for _ in range(2):
        live.restore("before")
        assert sorted(r["v"] for r in live.read("a").collect()) == [1, 2]
    assert live.snapshot_names() == ["before"] and live.read_snapshot("before", "a").count() == 2


def test_table_difference_counts_repeats(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "k int, v string")
    assert tuple(quality.table_difference(a, b).first()) == (1, 1)
    assert tuple(quality.table_difference(a.limit(0), b.limit(0)).first()) == (0, 0)


@pytest.mark.parametrize("stop_after", ["snapshot", "clean"])
def test_a_restarted_refresh_ends_with_the_same_tables(spark, corner, stop_after):
    rows = refresh.refresh_restart(spark, corner, stop_after=stop_after).collect()
    assert {r["table_name"] for r in rows} == set(refresh.LIVE_TABLES)
    assert all((r["missing_rows"], r["extra_rows"]) == (0, 0) for r in rows)


def test_a_stop_in_the_middle_of_a_table_is_mended(spark, corner, tmp_out):
    live = refresh.refresh(spark, corner, "2026-05-31", tmp_out, stop_after="rollup")
    assert set(live.release()) == {"metrics_history"}
    (run,) = os.listdir(os.path.join(tmp_out, "runs"))
    for name in ("clean/occurrence", "metrics_history"):  # what stops while writing leave behind
        os.makedirs(os.path.join(tmp_out, "runs", run, name, "_temporary"))
    live = refresh.refresh(spark, corner, "2026-05-31", tmp_out)
    assert live.read("metrics_history").filter("date = '2026-05-31'").count() == 1
    assert live.read("occurrence").join(live.read("grid"), "hex_05", "left_anti").count() == 0


def test_a_layer_is_written_once(spark, corner, tmp_out):
    refresh.refresh(spark, corner, "2026-05-31", tmp_out, stop_after="snapshot")
    (run,) = os.listdir(os.path.join(tmp_out, "runs"))
    os.makedirs(os.path.join(tmp_out, "runs", run, "loaded", "geology", "_temporary"))  # what a stop while writing leaves
    live = refresh.refresh(spark, corner, "2026-05-31", tmp_out)
    written = spark.read.parquet(os.path.join(tmp_out, "runs", run, "loaded", "geology"))
    kept = live.read("geology")
    assert [r["removed_rows"] for r in live.read("layer_counts").filter("layer = 'geology'").collect()] == [
        written.count() - kept.count()] != [0]
    assert set(kept.inputFiles()) < set(written.inputFiles())


def test_an_undone_refresh_leaves_no_trace(spark, corner, tmp_out):
    rows = {r["table_name"]: r for r in refresh.refresh_undo(spark, corner, root=tmp_out).collect()}
    assert set(rows) == set(refresh.LIVE_TABLES) and all(r["differing_rows"] == 0 for r in rows.values())
    history = rows["metrics_history"]
    assert history["rows_second"] == history["rows_first"] + 1 == history["rows_restored"] + 1


def test_deliveries_give_the_tables_they_were_made_from(spark, corner, tmp_out):
    files = {}
    for name, sep in ((T.OCCURRENCES, "\t"), (T.CHEMISTRY, ","), (T.GEOLOGY, ","), (T.EDNA, ",")):
        files[name] = os.path.join(tmp_out, name)
        T.read_table(spark, corner, name).write.options(
            header=True, sep=sep, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(files[name])
    files[T.SONAR] = os.path.join(tmp_out, "tracks.geojson")
    with open(files[T.SONAR], "w") as fh:  # a made-up track under the provider's property names
        fh.write('{"type": "FeatureCollection", "features": [{"type": "Feature", "properties": {"OBJECTID": 7, "CRUISE_NAME": "C",'
                 ' "Shape__Length": 2.5}, "geometry": {"type": "LineString", "coordinates": [[1.0, 2.0], [3.0, 4.0]]}}]}')
    out = os.path.join(tmp_out, "tables")
    counts = {r["source"]: r["read_records"] for r in deliveries.load_deliveries(spark, files, out).collect()}
    for name, (source, _) in deliveries.DELIVERED.items():
        table = T.read_table(spark, corner, name)
        # empty text and NULL are both delivered as an empty field
        as_delivered = table.select(*[F.nullif(c, F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in table.dtypes])
        assert tuple(quality.table_difference(as_delivered, T.read_table(spark, out, name)).first()) == (0, 0), name
        assert counts[source] == table.count()
    track = T.read_table(spark, out, T.SONAR).first()
    assert (track["objectid"], track["cruise_name"], track["shape_length"]) == (7, "C", 2.5)


def test_changed_cells(spark):
    columns = "hex_05 long, mapping_score double, occurrence_score double, chemistry_score double, geology_score double, " \
              "edna_score double, wcsd_score double, combined_score double"
    before = spark.createDataFrame([(1, 1.0, None, None, None, None, None, 0.2), (2, None, 1.0, None, None, None, None, 0.2)], columns)
    after = spark.createDataFrame([(1, 1.0, None, None, None, None, None, 0.2), (2, 0.1, 0.0, None, None, None, 1.0, 0.2),
                                   (3, None, None, 1.0, None, None, None, 0.2)], columns)
    got = {r["hex_05"]: (r["gained"], r["lost"]) for r in credits.changed_cells(before, after).collect()}
    assert got == {2: (["mapping", "wcsd"], ["occurrence"]), 3: (["chemistry"], [])}


def test_load_report_counts_the_written_rows(spark, small_dir, tmp_out):
    for name, load in (("occurrence", layers.occurrence_load), ("edna", layers.edna_load)):
        out = os.path.join(tmp_out, name)
        kept = load(spark, small_dir, out).count()
        r = spark.read.json(os.path.join(out, "report")).first()
        assert r["rows_kept"] == kept == r["rows_read"] - r["dropped_key_repeats"] - r["dropped_selection"]


def test_credits_add_up_to_the_kept_rows(spark, corner):
    from fathom.plans.coverage import coverage_run

    kept = {r["layer"]: r["kept_rows"] for r in coverage_run(spark, corner).kept_counts.collect()}
    got = credits.contributor_credits(spark, corner).groupBy("layer").agg(F.sum("n_rows").alias("n")).collect()
    assert {r["layer"]: r["n"] for r in got} == {n: k for n, k in kept.items() if n != "mapping" and k}
