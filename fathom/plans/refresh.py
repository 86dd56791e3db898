"""The monthly refresh as one Spark application.

Steps, in order: snapshot the live tables, load and index the six layers, score the grid, roll the scores
up, remove orphan observations, check keys and references, and add the dated metrics row to the history.
Every step writes its tables under ``root/runs`` and reads those of the steps before it; they become live
together at the end.  A layer is written once, its orphans apart, so removing them moves no rows.  A refresh that was stopped and is started again for the same date and inputs goes on
after its last finished step; with other inputs it starts afresh.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fathom.operators import metrics as M
from fathom.operators import quality
from fathom.plans import exports, layers, metrics
from fathom.plans.coverage import LAYER_NAMES, CoverageRun
from fathom.plans.live import LiveTables
from fathom.session import path_exists, prepare, read_small, scratch_path, write_small
from fathom.sources import tables as T

# Steps after which a refresh may be stopped.
STEPS = ("snapshot", "load", "score", "rollup", "clean", "check")
LIVE_TABLES = ("grid", "occurrence", "chemistry", "geology", "edna", "tracks", "footprints", "mapping",
               "scores_05", "scores_04", "scores_03", "metrics_history")
# The layer table that each live table of observations holds, where the names differ.
_LAYER_OF = {"footprints": "wcsd"}
# The first inputs and the corrected or newer ones of a pair of refreshes.
CUTOFF = "2020-01-01"


class _Stopped(Exception):
    pass


class Refresh:
    """One refresh: its folder, its finished steps and its tables."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date, run: CoverageRun):
        self.spark, self.root, self.as_of, self.run = spark, root, as_of, run
        self.live = LiveTables(spark, root)
        inputs = hashlib.sha256(repr(run.inputs).encode()).hexdigest()[:12]
        number = 1
        while path_exists(spark, self._folder(inputs, number, "PUBLISHED")):
            number += 1
        self.folder = self._folder(inputs, number)

    def _folder(self, inputs: str, number: int, *names: str) -> str:
        return os.path.join(self.root, "runs", f"{self.as_of.isoformat()}-{inputs}-{number}", *names)

    def path(self, *names: str) -> str:
        return os.path.join(self.folder, *names)

    def step(self, name: str, work: Callable[[], str | None], stop_after: str | None) -> None:
        """Run a step unless it is finished; what a stopped one has written is written again."""
        marker = self.path(f"{name}.done")
        if not path_exists(self.spark, marker):
            write_small(self.spark, marker, work() or "")
        if name == stop_after:
            raise _Stopped

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, tables: dict[str, DataFrame]) -> None:
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(self.path(name))

    # ---- steps --------------------------------------------------------------------------
    def snapshot(self) -> str:
        if "metrics_history" not in self.live.release():
            history = T.read_table(self.spark, self.run.data_dir, T.METRICS_HISTORY).select(*M.METRICS_COLUMNS)
            self.write({"first_history": history})
            self.live.publish({"metrics_history": (self.path("first_history"), history.schema)})
        name = exports.snapshot_name(dt.datetime.now())
        while name in self.live.snapshot_names():
            name += "_"
        self.live.snapshot(name)
        return name

    def load(self) -> str:
        """Write the grid, the tracks and the layers; returns the layers' schemas."""
        run = self.run
        self.write({"grid": run.grid, "tracks": run.tracks})
        run.use(tracks=self.table("tracks"),
                occurrence=layers.occurrence_layer(self.spark, run.data_dir, None, run.interpreted_before))
        for name in LAYER_NAMES:
            quality.write_split(run.layer(name), run.grid_for_join, self.path("loaded", name))
        return json.dumps({name: run.layer(name).schema.jsonValue() for name in LAYER_NAMES})

    def use_loaded(self) -> None:
        """Later steps read the written layers instead of working them out again."""
        schemas = json.loads(read_small(self.spark, self.path("load.done")))
        loaded = {name: quality.read_split(self.spark, self.path("loaded", name), StructType.fromJson(schema))
                  for name, schema in schemas.items()}
        self.run.use(grid=self.table("grid"), tracks=self.table("tracks"), footprints=loaded.pop("wcsd"), **loaded)

    def clean(self) -> None:
        """Count the orphans, which lie apart; only the other rows of a layer become live."""
        counts = [quality.split_counts(self.spark, self.path("loaded", name))
                  .select(F.lit(name).alias("layer"), "kept_rows", "removed_rows") for name in LAYER_NAMES]
        self.write({"clean_counts": reduce(DataFrame.unionByName, counts)})

    def check(self) -> None:
        self.write({"checks/references": metrics.reference_checks(self.run),
                    "checks/keys": metrics.key_checks(self.spark, self.run.data_dir)})

    def metrics(self) -> None:
        self.run.use(kept_counts=self.table("clean_counts"))
        row = M.metrics_row(self.run.scores, self.run.obs_counts(), self.as_of)
        snapshot = read_small(self.spark, self.path("snapshot.done"))
        history = self.live.read_snapshot(snapshot, "metrics_history")
        self.write({"metrics_history": M.upsert_history(history, row)})

    def publish(self) -> None:
        """Make all tables live at once, layers without their orphans."""
        tables = {}
        for name in LIVE_TABLES:
            layer = _LAYER_OF.get(name, name)
            if layer in LAYER_NAMES:
                tables[name] = quality.kept_path(self.path("loaded", layer)), self.run.layer(layer).schema
            else:
                tables[name] = self.path(name), self.table(name).schema
        # how many rows of each layer the clean-up kept and removed
        tables["layer_counts"] = self.path("clean_counts"), self.table("clean_counts").schema
        self.live.publish(tables)
        write_small(self.spark, self.path("PUBLISHED"), "")


def refresh(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, root: str | None = None,
            raster: tuple[str, str] = (T.PIXELS, T.RASTER_GRID), interpreted_before: str | None = None,
            stop_after: str | None = None) -> LiveTables:
    """Run the refresh for ``as_of`` and return the live tables of ``root``.

    ``raster`` names the pixel table and its georeference, and ``interpreted_before`` leaves out occurrence
    records interpreted later.  ``stop_after``, one of STEPS, ends the run there, as a failure would; the
    live tables are then still the old ones.
    """
    if stop_after not in (None, *STEPS):
        raise ValueError(f"no such step: {stop_after}")
    prepare(spark)
    as_of = metrics._as_of(as_of)
    root = root or scratch_path(spark, "refresh")
    job = Refresh(spark, root, as_of, CoverageRun(spark, data_dir, raster=raster, interpreted_before=interpreted_before))
    try:
        job.step("snapshot", job.snapshot, stop_after)
        job.step("load", job.load, stop_after)
        job.use_loaded()
        job.step("score", lambda: job.write({"scores_05": job.run.scores}), stop_after)
        job.run.use(scores=job.table("scores_05"))
        job.step("rollup", lambda: job.write({"scores_04": job.run.rollup(4), "scores_03": job.run.rollup(3)}), stop_after)
        job.step("clean", job.clean, stop_after)
        job.step("check", job.check, stop_after)
        job.step("metrics", job.metrics, stop_after)
        job.publish()
    except _Stopped:
        pass
    return job.live


def monthly_refresh(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                    root: str | None = None) -> DataFrame:
    """Run every step of the refresh for ``as_of`` and return the metrics history after it.

    The history is seeded from the input folder's history table when ``root`` has none yet.
    """
    return refresh(spark, data_dir, as_of, root).read("metrics_history")


def _compared(tables: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """(table_name, missing_rows, extra_rows) of each second table against the first."""
    return reduce(DataFrame.unionByName, [quality.table_difference(a, b).select(
        F.lit(name).alias("table_name"), "missing_rows", "extra_rows") for name, a, b in tables])


def _counted(tables: dict[str, DataFrame], column: str) -> DataFrame:
    """(table_name, ``column``): the rows of every table."""
    return reduce(DataFrame.unionByName, [t.agg(F.count(F.lit(1)).alias(column)).select(
        F.lit(name).alias("table_name"), column) for name, t in tables.items()])


def refresh_restart(spark: SparkSession, data_dir: str, as_of: dt.date | str = "2027-01-01",
                    stop_after: str = "load") -> DataFrame:
    """Compare the tables of a refresh that was stopped after a step and started again with an uninterrupted one's.

    Returns each live table's rows, and those that the restarted refresh lacks or has beyond them.
    """
    inputs = {"as_of": as_of, "raster": (T.SURVEY_PIXELS, T.SURVEY_GRID)}
    whole = refresh(spark, data_dir, root=scratch_path(spark, "refresh"), **inputs)
    root = scratch_path(spark, "refresh")
    refresh(spark, data_dir, root=root, stop_after=stop_after, **inputs)
    restarted = refresh(spark, data_dir, root=root, **inputs)
    rows = _counted({n: whole.read(n) for n in LIVE_TABLES}, "n_rows")
    return rows.join(_compared([(n, whole.read(n), restarted.read(n)) for n in LIVE_TABLES]), "table_name")


def refresh_undo(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, root: str | None = None) -> DataFrame:
    """Undo a refresh: restore the live tables from the snapshot that it took first, and prove that nothing is lost.

    A first refresh sees the occurrences interpreted before ``cutoff`` and the older raster, a second one
    everything and the newer raster.  Returns each live table's rows after the first, after the second
    and after restoring, and the rows in which the restored table differs from the first.
    """
    root = root or scratch_path(spark, "refresh")
    live = refresh(spark, data_dir, "2027-01-01", root, interpreted_before=cutoff)
    first = {n: live.read(n) for n in LIVE_TABLES}
    refresh(spark, data_dir, "2027-02-01", root, raster=(T.SURVEY_PIXELS, T.SURVEY_GRID))
    second = {n: live.read(n) for n in LIVE_TABLES}
    live.restore(live.snapshot_names()[-1])
    restored = {n: live.read(n) for n in LIVE_TABLES}
    counts = [_counted(t, f"rows_{when}") for when, t in (("first", first), ("second", second), ("restored", restored))]
    differing = _compared([(n, first[n], restored[n]) for n in LIVE_TABLES]).select(
        "table_name", (F.col("missing_rows") + F.col("extra_rows")).alias("differing_rows"))
    return reduce(lambda a, b: a.join(b, "table_name"), [*counts, differing])
