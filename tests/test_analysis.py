"""Analyses of a run's layers against plain Python over the same rows."""

from collections import defaultdict

import pytest

from fathom.plans import analysis, coverage, metrics


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return coverage.coverage_run(spark, small_dir)


@pytest.fixture(scope="module")
def grid(run):
    return {r["hex_05"] for r in run.grid.select("hex_05").collect()}


def _sets(pairs):
    out = defaultdict(set)
    for key, value in pairs:
        out[key].add(value)
    return out


def test_species_per_cell(spark, small_dir, run, grid):
    seen = {}
    for layer in ("occurrence", "edna"):
        rows = run.layer(layer).select("hex_05", "species").collect()
        names = ((r["hex_05"], " ".join((r["species"] or "").lower().split())) for r in rows if r["hex_05"] in grid)
        seen[layer] = _sets((cell, name) for cell, name in names if name)
    got = {r["hex_05"]: tuple(r)[1:] for r in analysis.species_richness_per_cell(spark, small_dir).collect()}
    assert got and got == {
        cell: (len(seen["occurrence"][cell]), len(seen["edna"][cell]), len(seen["occurrence"][cell] | seen["edna"][cell]))
        for cell in set(seen["occurrence"]) | set(seen["edna"])}


def test_data_set_contribution(spark, small_dir, run, grid):
    rows = [r for r in run.occurrence.select("datasetkey", "hex_05").collect() if r["hex_05"] in grid]
    cells, owners = _sets(rows), _sets((cell, key) for key, cell in rows)
    got = {r["datasetkey"]: tuple(r)[1:] for r in analysis.dataset_cell_contribution(spark, small_dir).collect()}
    assert got and got == {
        key: (sum(r["datasetkey"] == key for r in rows), len(own), sum(len(owners[cell]) == 1 for cell in own))
        for key, own in cells.items()}


def test_cruise_summary(spark, small_dir, run):
    rows = run.chemistry.select("expocode", "station", "castnumber", "hex_05", "year").collect()
    by_cruise = defaultdict(list)
    for r in rows:
        by_cruise[r["expocode"]].append(r)
    expected = {}
    for cruise, own in by_cruise.items():
        years = [r["year"] for r in own if r["year"] not in (None, -9999)]
        expected[cruise] = (len({(r["station"], r["castnumber"]) for r in own}), len(own),
                            len({r["hex_05"] for r in own} - {None}), min(years, default=None), max(years, default=None))
    got = {r["expocode"]: tuple(r)[1:] for r in analysis.cruise_chemistry_summary(spark, small_dir).collect()}
    assert got and got == expected


def test_distinct_cells_per_layer(spark, small_dir, run, grid):
    got = {r["layer"]: (r["cells"], r["grid_cells"]) for r in metrics.layer_distinct_cells(spark, small_dir).collect()}
    assert set(got) == set(coverage.LAYER_NAMES)
    for layer in coverage.LAYER_NAMES:
        cells = {r["hex_05"] for r in run.layer(layer).select("hex_05").distinct().collect()} - {None}
        assert got[layer] == (len(cells), len(cells & grid)), layer
