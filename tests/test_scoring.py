"""Scores by hand: NULL against 0, graded mapping, coastal and pentagon roll-up divisors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fathom.operators import metrics, scoring

A = 0x85283473fffffff          # hexagon parent 8428347ffffffff
B = 0x85283477fffffff          # sibling under the same parent
PENT = (1 << 59) | (5 << 52) | (4 << 45) | ((1 << 30) - 1)   # pentagon, parent has 6 children


def _layers(spark, rows):
    return {name: spark.createDataFrame([(c,) for n, c in rows if n == name] or [], "hex_05 long")
            for name in scoring.SCORE_LAYERS if name != "mapping"}


def test_score_cells_null_zero_and_grades(spark):
    grid = spark.createDataFrame([(A,), (B,), (PENT,)], "hex_05 long")
    layers = _layers(spark, [("occurrence", A), ("occurrence", A), ("wcsd", A), ("edna", PENT),
                             ("chemistry", 0x8528340bfffffff)])      # the last cell is not in the grid
    mapping = spark.createDataFrame([(A, 11), (B, 42), (PENT, 70)], "hex_05 long, val int")
    layers["mapping"] = mapping.select("hex_05", scoring.grade(F.col("val")).alias("score"))
    got = {r["hex_05"]: r.asDict() for r in scoring.score_cells(grid, layers).collect()}
    assert got[A]["mapping_score"] == 1.0 and got[A]["occurrence_score"] == 1.0 and got[A]["wcsd_score"] == 1.0
    assert got[A]["chemistry_score"] is None
    assert got[A]["combined_score"] == pytest.approx(3 / 6)
    assert got[B]["mapping_score"] == pytest.approx(0.1) and got[B]["combined_score"] == pytest.approx(0.1 / 6)
    assert got[PENT]["mapping_score"] is None and got[PENT]["combined_score"] == pytest.approx(1 / 6)
    assert len(got) == 3


def test_rollup_divides_by_all_children(spark):
    grid = spark.createDataFrame([(A,), (B,), (PENT,)], "hex_05 long")
    layers = _layers(spark, [("occurrence", A), ("occurrence", B), ("edna", PENT)])
    scores = scoring.score_cells(grid, layers)
    up = {r["hex_04"]: r.asDict() for r in scoring.rollup(scores, 4).collect()}
    hex_parent = 0x8428347ffffffff
    assert up[hex_parent]["occurrence_score"] == pytest.approx(2 / 7)
    assert up[hex_parent]["edna_score"] is None
    pent_parent = [k for k in up if k != hex_parent][0]
    assert up[pent_parent]["edna_score"] == pytest.approx(1 / 6)
    assert up[pent_parent]["combined_score"] == pytest.approx(1 / 36)


def test_coverage_counts_and_empty_grid(spark):
    scores = spark.createDataFrame([(A, None, 1.0, None, None, None, None, 1 / 6),
                                    (B, 0.1, None, None, None, None, None, 0.1 / 6)],
                                   "hex_05 long, mapping_score double, occurrence_score double, chemistry_score double, "
                                   "geology_score double, edna_score double, wcsd_score double, combined_score double")
    cov = {r["group_name"]: (r["cells"], r["share"]) for r in metrics.coverage(scores).collect()}
    assert cov["combined"] == (2, 1.0) and cov["mapped"] == (1, 0.5) and cov["chemistry"] == (0, 0.0)
    empty = {r["group_name"]: r["share"] for r in metrics.coverage(scores.limit(0)).collect()}
    assert set(empty.values()) == {None}


def test_history_trend(spark):
    from fathom.plans.metrics import history_trend

    cols = ", ".join(["date date"] + [f"{c} {'double' if c.startswith('hexperc') else 'bigint'}"
                                       for c in metrics.METRICS_COLUMNS[1:]])
    def row(day, combined):
        values = {c: (0.5 if c.startswith("hexperc") else 1) for c in metrics.METRICS_COLUMNS[1:]}
        values["hexs_combined_explored"] = combined
        return tuple([dt.date(2026, day, 1)] + [values[c] for c in metrics.METRICS_COLUMNS[1:]])

    # made-up history: March was run twice
    history = spark.createDataFrame([row(1, 10), row(2, 15), row(3, 12), row(3, 20)], cols)
    got = {(str(r["date"]), r["group_name"]): (r["cells"], r["change"]) for r in history_trend(history).collect()}
    assert got[("2026-01-01", "combined")] == (10, None)
    assert got[("2026-02-01", "combined")] == (15, 5)
    assert got[("2026-03-01", "combined")] == (20, 5)
    assert got[("2026-03-01", "mapexempt")] == (1, 0)
    assert len(got) == 3 * 8
