"""Coverage metrics of a score table and the dated metrics history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Metric groups in history-table order, with the score column each one counts.
GROUPS = (("combined", "combined_score"), ("mapped", "mapping_score"), ("occurrence", "occurrence_score"),
          ("chemistry", "chemistry_score"), ("geology", "geology_score"), ("edna", "edna_score"),
          ("wcsd", "wcsd_score"))
OBS_GROUPS = ("mapped", "occurrence", "chemistry", "geology", "edna", "wcsd")
SAMPLE_SCORES = ("occurrence_score", "chemistry_score", "geology_score", "edna_score")

METRICS_COLUMNS = (["date"] + [c for g, _ in GROUPS for c in
                               (f"hexs_{g}_explored", f"hexperc_{g}_explored", f"obs_{g}" if g != "combined" else "obs_combined")]
                   + ["hexs_mapexempt_explored", "hexperc_mapexempt_explored", "obs_mapexempt_explored"])


def cell_counts(scores: DataFrame) -> DataFrame:
    """One row: grid cells, and per group the cells with score above 0 (one pass)."""
    aggs = [F.count(F.lit(1)).alias("n_cells")]
    aggs += [F.count_if(F.col(col) > 0).alias(f"hexs_{g}") for g, col in GROUPS]
    sample_any = None
    for c in SAMPLE_SCORES:
        cond = F.coalesce(F.col(c) > 0, F.lit(False))
        sample_any = cond if sample_any is None else (sample_any | cond)
    aggs.append(F.count_if(sample_any).alias("hexs_mapexempt"))
    return scores.agg(*aggs)


def share(count_col: str, total_col: str = "n_cells"):
    """count / total as a fraction; NULL for an empty grid."""
    return F.when(F.col(total_col) > 0, F.col(count_col) / F.col(total_col))


def coverage(scores: DataFrame) -> DataFrame:
    """Per group: cells observed and their share of the grid."""
    counts = cell_counts(scores)
    stack = ", ".join(f"'{g}', hexs_{g}" for g, _ in GROUPS)
    long = counts.selectExpr("n_cells", f"stack({len(GROUPS)}, {stack}) as (group_name, cells)")
    return long.select("group_name", F.col("cells").cast("long"), share("cells").alias("share"))


def _named_values(df: DataFrame, columns) -> DataFrame:
    """A one-row frame as (name, value) rows."""
    stack = ", ".join(f"'{c}', cast(`{c}` as bigint)" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {stack}) as (name, value)")


def metrics_row(scores: DataFrame, obs: dict[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """The 25-column metrics row for ``as_of``.

    ``obs`` maps mapped, occurrence, chemistry, geology, edna and wcsd to one-row frames
    with a column ``n``.  The one-row results are tagged and gathered by one aggregation.
    """
    counts = cell_counts(scores)
    parts = [_named_values(counts, counts.columns)]
    parts += [obs[g].select(F.lit(f"obs_{g}").alias("name"), F.col("n").cast("long").alias("value"))
              for g in OBS_GROUPS]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    names = counts.columns + [f"obs_{g}" for g in OBS_GROUPS]
    row = values.agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in names])
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    cols = [F.lit(as_of).cast("date").alias("date")]
    obs_total = None
    for g in OBS_GROUPS:
        obs_total = F.col(f"obs_{g}") if obs_total is None else obs_total + F.col(f"obs_{g}")
    for g, _ in GROUPS:
        cols.append(F.col(f"hexs_{g}").cast("long").alias(f"hexs_{g}_explored"))
        cols.append(share(f"hexs_{g}").alias(f"hexperc_{g}_explored"))
        cols.append((obs_total if g == "combined" else F.col(f"obs_{g}")).cast("long")
                    .alias("obs_combined" if g == "combined" else f"obs_{g}"))
    cols.append(F.col("hexs_mapexempt").cast("long").alias("hexs_mapexempt_explored"))
    cols.append(share("hexs_mapexempt").alias("hexperc_mapexempt_explored"))
    cols.append((F.col("obs_occurrence") + F.col("obs_chemistry") + F.col("obs_geology") + F.col("obs_edna"))
                .cast("long").alias("obs_mapexempt_explored"))
    return row.select(*cols)


def upsert_history(history: DataFrame, new_row: DataFrame) -> DataFrame:
    """History without rows for the new row's date, plus the new row."""
    dates = new_row.select("date").distinct()
    kept = history.join(F.broadcast(dates), "date", "left_anti")
    return kept.select(*METRICS_COLUMNS).unionByName(new_row.select(*METRICS_COLUMNS))
