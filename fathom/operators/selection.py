"""Record selection, text parsing and version de-duplication for the point layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with optional fraction (or a bare fraction),
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Occurrence issue flags that mark an unusable position.
GEOSPATIAL_ISSUES = ("ZERO_COORDINATE", "COORDINATE_OUT_OF_RANGE", "COORDINATE_INVALID",
                     "COUNTRY_COORDINATE_MISMATCH")

MACHINE_OBSERVATION = "MACHINE_OBSERVATION"

# Keys are told apart by this many hash values where a set of them is sent to every task.
KEY_BUCKETS = 1 << 20


def parse_decimal(text: Column) -> Column:
    """Text trimmed of white space read as a decimal number; NULL when it does not parse."""
    t = F.btrim(text, F.lit(" \t\n\r\f\v"))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def is_finite(c: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def occurrence_predicate(min_depth: float = 200.0) -> Column:
    """Deep, machine-observed records with coordinates and no geospatial issue flag."""
    depth = parse_decimal(F.col("depth"))
    flags = F.split(F.coalesce(F.col("issue"), F.lit("")), ";")
    bad = F.array(*[F.lit(x) for x in GEOSPATIAL_ISSUES])
    return ((F.col("basisofrecord") == F.lit(MACHINE_OBSERVATION))
            & F.col("decimallatitude").isNotNull() & F.col("decimallongitude").isNotNull()
            & is_finite(depth) & (depth > F.lit(min_depth))
            & ~F.arrays_overlap(flags, bad))


def edna_predicate(lo: float = 200.0, hi: float = 12000.0) -> Column:
    """Depth known and from ``lo`` to ``hi`` metres inclusive."""
    d = F.col("depth")
    return d.isNotNull() & ~F.isnan(d) & (d >= F.lit(lo)) & (d <= F.lit(hi))


def latest_version(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``, NULL being the smallest.

    Ties go to the greatest row by its other columns in their order, so every run picks the
    same one.  Each task reduces its own rows before the shuffle, so a key repeated many times
    costs one buffer, not a sorted group.
    """
    others = [order_col, *(c for c in df.columns if c not in (key, order_col))]
    latest = df.groupBy(key).agg(F.max(F.struct(*others)).alias("_latest"))
    return latest.select(*[F.col(c) if c == key else F.col("_latest")[c].alias(c) for c in df.columns])


def any_row(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are copies.

    A row is carried as one value, which is much cheaper than a value per column where there are many.
    """
    one = df.groupBy(key).agg(F.first(F.struct(*[c for c in df.columns if c != key])).alias("_one"))
    return one.select(*[F.col(c) if c == key else F.col("_one")[c].alias(c) for c in df.columns])


def selected_latest(df: DataFrame, key: str, order_col: str, predicate: Column) -> DataFrame:
    """The rows of :func:`latest_version` that fulfil ``predicate``.

    Whole rows are costly to compare, and one that fails can only matter where another version of its key
    does not.  A first pass over the predicate's columns finds such keys; other rows that fail are dropped
    where they are read.
    """
    passes = F.coalesce(predicate, F.lit(False))
    bucket = F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).alias("_bucket")
    mixed = (df.groupBy(key).agg(F.bool_or(passes).alias("_some"), F.bool_and(passes).alias("_all"))
             .filter("_some and not _all").select(bucket, F.lit(True).alias("_mixed")).distinct())
    # never more rows than there are hash values; keys that share one only let more rows through
    needed = df.select("*", bucket).join(F.broadcast(mixed), "_bucket", "left").filter(passes | F.col("_mixed"))
    return latest_version(needed.select(*df.columns), key, order_col).filter(predicate)
