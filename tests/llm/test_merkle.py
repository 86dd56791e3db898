"""The tree of digests against one that is built run by run in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fathom.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, pos int"  # the last two names clash


def _sha(texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(row):
    return _sha("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def _tree(nodes):
    """The last digest, and for every node the digests before and after it on the way there."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for start in runs:
            run = nodes[start:start + 3]
            for k in range(len(run)):
                for leaf in below[start + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
        below = [sum(below[i:i + 3], []) for i in runs]
        nodes = [_sha(nodes[i:i + 3]) for i in runs]
    return nodes[0], paths


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))) for s in sources]
    trees = [_tree([_leaf(r) for r in g]) for g in groups]
    root, upper = _tree([top for top, _ in trees]) if trees else (None, [])
    return [(r[0], _leaf(r), top, root, path + above) for g, (top, paths), above in zip(groups, trees, upper)
            for r, path in zip(g, paths)]


@pytest.mark.parametrize("n, block", [(0, 3), (1, 3), (70, 3), (300, 9), (300, 2187)])
def test_manifest(spark, n, block):
    rnd = random.Random(n)
    rows = [(i if rnd.random() > 0.02 else None, rnd.choice(["a", "a", "a", "é", "", None, "b"]), rnd.choice(["de", None]),
             rnd.randint(0, 9), rnd.choice(["x\ny", "", None, "é\n"]), "x", 1) for i in range(n)]
    rows += rows[:3] + [(n + 1, "b", "", None, "long " * 20_000, "x", 1)] * (n > 1)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = merkle.manifest(docs, block=block).collect()
    assert sorted(((*r[:4], [tuple(s) for s in r["path"]]) for r in got), key=str) == sorted(_expected(rows), key=str)


def test_a_changed_row_gives_another_root(spark):
    rows = [(i, "s", "en", 1, f"text {i}", "x", 1) for i in range(10)]
    docs = spark.createDataFrame(rows, SCHEMA)
    received = merkle.row_digest([F.when(F.col("doc_id") == 4, "other").otherwise(F.col("text")) if c == "text" else F.col(c)
                                  for c in merkle.FIELDS])
    got = merkle.manifest(docs, carry={"received": received}).select(
        "doc_id", (merkle.folded(F.col("received"), F.col("path")) == F.col("root")).alias("same"))
    assert [r["doc_id"] for r in got.filter("not same").collect()] == [4]
