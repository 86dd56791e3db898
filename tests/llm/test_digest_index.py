"""Insertions into and deletions from the index of text digests, against a plain dictionary."""

import random
from collections import Counter

from fathom.llm import exact_dedup

CHANGES = "digest binary, top_id long, top_row long, copies int"


def _digest(i: int) -> bytes:
    return i.to_bytes(4, "little") * 8


def _entries(entries):
    return {bytes(e["digest"]): (e["top_id"], e["top_row"], e["copies"]) for e in entries.collect()}


def test_the_next_largest_row_takes_the_place_of_a_deleted_one(spark):
    change = lambda *rows: spark.createDataFrame([(_digest(1), i, i or 0, n) for i, n in rows], CHANGES)
    rows, entries = exact_dedup.update_index(change(), change((5, 1), (9, 1), (None, 1)))
    assert _entries(entries) == {_digest(1): (9, 9, 3)}
    rows, entries = exact_dedup.update_index(rows, change((9, -1), (7, -1)))
    assert _entries(entries) == {_digest(1): (5, 5, 2)}
    rows, entries = exact_dedup.update_index(rows, change((5, -1)))
    assert _entries(entries) == {_digest(1): (None, 0, 1)}
    rows, entries = exact_dedup.update_index(rows, change((None, -1)))
    assert _entries(entries) == {} and rows.count() == 0


def test_random_updates_match_a_dictionary(spark):
    rng = random.Random(4)
    rows, live = spark.createDataFrame([], CHANGES), Counter()
    for _ in range(3):
        batch = Counter()
        for _ in range(400):
            key = (_digest(rng.randrange(60)), rng.randrange(8), rng.randrange(2))
            batch[key] += rng.choice((1, -1)) if live[key] else 1
        rows, entries = exact_dedup.update_index(rows, spark.createDataFrame([(*k, n) for k, n in batch.items()], CHANGES))
        for key in set(live) | set(batch):
            live[key] = max(0, live[key] + batch[key])
        want = {}
        for (digest, i, row), n in live.items():
            if n:
                top, copies = want.get(digest, ((-1, -1), 0))
                want[digest] = (max(top, (i, row)), copies + n)
        assert _entries(entries) == {d: (*top, n) for d, (top, n) in want.items()}
