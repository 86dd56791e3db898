"""Distances of sources and their telling terms against a plain version."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fathom.llm import divergence

TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, ranks):
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(LOWER) for t in TERMS.findall(text or "")]
        sources[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(count):
            return {t: 1 + 10**9 * (count[t] + 1) // (sum(count[t] for t in kept) + len(kept)) for t in kept}

        def ranked(part, source, values):
            order = sorted(values, key=lambda v: (-v[1], v[0].encode()))
            return [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(order)]

        of = {s: shares(counts[lang, s]) for s in names}
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            out += ranked("pair", s, [(o, sum((of[s][t] - of[o][t]) ** 2 // of[o][t] for t in kept)) for o in names - {s}])
            out += ranked("term", s, [(t, (of[s][t] - whole[t]) ** 2 // whole[t]) for t in kept
                                      if counts[lang, s][t] and of[s][t] > whole[t]])[:ranks]
    return out


@pytest.mark.parametrize("n, words, sources, ranks", [(0, 50, 3, 5), (3, 50, 3, 5), (300, 10, 1, 7), (300, 2, 100, 200), (300, 20_000, 256, 9)])
def test_divergence(spark, n, words, sources, ranks):
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choice("abcdeé漢A") for _ in range(rnd.randint(1, 3))) for _ in range(300)]
    rows = [(rnd.choice(["de", "fr", None, ""]), rnd.choice(["s1", "s2", "é", None, "s4"]),
             rnd.choice([None, " ".join(vocabulary[int(300 * rnd.random() ** 3)] + rnd.choice(["", "!", "\n3"])
                                        for _ in range(rnd.randint(0, 60)))])) for _ in range(n)]
    rows += rows[:5] + [("de", "s1", "one A " * 30_000), ("xx", "alone", "no common words")] * (n > 3)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, term int, p string")
    got = divergence.divergence(docs, ranks=ranks, block_words=words, block_sources=sources).collect()
    assert sorted(map(tuple, got)) == sorted(_expected(rows, ranks))


def test_skyband_keeps_what_fewer_than_k_beat():
    rnd = np.random.default_rng(1)
    n, lang_n = rnd.integers(0, 30, 2000), rnd.integers(0, 30, 2000)
    term = [f"{i:04d}" for i in rnd.permutation(2000)]
    table = pa.table({"n": n, "lang_n": lang_n, "term": term})
    beaten = [sum((n >= n[i]) & (lang_n <= lang_n[i]) & (np.array(term) < term[i])) for i in range(2000)]
    assert divergence.skyband(table, 5)["term"].to_pylist() == [t for t, b in zip(term, beaten) if b < 5]
