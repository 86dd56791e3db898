"""The tree of joined halves against the library that the rank files belong to."""

import os
import random

import pytest
import tiktoken

from fathom.llm import byte_bpe


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


@pytest.fixture(scope="module")
def pair(rank_file):
    with open(rank_file, "rb") as f:
        mine = byte_bpe.ByteTokenizer.read(f.read(), byte_bpe.unlike_characters())
    return mine, tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=mine.ranks, special_tokens={})


def _same(pair, text):
    mine, library = pair
    ids = mine.encode(text)
    assert ids.tolist() == library.encode_ordinary(text), text[:100]
    assert mine.decode(ids) == text.encode()


def test_random_texts(pair):
    rnd = random.Random(1)
    for letters in ("ab", "aA ", "etaoin srhl'", "\n \t-=", "aeéüß漢字 ", "0123456789.", "=-_#* \x1f\x85\xa0", "'sS't re"):
        for _ in range(300):
            _same(pair, "".join(rnd.choice(letters) for _ in range(rnd.randint(0, 60))))


def test_every_character(pair):
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    for start in range(0, len(points), 5000):
        _same(pair, "".join(map(chr, points[start:start + 5000])))


def test_long_runs_and_long_texts(pair, monkeypatch):
    rnd = random.Random(2)
    for text in ("a" * 5000, "ab" * 4000, "-" * 3333, " " * 5001 + "x", "".join(rnd.choice("abcdefgh") for _ in range(30_000))):
        _same(pair, text)
    monkeypatch.setattr(byte_bpe, "_CHARACTERS", 10)
    _same(pair, "some words  and\n\n lines, " * 50 + "\n")


def test_halves_join_to_the_whole(pair):
    mine, _ = pair
    rnd = random.Random(3)
    for _ in range(500):
        data = bytes(rnd.choice(b"abest \xc3\xa9") for _ in range(rnd.randint(2, 40)))
        cut = rnd.randint(1, len(data) - 1)
        assert tuple(mine.join(list(mine._merge(data[:cut])), list(mine._merge(data[cut:])))) == mine._merge_long(data)


def test_tables_round_trip(spark, rank_file):
    texts = [None, "", "two  words", "two  words", "Grüße, 漢字\n" * 3, "long text " * 30_000]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids int, n_tokens string")
    codec = byte_bpe.Codec(spark, rank_file)
    encoded = codec.encode(docs)
    assert {r["doc_id"]: r["text"] for r in codec.decode(encoded).collect()} == {i: t or "" for i, t in enumerate(texts)}
    digests = {r["doc_id"]: r for r in codec.digests(docs).collect()}
    assert digests[0]["n_tokens"] == 0 and digests[2][1:] == digests[3][1:]
    assert codec.encode(docs.limit(0)).count() == codec.digests(docs.limit(0)).count() == 0
