"""Byte-level byte-pair encoding and decoding as a tree of joined halves.

A piece of text is halved down to single bytes and put together again.  Two encoded neighbours are
joined by merging only the tokens at their border afresh, in a window that grows until the result is
final.  When that is so can be proved: merging never crosses the border of two tokens that stay apart
when merged on their own, so a row of tokens whose neighbours all stay apart is the encoding of its
bytes.  A join therefore costs a few tokens however long its halves are, and texts can be cut and
joined anywhere.

Rank files of the ``tiktoken`` library are read: a base64 token and its rank per line.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.common import text, text_slices
from fathom.session import ship_package
from fathom.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# What the vocabulary was made for: contractions, letters, digits and signs with a space before, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters split at one time; results of each kind that a task remembers; longest halves among these.
_CHARACTERS, _REMEMBERED, _SHORT = 1 << 20, 200_000, 6
# Longest run of bytes that is merged by scanning it; above all ranks.
_WIDE, _NEVER = 32, 1 << 40
_WORD_END, _SPACES = regex.compile(r"\S(?=\s)"), re.compile(r"\s ")


def unlike_characters() -> str:
    """Characters that ``regex`` takes for letters or digits and ``tiktoken`` does not, as ranges.

    The two follow different Unicode versions, so the difference is read from the libraries.
    """
    everything = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    single_bytes = {bytes([b]): b for b in range(256)}
    found = set()
    for kind in (r"\p{L}", r"\p{N}"):
        theirs = tiktoken.Encoding("one class", pat_str=kind, mergeable_ranks=single_bytes, special_tokens={})
        found |= set(regex.findall(kind, everything)) ^ set(bytes(theirs.encode_ordinary(everything)).decode())
    points = np.array(sorted(map(ord, found)), np.int64)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in np.split(points, np.flatnonzero(np.diff(points) > 1) + 1)
                   if len(run))


class _Remembered(dict):
    """Values worked out on first use; it starts afresh when full."""

    def __init__(self, work_out):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, key):
        if len(self) >= _REMEMBERED:
            self.clear()
        self[key] = value = self.work_out(key)
        return value


class ByteTokenizer:
    """Token ids of texts from the ranks of byte strings."""

    def __init__(self, ranks: dict[bytes, int], unlike: str = "", pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._find = regex.compile(pattern)
        self._unlike = regex.compile(f"[{unlike}]") if unlike else None
        self._merged = _Remembered(self._merge)
        self._halves = _Remembered(self._tree)
        self._pieces = _Remembered(self.encode_piece)
        self._words = _Remembered(lambda word: self._encode_part(" " + word))

    @classmethod
    def read(cls, lines: bytes, unlike: str = "") -> ByteTokenizer:
        """From the contents of a rank file."""
        pairs = (line.split() for line in lines.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs}, unlike)

    def _merge(self, data: bytes) -> tuple[bytes, ...]:
        """Merge the neighbours of the lowest rank, leftmost first, until none is in the vocabulary."""
        if len(data) > _WIDE:
            return self._merge_long(data)
        token, rank = [data[i:i + 1] for i in range(len(data))], self.ranks.get
        best = [rank(data[i:i + 2], _NEVER) for i in range(len(data) - 1)]
        while best and (lowest := min(best)) < _NEVER:
            at = best.index(lowest)
            token[at:at + 2] = [token[at] + token[at + 1]]
            del best[at]
            if at < len(best):
                best[at] = rank(token[at] + token[at + 1], _NEVER)
            if at:
                best[at - 1] = rank(token[at - 1] + token[at], _NEVER)
        return tuple(token)

    def _merge_long(self, data: bytes) -> tuple[bytes, ...]:
        """The same with a heap of neighbours and links between the tokens left."""
        token = [data[i:i + 1] for i in range(len(data))]
        after, before = [*range(1, len(data)), -1], [*range(-1, len(data) - 1)]
        offers = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                pair = token[at] + token[after[at]]
                if (rank := self.ranks.get(pair)) is not None:
                    heapq.heappush(offers, (rank, at, len(pair)))

        for at in range(len(data)):
            offer(at)
        while offers:
            _, at, length = heapq.heappop(offers)
            following = after[at]
            if not token[at] or following < 0 or len(token[at]) + len(token[following]) != length:
                continue  # one of the two has been merged since
            token[at], token[following] = token[at] + token[following], b""
            after[at] = after[following]
            if after[at] >= 0:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return tuple(t for t in token if t)

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        return self._merged[left + right] == (left, right)

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of two encoded neighbours, neither empty, taken together."""
        if self._stay_apart(left[-1], right[0]):
            return left + right
        n_left = n_right = 1
        while True:
            start, stop = max(0, len(left) - n_left), min(len(right), n_right)
            window = b"".join(left[start:] + right[:stop])
            middle = self._merged[window] if len(window) <= _WIDE else self._merge_long(window)
            fits_left = start == 0 or self._stay_apart(left[start - 1], middle[0])
            fits_right = stop == len(right) or self._stay_apart(middle[-1], right[stop])
            if fits_left and fits_right:
                return [*left[:start], *middle, *right[stop:]]
            n_left, n_right = n_left * (1 if fits_left else 2), n_right * (1 if fits_right else 2)

    def _tree(self, data: bytes) -> list[bytes]:
        if len(data) < 2:
            return [data] if data else []
        half = len(data) // 2
        if half < _SHORT:
            return self.join(self._halves[data[:half]], self._halves[data[half:]])
        return self.join(self._tree(data[:half]), self._tree(data[half:]))

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Token ids of one match of the split pattern; one that is itself a token is not merged."""
        data = piece.encode()
        if data in self.ranks:
            return (self.ranks[data],)
        return tuple(self.ranks[t] for t in self._tree(data))

    def pieces(self, part: str) -> list[str]:
        """The matches of the split pattern."""
        if part.isascii() or self._unlike is None or not self._unlike.search(part):
            return self._find.findall(part)
        # U+FFFF is neither letter, digit nor white space for either library
        return [part[m.start():m.end()] for m in self._find.finditer(self._unlike.sub("￿", part))]

    def _encode_part(self, part: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self._pieces.__getitem__, self.pieces(part))))

    def encode(self, whole: str) -> np.ndarray:
        """Token ids of a text.

        No piece goes on from another character to white space, so a long text is taken in parts that
        end there, and a part word by word unless other white space precedes a space.
        """
        ids, start = [], 0
        while start < len(whole):
            stop = len(whole)
            if stop - start > _CHARACTERS and (cut := _WORD_END.search(whole, start + _CHARACTERS)):
                stop = cut.end()
            part = whole[start:stop]
            if _SPACES.search(part):
                found = [self._encode_part(part)]
            else:
                first, *words = part.split(" ")
                found = chain([self._encode_part(first)], map(self._words.__getitem__, words))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            start = stop
        return np.concatenate(ids) if ids else np.empty(0, np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens in a row."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def _opened(lines: bytes, unlike: str) -> ByteTokenizer:
    return ByteTokenizer.read(lines, unlike)


class Codec:
    """Encodes and decodes tables of texts with one rank file."""

    def __init__(self, spark: SparkSession, rank_file: str):
        ship_package(spark)
        with open(rank_file, "rb") as f:
            self._table = f.read(), unlike_characters()

    def encode(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(doc_id, ids) per row.  NULL texts count as empty; other columns are ignored, whatever their names."""
        table = self._table

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizer = _opened(*table)
            for part in text_slices(batches):
                ids = [tokenizer.encode(t.as_py()) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

        return _texts(docs, id_col, text_col).mapInArrow(encode, "doc_id long, ids array<int>")

    def decode(self, encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
        """(doc_id, text) per row of token ids; bytes that are not UTF-8 become U+FFFD, NULL is empty."""
        table = self._table

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizer = _opened(*table)
            for batch in batches:
                for start in range(0, len(batch), 500):
                    part = batch.slice(start, 500)
                    texts = [tokenizer.decode(np.array(ids.as_py() or [], np.uint32)).decode(errors="replace")
                             for ids in part.column(1)]
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

        return encoded.select(F.col(id_col).cast("long").alias("doc_id"), F.col(ids_col).alias("ids")).mapInArrow(
            decode, "doc_id long, text string")

    def digests(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(doc_id, n_tokens, ids_sha256, decoded_sha256) per row, from the ids and the bytes decoded from them.

        Ids are hashed as little-endian unsigned 32-bit integers.
        """
        table = self._table
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

        def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizer = _opened(*table)
            for part in text_slices(batches):
                rows = []
                for t in part.column(1):
                    ids = tokenizer.encode(t.as_py())
                    rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                                 hashlib.sha256(tokenizer.decode(ids)).hexdigest()))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*rows))], names)

        return _texts(docs, id_col, text_col).mapInArrow(
            digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text(text_col).alias("text"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document with digests of its token ids and of the bytes decoded from them.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    codec = Codec(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return codec.digests(read_table(spark, data_dir, "documents"))
