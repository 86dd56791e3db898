"""Byte-pair encoding and decoding with a lexicon of frequent words.

The words that occur most in the corpus are compiled, with their token ids, into a minimal acyclic
automaton in which words share beginnings and endings.  It lies in one file with the merge table,
which every task maps into memory, so that all tasks of a machine share one copy.  A word outside
the lexicon is merged exactly as the tokenizer's file says.

Files of the ``tokenizers`` library are read whose model is BPE with a suffix at word ends, whose
text is lower-cased and split by one pattern, and which drop white space.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import os
import tempfile
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.common import text, text_slices
from fathom.session import materialize, ship_package
from fathom.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# Words in the lexicon; the number changes speed only.
LEXICON_WORDS = 50_000
# Longer words are merged one by one rather than side by side.
_WIDE = 48
_NONE = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: printable Latin-1 as it is, the others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class Lexicon:
    """Minimal acyclic automaton over byte strings that numbers its words from 0 in sorted order."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, skips: np.ndarray, final: np.ndarray, root: int):
        self.keys, self.targets, self.skips, self.final, self.root = keys, targets, skips, final, root

    @classmethod
    def build(cls, words: list[bytes]) -> Lexicon:
        """Compile distinct sorted words; equal endings become one state as soon as they are complete."""
        states: dict[tuple, int] = {}
        held: list[int] = []  # words accepted from each state on
        path: list[list] = [[False, []]]  # unfinished states of the last word: final, [(byte, state)]

        def close(depth: int) -> None:
            while len(path) > depth:
                final, arcs = path.pop()
                state = states.setdefault((final, tuple(arcs)), len(states))
                if state == len(held):
                    held.append(final + sum(held[t] for _, t in arcs))
                if path:
                    path[-1][1].append((last[len(path) - 1], state))

        last = b""
        for word in words:
            shared = len(os.path.commonprefix([last, word]))
            close(shared + 1)
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] = True
            last = word
        close(0)
        arcs = []
        for (final, outgoing), state in states.items():
            skip = int(final)
            for byte, target in outgoing:
                arcs.append((state << 8 | byte, target, skip))
                skip += held[target]
        table = np.array(sorted(arcs), np.int64).reshape(-1, 3)
        return cls(table[:, 0], table[:, 1], table[:, 2], np.array([f for f, _ in states], np.int64), len(states) - 1)

    def find(self, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of each word, or -1; ``letters`` has a word's bytes per row."""
        state, number = np.full(len(lengths), self.root), np.zeros(len(lengths), np.int64)
        if not len(self.keys):
            return np.where((lengths == 0) & (self.final[self.root] == 1), 0, -1)
        for i in range(letters.shape[1]):
            on = np.flatnonzero((lengths > i) & (state >= 0))
            if not len(on):
                break
            key = state[on] << 8 | letters[on, i]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            number[on] += self.skips[at]
            state[on] = np.where(hit, self.targets[at], -1)
        return np.where((state >= 0) & (self.final[state] == 1), number, -1)


@functools.lru_cache(maxsize=2)
def _rules(rules: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(rules)


def _library_words(rules: str, chunk: str) -> list[str]:
    """Words of a text beyond ASCII, whose letters and cases depend on the library's version of Unicode."""
    library = _rules(rules)
    return [word for word, _ in library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(chunk))]


class WordTokenizer:
    """Token ids of single words, from a tokenizer file's tables and a lexicon."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, vocab = spec["model"], spec["model"]["vocab"]
        suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not suffix:
            raise ValueError(f"{path}: not a BPE tokenizer with a word-end suffix")
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = split["pattern"]["Regex"]
        self.rules = json.dumps({"version": spec["version"], "normalizer": spec["normalizer"], "pre_tokenizer": split,
                                 "model": {"type": "BPE", "vocab": {}, "merges": []}})
        self.tokens = pa.array([t for t, _ in sorted((vocab | self.special).items(), key=lambda x: x[1])])
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.ending = np.array([vocab[c + suffix] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)[order]
        self.lexicon = Lexicon.build([])
        self.word_ids, self.word_ends = np.empty(0, np.int64), np.zeros(1, np.int64)

    # The arrays that are mapped into memory, in the order of the file.
    _ARRAYS = ("pairs", "ranks", "merged", "word_ids", "word_ends")
    _LEXICON = ("keys", "targets", "skips", "final")

    def learn(self, words: list[str]) -> None:
        """Compile ``words`` into the lexicon."""
        known = sorted({w.encode() for w in words})
        self.lexicon = Lexicon.build([])
        ids, ends = self.encode_words(known)
        self.lexicon, self.word_ids, self.word_ends = Lexicon.build(known), ids, ends

    def save(self, path: str) -> dict:
        """Write the arrays as one file; returns what :meth:`load` needs beside it."""
        arrays = [getattr(self, n) for n in self._ARRAYS] + [getattr(self.lexicon, n) for n in self._LEXICON]
        np.save(path, np.concatenate(arrays).astype(np.int64))
        small = {k: v for k, v in self.__dict__.items() if k not in (*self._ARRAYS, "lexicon")}
        return small | {"root": self.lexicon.root, "sizes": [len(a) for a in arrays]}

    @classmethod
    def load(cls, path: str, small: dict) -> WordTokenizer:
        new = cls.__new__(cls)
        parts = np.split(np.load(path, mmap_mode="r"), np.cumsum(small["sizes"])[:-1])
        new.__dict__.update(small | dict(zip(cls._ARRAYS, parts)))
        new.lexicon = Lexicon(*parts[len(cls._ARRAYS):], small["root"])
        return new

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging two tokens; the rank is _NONE if they don't merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        hit = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(hit, self.ranks[at], _NONE), self.merged[at]

    def _merge_side_by_side(self, ids: np.ndarray) -> np.ndarray:
        """Merge the best pair of every row until none is left; rows are padded with -1."""
        ids = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1)
        done = ids.copy()
        rank, result = self._lookup(ids[:, :-1], ids[:, 1:])
        row = np.arange(len(ids))
        while len(row):
            at = rank.argmin(axis=1)  # the leftmost of equal pairs
            i = np.arange(len(row))
            more = rank[i, at] < _NONE
            done[row[~more]] = ids[~more]
            row, ids, rank, result, at = row[more], ids[more], rank[more], result[more], at[more]
            i = np.arange(len(row))
            ids[i, at] = result[i, at]
            column = np.arange(ids.shape[1] - 1)
            later = column + (column > at[:, None])
            ids = np.pad(np.take_along_axis(ids, later, axis=1), ((0, 0), (0, 1)), constant_values=-1)
            later = np.minimum(column + (column >= at[:, None]), len(column) - 1)
            rank, result = np.take_along_axis(rank, later, axis=1), np.take_along_axis(result, later, axis=1)
            rank[:, -1] = _NONE
            rank[i, at], result[i, at] = self._lookup(ids[i, at], ids[i, at + 1])
            before = np.maximum(at - 1, 0)
            r, t = self._lookup(ids[i, before], ids[i, before + 1])
            rank[i, before], result[i, before] = r, t
        return done[:, :-1]

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for one long word, with a heap of pairs and links between the tokens left."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]

        def offers(places):
            places = [p for p in places if p >= 0 and after[p] >= 0]
            left, right = np.array([ids[p] for p in places], np.int64), np.array([ids[after[p]] for p in places], np.int64)
            return [(int(r), p, int(a), int(b), int(t)) for r, t, p, a, b in
                    zip(*self._lookup(left, right), places, left, right) if r < _NONE]

        heap = offers(range(len(ids)))
        heapq.heapify(heap)
        while heap:
            _, p, a, b, token = heapq.heappop(heap)
            q = after[p]
            if ids[p] != a or q < 0 or ids[q] != b:
                continue  # one of the two is gone
            ids[p], ids[q], after[p] = token, -1, after[q]
            if after[q] >= 0:
                before[after[q]] = p
            for offer in offers((before[p], p)):
                heapq.heappush(heap, offer)
        return [t for t in ids if t >= 0]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and where each word's ids end (after a leading 0)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        counts, found = np.zeros(len(words), np.int64), []
        order = np.argsort(lengths, kind="stable")
        short = order[:np.searchsorted(lengths[order], _WIDE, side="right")]
        short = short[lengths[short] > 0]
        for part in np.split(short, np.flatnonzero(np.diff(-(-lengths[short] // 4))) + 1):  # of similar length
            for rows in np.array_split(part, len(part) // 20_000 + 1):
                if len(rows):
                    found.append(self._encode_block(rows, [words[i] for i in rows], lengths[rows], counts))
        for i in order[len(order) - np.count_nonzero(lengths > _WIDE):]:
            letters = np.frombuffer(words[i], np.uint8)
            ids = self._merge_long([*self.inner[letters[:-1]].tolist(), int(self.ending[letters[-1]])])
            counts[i] = len(ids)
            found.append((np.full(len(ids), i), np.arange(len(ids)), np.array(ids, np.int64)))
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = np.empty(ends[-1], np.int64)
        for word, place, token in found:
            ids[ends[word] + place] = token
        return ids, ends

    def _encode_block(self, rows, words, lengths, counts):
        """(word, place, token) of short words, from the lexicon or by merging."""
        width = int(lengths.max())
        letters = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        number = self.lexicon.find(letters, lengths)
        known, new = np.flatnonzero(number >= 0), np.flatnonzero(number < 0)
        start = self.word_ends[number[known]]
        n = self.word_ends[number[known] + 1] - start if len(known) else np.empty(0, np.int64)
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        counts[rows[known]] = n
        ids = np.where(np.arange(width) < lengths[new, None], self.inner[letters[new]], -1)
        ids[np.arange(len(new)), lengths[new] - 1] = self.ending[letters[new, lengths[new] - 1]]
        ids = self._merge_side_by_side(ids)
        word, column = np.nonzero(ids >= 0)
        counts[rows[new]] = (ids >= 0).sum(axis=1)
        return (np.concatenate([np.repeat(rows[known], n), rows[new][word]]), np.concatenate([place, column]),
                np.concatenate([self.word_ids[np.repeat(start, n) + place], ids[word, column]]))

    @functools.cached_property
    def _splits(self):
        marks = "|".join(map(regex.escape, self.special))
        return regex.compile(self.pattern).findall, regex.compile(f"({marks})").split if marks else None

    def pieces(self, chunk: str) -> list[str]:
        """What the tokenizer treats as words in text without ASCII white space; special tokens stay whole."""
        find, split = self._splits
        if split and "<" in chunk and len(parts := split(chunk)) > 1:
            return [p for part in parts for p in ([part] if part in self.special else self.pieces(part))]
        return find(chunk.lower()) if chunk.isascii() else _library_words(self.rules, chunk)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text.  Every distinct run between white space is worked out once."""
        lists = pc.ascii_split_whitespace(texts)
        chunks = lists.flatten().dictionary_encode()
        seen: dict[str, int] = {}
        flat, sizes = [], []  # numbers of the words in each chunk, and how many there are
        for chunk in chunks.dictionary.to_pylist():
            if chunk.isascii() and chunk.isalpha():
                flat.append(seen.setdefault(chunk.lower(), len(seen)))
                sizes.append(1)
            else:
                words = self.pieces(chunk)
                flat += [seen.setdefault(w, len(seen)) for w in words]
                sizes.append(len(words))
        ids, ends = self.encode_words([w.encode() if w not in self.special else b"" for w in seen])
        if any(s in seen for s in self.special):  # put their ids in by hand
            parts = [ids[a:b] if w not in self.special else np.array([self.special[w]])
                     for w, a, b in zip(seen, ends, ends[1:])]
            ids, ends = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        chunk_ids, chunk_ends = _gather(ids, ends, np.array(flat, np.int64), np.array(sizes, np.int64))
        codes = chunks.indices.to_numpy()
        n_chunks = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        out, text_ends = _gather(chunk_ids, chunk_ends, codes, n_chunks)
        return pa.ListArray.from_arrays(text_ends.astype(np.int32), pa.array(out.astype(np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each row joined by spaces; NULL rows are empty."""
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(ends, self.tokens.take(ids.flatten())), " ")


def _gather(values: np.ndarray, ends: np.ndarray, picked: np.ndarray, per_row: np.ndarray):
    """Join the runs of ``values`` that ``picked`` names, ``per_row`` runs a row; returns values and row ends."""
    n = ends[picked + 1] - ends[picked]
    until = np.concatenate([[0], np.cumsum(n)])
    out = values[np.arange(until[-1]) + np.repeat(ends[picked] - until[:-1], n)]
    return out, until[np.concatenate([[0], np.cumsum(per_row)]).astype(np.int64)]


def frequent_words(docs: DataFrame, tokenizer: WordTokenizer, text_col: str = "text", n: int = LEXICON_WORDS) -> list[str]:
    """The words that occur most, counted over all texts: as many as stay under ``n`` above one count.

    Words seen once in a slice of about 4 MB are not sent on, which only changes which rare words
    get into the lexicon.
    """
    ship_package(docs.sparkSession)

    def count(batches):
        for part in text_slices(batches, 0):
            counts = pc.ascii_split_whitespace(part.column(0)).flatten().value_counts()
            often = counts.filter(pc.greater(counts.field("counts"), 1))
            yield pa.RecordBatch.from_arrays([often.field("values"), often.field("counts")], ["chunk", "n"])

    counts = materialize(docs.select(text(text_col).alias("text")).mapInArrow(count, "chunk string, n long")
                         .groupBy("chunk").agg(F.sum("n").alias("n")), "word-counts")
    # how many words there are in each band of counts, a quarter of a doubling wide
    bands = counts.groupBy(F.floor(F.log2("n") * 4).alias("band")).count().orderBy(F.desc("band")).collect()
    within = [b["band"] for b, total in zip(bands, itertools.accumulate(b["count"] for b in bands)) if total <= n]
    top = counts.filter(F.floor(F.log2("n") * 4) >= within[-1]).orderBy("chunk").collect() if within else []
    return list(dict.fromkeys(p for r in top for p in tokenizer.pieces(r["chunk"]) if p not in tokenizer.special))


@functools.lru_cache(maxsize=2)
def _opened(name: str, small: "_Small") -> WordTokenizer:
    return WordTokenizer.load(SparkFiles.get(name), small.values)


class _Small:
    """The part of a tokenizer that travels with the task; two are equal if they belong to one file."""

    def __init__(self, name: str, values: dict):
        self.name, self.values = name, values

    def __eq__(self, other):
        return self.name == other.name

    def __hash__(self):
        return hash(self.name)


class Codec:
    """Encodes and decodes tables of texts with one tokenizer file."""

    def __init__(self, docs: DataFrame, tokenizer_path: str, text_col: str = "text", lexicon_words: int = LEXICON_WORDS):
        """Compile the lexicon of ``docs`` and hand it to all executors; other texts may be encoded too."""
        spark = docs.sparkSession
        ship_package(spark)
        tokenizer = WordTokenizer(tokenizer_path)
        tokenizer.learn(frequent_words(docs, tokenizer, text_col, lexicon_words))
        name = f"lexicon-{uuid.uuid4().hex}.npy"
        path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
        self._small = _Small(name, tokenizer.save(path))
        spark.sparkContext.addFile(path)

    def encode(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
        """(doc_id, ids) per row, and with ``decoded`` also the text that :meth:`decode` makes of the ids.

        NULL texts count as empty; other columns are ignored, whatever their names.
        """
        small = self._small

        def encode(batches):
            tokenizer = _opened(small.name, small)
            for part in text_slices(batches):
                ids = tokenizer.encode(part.column(1))
                back = [tokenizer.decode(ids)] if decoded else []
                yield pa.RecordBatch.from_arrays([part.column(0), ids, *back], ["doc_id", "ids", "decoded"][:2 + decoded])

        return (docs.select(F.col(id_col).cast("long").alias("doc_id"), text(text_col).alias("text"))
                .mapInArrow(encode, "doc_id long, ids array<int>" + ", decoded string" * decoded))

    def decode(self, encoded: DataFrame, ids_col: str = "ids") -> DataFrame:
        """``encoded`` with its token ids replaced by ``text``, the tokens joined by spaces.

        The file names no decoder, so word ends stay marked and special tokens stay in the text.
        """
        small = self._small
        others = [c for c in encoded.columns if c != ids_col]

        def decode(batches):
            tokenizer = _opened(small.name, small)
            for batch in batches:
                for start in range(0, len(batch), 500):
                    part = batch.slice(start, 500)
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], tokenizer.decode(part.columns[-1])], [*others, "text"])

        schema = encoded.select(*others).schema.add("text", "string")
        return encoded.select(*others, ids_col).mapInArrow(decode, schema)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document with digests of its token ids and of the text decoded from them.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    return encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_dir)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) per row of ``docs``."""
    codec = Codec(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return codec.encode(docs, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
