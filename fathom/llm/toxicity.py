"""Toxic texts found by a factorization machine over hashed terms.

A text is the set of its hashed terms: words and word beginnings, so that inflected and compound
forms share evidence.  The machine gives each term a weight and a short vector; the product of two
vectors is the weight of both terms appearing together, which a linear model cannot learn (an
insult next to the mention of a group, say).  It is fitted over all terms of a bounded sample of
labelled texts, with updates of only the terms that a batch holds, and then scores every text whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from fathom.llm.common import split_bytes, text, text_slices
from fathom.session import materialize, ship_package
from fathom.sources.tables import read_table

# Most labelled texts that a model is fitted on; more do not raise the held-out accuracy.
TRAINING_ROWS = 20_000
# Most distinct terms of these texts together, counted per text; a text has up to 2 ** 22.
TRAINING_TERMS = 30_000_000
FACTORS = 8
# Texts per update; passes over the weights alone and over all; fewest updates.
_BATCH, _FIRST_PASSES, _PASSES, _UPDATES = 256, 2, 4, 100
PREFIXES = (4, 5, 6)
_HASH_BITS = 22

# Lower-cases A-Z and blanks the ASCII characters that are neither letters nor digits; the bytes
# of other characters stay.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                    for c in range(256))


def hashed_terms(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, term hash) of every distinct term of every text, or of the ``wanted`` ones (sorted)."""
    lists = split_bytes(texts, _WORD_BYTES)
    owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    found = lists.flatten().dictionary_encode()
    codes, words = found.indices.to_numpy(), found.dictionary
    keys = []
    for length in (None, *PREFIXES):
        forms = words if length is None else pc.utf8_slice_codeunits(words, 0, length)
        forms = forms.dictionary_encode()
        hashes = np.fromiter((xxhash.xxh32_intdigest(w, length or 0) for w in forms.dictionary.to_pylist()), np.int64,
                             len(forms.dictionary)) >> (32 - _HASH_BITS)
        # an empty word is what the splitter leaves at the ends of a text
        kept = pc.binary_length(words).to_numpy(zero_copy_only=False) > (0 if length is None else length)
        of_word = np.where(kept, hashes[forms.indices.to_numpy()] if len(words) else 0, -1)
        if wanted is not None:
            of_word[~np.isin(of_word, wanted)] = -1
        term = of_word[codes]
        keys.append((owner[term >= 0] << _HASH_BITS) | term[term >= 0])
    both = np.unique(np.concatenate(keys))
    return both >> _HASH_BITS, both & ((1 << _HASH_BITS) - 1)


@dataclass
class FactorizationMachine:
    """Weights of hashed terms and of their pairs."""

    terms: np.ndarray     # sorted hashes
    bias: float
    weights: np.ndarray   # one per term
    vectors: np.ndarray   # (terms, FACTORS)

    def scores(self, n: int, owner: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Probability of the label for each of ``n`` texts, from (text number, term hash) pairs."""
        total = np.full(n, self.bias)
        if len(self.terms) and len(term):
            at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
            known = self.terms[at] == term
            at, owner = at[known], owner[known]
            vectors = self.vectors[at]
            total += np.bincount(owner, self.weights[at] - np.einsum("ij,ij->i", vectors, vectors) / 2, n)
            for v in vectors.T:
                total += np.bincount(owner, v, n) ** 2 / 2
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def dealt(starts: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """All terms, sorted, and the texts that have any, dealt into batches.

    Text i has the terms ``term[starts[i]:starts[i + 1]]``.  A batch has its texts, the places of its
    distinct terms among all, the place among these of each text's terms, where each text begins, and,
    sorted by term, the text of each place and where each term begins.
    """
    present = np.zeros(1 << _HASH_BITS, bool)
    present[term] = True
    terms = np.flatnonzero(present).astype(np.int32)
    texts = np.random.default_rng(7).permutation(np.flatnonzero(np.diff(starts)))
    batches = []
    for part in np.array_split(texts, max(1, len(texts) // _BATCH)) if len(texts) else []:
        length = starts[part + 1] - starts[part]
        used, place = np.unique(np.concatenate([term[starts[i]:starts[i + 1]] for i in part]), return_inverse=True)
        order = np.argsort(place, kind="stable")
        batches.append((part, np.searchsorted(terms, used).astype(np.int32), place.astype(np.int32), np.cumsum(length) - length,
                        np.repeat(np.arange(len(part), dtype=np.int16), length)[order],
                        np.searchsorted(place[order], np.arange(len(used))).astype(np.int32)))
    return terms, batches


def fit(terms: np.ndarray, batches: list[tuple], toxic: np.ndarray) -> FactorizationMachine:
    """Fit a machine over all terms of the :func:`dealt` texts by AdaGrad on the logistic loss; deterministic.

    A weight moves in steps that grow with the evidence that its term has to do with the label, so that
    texts are not learnt by heart from their rare words.  Vectors join once the weights are set and explain
    what these leave.  With no labelled text, or one label only, the score is that label's for every text
    (none: 0).
    """
    n, n_terms = len(toxic), max(1, sum(len(place) for _, _, place, *_ in batches))
    if not n or toxic.min() == toxic.max():
        return FactorizationMachine(np.empty(0, np.int32), 50.0 if n and toxic[0] else -50.0, np.empty(0, np.float32),
                                    np.empty((0, FACTORS), np.float32))
    rng = np.random.default_rng(8)
    rate = float(toxic.mean())
    bias = np.log(rate / (1 - rate))
    there, bad = np.zeros(len(terms)), np.zeros(len(terms))
    for part, used, place, _, texts, first in batches:
        there[used] += np.diff(np.append(first, len(place)))
        bad[used] += np.add.reduceat(toxic[part][texts], first)
    surprise = (bad - there * rate) ** 2 / (there * (rate * (1 - rate)) * (1 - there / (n + 1)) + 1)
    # column 0 has the weights, the others the vectors; all terms of a text move at once, so vectors
    # take shorter steps where texts are long
    common = (there / (there + 50)).astype(np.float32)
    step = np.stack([0.3 * surprise ** 2 / (surprise ** 2 + 100), 3 * n / n_terms * common]).astype(np.float32)
    del there, bad, surprise
    params = np.zeros((1 + FACTORS, len(terms)), np.float32)
    for vector in params[1:]:
        vector[:] = rng.normal(0, 0.01, len(terms)) * common
    squares = np.zeros_like(params)
    passes = max(_PASSES, -(-_UPDATES // max(1, len(batches))))
    for turn in range(_FIRST_PASSES + passes):
        rows = slice(0, 1 if turn < _FIRST_PASSES else None)
        for k in rng.permutation(len(batches)):
            part, used, place, begin, texts, first = batches[k]
            now = params[rows, used]
            sums = np.add.reduceat(now[:, place], begin, axis=1)
            own = np.add.reduceat((now[1:] ** 2).sum(axis=0)[place], begin)
            z = bias + sums[0] + ((sums[1:] ** 2).sum(axis=0) - own) / 2
            error = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - toxic[part]).astype(np.float32)
            sums[0] = 1
            slope = np.add.reduceat((sums * error)[:, texts], first, axis=1)
            slope[1:] -= now[1:] * slope[0]
            seen = squares[rows, used] + slope ** 2
            now[:1] -= step[0, used] * slope[:1] / np.sqrt(seen[:1] + 1)
            now[1:] -= step[1, used] * slope[1:] / np.sqrt(seen[1:] + 1)
            squares[rows, used], params[rows, used] = seen, now
    return FactorizationMachine(terms, float(bias), params[0].copy(), np.ascontiguousarray(params[1:].T))


def training_terms(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   training_rows: int = TRAINING_ROWS, training_terms: int = TRAINING_TERMS) -> DataFrame:
    """(place, toxic, terms): the hashed terms of at most ``training_rows`` labelled texts, written once.

    Texts are picked by a hash of the id, one per id (the one whose terms hash highest), until
    ``training_terms`` terms are reached; a label given twice is toxic if one says so.  Rows with a NULL id
    or label are left out.
    """
    ship_package(docs.sparkSession)
    picked = (labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
              .filter("id is not null and toxic is not null").groupBy("id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(training_rows))

    def terms(batches):
        for part in text_slices(batches, 2):
            owner, term = hashed_terms(part.column(2))
            cuts = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.ListArray.from_arrays(
                cuts, pa.array(term.astype(np.int32)))], ["id", "toxic", "terms"])

    # the sample's ids are bounded by training_rows, so they can be broadcast; a hot id is reduced in each task
    wanted = docs.select(F.col(id_col).alias("id"), text(text_col).alias("text")).join(F.broadcast(picked), "id")
    rows = wanted.select("id", "toxic", "text").mapInArrow(
        terms, wanted.select("id", "toxic").schema.add("terms", ArrayType(IntegerType())))
    one = materialize(rows.groupBy("id", "toxic").agg(F.max(F.struct(F.xxhash64("terms"), "terms")).alias("best"))
                      .select(F.xxhash64("id").alias("place"), "toxic", F.col("best.terms").alias("terms")), "training-terms")
    sizes = one.select("place", F.size("terms").alias("n")).orderBy("place").toArrow()
    within = np.cumsum(sizes["n"].to_numpy(), dtype=np.int64) - sizes["n"].to_numpy() < training_terms
    return one.filter(F.col("place") <= int(sizes["place"].to_numpy()[within][-1])) if len(within) else one


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          training_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on a sample of the labelled texts, see :func:`training_terms`."""
    sample = training_terms(docs, labels, id_col, text_col, training_rows).orderBy("place").select("toxic", "terms")
    return fit(*_fetched(sample))


def _fetched(sample: DataFrame) -> tuple[np.ndarray, list[tuple], np.ndarray]:
    """The sample's terms, batches and labels; nothing else of it stays on the driver."""
    rows = sample.toArrow()
    toxic, lists = rows["toxic"].to_numpy().astype(np.float32), rows["terms"].chunks
    del rows
    starts = np.cumsum(np.concatenate([[0], *[pc.list_value_length(c).to_numpy(zero_copy_only=False) for c in lists]]), dtype=np.int64)
    term = np.empty(starts[-1], np.int32)
    at = 0
    while lists:  # a chunk is freed once it is copied
        chunk = lists.pop(0).flatten()
        term[at:at + len(chunk)] = chunk
        at += len(chunk)
    return *dealt(starts, term), toxic


def with_score(docs: DataFrame, model: FactorizationMachine, score_col: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the probability that each text is toxic in a new last column."""
    ship_package(docs.sparkSession)
    column = docs.columns.index(text_col)
    schema = StructType([*docs.schema.fields, StructField(score_col, DoubleType())])
    names = list(schema.names)

    def score(batches):
        for part in text_slices(batches, column):
            values = model.scores(len(part), *hashed_terms(part.column(column).fill_null(""), model.terms))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(values, pa.float64())], names)

    return docs.mapInArrow(score, schema)


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, score, predicted) per row: the probability that the text is toxic, and 1 from 0.5 on.

    NULL texts count as empty; other columns are ignored, whatever their names.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return with_score(rows, model, "score").select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out(id_col):
    """True for the fifth of the ids that no model may learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out("doc_id"))
    scores = toxicity_scores(docs, train(docs, labels))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
