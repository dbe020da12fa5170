"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, every term has a short vector, and the product of two terms'
vectors scores the pair: an insult next to a mention of a group counts for more
than both alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.texts import Texts, id_and_text, slabs, span_hashes, words

TERM_BITS = 18
FACTORS = 8
SAMPLE_ROWS = 12_000
BATCH, LEAST_STEPS, RATE, DECAY = 64, 1_500, 0.2, 1e-5
#: Terms whose share of toxic documents is this many standard errors from the mean are used.
LEAST_DEVIATION = 3.0

#: Letters A to Z count as lower case, other ASCII signs than letters and digits part terms.
_FOLDED = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class Model:
    """Weight and factors of each known term, and the score without any of them."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def scores(self, owners: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
        """Scores of n texts from the distinct known terms (by place in `terms`) of each."""
        return 1 / (1 + np.exp(-np.clip(self._sums(owners, places, n)[0], -30, 30)))

    def _sums(self, owners: np.ndarray, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        share = 1 / np.sqrt(np.maximum(np.bincount(owners, minlength=n), 1))[owners]
        parts = self.factors[places] * share[:, None]
        sums = np.column_stack([np.bincount(owners, part, n) for part in parts.T])
        pairs = ((sums**2).sum(axis=1) - np.bincount(owners, (parts**2).sum(axis=1), n)) / 2
        return self.bias + np.bincount(owners, self.weights[places] * share, n) + pairs, sums, share


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from `labels` (doc_id, toxic 0 or 1) and the texts of the documents that they name.

    At most `sample_rows` labelled documents are used, chosen by a hash of their
    id; this bounds the one task that trains.  Rows with a null id or label are
    left out.  Without labelled documents every text scores alike.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(F.col("doc_id").cast("long")).agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slabs(batches):
            owners, found = _terms(texts)
            bounds = np.searchsorted(owners, np.arange(len(texts) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(found, pa.int32()))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"), "terms": lists})

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: (row["doc_id"], row["terms"]))
        model = _train([np.array(row["terms"], np.int64) for row in rows], np.array([row["toxic"] for row in rows], np.float64))
        columns = {"terms": [model.terms], "weights": [model.weights], "factors": [model.factors.ravel()], "bias": [model.bias]}
        yield pa.record_batch(columns)

    sample = id_and_text(docs).join(F.broadcast(chosen), "doc_id").mapInArrow(terms, "doc_id long, toxic int, terms array<int>")
    row = sample.repartition(1).mapInArrow(train, "terms array<long>, weights array<double>, factors array<double>, bias double").first()
    return Model(np.array(row.terms, np.int64), np.array(row.weights), np.array(row.factors).reshape(-1, FACTORS), row.bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and `score` (0 to 1, higher: more likely toxic) of every whole text.

    A null or empty text, or one without known terms, has the score of the
    model's bias.  Every row gives one row, repeated rows and rows without a
    doc_id included.
    """
    place = np.full(1 << TERM_BITS, -1, np.int64)
    place[model.terms] = np.arange(len(model.terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slabs(batches):
            owners, found = _terms(texts, place >= 0)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": model.scores(owners, place[found], len(texts))})

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double")


def _terms(texts: Texts, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text, or the known ones among them: owners and terms, in order."""
    texts = Texts(_FOLDED[texts.data], texts.bounds)
    found = words(texts)
    terms = (span_hashes(texts.data, found.starts, found.ends) >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    owners = found.owners()
    if known is not None:
        owners, terms = owners[known[terms]], terms[known[terms]]
    both = np.unique(owners << TERM_BITS | terms)
    return both >> TERM_BITS, both & ((1 << TERM_BITS) - 1)


def _train(rows: list[np.ndarray], toxic: np.ndarray) -> Model:
    """Adaptive gradient descent on the logistic loss, over the terms that tell toxic texts from others."""
    share = (toxic.sum() + 1) / (len(rows) + 2)
    bias = float(np.log(share / (1 - share)))
    terms = np.concatenate([*rows, np.zeros(0, np.int64)])
    owners = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    seen, seen_toxic = np.bincount(terms, minlength=1 << TERM_BITS), np.bincount(terms, toxic[owners], 1 << TERM_BITS)
    deviation = (seen_toxic - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    used = np.flatnonzero((np.abs(deviation) >= LEAST_DEVIATION) & (seen >= 3))
    place = np.full(1 << TERM_BITS, -1, np.int64)
    place[used] = np.arange(len(used))
    owners, places = owners[place[terms] >= 0], place[terms][place[terms] >= 0]
    bounds = np.searchsorted(owners, np.arange(len(rows) + 1))

    random = np.random.default_rng(0)
    weights, factors = np.zeros(len(used)), random.normal(0, 0.01, (len(used), FACTORS))
    past_weights, past_factors = np.full(weights.shape, 1e-2), np.full(factors.shape, 1e-2)
    steps = max(LEAST_STEPS, 8 * len(rows) // BATCH) if len(used) else 0
    for _ in range(steps):
        batch = random.integers(0, len(rows), min(BATCH, len(rows)))
        sizes = bounds[batch + 1] - bounds[batch]
        owner = np.repeat(np.arange(len(batch)), sizes)
        at = places[np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + bounds[batch][owner]]
        sums, vectors, part = Model(used, weights, factors, bias)._sums(owner, at, len(batch))
        error = 1 / (1 + np.exp(-np.clip(sums, -30, 30))) - toxic[batch]
        pull = error[owner] * part
        slope, slopes = DECAY * weights, DECAY * factors
        np.add.at(slope, at, pull)
        np.add.at(slopes, at, pull[:, None] * (vectors[owner] - factors[at] * part[:, None]))
        past_weights += slope**2
        past_factors += slopes**2
        weights -= RATE * slope / np.sqrt(past_weights)
        factors -= RATE / 3 * slopes / np.sqrt(past_factors)
        bias -= RATE / 10 * float(error.mean())
    return Model(used, weights, factors, bias)
