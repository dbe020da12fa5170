"""Quality scores by a vote of the most similar labelled documents.

A text is described by the forms of its words (capitals, letters, digits and
signs in order, or "said again"), which work alike in every language.  Their
counts are turned into a short latent-semantic vector.  Every document is
compared with all labelled vectors, and the nearest ones vote with the weight of
their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.texts import Texts, id_and_text, mix, slabs, span_hashes, words

FORM_BITS, VOCABULARY, DIMENSIONS = 14, 1024, 32
#: Labelled documents that vote.  They bound the one task that fits and what every task holds.
SAMPLE_ROWS = 4096
NEIGHBOURS = 15
DOCUMENTS_AT_ONCE = 1024

_SAID_AGAIN, _PAIR = mix(np.ones(1, np.uint64))[0], np.uint64(3)
#: Runs of bytes of one kind count once: capitals, other letters, digits, and each sign for itself.
_KIND = np.array([ord("a") if b > 127 or chr(b).islower() else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b for b in range(256)], np.uint8)


@dataclass(frozen=True)
class Model:
    """Weights of the known forms on each latent axis, and the labelled vectors of length one."""

    forms: np.ndarray
    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @property
    def share(self) -> float:
        return float(self.labels.mean()) if len(self.labels) else 0.5

    def votes(self, vectors: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, by cosine; that of all labels for a vector of zeros."""
        scores = np.full(len(vectors), self.share)
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(vectors) if k else 0, DOCUMENTS_AT_ONCE):
            cosines = vectors[at : at + DOCUMENTS_AT_ONCE] @ self.vectors.T
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(np.float64)
            total = weights.sum(axis=1)
            some = total > 0
            scores[at : at + DOCUMENTS_AT_ONCE][some] = (weights * self.labels[near]).sum(axis=1)[some] / total[some]
        return np.clip(scores, 0, 1)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from `labels` (doc_id, quality 0 or 1) and the texts of the documents that they name.

    The forms and their rarity come from all documents.  At most `sample_rows`
    labelled ones vote, chosen by a hash of their id.  Rows with a null id or
    label are left out; of several labels of one document the highest counts.
    Without labelled documents every text scores 0.5.
    """
    found = id_and_text(docs).mapInArrow(_frequencies, "form int, n_docs long").groupBy("form").agg(F.sum("n_docs").alias("n_docs"))
    # No form is in more documents than there are, so the number of all documents comes first.
    (_, n_docs), *common = found.orderBy(F.desc("n_docs"), "form").limit(VOCABULARY + 1).collect() or [(-1, 0)]
    forms = np.array([row.form for row in common], np.int64)
    rarity = np.log((1 + n_docs) / np.array([row.n_docs for row in common], np.float64))

    usable = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    chosen = usable.agg(F.max("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    place = _places(forms)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slabs(batches):
            weights = pa.array([row.tobytes() for row in _weights(texts, place, rarity)], pa.binary())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "quality": batch.column("quality"), "weights": weights})

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((doc_id, weights, quality) for batch in batches for doc_id, quality, weights in zip(*(column.to_pylist() for column in batch.columns)))
        weights = np.frombuffer(b"".join(row[1] for row in rows), np.float32).reshape(len(rows), len(forms))
        axes = np.linalg.eigh(weights.T @ weights)[1][:, ::-1][:, :DIMENSIONS].astype(np.float32)
        labels = np.array([row[2] for row in rows], np.uint8)
        yield pa.record_batch({"axes": [np.ascontiguousarray(axes).tobytes()], "vectors": [_of_length_one(weights @ axes).tobytes()], "labels": [labels.tobytes()]})

    sample = id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
    sample = sample.mapInArrow(weigh, "doc_id long, quality int, weights binary")
    row = sample.repartition(1).mapInArrow(reduce, "axes binary, vectors binary, labels binary").first()
    axes = np.frombuffer(row.axes, np.float32).reshape(len(forms), min(DIMENSIONS, len(forms)))
    vectors = np.frombuffer(row.vectors, np.float32).reshape(len(row.labels), axes.shape[1])
    return Model(forms, rarity, axes, vectors, np.frombuffer(row.labels, np.uint8))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and `score` (0 to 1, higher: more likely good) of every whole text.

    A null or empty text, or one without known forms, scores the share of good
    documents among the labelled ones.  Every row gives one row, repeated rows
    and rows without a doc_id included.
    """
    place = _places(model.forms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slabs(batches):
            scores = [model.votes(_of_length_one(_weights(part, place, model.rarity) @ model.axes)) for part in _parts(texts)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": np.concatenate(scores)})

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double")


def _parts(texts: Texts) -> Iterator[Texts]:
    """Runs of at most DOCUMENTS_AT_ONCE texts, so that many short ones don't widen the tables of weights."""
    for at in range(0, len(texts), DOCUMENTS_AT_ONCE):
        bounds = texts.bounds[at : at + DOCUMENTS_AT_ONCE + 1]
        yield Texts(texts.data[bounds[0] : bounds[-1]], bounds - bounds[0])


def _places(forms: np.ndarray) -> np.ndarray:
    place = np.full(1 << FORM_BITS, -1, np.int64)
    place[forms] = np.arange(len(forms))
    return place


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents hold each form; their number stands under -1."""
    n_docs, n_texts = np.zeros(1 << FORM_BITS, np.int64), 0
    for _, texts in slabs(batches):
        n_docs += np.bincount(_forms(texts)[1], minlength=len(n_docs))
        n_texts += len(texts)
    seen = np.flatnonzero(n_docs)
    yield pa.record_batch({"form": np.append(seen, -1).astype(np.int32), "n_docs": np.append(n_docs[seen], n_texts)})


def _forms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashed forms, and pairs of neighbouring forms, of each text: owners, forms and counts."""
    found = words(texts)
    if not len(found.starts):
        return (np.zeros(0, np.int64),) * 3
    kinds, owners = _KIND[texts.data], found.owners()
    kept = np.concatenate([[True], kinds[1:] != kinds[:-1]])
    kept[found.starts] = True
    at = np.concatenate([[0], np.cumsum(kept)])
    forms = span_hashes(kinds[kept], at[found.starts], at[found.ends])
    spelled, beside = span_hashes(texts.data, found.starts, found.ends), owners[1:] == owners[:-1]
    forms[1:][beside & (spelled[1:] == spelled[:-1])] = _SAID_AGAIN
    pairs = mix(forms[:-1] * _PAIR + forms[1:])[beside]
    hashed = (np.concatenate([forms, pairs]) >> np.uint64(64 - FORM_BITS)).astype(np.int64)
    both, counts = np.unique(np.concatenate([owners, owners[1:][beside]]) << FORM_BITS | hashed, return_counts=True)
    return both >> FORM_BITS, both & ((1 << FORM_BITS) - 1), counts


def _weights(texts: Texts, place: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """One row of weights over the known forms for each text: logarithmic counts times rarity, of length one."""
    owners, forms, counts = _forms(texts)
    known = place[forms] >= 0
    out = np.zeros((len(texts), len(rarity)), np.float32)
    out[owners[known], place[forms][known]] = np.log1p(counts[known]) * rarity[place[forms][known]]
    return _of_length_one(out)


def _of_length_one(rows: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, lengths, out=np.zeros_like(rows), where=lengths > 0)
