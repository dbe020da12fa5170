"""Quality votes: accuracy on documents whose labels were held out, and the vote against one counted by hand."""

from __future__ import annotations

import os
import zlib

import numpy as np

from kinfold.llm import quality_votes, queries


def test_quality_on_held_out_documents(spark, docs, rows, no_docs):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = queries.quality_scores(spark, folder)
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    judged = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert all(zlib.crc32(str(i).encode()) % 4 == 2 for i in judged.doc_id) and judged.score.between(0, 1).all()
    good, kept = judged.quality == 1, judged.predicted == 1
    assert (good & kept).sum() > 0.98 * good.sum() and (~good & ~kept).sum() > 0.95 * (~good).sum()

    untaught = quality_votes.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {row.score for row in quality_votes.score(docs, untaught).collect()} == {0.5}
    taught = quality_votes.fit(docs, spark.createDataFrame([(6, 1), (6, 0), (7, 0), (8, 1), (9, None), (None, 0), (10**9, 1)], "doc_id long, quality int"))
    assert sorted(taught.labels) == [0, 1, 1, 1, 1]  # document 8 is there three times
    found = quality_votes.score(docs, taught).collect()
    assert len(found) == len(rows) and {row.score for row in found if row.doc_id in (0, 1, 2)} == {4 / 5}
    assert quality_votes.score(no_docs, taught).count() == 0
    assert quality_votes.score(no_docs, quality_votes.fit(no_docs, labels)).count() == 0


def test_nearest_vectors_vote_by_similarity(monkeypatch):
    monkeypatch.setattr(quality_votes, "DOCUMENTS_AT_ONCE", 7)
    chance = np.random.default_rng(2)
    known, asked = (quality_votes._of_length_one(chance.normal(size=(n, 4)).astype(np.float32)) for n in (60, 20))
    labels = chance.integers(0, 2, 60).astype(np.uint8)
    model = quality_votes.Model(np.zeros(0), np.zeros(0), np.zeros((0, 4)), known, labels)
    for vector, score in zip(asked, model.votes(asked)):
        best = sorted(((float(vector @ other), int(label)) for other, label in zip(known, labels)), reverse=True)[: quality_votes.NEIGHBOURS]
        weights = [max(cosine, 0) for cosine, _ in best]
        assert abs(score - sum(w * label for w, (_, label) in zip(weights, best)) / sum(weights)) < 1e-5
