"""Operators that compare rows with each other, against plain versions of their definitions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from kinfold.llm import components, sharding, simhash, substring_dedup, vector_search


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(docs, rows, no_docs):
    first: dict[tuple, int] = {}
    for doc_id, text, *_ in rows:
        found = words(text)
        for i in range(len(found) - 12 if doc_id is not None else 0):
            run = tuple(found[i : i + 13])
            first[run] = min(doc_id, first.get(run, doc_id))
    want = Counter()
    for doc_id, text, *_ in rows:
        found = words(text)
        gone = {i + k for i in range(len(found) - 12) for k in range(13) if doc_id is not None and first[tuple(found[i : i + 13])] < doc_id}
        want[doc_id, len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)] += 1
    got = substring_dedup.drop_repeats(docs, carry=["n_words", "run"]).collect()
    assert Counter((row.doc_id, row.n_words, row.n_removed, " ".join(words(row.text))) for row in got) == want
    assert {row.carried.n_words for row in got} == {"clash", None}
    assert substring_dedup.drop_repeats(no_docs).count() == 0


def test_repeated_passages_without_any_word(spark):
    texts = [None, "", " \n ", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {row.doc_id: (row.n_words, row.n_removed, row.text) for row in substring_dedup.drop_repeats(table).collect()}
    assert got == {i: (0, 0, text) for i, text in enumerate(texts)}


def test_near_duplicates(docs, rows, no_docs):
    def fingerprint(text: str | None) -> int:
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(found[i : i + 4]) for i in range(max(len(found) - 3, 1))] if found else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))

    marks = [(row[0], fingerprint(row[1])) for row in rows]
    group = {mark: mark for _, mark in marks}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 4 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {mark: new if root == old else root for mark, root in group.items()}
    least = defaultdict(list)
    for doc_id, mark in marks:
        least[group[mark]] += [doc_id] * (doc_id is not None)
    want = Counter((doc_id, mark, min(least[group[mark]], default=None)) for doc_id, mark in marks)
    got = simhash.near_duplicates(docs).collect()
    assert Counter((row.doc_id, row.fingerprint % (1 << 64), row.component_id) for row in got) == want
    stay = {row.doc_id for row in simhash.first_of_each(docs).collect()} - {None}
    assert stay == {min(ids) for ids in least.values() if ids}
    assert simhash.near_duplicates(no_docs).count() == simhash.first_of_each(no_docs).count() == 0


def test_pigeonring_finds_every_pair(spark):
    chance = np.random.default_rng(3)
    marks = {int(x) for x in chance.integers(-(1 << 63), (1 << 63) - 1, 40)}
    for mark in list(marks):
        for _ in range(6):
            for bit in chance.choice(64, chance.integers(1, 6), replace=False):
                mark ^= (1 << int(bit)) if bit < 63 else -(1 << 63)
            marks.add(mark)
    table = spark.createDataFrame([(mark,) for mark in marks], "fingerprint long")
    for bits in (1, 3, 4):
        want = {(a, b) for a in marks for b in marks if a < b and ((a ^ b) % (1 << 64)).bit_count() <= bits}
        assert {(min(row), max(row)) for row in simhash.links(table, bits).collect()} == want
        crowded = {(min(row), max(row)) for row in simhash.links(table, bits, crowd=1).collect()}
        assert crowded <= want
        whole, fewer = (components.roots(spark.createDataFrame(list(pairs), "a long, b long")) for pairs in (want, crowded))
        assert {tuple(row) for row in whole.collect()} == {tuple(row) for row in fewer.collect()}


def test_roots_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {row.node: row.root for row in components.roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_top_k_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 100)
    monkeypatch.setattr(vector_search, "CELL_BITS", 2)
    chance = np.random.default_rng(5)
    vectors = {i: [int(x) for x in chance.integers(-9, 9, 6)] for i in range(450)}
    vectors |= {i: vectors[3] for i in range(450, 460)}
    odd = [(500, None), (501, [1, None, 2, 3, 4, 5]), (502, [1, 2]), (503, [5, 5]), (None, [1] * 6), (504, [])]
    table = spark.createDataFrame([*vectors.items(), *odd, (0, vectors[0])], "vec_id long, values array<long>")
    got = vector_search.top_k(table, table.where("vec_id % 50 = 0 OR vec_id = 502"), 5).collect()
    want = {(502, 1, 503, 15)}
    for q in range(0, 460, 50):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert len(got) == len(want) and {tuple(row) for row in got} == want
    assert vector_search.top_k(table.where("false"), table.where("false")).count() == 0


def test_shards_fit_and_no_split_is_needless(docs, rows, no_docs):
    limit = 4000
    got = sharding.shards(docs, limit).collect()
    assert Counter((row.doc_id, row.n_bytes) for row in got) == Counter((row[0], len((row[1] or "").encode())) for row in rows)
    held, names = Counter(), {row.shard for row in got}
    for row in got:
        held[row.shard] += row.n_bytes
    assert all(held[row.shard] == row.shard_bytes and row.fits == (row.shard_bytes <= limit) for row in got)
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    for name in names - {""}:  # a shard exists because the prefix above it was too large
        assert sum(n for other, n in held.items() if other.startswith(name[:-1])) > limit
    assert {row.shard for row in sharding.shards(docs, 1 << 40).collect()} == {""}
    assert sharding.shards(no_docs, limit).count() == 0


def test_pipeline_stages(spark, docs, no_docs):
    for table in (docs, no_docs):
        kept = table
        for place, (_, stage) in enumerate(corpus_pipeline.STAGES):
            before, kept = kept, stage(spark, kept, "")
            if place < len(corpus_pipeline.STAGES) - 1:
                assert kept.columns == table.columns and kept.count() <= before.count()
        assert (kept.count() > 0) == (table is docs)


def test_top_k_keeps_rows_that_share_an_id(spark):
    rows = [(0, [1]), (1, [5]), (1, [9]), (2, [7]), (2, [7]), (3, [1])]
    table = spark.createDataFrame(rows, "vec_id long, values array<long>")
    got = sorted(tuple(row) for row in vector_search.top_k(table, table.where("vec_id = 0"), 4).collect())
    assert got == [(0, 1, 1, 9), (0, 2, 2, 7), (0, 3, 2, 7), (0, 4, 1, 5)]


def test_top_k_of_wide_and_large_values(spark):
    chance = np.random.default_rng(8)
    vectors = {i: [int(x) for x in chance.integers(-(1 << 28), 1 << 28, 5)] for i in range(300)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, values array<long>")
    got = {tuple(row) for row in vector_search.top_k(table, table.where("vec_id < 20"), 3).collect()}
    want = set()
    for q in range(20):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:3]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert got == want


def test_pipeline_accepts_any_column_name(spark, docs, tmp_path):
    names = ["first", "min_words", "a.b", "row", "nothing", "root", "carried", "fingerprint"]
    wide = docs.select("doc_id", "text", *(F.col("lang").alias(name) for name in names))
    wide.write.parquet(f"{tmp_path}/documents.parquet")
    kept = wide
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == wide.columns and kept.count() > 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
