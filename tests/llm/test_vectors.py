"""Operators on vectors against plain products of all pairs."""

from __future__ import annotations

import numpy as np

from kinfold.llm import hard_negatives

SCHEMA = "vec_id long, label int, values array<long>, rank string"


def plain(rows: list[tuple], anchors: list[tuple], positives: int, negatives: int) -> set[tuple]:
    found = set()
    for own, label, values, _ in anchors:
        scored = sorted((-sum(a * b for a, b in zip(values, v)), i, other) for i, other, v, _ in rows if i != own and len(v) == len(values))
        for minus, positive, _ in [row for row in scored if row[2] == label][:positives]:
            near = [(i, -s) for s, i, other in scored if other != label and -50 * minus <= -100 * s <= -95 * minus][:negatives]
            found |= {(own, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(near, 1)}
    return found


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    chance = np.random.default_rng(6)
    rows = [(i, int(chance.integers(0, 4)), [int(x) for x in chance.integers(-40, 90, 11)], "clash") for i in range(500)]
    rows += [(i, i % 3, rows[3][2], None) for i in range(500, 520)]
    rows += [(600, 1, [1 << 40, -5], None), (601, 1, [1 << 21, 7], None), (602, 2, [3 << 19, 9], None), (603, 9, [], None), (604, 9, [], None), (605, 8, [], None)]
    odd = [(None, 1, [1] * 11, None), (700, None, [90] * 11, None), (701, 1, None, None), (702, 1, [90, None] + [90] * 9, None)]
    table = spark.createDataFrame([*rows, *odd], SCHEMA).repartition(4)
    for k, n in ((5, 3), (2, 1)):
        got = [tuple(row) for row in hard_negatives.mine(table, table.where("vec_id % 50 = 0 OR vec_id > 600"), k, n).collect()]
        want = plain(rows, [row for row in rows if row[0] % 50 == 0 or row[0] > 600], k, n)
        assert len(got) == len(want) > 20 and set(got) == want
    assert hard_negatives.mine(table.where("false"), table.where("false")).count() == 0


def test_repeated_anchors_and_vectors(spark):
    """Two vectors under one id are rows of their own; an anchor given twice is answered once."""
    rows = [(0, 1, [10], None), (0, 1, [10], None), (1, 1, [10], None), (1, 1, [8], None), (2, 2, [7], None), (2, 2, [7], None), (3, 2, [99], None)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(row) for row in hard_negatives.mine(table, table.where("vec_id = 0")).collect())
    assert got == [(0, 1, 1, 2, 80, 70), (0, 1, 1, 2, 100, 70), (0, 1, 2, 2, 80, 70), (0, 1, 2, 2, 100, 70)]
