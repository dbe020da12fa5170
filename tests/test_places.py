"""Canonical place pointers and merge-batch cycles against plain Python walks."""

from __future__ import annotations

import pytest

from kinfold.operators import places

CANON = ("tree_id bigint, canonical_id string, is_active boolean, merged_into string")
EDGES = "tree_id bigint, source_id string, target_id string"


def brute_final(rows):
    ptr = {(t, c): (m if (not a and m is not None) else c) for t, c, a, m in rows}
    out = {}
    for (t, c) in ptr:
        cur, seen = c, set()
        while ptr.get((t, cur), cur) != cur and cur not in seen:
            seen.add(cur)
            cur = ptr[(t, cur)]
        out[(t, c)] = cur
    return out


def brute_cycle_edges(edges):
    nxt = {(t, s): d for t, s, d in edges}
    out = set()
    for t, s, d in edges:
        cur, steps = d, 0
        while (t, cur) in nxt and cur != s and steps <= len(edges):
            cur, steps = nxt[(t, cur)], steps + 1
        if cur == s:
            out.add((t, s, d))
    return out


def test_pointer_chains_resolve_to_the_active_end(spark):
    rows = [(1, f"p{i}", False, f"p{i + 1}") for i in range(37)] + [(1, "p37", True, None)]
    rows += [(2, "a", False, "b"), (2, "b", True, None), (2, "c", True, None), (2, "d", False, None)]
    got = {(r.tree_id, r.canonical_id): r.final_id
           for r in places.resolve_pointers(spark.createDataFrame(rows, CANON)).collect()}
    assert got == brute_final(rows)
    assert got[(1, "p0")] == "p37" and got[(2, "d")] == "d"


def test_cycles_in_a_batch_are_exact(spark):
    edges = [
        (1, "a", "b"), (1, "b", "c"), (1, "c", "a"),          # a cycle
        (1, "x", "y"), (1, "y", "a"),                          # a tail running into it
        (1, "m", "n"),                                         # a plain chain
        (2, "a", "b"), (2, "b", "a"),                          # the same ids in another tree
        (3, "s", "t"),                                         # tree 3 has no cycle
    ]
    edges += [(4, f"n{i}", f"n{i + 1}") for i in range(40)] + [(4, "n40", "n0")]  # one long cycle
    edges += [(5, f"k{i}", f"k{i + 1}") for i in range(40)]                     # one long chain
    got = {tuple(r) for r in places._cycle_edges(spark.createDataFrame(edges, EDGES)).collect()}
    assert got == brute_cycle_edges(edges)
    assert (1, "x", "y") not in got and (4, "n40", "n0") in got and not any(e[0] == 5 for e in got)


def test_two_places_merged_into_each_other_are_refused(spark):
    loop = spark.createDataFrame(
        [(1, "a", False, "b"), (1, "b", False, "a"), (1, "c", True, None)],
        "tree_id long, canonical_id string, is_active boolean, merged_into string",
    )
    with pytest.raises(ValueError, match="cycle"):
        places.resolve_pointers(loop)


def test_size_estimates_stay_small_over_many_rounds(spark):
    chain = spark.createDataFrame([(1, f"n{i}", f"n{i + 1}") for i in range(600)], EDGES)
    plan = places._cycle_edges(chain)._jdf.queryExecution().optimizedPlan()
    assert plan.stats().sizeInBytes().bit_length() < 500


def test_places_are_never_broadcast_whole(spark):
    canon = spark.createDataFrame([(1, "a", "A", "x", True, None)], "tree_id long, canonical_id string, preferred_name string, country string, is_active boolean, merged_into string")
    variants = spark.createDataFrame([(1, "v", "a")], "tree_id long, variant_id string, place_key string")
    plan = places.assign_variants(variants, canon)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
