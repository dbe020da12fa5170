"""Kinship walks against a brute-force breadth-first search written in plain Python.

The Spark walks run as DataFrame loops; here the same definitions are computed
node by node over collected edges, on hand-built trees with awkward shapes and
on the regular test data.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from kinfold.operators import graph
from kinfold.plans import queries
from kinfold.sources.storage import LayerStore

def round_half_up(x: float, places: int) -> float:
    """Rounding as Spark's round() does it: halves away from zero."""
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


REL_SCHEMA = "tree_id bigint, from_id string, to_id string, type string, relation string, family_id string"


def brute_depth(edges, roots):
    """{(tree, person): (depth, path)} walking child -> parent from each root."""
    parents = defaultdict(set)
    for tree, src, dst, kind in edges:
        if kind == "parent":
            parents[(tree, dst)].add(src)
    out = {}
    for tree, root in roots:
        best = {root: [root]}
        frontier = {root: [root]}
        while frontier:
            nxt = {}
            for person, path in frontier.items():
                for par in parents[(tree, person)]:
                    if par in best:
                        continue
                    cand = path + [par]
                    if par not in nxt or cand < nxt[par]:
                        nxt[par] = cand
            best.update(nxt)
            frontier = nxt
        for person, path in best.items():
            out[(tree, person)] = (len(path) - 1, path)
    return out


def brute_proximity(edges, depth):
    """{(tree, person): (proximity, path, via_spouse)} down parent edges, then wives, then husbands."""
    children = defaultdict(set)
    spouses = []
    for tree, src, dst, kind in edges:
        if kind == "parent":
            children[(tree, src)].add(dst)
        else:
            spouses.append((tree, src, dst))
    by_tree = defaultdict(dict)
    for (tree, person) in depth:
        by_tree[tree][person] = [person]
    out = {}
    for tree, seeds in by_tree.items():
        best = dict(seeds)
        frontier = dict(seeds)
        while frontier:
            nxt = {}
            for person, path in frontier.items():
                for child in children[(tree, person)]:
                    if child in best:
                        continue
                    cand = path + [child]
                    if child not in nxt or cand < nxt[child]:
                        nxt[child] = cand
            best.update(nxt)
            frontier = nxt
        reached = {p: (len(path) - 1, path, False) for p, path in best.items()}
        wives = {}
        for t, h, w in spouses:
            if t == tree and h in reached and w not in reached:
                cand = (reached[h][0] + 1, reached[h][1] + [w], True)
                if w not in wives or cand[:2] < wives[w][:2]:
                    wives[w] = cand
        reached.update(wives)
        husbands = {}
        for t, h, w in spouses:
            if t == tree and w in reached and h not in reached:
                cand = (reached[w][0] + 1, reached[w][1] + [h], True)
                if h not in husbands or cand[:2] < husbands[h][:2]:
                    husbands[h] = cand
        reached.update(husbands)
        for p, v in reached.items():
            out[(tree, p)] = v
    return out


def _edges(rel_rows):
    """(tree, from, to, type) of relationship rows given as dicts or as tuples in schema order."""
    out = []
    for r in rel_rows:
        if isinstance(r, dict):
            r = (r["tree_id"], r["from_id"], r["to_id"], r["type"])
        out.append(tuple(r[:4]))
    return out


def _check(spark, store, rel_rows, roots):
    rel = spark.createDataFrame(rel_rows, REL_SCHEMA)
    root_df = spark.createDataFrame(roots, "tree_id bigint, person_id string")
    depth = graph.generation_depth(store, rel, root_df)
    got_depth = {(r.tree_id, r.person_id): (r.depth, list(r.path)) for r in depth.collect()}
    want_depth = brute_depth(_edges(rel_rows), roots)
    assert got_depth == want_depth
    prox = graph.ancestral_proximity(store, rel, depth)
    got = {(r.tree_id, r.person_id): (r.proximity, list(r.path), r.via_spouse) for r in prox.collect()}
    want = brute_proximity(_edges(rel_rows), want_depth)
    assert got == want
    assert all(r.nearest_ancestor_id == r.path[0] for r in prox.collect())


@pytest.fixture()
def store(spark):
    return LayerStore(spark)


def test_awkward_trees(spark, store):
    def par(tree, p, c):
        return (tree, p, c, "parent", "biological", "@F1@")

    def sp(tree, h, w):
        return (tree, h, w, "spouse", None, "@F1@")

    rows = [
        # tree 1: pedigree collapse (B and C share parent E), a repeated edge and a cycle back to the root
        par(1, "@B@", "@A@"), par(1, "@C@", "@A@"), par(1, "@E@", "@B@"), par(1, "@E@", "@C@"),
        par(1, "@E@", "@C@"), par(1, "@A@", "@E@"), par(1, "@D@", "@B@"),
        # collaterals: a sibling of B, the sibling's child and spouses on both sides
        par(1, "@D@", "@S@"), par(1, "@S@", "@K@"), sp(1, "@S@", "@W@"), sp(1, "@H@", "@K@"),
        sp(1, "@H@", "@K2@"), sp(1, "@W@", "@X@"),
        # tree 2: the root has no edges and is not among the people
        par(2, "@P@", "@Q@"),
        # tree 3: two equally short routes; the least path in array order wins
        par(3, "@M2@", "@R@"), par(3, "@M1@", "@R@"), par(3, "@G@", "@M2@"), par(3, "@G@", "@M1@"),
        par(3, "@G@", "@U@"), par(3, "@M1@", "@U@"), sp(3, "@U@", "@V@"), sp(3, "@Z@", "@V@"),
    ]
    roots = [(1, "@A@"), (2, "@ROOT@"), (3, "@R@")]
    _check(spark, store, rows, roots)


def test_matches_brute_force_on_test_data(spark, sf001):
    rel_rows = [r.asDict() for r in queries.relationships(spark, sf001).collect()]
    roots = [(r.tree_id, r.person_id) for r in spark.read.parquet(f"{sf001}/tree_roots.parquet").collect()]
    edges = _edges(rel_rows)
    want_depth = brute_depth(edges, roots)
    got_depth = {(r.tree_id, r.person_id): (r.depth, list(r.path))
                 for r in queries.generation_depth(spark, sf001).collect()}
    assert got_depth == want_depth
    want = brute_proximity(edges, want_depth)
    got = {(r.tree_id, r.person_id): (r.proximity, list(r.path), r.via_spouse)
           for r in queries.ancestral_depth_and_proximity(spark, sf001).collect()}
    assert got == want

    surnames = {(r.tree_id, r.person_id): r.surname for r in queries.person_life(spark, sf001).collect()}
    lineage = {(r.tree_id, r.person_id): r for r in queries.lineage_context(spark, sf001).collect()}
    branches = {(r.tree_id, r.person_id): r for r in queries.person_branch(spark, sf001).collect()}
    assert set(lineage) == set(want) == set(branches)
    labels = {0: "Direct Ancestor", 1: "Close", 2: "Collateral", 3: "Collateral"}
    for key, (prox, path, _) in want.items():
        anc = want_depth.get((key[0], path[0]))
        row = lineage[key]
        assert row.depth == (anc[0] if anc else None)
        assert row.label == labels.get(prox, "Distant")
        assert row.is_direct_ancestor == (prox == 0) and row.is_close_collateral == (prox == 1)
        branch = anc[1][3] if anc and anc[0] >= 3 else None
        assert branches[key].branch_id == branch
        assert branches[key].branch_label == (surnames.get((key[0], branch)) if branch else None)

    counts = defaultdict(int)
    for (tree, _), (d, _) in want_depth.items():
        counts[(tree, d)] += 1
    got_counts = {(r.tree_id, r.depth): (r.people, r.possible, r.fill_pct)
                  for r in queries.generation_counts(spark, sf001).collect()}
    assert got_counts == {k: (n, 2 ** k[1], round_half_up(100.0 * n / 2 ** k[1], 2)) for k, n in counts.items()}

    shape = defaultdict(lambda: [set(), 0])
    for key, (prox, path, _) in want.items():
        b = branches[key].branch_id
        if prox == 0 and b is not None:
            d = want_depth[key][0]
            if 3 <= d <= 8:
                shape[(key[0], b)][0].add(key[1])
            shape[(key[0], b)][1] = max(shape[(key[0], b)][1], d)
    got_shape = {(r.tree_id, r.branch_id): (r.ancestors_3_8, r.fill_pct, r.max_depth, r.depth_pct)
                 for r in queries.tree_shape(spark, sf001).collect()}
    assert got_shape == {
        k: (len(s), round_half_up(len(s) * 100.0 / 63, 4), m, round_half_up(m * 100.0 / 21, 4)) for k, (s, m) in shape.items()
    }


def test_dna_audits_follow_tagged_paths(spark, sf001):
    names = {(r.tree_id, r.tag_id): r.name for r in queries.tags(spark, sf001).collect()}
    tagged = defaultdict(set)
    for r in queries.person_tags(spark, sf001).collect():
        tagged[(r.tree_id, r.person_id)].add(names.get((r.tree_id, r.tag_id)))
    paths = {(r.tree_id, r.person_id): list(r.path) for r in queries.ancestral_depth_and_proximity(spark, sf001).collect()}
    matched = {(r.tree_id, r.person_id) for r in queries.build_dna_gold(spark, sf001).collect() if r.role == "match"}

    def has(tree, person, name):
        return name in tagged.get((tree, person), set())

    want_path = {}
    for key in matched:
        if key in paths:
            p = paths[key]
            ok = has(key[0], p[0], "Common Ancestor") and all(has(key[0], n, "DNA Connection") for n in p[1:-1])
            want_path[key] = not ok
    got_path = {(r.tree_id, r.person_id): r.incomplete for r in queries.dna_path_audit(spark, sf001).collect()}
    assert got_path == want_path

    on_paths = {(k[0], n) for k in matched if k in paths for n in paths[k]}
    want_anc = {k: k not in on_paths for k, tags in tagged.items() if "Common Ancestor" in tags}
    got_anc = {(r.tree_id, r.person_id): r.unverified for r in queries.dna_ancestor_audit(spark, sf001).collect()}
    assert got_anc == want_anc


def test_multiplier_breakdown_keeps_the_largest_cells(spark, sf001):
    cells = defaultdict(int)
    for r in queries.lineage_context(spark, sf001).collect():
        cells[(r.tree_id, r.proximity, r.depth)] += 1

    def mult(p, d):
        pm = {0: 1.5, 1: 1.25, 2: 1.0}.get(p, 0.8)
        dm = 1.0 if d is None else 1.4 if d <= 4 else 1.2 if d <= 6 else 1.1 if d <= 8 else 1.0
        return round_half_up(pm * dm, 2)

    by_tree = defaultdict(list)
    for (tree, p, d), n in cells.items():
        by_tree[tree].append((-n, p, d is None, d if d is not None else 0, n, d))
    want = {}
    for tree, rows in by_tree.items():
        for _, p, _, _, n, d in sorted(rows)[:20]:
            want[(tree, p, d)] = (n, mult(p, d))
    got = {(r.tree_id, r.proximity, r.depth): (r.people, r.multiplier)
           for r in queries.multiplier_breakdown(spark, sf001).collect()}
    assert got == want
