"""Expected DNA shares against the textbook recursion, on pedigrees made up for the tests and on a whole data set."""

from __future__ import annotations

from collections import defaultdict
from functools import cache

import pytest

from kinfold.operators import inheritance
from kinfold.plans import queries
from kinfold.plans.pipeline import Pipeline
from kinfold.sources.storage import LayerStore


def plain(edges: set[tuple[str, str]], root: str) -> dict[str, float | None]:
    """The share of each blood relative of `root`, two people at a time."""
    parents = defaultdict(set)
    for parent, child in edges:
        parents[child].add(parent)

    @cache
    def above(x: str) -> frozenset[str]:
        found, todo = set(), [x]
        while todo:
            new = parents[todo.pop()] - found
            found |= new
            todo += new
        return frozenset(found)

    @cache
    def kinship(x: str, y: str) -> float:
        if x == y:
            ps = sorted(parents[x])
            return 0.5 + sum(kinship(p, q) for i, p in enumerate(ps) for q in ps[i + 1:]) / 2
        if x in above(y):
            x, y = y, x
        return sum(kinship(p, y) for p in parents[x]) / 2

    def looped(x: str) -> bool:
        return any(a in above(a) for a in above(x) | {x})

    people = {p for edge in edges for p in edge} - {root}
    related = [p for p in people if (above(p) | {p}) & (above(root) | {root})]
    return {p: None if looped(p) or looped(root) else 2 * kinship(p, root) for p in related}


def pedigree(text: str) -> set[tuple[str, str]]:
    """'ab>cd' makes a and b parents of c and of d."""
    return {(p, c) for family in text.split() for p in family.split(">")[0] for c in family.split(">")[1]}


PEDIGREES = {
    "cousins and half siblings": ("ab>cd ce>rf cg>h di>j jk>l", {"c": 0.5, "f": 0.5, "h": 0.25, "d": 0.25, "j": 0.125, "l": 0.0625, "a": 0.25}),
    "parents are cousins": ("ab>cd ce>f dg>h fh>rs rt>u", {"s": 0.5625, "f": 0.5625, "u": 0.5313}),
    "related for generations": ("ab>cd cd>ef ef>gh gh>r rg>s", {}),
    "more than two parents": ("abc>de de>r ea>f", {}),
    "one parent only": ("a>b b>r a>c b>d", {"a": 0.25, "d": 0.25}),
    "loop beside the root": ("ab>rc cx>y y>x yz>w", {"c": 0.5, "y": None, "w": None}),
    "loop above the root": ("ab>r r>c c>a", {"c": None, "b": None}),
}


@pytest.fixture(scope="module")
def shares(spark):
    edges = [(n, p, c, "parent", "biological") for n, (text, _) in enumerate(PEDIGREES.values()) for p, c in pedigree(text)]
    edges += [(0, "q", "r", "parent", "adopted"), (0, "r", "z", "spouse", None), (0, "a", "c", "parent", "biological")]
    relationships = spark.createDataFrame(edges, "tree_id long, from_id string, to_id string, type string, relation string")
    roots = spark.createDataFrame([(n, "r") for n in range(len(PEDIGREES) + 1)], "tree_id long, person_id string")
    dna = [(0, "f", "match", None, 7.0), (0, "f", "match", 5.0, 9.0), (0, "h", "ancestor", 8.0, None)]
    reported = spark.createDataFrame(dna, "tree_id long, person_id string, role string, state_shared_cm double, cited_cm double")
    return inheritance.expected_dna(LayerStore(spark), relationships, roots, reported).collect()


@pytest.mark.parametrize("n, name", enumerate(PEDIGREES))
def test_shares_equal_the_recursion(shares, n, name):
    text, known = PEDIGREES[name]
    got = {row.person_id: row.expected_share for row in shares if row.tree_id == n}
    assert got == pytest.approx(plain(pedigree(text), "r"))
    for person, share in known.items():
        assert got[person] == (share if share is None else pytest.approx(share, abs=1e-4))


def test_greatest_reported_length(shares):
    assert {r.person_id: r.shared_cm for r in shares if r.shared_cm is not None} == {"f": 7.0}


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_whole_trees(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    edges = defaultdict(set)
    for r in Pipeline.of(spark, folder).relationships.where("type = 'parent' AND relation = 'biological'").collect():
        edges[r.tree_id].add((r.from_id, r.to_id))
    want = {}
    for root in Pipeline.of(spark, folder).table("tree_roots").collect():
        want |= {(root.tree_id, p): share for p, share in plain(edges[root.tree_id], root.person_id).items()}
    got = queries.expected_dna(spark, folder).collect()
    assert len(got) == len(want) > 0
    assert {(r.tree_id, r.person_id): r.expected_share for r in got} == pytest.approx(want)
