"""How much DNA relatives share by descent, for whole trees at once.

The kinship of two people is the chance that a gene drawn from each is the same inherited copy.  It is the sum,
over their common ancestors (themselves included), of: the part each one inherited from that ancestor, times the
part of the ancestor's genes that their own parents' kinship doesn't explain.  Parts halve with every generation,
so one walk up from the root person and one walk down from their ancestors give the kinship of all relatives.
No path is listed and no two relatives are paired: each round keeps one number per person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.operators.graph import reachable
from kinfold.sources.storage import LayerStore


def below_loops(store: LayerStore, edges: DataFrame) -> DataFrame:
    """People who are their own ancestor or descend from someone who is (tree_id, person_id).

    Edges from people without known parents are taken off until none is left to take; what stays hangs on a loop.
    """
    left, n = edges, edges.count()
    while n:
        children = left.select("tree_id", F.col("child_id").alias("parent_id")).distinct()
        left = store.scratch(left.join(children, ["tree_id", "parent_id"], "left_semi"), "loop_edges")
        before, n = n, left.count()
        if n == before:
            break
    return left.select("tree_id", F.col("child_id").alias("person_id")).distinct()


def inherited(store: LayerStore, start: DataFrame, steps: DataFrame, keys: list[str]) -> DataFrame:
    """Carry `part` along `steps` (person_id to next_id), halved at each step, and add up what reaches each person.

    `keys` name whose part it is and stay with it.  The steps must hold no loop.
    """
    frontier = store.scratch(start.select(*keys, "person_id", "part"), "part_start")
    rounds = frontier
    while not frontier.isEmpty():
        moved = frontier.join(steps, ["tree_id", "person_id"]).groupBy(*keys, F.col("next_id").alias("person_id")).agg(
            (F.sum("part") / 2).alias("part"))
        frontier = store.scratch(moved, "part_round")
        rounds = rounds.unionByName(frontier)
    return rounds.groupBy(*keys, "person_id").agg(F.sum("part").alias("part"))


def own_parts(store: LayerStore, ancestry: DataFrame, parts: DataFrame) -> DataFrame:
    """The part of each person's genes that their parents' kinship doesn't explain (tree_id, person_id, own).

    It is 1/2 less a quarter of each parent's kinship with themselves, which is 1/2 unless the parent's own parents
    were related.  Such parents depend on ancestors further up, so the values are worked out again until they stay.
    """
    # `shared` has a row per person and ancestor whom two of the person's parents have in common.  Over all pairs of
    # different parents the products of their parts add up to half of (the square of the sum less the sum of squares).
    by_parent = parts.select("tree_id", F.col("descendant_id").alias("parent_id"), "person_id", "part")
    pairs = (F.pow(F.sum("part"), 2) - F.sum(F.pow("part", F.lit(2)))) / 2
    shared = store.scratch(
        ancestry.join(by_parent, ["tree_id", "parent_id"]).groupBy("tree_id", "child_id", "person_id").agg(
            F.count("*").alias("n"), pairs.alias("pairs")).where("n > 1").drop("n"), "shared_ancestors")
    people = parts.select("tree_id", "person_id").distinct()

    def own(inbreeding: DataFrame | None) -> DataFrame:
        parents = ancestry.withColumn("extra", F.lit(0.0)) if inbreeding is None else ancestry.join(
            inbreeding, ["tree_id", "parent_id"], "left").na.fill(0.0, ["extra"])
        explained = parents.groupBy("tree_id", F.col("child_id").alias("person_id")).agg(F.sum((F.col("extra") + 0.5) / 4).alias("explained"))
        return store.scratch(people.join(explained, ["tree_id", "person_id"], "left").select(
            "tree_id", "person_id", (0.5 - F.coalesce("explained", F.lit(0.0))).alias("own")), "own_parts")

    now = own(None)
    while not shared.isEmpty():
        inbreeding = shared.join(now, ["tree_id", "person_id"]).groupBy("tree_id", F.col("child_id").alias("parent_id")).agg(
            (F.sum(F.col("pairs") * F.col("own")) / 2).alias("extra"))
        before, now = now, own(inbreeding)
        change = now.join(before.withColumnRenamed("own", "old"), ["tree_id", "person_id"]).where(F.abs(F.col("own") - F.col("old")) > 1e-12)
        if change.isEmpty():
            break
    return now


def expected_dna(store: LayerStore, relationships: DataFrame, roots: DataFrame, person_dna: DataFrame) -> DataFrame:
    """Each blood relative of a tree's root with the expected share of DNA in common and the greatest reported length.

    Only biological parents count.  The share is NULL where a loop of parents makes it meaningless.
    """
    edges = store.scratch(relationships.where((F.col("type") == "parent") & (F.col("relation") == "biological")).select(
        "tree_id", F.col("from_id").alias("parent_id"), F.col("to_id").alias("child_id")).distinct(), "blood_edges")
    up = edges.select("tree_id", F.col("child_id").alias("person_id"), F.col("parent_id").alias("next_id"))
    down = edges.select("tree_id", F.col("parent_id").alias("person_id"), F.col("child_id").alias("next_id"))
    roots = roots.select("tree_id", "person_id").distinct()
    ancestors = reachable(store, roots, up)
    relatives = reachable(store, ancestors, down).join(roots, ["tree_id", "person_id"], "left_anti")

    person = ["tree_id", "person_id"]
    looped = store.scratch(below_loops(store, edges), "looped")
    sound = store.scratch(edges.join(looped.withColumnRenamed("person_id", "child_id"), ["tree_id", "child_id"], "left_anti"), "sound_edges")
    good_roots = roots.join(looped, person, "left_anti")
    known = ancestors.join(good_roots.select("tree_id"), "tree_id", "left_semi")
    ancestry = store.scratch(sound.join(known.withColumnRenamed("person_id", "child_id"), ["tree_id", "child_id"], "left_semi"), "ancestry")
    parts = store.scratch(inherited(
        store, known.withColumn("descendant_id", F.col("person_id")).withColumn("part", F.lit(1.0)),
        ancestry.select("tree_id", F.col("child_id").alias("person_id"), F.col("parent_id").alias("next_id")), ["tree_id", "descendant_id"]), "parts")
    of_root = parts.join(good_roots.withColumnRenamed("person_id", "descendant_id"), ["tree_id", "descendant_id"], "left_semi")
    start = of_root.join(own_parts(store, ancestry, parts), person).select(*person, (F.col("part") * F.col("own")).alias("part"))
    kinship = inherited(store, start, sound.select("tree_id", F.col("parent_id").alias("person_id"), F.col("child_id").alias("next_id")), ["tree_id"])

    reported = person_dna.where("role = 'match'").groupBy(*person).agg(F.max(F.coalesce("state_shared_cm", "cited_cm")).alias("shared_cm"))
    return relatives.join(kinship, person, "left").join(looped.withColumn("looped", F.lit(True)), person, "left").join(reported, person, "left").select(
        *person, F.when(F.col("looped").isNull(), F.col("part") * 2).alias("expected_share"), "shared_cm")
