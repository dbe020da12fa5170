"""Kinship graph walks: generations up from each tree's root and proximity down to collaterals.

Both walks are frontier breadth-first searches written as DataFrame loops: each
round joins the frontier to the edge list, drops people already reached
(anti-join), keeps one row per person (least path in array order, which among
equal-length paths is the least path overall) and writes the round to the
checkpoint folder so the lineage never grows with the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.sources.storage import LayerStore

MAX_DEPTH = 200


def parent_edges(rel: DataFrame) -> DataFrame:
    return rel.where(F.col("type") == "parent").select(
        "tree_id", F.col("from_id").alias("parent_id"), F.col("to_id").alias("child_id")
    ).distinct()


def _bfs(store: LayerStore, seeds: DataFrame, edges: DataFrame, src: str, dst: str, level_col: str,
         max_rounds: int | None, name: str) -> DataFrame:
    """Generic frontier BFS from `seeds` (tree_id, person_id, level_col, path) along edges src -> dst."""
    # the edge list is written once, so no round repeats the work (filter, distinct) that produced it
    edges = store.scratch(edges.select("tree_id", src, dst), f"{name}_edges")
    frontier = store.scratch(seeds, f"{name}_r0")
    visited = frontier.select("tree_id", "person_id")
    rounds = [frontier]
    level = 0
    while True:
        cand = frontier.join(
            edges.withColumnRenamed(src, "person_id"), ["tree_id", "person_id"]
        ).select("tree_id", F.col(dst).alias("person_id"), F.array_append("path", F.col(dst)).alias("path"))
        cand = cand.join(visited, ["tree_id", "person_id"], "left_anti")
        nxt = cand.groupBy("tree_id", "person_id").agg(F.min("path").alias("path")).withColumn(
            level_col, F.lit(level + 1)
        ).select("tree_id", "person_id", level_col, "path")
        nxt = store.scratch(nxt, f"{name}_r{level + 1}")
        if nxt.isEmpty():
            break
        level += 1
        if max_rounds is not None and level > max_rounds:
            raise ValueError(f"{name}: walk exceeds {max_rounds} levels")
        # the visited set is the union of the written rounds: a few Parquet scans, never rewritten
        visited = visited.unionByName(nxt.select("tree_id", "person_id"))
        frontier = nxt
        rounds.append(nxt)
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out


def reachable(store: LayerStore, people: DataFrame, steps: DataFrame) -> DataFrame:
    """`people` (tree_id, person_id) and everyone they lead to along `steps` (person_id to next_id), each once; loops do no harm."""
    steps = store.scratch(steps.select("tree_id", "person_id", "next_id"), "reach_steps")
    frontier = reached = store.scratch(people.select("tree_id", "person_id").distinct(), "reach_start")
    while not frontier.isEmpty():
        found = frontier.join(steps, ["tree_id", "person_id"]).select("tree_id", F.col("next_id").alias("person_id")).distinct()
        frontier = store.scratch(found.join(reached, ["tree_id", "person_id"], "left_anti"), "reach_round")
        reached = reached.unionByName(frontier)
    return reached


def generation_depth(store: LayerStore, rel: DataFrame, roots: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Each direct ancestor's generation from the root and one shortest root-to-ancestor path."""
    seeds = roots.select(
        "tree_id", "person_id", F.lit(0).alias("depth"), F.array(F.col("person_id")).alias("path")
    ).dropDuplicates(["tree_id", "person_id"])
    edges = parent_edges(rel)
    return _bfs(store, seeds, edges, "child_id", "parent_id", "depth", max_depth, "gen")


def ancestral_proximity(store: LayerStore, rel: DataFrame, depth: DataFrame) -> DataFrame:
    """Distance from the nearest direct ancestor down parent edges, then attached spouses."""
    seeds = depth.select("tree_id", "person_id", F.lit(0).alias("proximity"), F.array(F.col("person_id")).alias("path"))
    edges = parent_edges(rel)
    down = _bfs(store, seeds, edges, "parent_id", "child_id", "proximity", None, "prox")
    down = down.withColumn("via_spouse", F.lit(False))
    spouse = store.scratch(rel.where(F.col("type") == "spouse").select(
        "tree_id", F.col("from_id").alias("husband_id"), F.col("to_id").alias("wife_id")
    ).distinct(), "prox_spouses")
    reached = down.select("tree_id", "person_id")
    best = F.min(F.struct("proximity", "path"))
    wives = (
        down.select("tree_id", F.col("person_id").alias("husband_id"), "proximity", "path")
        .join(spouse, ["tree_id", "husband_id"])
        .select("tree_id", F.col("wife_id").alias("person_id"), (F.col("proximity") + 1).alias("proximity"),
                F.array_append("path", F.col("wife_id")).alias("path"))
        .join(reached, ["tree_id", "person_id"], "left_anti")
        .groupBy("tree_id", "person_id").agg(best.alias("b"))
        .select("tree_id", "person_id", "b.proximity", "b.path", F.lit(True).alias("via_spouse"))
    )
    wives = store.scratch(wives, "prox_wives")
    both = down.unionByName(wives)
    husbands = (
        both.select("tree_id", F.col("person_id").alias("wife_id"), "proximity", "path")
        .join(spouse, ["tree_id", "wife_id"])
        .select("tree_id", F.col("husband_id").alias("person_id"), (F.col("proximity") + 1).alias("proximity"),
                F.array_append("path", F.col("husband_id")).alias("path"))
        .join(both.select("tree_id", "person_id"), ["tree_id", "person_id"], "left_anti")
        .groupBy("tree_id", "person_id").agg(best.alias("b"))
        .select("tree_id", "person_id", "b.proximity", "b.path", F.lit(True).alias("via_spouse"))
    )
    out = both.unionByName(husbands)
    return out.select(
        "tree_id", "person_id", F.col("proximity").cast("int"), "path", F.col("path")[0].alias("nearest_ancestor_id"),
        "via_spouse",
    )


def lineage_context(prox: DataFrame, depth: DataFrame) -> DataFrame:
    d = depth.select("tree_id", F.col("person_id").alias("nearest_ancestor_id"), F.col("depth").cast("int"))
    x = prox.select("tree_id", "person_id", "proximity", "nearest_ancestor_id").join(d, ["tree_id", "nearest_ancestor_id"], "left")
    p = F.col("proximity")
    label = (
        F.when(p == 0, "Direct Ancestor").when(p == 1, "Close").when(p.isin(2, 3), "Collateral").otherwise("Distant")
    )
    return x.select(
        "tree_id", "person_id", "proximity", "depth", (p == 0).alias("is_direct_ancestor"),
        (p == 1).alias("is_close_collateral"), label.alias("label"),
    )


def person_branch(prox: DataFrame, depth: DataFrame, life: DataFrame) -> DataFrame:
    """Great-grandparent line of each reached person (from their nearest ancestor's root path)."""
    d = depth.select(
        "tree_id", F.col("person_id").alias("nearest_ancestor_id"),
        F.when(F.col("depth") >= 3, F.get(F.col("path"), 3)).alias("branch_id"),
    )
    lab = life.select("tree_id", F.col("person_id").alias("branch_id"), F.col("surname").alias("branch_label"))
    # the few ancestors get their label first, so that people are never joined on a handful of branch ids
    d = d.join(lab, ["tree_id", "branch_id"], "left")
    return prox.select("tree_id", "person_id", "nearest_ancestor_id").join(
        d, ["tree_id", "nearest_ancestor_id"], "left").select("tree_id", "person_id", "branch_id", "branch_label")


def tree_shape(prox: DataFrame, branches: DataFrame, depth: DataFrame) -> DataFrame:
    direct = prox.where(F.col("proximity") == 0).select("tree_id", "person_id")
    x = (
        direct.join(branches.where(F.col("branch_id").isNotNull()), ["tree_id", "person_id"])
        .join(depth.select("tree_id", "person_id", "depth"), ["tree_id", "person_id"])
    )
    g = x.groupBy("tree_id", "branch_id").agg(
        F.max("branch_label").alias("branch_label"),
        F.count_distinct(F.when(F.col("depth").between(3, 8), F.col("person_id"))).alias("ancestors_3_8"),
        F.max("depth").cast("int").alias("max_depth"),
    )
    return g.select(
        "tree_id", "branch_id", "branch_label", "ancestors_3_8",
        F.round(F.col("ancestors_3_8") * 100.0 / 63, 4).alias("fill_pct"), "max_depth",
        F.round(F.col("max_depth") * 100.0 / 21, 4).alias("depth_pct"),
    )


def generation_counts(depth: DataFrame) -> DataFrame:
    g = depth.groupBy("tree_id", F.col("depth").cast("int").alias("depth")).agg(F.count(F.lit(1)).alias("people"))
    possible = F.expr("IF(depth < 63, shiftleft(CAST(1 AS BIGINT), depth), NULL)")  # beyond, it doesn't fit a bigint
    return g.select(
        "tree_id", "depth", "people", possible.alias("possible"),
        F.round(F.col("people") * 100.0 / possible, 2).alias("fill_pct"),
    )


PROXIMITY_MULTIPLIER = {0: 1.5, 1: 1.25, 2: 1.0}  # else 0.8
DEPTH_MULTIPLIER = [(4, 1.4), (6, 1.2), (8, 1.1)]  # else 1.0; unknown depth 1.0


def integrity_multiplier(prox: str = "proximity", depth: str = "depth") -> F.Column:
    p = F.col(prox)
    pm = F.when(p == 0, 1.5).when(p == 1, 1.25).when(p == 2, 1.0).otherwise(0.8)
    d = F.col(depth)
    dm = F.when(d.isNull(), 1.0).when(d <= 4, 1.4).when(d <= 6, 1.2).when(d <= 8, 1.1).otherwise(1.0)
    return pm * dm


def multiplier_breakdown(lineage: DataFrame, k: int = 20) -> DataFrame:
    from pyspark.sql import Window

    g = lineage.groupBy("tree_id", "proximity", "depth").agg(F.count(F.lit(1)).alias("people"))
    g = g.withColumn("multiplier", F.round(integrity_multiplier(), 2))
    w = Window.partitionBy("tree_id").orderBy(F.desc("people"), F.asc("proximity"), F.asc_nulls_last("depth"))
    return g.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select(
        "tree_id", "proximity", "depth", "people", "multiplier"
    )
