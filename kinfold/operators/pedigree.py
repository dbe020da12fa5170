"""Pedigree reports: cousin coverage per branch and ancestor coverage per generation.

Descent from siblings is a fixed number of equi-joins on the parent edges,
each followed by `distinct`, so the frontier never multiplies along
alternative routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.operators.graph import parent_edges
from kinfold.operators.linkage import BIRTH_GROUP, DEATH_GROUP

# Descendants expected per sibling line at each depth when a pedigree is complete.
COUSIN_TARGETS = {3: 22, 4: 131}
# Steps descended from the siblings of depth-3 and depth-4 ancestors.
COUSIN_STEPS = {3: 2, 4: 4}
CENSUS_YEARS = [1841, 1851, 1861, 1871, 1881, 1891, 1901, 1911, 1921, 1939]
MARRIAGE_CATEGORIES = ["MarriageCertificate", "MarriageIndex", "MarriageRegister"]


def _siblings(depth: DataFrame, edges: DataFrame, branches: DataFrame, d: int) -> DataFrame:
    anc = depth.where(F.col("depth") == d).select("tree_id", F.col("person_id").alias("ancestor_id"))
    anc = anc.join(branches.select("tree_id", F.col("person_id").alias("ancestor_id"), "branch_id"),
                   ["tree_id", "ancestor_id"], "left")
    parents = anc.join(edges.withColumnRenamed("child_id", "ancestor_id"), ["tree_id", "ancestor_id"])
    sibs = parents.join(edges.select("tree_id", "parent_id", F.col("child_id").alias("sibling_id")),
                        ["tree_id", "parent_id"])
    direct = depth.select("tree_id", F.col("person_id").alias("sibling_id")).withColumn("_direct", F.lit(True))
    sibs = sibs.where(F.col("sibling_id") != F.col("ancestor_id")).join(direct, ["tree_id", "sibling_id"], "left")
    return sibs.where(F.col("_direct").isNull()).select("tree_id", "branch_id", "sibling_id").distinct()


def _descend(start: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    """(tree, branch, sibling, person) for people exactly `steps` generations below each sibling."""
    cur = start.select("tree_id", "branch_id", "sibling_id", F.col("sibling_id").alias("parent_id"))
    for _ in range(steps):
        cur = cur.join(edges, ["tree_id", "parent_id"]).select(
            "tree_id", "branch_id", "sibling_id", F.col("child_id").alias("parent_id")
        ).distinct()
    return cur.withColumnRenamed("parent_id", "descendant_id")


def cousin_coverage(depth: DataFrame, rel: DataFrame, branches: DataFrame, steps: dict[int, int] = COUSIN_STEPS,
                    targets: dict[int, int] = COUSIN_TARGETS) -> DataFrame:
    """Per branch: siblings of depth-3 and depth-4 ancestors with descendants, and descendant counts."""
    # the edge list and each descent are used several times below; checkpointing them once keeps every
    # later join from re-deriving them (a distinct over all parent edges, then the descent joins)
    edges = parent_edges(rel).checkpoint()
    out = None
    for d in sorted(steps):
        sibs = _siblings(depth, edges, branches, d)
        desc = _descend(sibs, edges, steps[d]).checkpoint()
        per_sib = sibs.join(desc.groupBy("tree_id", "branch_id", "sibling_id").agg(
            F.count_distinct("descendant_id").alias("_n")), ["tree_id", "branch_id", "sibling_id"], "left")
        g = per_sib.groupBy("tree_id", "branch_id").agg(
            F.count(F.lit(1)).alias(f"siblings_d{d}"),
            F.count_if(F.col("_n") > 0).alias(f"siblings_with_descendants_d{d}"),
        )
        dn = desc.groupBy("tree_id", "branch_id").agg(F.count_distinct("descendant_id").alias(f"descendants_d{d}"))
        g = g.join(dn, ["tree_id", "branch_id"], "left").withColumn(
            f"sibling_rate_d{d}",
            F.round(F.try_divide(F.col(f"siblings_with_descendants_d{d}") * 100.0, F.col(f"siblings_d{d}")), 2),
        ).withColumn(
            f"descendant_pct_d{d}", F.round(F.coalesce(F.col(f"descendants_d{d}"), F.lit(0)) * 100.0 / targets[d], 2)
        )
        out = g if out is None else out.join(g, ["tree_id", "branch_id"], "full")
    spine = branches.where(F.col("branch_id").isNotNull()).select("tree_id", "branch_id").distinct()
    x = spine.join(out, ["tree_id", "branch_id"], "left")
    fill = {c: 0 for c, t in x.dtypes if t in ("bigint", "int") and c != "tree_id"}
    return x.fillna(fill)


def _best_status(cov: DataFrame, cats: list[str], name: str) -> DataFrame:
    rank = F.when(F.col("coverage_status") == "COVERED", 1).when(F.col("coverage_status") == "INDEX_ONLY", 2).otherwise(3)
    return cov.where(F.col("source_category").isin(cats)).groupBy("tree_id", "person_id").agg(
        F.min(rank).alias(f"_{name}"))


def _status(name: str) -> F.Column:
    c = F.col(f"_{name}")
    return F.when(c == 1, "COVERED").when(c == 2, "INDEX_ONLY").otherwise("UNCOVERED").alias(f"{name}_status")


def ancestor_coverage(depth: DataFrame, life: DataFrame, branches: DataFrame, cov: DataFrame, summary: DataFrame,
                      pdna: DataFrame, max_depth: int = 6) -> DataFrame:
    """One row per direct ancestor in generations 1..max_depth with vital-record coverage and DNA flag."""
    a = depth.where(F.col("depth").between(1, max_depth)).select("tree_id", "person_id", "depth", "path")
    dna = pdna.where(F.col("role") == "ancestor").select("tree_id", "person_id").distinct().withColumn(
        "dna_confirmed", F.lit(True))
    x = (
        a.join(life.select("tree_id", "person_id", "display_name", "birth_year", "death_year"),
               ["tree_id", "person_id"], "left")
        .join(branches.select("tree_id", "person_id", "branch_id", "branch_label"), ["tree_id", "person_id"], "left")
        .join(_best_status(cov, BIRTH_GROUP, "birth"), ["tree_id", "person_id"], "left")
        .join(_best_status(cov, MARRIAGE_CATEGORIES, "marriage"), ["tree_id", "person_id"], "left")
        .join(_best_status(cov, DEATH_GROUP, "death"), ["tree_id", "person_id"], "left")
        .join(summary.select("tree_id", "person_id", *[f"census_{y}" for y in CENSUS_YEARS]),
              ["tree_id", "person_id"], "left")
        .join(dna, ["tree_id", "person_id"], "left")
    )
    return x.select(
        "tree_id", "person_id", "depth", "display_name", "birth_year", "death_year", "branch_id", "branch_label",
        _status("birth"), _status("marriage"), _status("death"),
        *[F.coalesce(F.col(f"census_{y}"), F.lit(0)).alias(f"census_{y}") for y in CENSUS_YEARS],
        F.coalesce("dna_confirmed", F.lit(False)).alias("dna_confirmed"),
        F.array_join("path", "|").alias("path_key"),
    )


def generation_coverage(acv: DataFrame) -> DataFrame:
    return acv.groupBy("tree_id", "depth").agg(
        F.count(F.lit(1)).alias("ancestors"),
        F.count_if(F.col("birth_status") == "COVERED").alias("births_covered"),
        F.count_if(F.col("marriage_status") == "COVERED").alias("marriages_covered"),
        F.count_if(F.col("death_status") == "COVERED").alias("deaths_covered"),
        F.count_if("dna_confirmed").alias("dna_confirmed"),
    ).withColumn("possible", F.expr("shiftleft(CAST(1 AS BIGINT), depth)"))
