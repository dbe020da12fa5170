"""Canonical places: seed from place keys, resolve merge pointers, check and apply merge batches.

Merge pointers form a forest that is resolved by pointer doubling (each round
every place jumps to its target's target, so a chain of length L settles in
about log2(L) rounds); a merge batch is checked set-based, and cycles in a
batch are found the same way — exact for any chain length.

Place ids compress so well on disk that tables of millions of places look small enough to broadcast, which would
take them whole through the driver.  Joins whose right side grows with the places therefore ask for a merge join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.columns import sha256_hex
from kinfold.operators.standardise import country_of, place_key
from kinfold.sources.storage import LayerStore

CANON_SCHEMA = (
    "tree_id bigint, canonical_id string, place_key string, preferred_name string, country string, "
    "is_active boolean, created_from string, merged_into string, merge_reason string, merged_at timestamp"
)


def empty_canonicals(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CANON_SCHEMA)


def seed_canonicals(variants: DataFrame, existing: DataFrame) -> DataFrame:
    """Existing canonical rows unchanged, plus one active row per place key not seen before."""
    seeds = variants.where(F.col("place_key").isNotNull()).groupBy("tree_id", "place_key").agg(
        F.min("display").alias("preferred_name"), F.max("country").alias("country")
    ).select(
        "tree_id", sha256_hex("place_key").alias("canonical_id"), "place_key", "preferred_name", "country",
        F.lit(True).alias("is_active"), F.lit("place_variants").alias("created_from"),
        F.lit(None).cast("string").alias("merged_into"), F.lit(None).cast("string").alias("merge_reason"),
        F.lit(None).cast("timestamp").alias("merged_at"),
    )
    new = seeds.join(existing.select("tree_id", "canonical_id"), ["tree_id", "canonical_id"], "left_anti")
    return existing.unionByName(new)


def _written(df: DataFrame) -> DataFrame:
    """`df` written out and read back, so that a loop starts each round from a table of known size.

    A checkpoint keeps the size estimated for its plan, and a join multiplies the estimates of its sides: the
    estimate's digits double with each round until they fill the driver's memory.
    """
    return LayerStore(df.sparkSession).scratch(df, "pointers")


def _jump(ptr: DataFrame) -> DataFrame:
    """One doubling step of a pointer table (tree_id, node_id, to_id): every node jumps to its target's target."""
    nxt = ptr.select("tree_id", F.col("node_id").alias("to_id"), F.col("to_id").alias("_to2"))
    return ptr.join(nxt.hint("merge"), ["tree_id", "to_id"], "left").select(
        "tree_id", "node_id", F.coalesce("_to2", "to_id").alias("to_id"))


def _settle(ptr: DataFrame, rounds: int) -> DataFrame:
    """Apply `rounds` doubling steps, each written out."""
    for _ in range(rounds):
        ptr = _written(_jump(ptr))
    return ptr


def resolve_pointers(canon: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(tree_id, canonical_id, final_id): each place followed through merged_into to an active place.

    Pointer doubling: after r rounds every place has moved 2^r steps along its chain, so chains of any
    length settle in a logarithmic number of rounds.  A chain that never settles contains a cycle.
    """
    ptr = _written(canon.select(
        "tree_id", F.col("canonical_id").alias("node_id"),
        F.when(~F.col("is_active") & F.col("merged_into").isNotNull(), F.col("merged_into")).otherwise(
            F.col("canonical_id")).alias("to_id"),
    ))
    for _ in range(max_rounds):
        moved = _written(_jump(ptr))
        changed = moved.join(ptr.withColumnRenamed("to_id", "_before").hint("merge"), ["tree_id", "node_id"]).where(
            F.col("to_id") != F.col("_before"))
        if changed.isEmpty():
            merged = canon.where(~F.col("is_active") & F.col("merged_into").isNotNull()).select("tree_id", F.col("canonical_id").alias("to_id"))
            if not moved.join(merged, ["tree_id", "to_id"], "left_semi").isEmpty():
                raise ValueError("merge pointers end at a merged place; they contain a cycle")
            return moved.select("tree_id", F.col("node_id").alias("canonical_id"), F.col("to_id").alias("final_id"))
        ptr = moved
    raise ValueError("merge pointers do not settle; they contain a cycle")


def assign_variants(variants: DataFrame, canon: DataFrame) -> DataFrame:
    """Each variant with the final active canonical place of its key (NULL for NULL keys)."""
    final = resolve_pointers(canon)
    c = canon.select("tree_id", F.col("canonical_id").alias("final_id"), "preferred_name", "country")
    v = variants.select("tree_id", "variant_id", "place_key").withColumn(
        "_cid", F.when(F.col("place_key").isNotNull(), sha256_hex("place_key")))
    x = v.join(final.withColumnRenamed("canonical_id", "_cid").hint("merge"), ["tree_id", "_cid"], "left").join(
        c.hint("merge"), ["tree_id", "final_id"], "left")
    return x.select("tree_id", "variant_id", "place_key", F.col("final_id").alias("canonical_id"), "preferred_name",
                    "country")


def _cycle_edges(edges: DataFrame) -> DataFrame:
    """Edges (tree, source, target) that lie on a cycle, where every source has at most one target.

    Following targets (a node without an edge stays put) for at least as many steps as there are
    nodes ends every walk on a cycle or at a dead end, and every cycle node is such an end.  So the
    edges on cycles are those whose source is a walk end that still has an edge.  The step count is
    reached by pointer doubling in a logarithmic number of rounds.
    """
    nodes = edges.select("tree_id", F.col("source_id").alias("node_id")).unionByName(
        edges.select("tree_id", F.col("target_id").alias("node_id"))).distinct()
    n = max(nodes.count(), 1)
    ptr = _written(nodes.join(edges.select("tree_id", F.col("source_id").alias("node_id"), F.col("target_id").alias("to_id")),
                              ["tree_id", "node_id"], "left").select(
        "tree_id", "node_id", F.coalesce("to_id", "node_id").alias("to_id")))
    ends = _settle(ptr, max(1, (n - 1).bit_length())).select("tree_id", F.col("to_id").alias("source_id")).distinct()
    return edges.join(ends, ["tree_id", "source_id"], "left_semi")


def merge_plan(requests: DataFrame, canon: DataFrame, assigned: DataFrame) -> DataFrame:
    """Dry run: a verdict for every request row, with place names and variants affected.

    Only the places that requests name are looked up, so the lookups grow with the batch, not with the places.
    """
    r = requests.select("tree_id", "source_id", "target_id", "reason", "requested_by")
    named = r.select("tree_id", F.explode(F.array("source_id", "target_id")).alias("canonical_id")).distinct()
    c = canon.select("tree_id", "canonical_id", "preferred_name", "is_active").join(named, ["tree_id", "canonical_id"], "left_semi")
    s = c.select("tree_id", F.col("canonical_id").alias("source_id"), F.col("preferred_name").alias("source_name"),
                 F.col("is_active").alias("_s_active"))
    t = c.select("tree_id", F.col("canonical_id").alias("target_id"), F.col("preferred_name").alias("target_name"),
                 F.col("is_active").alias("_t_active"))
    x = r.join(s, ["tree_id", "source_id"], "left").join(t, ["tree_id", "target_id"], "left")
    multi = r.groupBy("tree_id", "source_id").agg(F.count_distinct("target_id").alias("_targets"))
    x = x.join(multi, ["tree_id", "source_id"], "left")
    pre = (
        F.when(F.col("source_id") == F.col("target_id"), "same_id")
        .when(F.col("reason").isNull() | (F.trim("reason") == ""), "blank_reason")
        .when(F.col("source_name").isNull() & F.col("_s_active").isNull(), "missing_source")
        .when(F.col("target_name").isNull() & F.col("_t_active").isNull(), "missing_target")
        .when(~F.col("_s_active"), "inactive_source")
        .when(~F.col("_t_active"), "inactive_target")
        .when(F.col("_targets") > 1, "conflict")
    )
    x = x.withColumn("_pre", pre)
    cand = x.where(F.col("_pre").isNull()).select("tree_id", "source_id", "target_id").distinct()
    cyc = _cycle_edges(cand).withColumn("_cycle", F.lit(True))
    x = x.join(cyc, ["tree_id", "source_id", "target_id"], "left")
    verdict = F.coalesce("_pre", F.when(F.col("_cycle"), F.lit("conflict")), F.lit("valid"))
    affected = assigned.join(named, ["tree_id", "canonical_id"], "left_semi").groupBy("tree_id", F.col("canonical_id").alias("source_id")).agg(
        F.count(F.lit(1)).alias("variants_affected"))
    x = x.join(affected, ["tree_id", "source_id"], "left")
    return x.select(
        "tree_id", "source_id", "target_id", "reason", verdict.alias("verdict"), "source_name", "target_name",
        F.coalesce("variants_affected", F.lit(0)).cast("bigint").alias("variants_affected"), "requested_by",
    )


def apply_merges(plan: DataFrame, canon: DataFrame, variants: DataFrame, merged_at: dt.datetime
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Retire each valid source with pointer, reason and time; repoint variants; return the merge log.

    Of a merge requested more than once, the first reason in string order and its requester are kept.
    """
    request = F.min(F.struct("target_id", "reason", "requested_by")).alias("request")
    valid = plan.where(F.col("verdict") == "valid").groupBy("tree_id", "source_id").agg(request).select(
        "tree_id", "source_id", "request.*")
    upd = valid.select("tree_id", F.col("source_id").alias("canonical_id"), F.col("target_id").alias("_to"),
                       F.col("reason").alias("_why"))
    ts = F.lit(merged_at).cast("timestamp")
    new = canon.join(upd, ["tree_id", "canonical_id"], "left").select(
        "tree_id", "canonical_id", "place_key", "preferred_name", "country",
        F.when(F.col("_to").isNotNull(), F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
        "created_from",
        F.coalesce("_to", "merged_into").alias("merged_into"),
        F.coalesce("_why", "merge_reason").alias("merge_reason"),
        F.when(F.col("_to").isNotNull(), ts).otherwise(F.col("merged_at")).alias("merged_at"),
    )
    log = valid.select(
        "tree_id", "source_id", "target_id", "reason", F.coalesce("requested_by", F.lit("unknown")).alias("actor"),
        ts.alias("merged_at"),
    )
    return new, assign_variants(variants, new), log


def place_totals(canon: DataFrame, variants: DataFrame, links: DataFrame) -> DataFrame:
    """Every canonical place with its final place and the variants and events that it holds."""
    per_variant = links.where(F.col("variant_id").isNotNull()).groupBy("tree_id", "variant_id").agg(F.count("*").alias("events"))
    held = variants.where(F.col("canonical_id").isNotNull()).join(per_variant.hint("merge"), ["tree_id", "variant_id"], "left").groupBy(
        "tree_id", "canonical_id").agg(F.count("*").alias("variants"), F.sum("events").alias("events"))
    x = canon.join(resolve_pointers(canon).hint("merge"), ["tree_id", "canonical_id"], "left").join(held.hint("merge"), ["tree_id", "canonical_id"], "left")
    return x.withColumn("variants", F.coalesce("variants", F.lit(0))).withColumn("events", F.coalesce("events", F.lit(0)))


def place_hierarchy(canonicals: DataFrame, assigned: DataFrame, links: DataFrame) -> DataFrame:
    """Canonical places and the wider places that their names imply, each with its parts, parent and events.

    `links` holds (tree_id, variant_id) per event.  Dropping the first part of a name gives the next wider
    place.  Events are added up along the parents by doubling: each round a place passes its total to the
    place twice as far up as in the round before, so the rounds grow with the logarithm of the depth.
    """
    tokens = F.filter(F.split("name", ", "), lambda t: t.rlike(r"[\p{L}\p{N}]"))
    real = canonicals.select("tree_id", F.col("canonical_id").alias("place_id"), F.col("preferred_name").alias("name"), F.lit(False).alias("implied"))
    split = real.select("tree_id", tokens.alias("tokens"))
    wider = split.where(F.size("tokens") > 1).select("tree_id", F.explode(F.transform(
        F.sequence(F.lit(2), F.size("tokens")), lambda i: F.array_join(F.slice("tokens", i, F.size("tokens")), ", "))).alias("name"))
    wider = wider.distinct().select("tree_id", sha256_hex(place_key(F.col("name"))).alias("place_id"), "name", F.lit(True).alias("implied"))
    # A canonical place comes before an implied one of the same id, then the least name counts.
    places = real.unionByName(wider).groupBy("tree_id", "place_id").agg(F.min(F.struct("implied", "name")).alias("p")).select("tree_id", "place_id", "p.*")

    country = country_of(F.element_at("tokens", -1))
    rest = F.when(F.col("country").isNull(), F.col("tokens")).otherwise(F.slice("tokens", 1, F.size("tokens") - 1))
    lone = F.col("country").isNull() & (F.size("rest") == 1)
    county = F.when(~lone, F.try_element_at("rest", F.lit(-1)))
    parish = F.when(lone, F.get("rest", F.lit(0))).otherwise(F.try_element_at("rest", F.lit(-2)))
    parent = F.when(F.size("tokens") > 1, sha256_hex(place_key(F.array_join(F.slice("tokens", 2, F.size("tokens")), ", "))))
    places = places.withColumn("tokens", tokens).withColumn("country", F.when(F.size("tokens") > 0, country)).withColumn("rest", rest)
    at = links.join(assigned.select("tree_id", "variant_id", F.col("canonical_id").alias("place_id")), ["tree_id", "variant_id"])
    at = at.groupBy("tree_id", "place_id").agg(F.count("*").alias("events"))
    places = _written(places.join(at, ["tree_id", "place_id"], "left").select(
        "tree_id", "place_id", "name", "implied", place_key(parish).alias("parish"), place_key(county).alias("county"), "country",
        parent.alias("parent_id"), F.coalesce("events", F.lit(0)).alias("events")))

    sums = places.select("tree_id", "place_id", F.col("parent_id").alias("up"), F.col("events").alias("events_within"))
    while not sums.where("up IS NOT NULL").isEmpty():
        passed = sums.where("up IS NOT NULL").groupBy("tree_id", F.col("up").alias("place_id")).agg(F.sum("events_within").alias("passed"))
        further = sums.select("tree_id", F.col("place_id").alias("up"), F.col("up").alias("further"))
        sums = _written(sums.join(further, ["tree_id", "up"], "left").join(passed, ["tree_id", "place_id"], "left").select(
            "tree_id", "place_id", F.col("further").alias("up"), (F.col("events_within") + F.coalesce("passed", F.lit(0))).alias("events_within")))
    return places.join(sums.drop("up"), ["tree_id", "place_id"])
