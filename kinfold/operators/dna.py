"""DNA match lists: clean batches, keep the current list per kit, tie matches to the tree.

The current list is an order-independent aggregate of every observation of a
(kit, match): first seen is the least batch date, last seen the greatest, the
values come from the latest observation, and a match is active when it was seen
in its kit's latest batch.  Merging a state with new batches is the same
aggregate over both, so replaying a batch, or receiving its rows late, changes
nothing, and no batch-by-batch loop is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUE_COLUMNS = [
    "shared_cm", "side", "predicted_relationship", "has_common_ancestor", "tree_info", "tree_people_count",
    "avatar_type", "managed_by",
]
STATE_COLUMNS = ["kit_id", "match_name", *VALUE_COLUMNS, "first_seen", "last_seen", "active"]

# Tag names that give a person a DNA role in the tree.
DNA_TAG_ROLES = {"DNA Match": "match", "Common Ancestor": "ancestor", "DNA Connection": "connection"}
CLOSE_MATCH_CM = 20.0


def _rank_key() -> F.Column:
    """Within one batch: greatest shared cM (NULL lowest), then latest load, then the other values."""
    return F.struct(
        F.col("shared_cm").isNotNull(), F.coalesce("shared_cm", F.lit(0.0)), "loaded_at",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in VALUE_COLUMNS if c != "shared_cm"],
    )


def normalise(batches: DataFrame) -> DataFrame:
    """One typed row per (kit, batch date, match name); blank names dropped, repeats resolved."""
    name = F.trim("match_name")
    x = batches.select(
        "kit_id", F.col("batch_date").cast("date").alias("batch_date"), name.alias("match_name"),
        F.regexp_replace(F.trim("shared_cm"), ",", "").try_cast("double").alias("shared_cm"),
        "side", "predicted_relationship",
        F.coalesce(F.lower(F.trim("common_ancestor")) == "yes", F.lit(False)).alias("has_common_ancestor"),
        "tree_info", F.trim("tree_people_count").try_cast("bigint").alias("tree_people_count"),
        "avatar_type", "managed_by", "loaded_at",
    ).where(F.col("match_name").isNotNull() & (F.col("match_name") != ""))
    best = F.max_by(F.struct(*VALUE_COLUMNS, "loaded_at"), _rank_key())
    return x.groupBy("kit_id", "batch_date", "match_name").agg(best.alias("_b")).select(
        "kit_id", "batch_date", "match_name", *[F.col(f"_b.{c}").alias(c) for c in VALUE_COLUMNS],
        F.col("_b.loaded_at").alias("loaded_at"),
    )


def _observations(rows: DataFrame) -> DataFrame:
    return rows.select(
        "kit_id", "match_name", *VALUE_COLUMNS, F.col("batch_date").alias("seen"),
        F.col("batch_date").alias("first"), "loaded_at",
    )


def _fold(obs: DataFrame) -> DataFrame:
    order = F.struct(F.col("seen"), _rank_key())
    g = obs.groupBy("kit_id", "match_name").agg(
        F.min("first").alias("first_seen"), F.max("seen").alias("last_seen"),
        F.max_by(F.struct(*VALUE_COLUMNS, "loaded_at"), order).alias("_v"),
    )
    # the kit's latest batch date: a partial aggregate per kit, so a kit with very many matches never
    # lands in one task
    latest = g.groupBy("kit_id").agg(F.max("last_seen").alias("_kit_latest"))
    return g.join(latest, "kit_id").select(
        "kit_id", "match_name", *[F.col(f"_v.{c}").alias(c) for c in VALUE_COLUMNS], "first_seen", "last_seen",
        (F.col("last_seen") == F.col("_kit_latest")).alias("active"), F.col("_v.loaded_at").alias("_loaded_at"),
    )


def load_matches(normalised: DataFrame) -> DataFrame:
    """Current match list per kit after applying every batch in date order."""
    return _fold(_observations(normalised))


def sync(state: DataFrame | None, normalised: DataFrame) -> DataFrame:
    """Upsert batches into a state: update and reactivate seen keys, insert new ones, deactivate absent ones."""
    obs = _observations(normalised)
    if state is not None:
        prev = state.select(
            "kit_id", "match_name", *VALUE_COLUMNS, F.col("last_seen").alias("seen"), F.col("first_seen").alias("first"),
            F.col("_loaded_at").alias("loaded_at"),
        )
        obs = prev.unionByName(obs)
    return _fold(obs)


def person_dna(tags: DataFrame, ptags: DataFrame, pcits: DataFrame, kits: DataFrame, state: DataFrame,
               roles: dict[str, str] = DNA_TAG_ROLES) -> DataFrame:
    """Per DNA-tagged person and kit citation: details read from the citation and the synced match."""
    role_map = F.create_map(*[x for k, v in roles.items() for x in (F.lit(k), F.lit(v))])
    t = tags.select("tree_id", "tag_id", role_map[F.col("name")].alias("role")).where(F.col("role").isNotNull())
    tagged = ptags.join(t, ["tree_id", "tag_id"]).select("tree_id", "person_id", "role")
    c = pcits.join(kits.select("tree_id", "source_xref", "kit_id"), ["tree_id", "source_xref"]).select(
        "tree_id", "person_id", F.col("line_no").alias("citation_line_no"), "kit_id",
        F.nullif(F.regexp_replace(F.trim("page"), r"^Match ", ""), F.lit("")).alias("match_name"),
        F.nullif(F.regexp_extract("text", r"sharing\s+([0-9][0-9.,]*)\s+cM", 1), F.lit("")).alias("_cm"),
        F.nullif(F.regexp_extract("text", r"([0-9]+)\s+segments", 1), F.lit("")).try_cast("int").alias("segments"),
        F.nullif(F.trim(F.regexp_extract("text", r"Predicted Relation:\s*([^,]*)", 1)), F.lit("")).alias(
            "predicted_relationship"),
        F.col("date_raw").alias("access_date"),
    ).withColumn("cited_cm", F.regexp_replace("_cm", ",", "").try_cast("double")).drop("_cm")
    x = tagged.join(c, ["tree_id", "person_id"], "left")
    s = state.select("kit_id", "match_name", F.col("shared_cm").alias("state_shared_cm"),
                     F.col("active").alias("state_active"))
    x = x.join(s, ["kit_id", "match_name"], "left")
    return x.select(
        "tree_id", "person_id", "role", "citation_line_no", "kit_id", "match_name", "cited_cm", "segments",
        "predicted_relationship", "access_date", "state_shared_cm", "state_active",
    )


def dna_coverage(pdna: DataFrame, state: DataFrame, kits: DataFrame, prox: DataFrame, branches: DataFrame,
                 close_cm: float = CLOSE_MATCH_CM) -> DataFrame:
    """Per branch: direct ancestors and how many carry the ancestor tag, matches, close matches, unlinked."""
    br = branches.where(F.col("branch_id").isNotNull()).select("tree_id", "person_id", "branch_id", "branch_label")
    spine = br.groupBy("tree_id", "branch_id").agg(F.max("branch_label").alias("branch_label"))
    anc_roles = pdna.where(F.col("role") == "ancestor").select("tree_id", "person_id").distinct().withColumn("_a", F.lit(1))
    direct = (
        prox.where(F.col("proximity") == 0).select("tree_id", "person_id").join(br, ["tree_id", "person_id"])
        .join(anc_roles, ["tree_id", "person_id"], "left")
        .groupBy("tree_id", "branch_id").agg(
            F.count_distinct("person_id").alias("direct_ancestors_total"),
            F.count_distinct(F.when(F.col("_a") == 1, F.col("person_id"))).alias("direct_ancestors_dna"),
        )
    )
    m = pdna.where(F.col("role") == "match").join(br.select("tree_id", "person_id", "branch_id"), ["tree_id", "person_id"])
    matches = m.groupBy("tree_id", "branch_id").agg(
        F.count_distinct("person_id").alias("dna_matches_total"),
        F.count_distinct(F.when(F.col("state_active"), F.col("person_id"))).alias("dna_matches_active"),
    )
    close_state = state.where(F.col("active") & (F.col("shared_cm") >= close_cm)).join(
        kits.select("kit_id", "tree_id"), "kit_id")
    linked = pdna.where(F.col("kit_id").isNotNull() & F.col("match_name").isNotNull()).select(
        "tree_id", "person_id", "kit_id", "match_name")
    close = (
        close_state.join(linked, ["tree_id", "kit_id", "match_name"])
        .join(br.select("tree_id", "person_id", "branch_id"), ["tree_id", "person_id"])
        .groupBy("tree_id", "branch_id").agg(F.count_distinct("match_name").alias("close_matches_total"))
    )
    unlinked = close_state.join(linked.select("tree_id", "kit_id", "match_name").distinct(),
                                ["tree_id", "kit_id", "match_name"], "left_anti").groupBy("tree_id").agg(
        F.count(F.lit(1)).alias("unlinked_close_matches_total"))
    x = (
        spine.join(direct, ["tree_id", "branch_id"], "left").join(matches, ["tree_id", "branch_id"], "left")
        .join(close, ["tree_id", "branch_id"], "left").join(unlinked, "tree_id", "left")
    )
    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return x.select(
        "tree_id", "branch_id", "branch_label", z("direct_ancestors_total").alias("direct_ancestors_total"),
        z("direct_ancestors_dna").alias("direct_ancestors_dna"),
        F.when(z("direct_ancestors_total") == 0, F.lit(0.0)).otherwise(
            F.round(F.col("direct_ancestors_dna") * 100.0 / F.col("direct_ancestors_total"), 1)).alias("ancestor_dna_pct"),
        z("dna_matches_total").alias("dna_matches_total"), z("dna_matches_active").alias("dna_matches_active"),
        z("close_matches_total").alias("close_matches_total"),
        z("unlinked_close_matches_total").alias("unlinked_close_matches_total"),
    )


def _tag_roles(tags: DataFrame, ptags: DataFrame, roles: dict[str, str] = DNA_TAG_ROLES) -> DataFrame:
    role_map = F.create_map(*[x for k, v in roles.items() for x in (F.lit(k), F.lit(v))])
    t = tags.select("tree_id", "tag_id", role_map[F.col("name")].alias("role")).where(F.col("role").isNotNull())
    return ptags.join(t, ["tree_id", "tag_id"]).groupBy("tree_id", "person_id").agg(
        F.bool_or(F.col("role") == "match").alias("is_match"),
        F.bool_or(F.col("role") == "ancestor").alias("is_ancestor"),
        F.bool_or(F.col("role") == "connection").alias("is_connection"),
    )


def path_audit(pdna: DataFrame, prox: DataFrame, tags: DataFrame, ptags: DataFrame) -> DataFrame:
    """Whether each matched person's proximity path carries the ancestor and connection tags."""
    roles = _tag_roles(tags, ptags)
    who = pdna.where(F.col("role") == "match").select("tree_id", "person_id").distinct()
    p = prox.select("tree_id", "person_id", "path").join(who, ["tree_id", "person_id"])
    e = p.select("tree_id", "person_id", F.size("path").alias("_n"), F.posexplode("path").alias("pos", "node"))
    e = e.join(roles.select("tree_id", F.col("person_id").alias("node"), "is_ancestor", "is_connection"),
               ["tree_id", "node"], "left")
    interior = (F.col("pos") > 0) & (F.col("pos") < F.col("_n") - 1)
    g = e.groupBy("tree_id", "person_id").agg(
        F.bool_or((F.col("pos") == 0) & F.coalesce("is_ancestor", F.lit(False))).alias("_first_ok"),
        F.bool_and(~interior | F.coalesce("is_connection", F.lit(False))).alias("_inner_ok"),
    )
    return g.select("tree_id", "person_id", (~(F.col("_first_ok") & F.col("_inner_ok"))).alias("incomplete"))


def ancestor_audit(pdna: DataFrame, prox: DataFrame, tags: DataFrame, ptags: DataFrame) -> DataFrame:
    """Common-ancestor-tagged people that no matched person's path runs through."""
    roles = _tag_roles(tags, ptags)
    anc = roles.where(F.col("is_ancestor")).select("tree_id", "person_id")
    who = pdna.where(F.col("role") == "match").select("tree_id", "person_id").distinct()
    on_paths = (
        prox.select("tree_id", "person_id", "path").join(who, ["tree_id", "person_id"])
        .select("tree_id", F.explode("path").alias("person_id")).distinct().withColumn("_on", F.lit(True))
    )
    x = anc.join(on_paths, ["tree_id", "person_id"], "left")
    return x.select("tree_id", "person_id", (~F.coalesce("_on", F.lit(False))).alias("unverified"))
