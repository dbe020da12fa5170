"""Exports that can be shared: the details of people who may be alive are withheld."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.operators.graph import parent_edges, reachable
from kinfold.sources.storage import LayerStore

# Whoever was born up to this year, or has a descendant who was, is taken to be dead.
LAST_BIRTH_YEAR = 1930


def maybe_alive(store: LayerStore, life: DataFrame, events: DataFrame, relationships: DataFrame) -> DataFrame:
    """People without a death, burial or cremation who were not born long ago, nor had a descendant who was."""
    dead = events.where(F.col("type").isin("DEAT", "BURI", "CREM")).select("tree_id", F.col("record_xref").alias("person_id"))
    born = life.where(F.col("birth_year") <= LAST_BIRTH_YEAR).select("tree_id", "person_id")
    to_parents = parent_edges(relationships).select("tree_id", F.col("child_id").alias("person_id"), F.col("parent_id").alias("next_id"))
    old = reachable(store, born, to_parents)
    return life.select("tree_id", "person_id").distinct().join(dead.unionByName(old).distinct(), ["tree_id", "person_id"], "left_anti")


def shareable_lines(lines: DataFrame, life: DataFrame, families: DataFrame, alive: DataFrame) -> DataFrame:
    """The lines of each tree's export that may be shared, in the export's own format.

    Of people who may be alive stay the record line, the name 'Living' and the links to families; of their own
    families as husband or wife, the record line and the members.  Other records go when only withheld lines
    point to them.  `lines` holds tree_id, line_no, level, xref_id, tag, value and record_xref.
    """
    record = ["tree_id", "record_xref"]
    living = alive.select("tree_id", F.col("person_id").alias("record_xref"), F.lit("living person").alias("kind"))
    spouses = families.select("tree_id", "family_id", F.explode(F.array("husband_id", "wife_id")).alias("person_id")).join(
        alive, ["tree_id", "person_id"]).select("tree_id", F.col("family_id").alias("record_xref"), F.lit("living family").alias("kind")).distinct()
    others = life.select("tree_id", F.col("person_id").alias("record_xref")).unionByName(
        families.select("tree_id", F.col("family_id").alias("record_xref"))).distinct()
    kinds = others.join(living.unionByName(spouses), record, "left").select(*record, F.coalesce("kind", F.lit("open")).alias("kind"))

    named = lines.where("level = 1 AND tag = 'NAME'").groupBy(*record).agg(F.min("line_no").alias("name_line"))
    x = lines.join(kinds, record, "left").join(named.join(living.select(*record), record, "left_semi"), record, "left")
    heads = F.col("level") == 0
    stays = (
        F.when(heads, True)
        .when(F.col("kind") == "living person", F.coalesce(F.col("line_no") == F.col("name_line"), F.lit(False))
              | ((F.col("level") == 1) & F.col("tag").isin("FAMC", "FAMS")))
        .when(F.col("kind") == "living family", (F.col("level") == 1) & F.col("tag").isin("HUSB", "WIFE", "CHIL"))
        .otherwise(True)
    )
    x = x.withColumn("stays", F.coalesce(stays, F.lit(False)))
    unused = x.where(F.col("kind").isNotNull() & F.col("value").startswith("@")).groupBy("tree_id", F.col("value").alias("record_xref")).agg(
        F.bool_or("stays").alias("used")).where("NOT used").join(others, record, "left_anti").select(*record, F.lit(True).alias("unused"))
    x = x.join(unused, record, "left").where("stays AND (unused IS NULL OR (level = 0 AND xref_id IS NULL))")
    value = F.when((F.col("kind") == "living person") & (F.col("level") == 1) & (F.col("tag") == "NAME"), "Living").otherwise(F.col("value"))
    return x.select("tree_id", "line_no", F.concat_ws(" ", F.col("level").cast("string"), "xref_id", "tag", value).alias("text"))


def write_exports(shared: DataFrame, path: str) -> None:
    """Write one text file per tree, its lines in order, under `path`/tree_id=<tree>.

    A file in order has one writer, so a tree's lines meet in one task, which sorts them with spilling to disk
    and holds none of them longer than that.
    """
    shared.repartition("tree_id").sortWithinPartitions("tree_id", "line_no").select("tree_id", "text").write.mode("overwrite").partitionBy(
        "tree_id").text(path)
