"""What changed between two exports of a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions.columns import bounded_broadcast


def two_newest(manifest: DataFrame) -> DataFrame:
    """(tree_id, file_id, is_new) of the newest and the second newest export of each tree that has two."""
    files = manifest.select("tree_id", "synced_at", "file_id").distinct()
    newest = Window.partitionBy("tree_id").orderBy(F.desc("synced_at"), F.desc("file_id"))
    ranked = files.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= 2)
    both = F.count("*").over(Window.partitionBy("tree_id")) == 2
    return ranked.withColumn("both", both).where("both").select("tree_id", "file_id", (F.col("rank") == 1).alias("is_new"))


def export_changes(filled: DataFrame, manifest: DataFrame) -> DataFrame:
    """Records that only one of a tree's two newest exports has, or whose lines differ in content or order.

    Lines are compared by level, id, tag and value.  Each distinct line of a record becomes one row with
    its places in both files; a record is unchanged if all its lines have the same places in both.  So no
    record is put together as a whole, and its lines cross the network once.
    """
    kept = ~F.col("malformed") & F.col("record_xref").isNotNull() & ~((F.col("level") == 0) & F.col("xref_id").isNull())
    lines = filled.where(kept).drop("tree_id").join(bounded_broadcast(two_newest(manifest)), "file_id")
    record = ["tree_id", "record_xref"]
    lines = lines.repartition(*record).withColumn("place", F.row_number().over(Window.partitionBy(*record, "is_new").orderBy("line_no")))

    def places(is_new: bool) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("is_new") == is_new, F.col("place"))))

    def first_tag(is_new: bool) -> Column:
        return F.min(F.when(F.col("is_new") == is_new, F.struct("place", "tag")))

    new, old = F.size("new_places"), F.size("old_places")
    by_line = lines.groupBy(*record, "level", "xref_id", "tag", "value").agg(
        places(True).alias("new_places"), places(False).alias("old_places"), first_tag(True).alias("new_first"), first_tag(False).alias("old_first"))
    by_record = by_line.groupBy(record).agg(
        F.bool_or(F.col("new_places") != F.col("old_places")).alias("differs"), F.sum(new).alias("n_new"), F.sum(old).alias("n_old"),
        F.sum(F.greatest(new - old, F.lit(0))).alias("lines_added"), F.sum(F.greatest(old - new, F.lit(0))).alias("lines_removed"),
        F.coalesce(F.min("new_first"), F.min("old_first")).getField("tag").alias("record_type"))
    change = F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed").otherwise("changed")
    return by_record.where("differs").select(*record, "record_type", change.alias("change"), "lines_added", "lines_removed")
