"""Recover record nesting from line levels and fold continuation text.

A line's parent is the nearest earlier line of a lower level in the same
record.  Lines are nested in groups that hold whole records: parts of a file in
which every record starts at level 0, or else a share of a file's records.
Each group is one Arrow table, so its lines are nested with array operations.
A line broken within a note can start with any number, which then reads as its
level; that needs no case of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions import udfs
from kinfold.functions.columns import bounded_broadcast

# Tags that open an event (the event root of the lines below them).
EVENT_TAGS = [
    "BIRT", "BAPM", "CHR", "DEAT", "BURI", "CREM", "PROB", "CENS", "EMIG", "IMMI", "NATU", "MARR", "DIV",
    "_SEPR", "RESI", "EDUC", "OCCU", "GRAD", "RETI", "EVEN", "FACT", "_MILT", "_FUN", "_EMPLOY", "_MDCL",
    "NAME", "SEX",
]
# A line under one of these is part of a source, media or repository block.
BLOCKING_TAGS = ["SOUR", "OBJE", "REPO"]
CONTINUATION_TAGS = ["CONC", "CONT"]


# Groups that a file's records are dealt to where its parts can't be used.
RECORD_GROUPS = 256


def enrich_lines(filled: DataFrame) -> DataFrame:
    """Nesting context per line plus folded continuation text (CONC/CONT rows dropped).

    Input: record-filled lines (file_id, line_no, level, xref_id, tag, value,
    record_xref, malformed).  With the column `part` of `record_fill`, lines are nested where they lie; only files
    with a record below level 0 are dealt out again by record.
    """
    columns = ["file_id", "line_no", "level", "xref_id", "tag", "value", "record_xref"]
    x = filled.where(~F.col("malformed"))
    by_record = F.pmod(F.hash("record_xref"), F.lit(RECORD_GROUPS)).alias("part")
    if "part" not in x.columns:
        return _nested(x.select(*columns, by_record))
    x = x.select(*columns, "part")
    odd = x.where(F.col("line_no").isNull() | (F.col("xref_id").isNotNull() & (F.col("level") > 0))).select("file_id").distinct()
    if odd.isEmpty():
        return _nested(x)
    files = bounded_broadcast(odd)
    by_part = _nested(x.join(files, "file_id", "left_anti"))
    return by_part.unionByName(_nested(x.join(files, "file_id", "left_semi").select(*columns, by_record)))


def _nested(x: DataFrame) -> DataFrame:
    """The nesting of lines whose records lie whole in their group of (file_id, part)."""
    schema = (
        "file_id string, line_no bigint, level int, xref_id string, tag string, value string, record_xref string, part bigint, "
        "parent_line_no bigint, event_line_no bigint, event_tag string, blocked boolean, note_root_line_no bigint, "
        "source_root_line_no bigint, citation_root_line_no bigint, full_text string"
    )
    nest = udfs.line_nester(EVENT_TAGS, BLOCKING_TAGS, CONTINUATION_TAGS)
    x = x.withColumn("part", F.col("part").cast("bigint"))
    return x.groupBy("file_id", "part").applyInArrow(nest, schema).drop("part")


HIERARCHY_COLUMNS = [
    "file_id", "line_no", "level", "tag", "value", "record_xref", "parent_line_no", "event_line_no", "event_tag",
    "blocked", "note_root_line_no", "source_root_line_no", "citation_root_line_no", "full_text",
]


def assemble_notes(hier: DataFrame) -> DataFrame:
    """Notes of each event and each source record joined in line order with a blank line."""
    notes = hier.where(F.col("tag") == "NOTE")
    ev = notes.where(F.col("event_line_no").isNotNull() & ~F.col("blocked")).select(
        "file_id", F.lit("event").alias("owner_kind"), F.col("event_line_no").alias("owner_line_no"), "line_no", "full_text"
    )
    src = notes.where(F.col("source_root_line_no").isNotNull()).select(
        "file_id", F.lit("source").alias("owner_kind"), F.col("source_root_line_no").alias("owner_line_no"), "line_no", "full_text"
    )
    both = ev.unionByName(src)
    agg = both.groupBy("file_id", "owner_kind", "owner_line_no").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "full_text"))).alias("_n")
    )
    return agg.select(
        "file_id", "owner_kind", "owner_line_no", F.array_join(F.transform("_n", lambda n: n.full_text), "\n\n").alias("note")
    )
