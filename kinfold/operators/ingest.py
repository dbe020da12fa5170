"""Ingest: pick exports, parse raw lines, fingerprint files, gate loads, assign records.

Export files arrive as a table of text lines keyed by (file_id, line_no).  Line
order carries meaning, so every order-dependent step is written to stay
correct and parallel when one file holds a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions.columns import bounded_broadcast, ratio_or_one
from kinfold.functions.udfs import fold_file_hashes

MANIFEST_COLUMNS = ["tree_id", "file_id", "file_name", "path", "size", "synced_at"]

# LEVEL [@XREF@] TAG [VALUE]; groups: level token, xref, tag, value.  The parser cuts at single
# spaces instead (same parts, see parse_lines); the pattern states the line format.
LINE_PATTERN = r"^([^ ]+)(?: (@[^ ]*@))?(?: ([^ ]+))?(?: (.*))?$"

# Lines per block for order-dependent work on one file.  A file is split into
# blocks of consecutive line numbers so that no task holds a whole file.
DEFAULT_BLOCK_LINES = 1 << 16


def latest_export(manifest: DataFrame) -> DataFrame:
    """One row per tree: the manifest row with the greatest synced_at, then file_id."""
    best = F.max_by(F.struct(*MANIFEST_COLUMNS), F.struct("synced_at", "file_id"))
    return manifest.groupBy("tree_id").agg(best.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in MANIFEST_COLUMNS])


def manifest_files(manifest: DataFrame) -> DataFrame:
    """One row per file_id (repeated manifest rows are copies)."""
    return manifest.select("file_id", "tree_id", "file_name", "path", "size", "synced_at").dropDuplicates(["file_id"])


def _cut(x: DataFrame, text: str, head: str, tail: str) -> DataFrame:
    """Adds what stands before and after the first space of `text` (without a space: all of it, and nothing)."""
    return x.withColumn(head, F.substring_index(text, " ", 1)).withColumn(
        tail, F.substr(F.col(text), F.length(head) + 2))


def parse_lines(export_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Parse every non-blank line of a synced export into level, xref, tag and value.

    A leading byte-order mark and trailing carriage returns or white space are
    dropped first.  Lines whose first token is not all digits, or that have no
    tag, are kept with ``malformed`` true and NULL parts.
    """
    files = manifest_files(manifest).select("file_id", "tree_id", "file_name", "synced_at")
    text = F.col("text")
    # Few lines start with a byte-order mark or end in white space, so only those go through the patterns.
    plain = ~text.startswith("\ufeff") & F.right(text, F.lit(1)).between("!", "~")
    clean = F.when(plain, text).otherwise(F.regexp_replace(F.regexp_replace(text, "^\ufeff", ""), r"\s+$", ""))
    x = export_lines.select("file_id", "line_no", clean.alias("t")).where(F.col("t") != "")
    # Cutting at single spaces gives the same parts as LINE_PATTERN without a regular expression per line: a
    # second token shaped '@...@' is the record id and shifts the tag and value one place right.
    x = _cut(_cut(x.join(bounded_broadcast(files), "file_id"), "t", "lvl", "after_level"), "after_level", "second", "after_second")
    second, rest = F.col("second"), F.col("after_second")
    has_xref = second.startswith("@") & second.endswith("@") & (F.length(second) >= 2)
    x = _cut(x.withColumn("has_xref", has_xref), "after_second", "third", "after_third")
    has_xref, lvl = F.col("has_xref"), F.col("lvl")
    xref = F.when(has_xref, second)
    tag = F.nullif(F.when(has_xref, F.col("third")).otherwise(second), F.lit(""))
    value = F.nullif(F.when(has_xref, F.col("after_third")).otherwise(rest), F.lit(""))
    level = lvl.try_cast("int")
    digits = F.when(F.length(lvl) == 1, lvl.between("0", "9")).otherwise(lvl.rlike("^[0-9]+$"))
    ok = digits & tag.isNotNull() & level.isNotNull()
    return x.select(
        "tree_id",
        "file_id",
        "line_no",
        F.when(ok, level).alias("level"),
        F.when(ok, xref).alias("xref_id"),
        F.when(ok, tag).alias("tag"),
        F.when(ok, value).alias("value"),
        (~ok).alias("malformed"),
        "file_name",
        "synced_at",
    )


def _row_string() -> F.Column:
    parts = [F.col("level").cast("string"), F.col("xref_id"), F.col("tag"), F.col("value")]
    return F.concat_ws("||", *[F.coalesce(p, F.lit("")) for p in parts])


def export_fingerprint(lines: DataFrame) -> DataFrame:
    """Line count and content hash per file.

    Each row hashes to SHA-256 of 'level||xref||tag||value' (JVM, in parallel).
    The file hash is SHA-256 of the row hashes joined with '||' in line order;
    SHA-256 is sequential, so rows are clustered by file, sorted by line within
    the partition and folded by a streaming hasher that never holds a file.
    """
    rows = lines.select("tree_id", "file_id", "line_no", F.sha2(_row_string(), 256).alias("row_hash"))
    folded = (
        rows.repartition("file_id")
        .sortWithinPartitions("file_id", "line_no")
        .mapInPandas(fold_file_hashes, "tree_id bigint, file_id string, line_count bigint, hash string")
    )
    return folded


def ingest_gate(latest: DataFrame, fingerprints: DataFrame, ledger: DataFrame) -> DataFrame:
    """Decide skip_loaded / skip_unchanged / block_truncated / accept per tree's latest export."""
    prev = ledger.groupBy("tree_id").agg(
        F.max_by(
            F.struct(
                F.col("file_id").alias("prev_file_id"),
                F.col("line_count").alias("prev_line_count"),
                F.col("hash").alias("prev_hash"),
                F.col("size").alias("prev_size"),
            ),
            F.struct("ingested_at", "file_id"),
        ).alias("p")
    ).select("tree_id", "p.*")
    loaded = ledger.select(F.col("file_id").alias("loaded_file_id")).distinct()
    x = (
        latest.select("tree_id", "file_id", "path", "size")
        .join(fingerprints.select("file_id", "line_count", "hash"), "file_id", "left")
        .join(prev, "tree_id", "left")
        .join(loaded, F.col("file_id") == F.col("loaded_file_id"), "left")
    )
    line_ratio = ratio_or_one("line_count", "prev_line_count")
    size_ratio = ratio_or_one("size", "prev_size")
    decision = (
        F.when(F.col("loaded_file_id").isNotNull(), "skip_loaded")
        .when(
            (F.col("hash") == F.col("prev_hash"))
            & line_ratio.between(0.99, 1.01)
            & size_ratio.between(0.99, 1.01),
            "skip_unchanged",
        )
        .when(line_ratio < 0.5, "block_truncated")
        .otherwise("accept")
    )
    return x.select(
        "tree_id",
        "file_id",
        "line_count",
        "hash",
        "prev_file_id",
        "prev_line_count",
        "prev_hash",
        decision.alias("decision"),
        "path",
        "size",
    )


def landed_lines(lines: DataFrame, gate: DataFrame, ingested_at) -> DataFrame:
    """Parsed lines of accepted files, stamped with the run time."""
    accepted = gate.where(F.col("decision") == "accept").select("file_id")
    return lines.join(bounded_broadcast(accepted), "file_id", "left_semi").withColumn(
        "ingested_at", F.lit(ingested_at).cast("timestamp")
    )


def ledger_rows(gate: DataFrame, ingested_at) -> DataFrame:
    """New ledger rows for accepted files."""
    return gate.where(F.col("decision") == "accept").select(
        "file_id",
        "tree_id",
        "path",
        "size",
        "line_count",
        "hash",
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
    )


def record_fill(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Give every line the xref of the latest line at or before it (same file) that has one.

    A file is dealt out in parts of about `block_lines` lines.  Each part but the first starts at a line with an
    xref and ends before that of the next part, so a window per part fills all lines, and what belongs to one
    occurrence of a record stays together.  No task ever sorts a whole file.  The column `part` numbers the
    parts; later steps that work within records can go on with them as they lie, without another shuffle.
    """
    x = lines.withColumn("_block", F.floor(F.col("line_no") / F.lit(block_lines)))
    blocks = x.groupBy("file_id", "_block").agg(F.min(F.when(F.col("xref_id").isNotNull(), F.col("line_no"))).alias("_start"))
    file = Window.partitionBy("file_id")
    earlier = file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    started = F.last(F.when(F.col("_start").isNotNull(), F.col("_block")), ignorenulls=True).over(earlier)
    blocks = blocks.select("file_id", "_block", "_start", F.coalesce(started, F.min("_block").over(file) - 1).alias("_open"))
    x = x.join(bounded_broadcast(blocks), ["file_id", "_block"], "left")
    x = x.withColumn("part", F.when(F.col("line_no") >= F.col("_start"), F.col("_block")).otherwise(F.col("_open")))
    w = Window.partitionBy("file_id", "part").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return x.drop("_block", "_start", "_open").withColumn("record_xref", F.last("xref_id", ignorenulls=True).over(w))


def largest_records(filled: DataFrame, latest: DataFrame, k: int = 10) -> DataFrame:
    """The k records with most lines in each tree's chosen export (ties by record id)."""
    x = filled.join(bounded_broadcast(latest.select("file_id")), "file_id", "left_semi").where(
        F.col("record_xref").isNotNull())
    counts = x.groupBy("tree_id", "file_id", "record_xref").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("file_id").orderBy(F.desc("lines"), F.asc("record_xref"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("tree_id", "file_id", "record_xref", "lines", F.col("rank").cast("int"))
    )
