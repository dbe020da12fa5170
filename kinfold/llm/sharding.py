"""Split a table into shards of bounded size by extendible hashing.

A directory of hash prefixes says which shard a row belongs to.  All rows start
under the empty prefix; only a prefix whose rows exceed the byte limit is split
on one more bit, until every shard fits.  The directory is built from byte
counts per prefix, never from the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.sources.storage import ensure_context_checkpoint

MAX_BITS = 62
STEP_BITS = 8


def shards(docs: DataFrame, max_bytes: int, size: Column | None = None) -> DataFrame:
    """doc_id, n_bytes, shard (the hash prefix as bits, "" for a single shard), shard_bytes and `fits`.

    The size of a row is its text's UTF-8 length unless `size` gives another; a
    null text has none.  Rows are spread by a hash of id and text, so a hot id
    splits like any other.  Only what no hash can part stays together beyond the limit: a single
    row that is larger, or rows equal in id and text; `fits` is false for them.
    An empty table gives an empty result.
    """
    ensure_context_checkpoint(docs.sparkSession)
    n_bytes = F.coalesce(F.octet_length("text") if size is None else size, F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), n_bytes.alias("n_bytes"), F.xxhash64("doc_id", "text").alias("hash"))
    rows = rows.checkpoint()
    leaves = directory(rows, max_bytes)
    depths = [row.depth for row in leaves.select("depth").distinct().collect()]  # at most MAX_BITS + 1 numbers
    prefixes = F.array(*(F.struct(F.lit(depth).alias("depth"), _prefix(depth).alias("prefix")) for depth in sorted(depths)))
    # A row has one prefix per depth in use and exactly one of them is a leaf.
    placed = rows.select("doc_id", "n_bytes", F.explode(prefixes).alias("at")).select("doc_id", "n_bytes", "at.*") if depths else rows.select(
        "doc_id", "n_bytes", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("prefix")
    )
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("right(lpad(bin(prefix), 64, '0'), depth)"))
    return placed.join(leaves, ["depth", "prefix"]).select(
        "doc_id", "n_bytes", bits.alias("shard"), "shard_bytes", (F.col("shard_bytes") <= max_bytes).alias("fits")
    )


def directory(rows: DataFrame, max_bytes: int) -> DataFrame:
    """depth, prefix and shard_bytes of every leaf, from rows with `hash` and `n_bytes`.

    Each round counts the bytes of prefixes that are STEP_BITS longer, for the
    rows under prefixes that are still too large, and adds the counts up to
    every depth in between; a leaf is the shortest prefix that fits.
    """
    leaves, open_prefixes, depth = None, None, 0
    while True:
        last = min(depth + STEP_BITS, MAX_BITS)
        under = rows if open_prefixes is None else rows.withColumn("prefix", _prefix(depth)).join(open_prefixes, "prefix", "left_semi")
        finest = under.groupBy(_prefix(last).alias("prefix")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"))
        depths = F.explode(F.array(*map(F.lit, range(depth, last + 1)))).alias("depth")
        counts = finest.select(depths, "prefix", "n_bytes", "n_rows").withColumn("prefix", F.expr(f"shiftright(prefix, {last} - depth)"))
        counts = counts.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("n_rows")).checkpoint()
        done = (F.col("shard_bytes") <= max_bytes) | (F.col("n_rows") == 1) | (F.col("depth") == MAX_BITS)
        above = counts.where(~done).select((F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
        reached = counts.where(F.col("depth") == depth).select("depth", "prefix").unionByName(above)
        found = counts.where(done).join(reached, ["depth", "prefix"], "left_semi").drop("n_rows")
        leaves = found if leaves is None else leaves.unionByName(found)
        open_prefixes = counts.where(~done & (F.col("depth") == last)).select("prefix").checkpoint()
        if last == MAX_BITS or open_prefixes.isEmpty():
            return leaves.checkpoint()
        depth = last


def _prefix(depth: int) -> Column:
    """The first bits of the hash as a number."""
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")
