"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by pigeonring filtering.  The 64
bits form a ring of segments, one more than the bits that may differ.  If two
fingerprints differ in at most `max_bits` bits, then some segment starts a
chain in which the first n segments differ, for every n, in no more than
n * max_bits / segments bits.  So the first segment is equal and the second
differs in one bit at most: both make the join key, the remaining chain is
checked next, and only what is left gets the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from kinfold.llm.components import roots
from kinfold.llm.texts import id_and_text, quoted, slabs
from kinfold.sources.storage import ensure_context_checkpoint

HASH_SEED = 42
BLOCK_WORDS = 1 << 16
#: Fingerprints under one join key that are still compared pair by pair.
CROWD = 4096


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (long) and component_id, the least doc_id reachable over near-equal fingerprints.

    A null, empty or blank text has fingerprint zero and is linked like any
    other.  Repeated rows give repeated rows.  Rows without a doc_id are linked
    too; a component made of such rows alone has a null component_id.  An empty
    table gives an empty result.
    """
    ensure_context_checkpoint(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    found = roots(links(distinct.select("fingerprint"), max_bits))
    linked = distinct.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    least = linked.groupBy("root").agg(F.min("first").alias("component_id")).select(F.bitwise_not("root").alias("inverted"), "component_id")
    # On the inverted key both sides are shuffled for the join, so Spark can split a very large component.
    component = linked.join(least, F.bitwise_not("root") == F.col("inverted")).select("fingerprint", "component_id")
    return marked.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of one document of each component, the one with the least doc_id, with all their columns.

    Rows that share a doc_id are one document.  Rows without a doc_id can't
    stand for a component; of those, one of each distinct text stays.
    """
    first = near_duplicates(docs, shingle_words, max_bits).where("doc_id = component_id").select("doc_id").distinct()
    unknown = docs.where(F.col("doc_id").isNull()).dropDuplicates(["text"])
    return docs.join(first, "doc_id", "left_semi").select(*map(quoted, docs.columns)).unionByName(unknown)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and the fingerprint: a bit is 1 if it is set in over half the hashes of the text's shingles."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slabs(batches):
            marks = [_fingerprint(texts.text(i), shingle_words) for i in range(len(texts))]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(marks, pa.int64())})

    return id_and_text(docs).mapInArrow(mark, "doc_id long, fingerprint long")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    """Letters A to Z count as lower case; a text of fewer words than a shingle is one shingle."""
    found = text.lower().split()
    counts, total = np.zeros(64, np.int64), 0
    for at in range(0, max(len(found) - shingle_words, 0) + 1 if found else 0, BLOCK_WORDS):
        part = b" ".join(found[at : at + BLOCK_WORDS + shingle_words - 1])
        spaces = np.flatnonzero(np.frombuffer(part, np.uint8) == 32)
        starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(part)]
        ends = ends[shingle_words - 1 :] or ends[-1:]
        hashes = b"".join([xxh64_digest(part[a:b], HASH_SEED) for a, b in zip(starts, ends)])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
        total += len(bits)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def links(distinct: DataFrame, max_bits: int = 4, crowd: int = CROWD) -> DataFrame:
    """Pairs a, b that join all distinct fingerprints with at most `max_bits` differing bits (1 to 15) to components.

    These are all such pairs, except among fingerprints that meet under a join
    key with more than `crowd` others.  Such keys are made longer by the next
    segment of the chain.  Where even that leaves a crowd, the pairs would grow
    with its square, and `_links_in_crowds` joins them with fewer.
    """
    exact, near = _keys(distinct, max_bits)
    found = None
    while True:
        crowded = exact.groupBy("start", "key").count().where(F.col("count") > crowd).select("start", "key").checkpoint()
        if crowded.isEmpty():
            pairs = _pairs(exact, near, max_bits)
            return pairs if found is None else found.union(pairs)
        key = ["start", "key"]
        sparse = _pairs(exact.join(crowded, key, "left_anti"), near.join(crowded, key, "left_anti"), max_bits)
        exact, near = exact.join(crowded, key, "left_semi"), near.join(crowded, key, "left_semi")
        if found is not None or max_bits < 2:
            members = exact.select("b").union(near.select("a")).distinct()
            sparse = sparse.union(_links_in_crowds(members.select(F.col("b").alias("fingerprint")), max_bits))
            return sparse if found is None else found.union(sparse)
        found = sparse
        exact, near = _longer_keys(exact, near, max_bits)


def _longer_keys(exact: DataFrame, near: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The same keys with the third segment of the chain below them, and with the bits flipped there that its budget leaves."""
    ring = _ring(max_bits + 1)
    budget = 3 * max_bits // len(ring)

    def with_third(bits: str) -> Column:
        third = F.get(F.array(*(_segment(F.col(bits), ring[(i + 2) % len(ring)]) for i in range(len(ring)))), F.col("start"))
        return F.shiftleft("key", 32).bitwiseOR(third)

    width = max(width for _, width in ring)
    masks = [[sum(1 << bit for bit in bits) for n in range(left + 1) for bits in combinations(range(width), n)] for left in range(budget + 1)]
    left = F.lit(budget) - F.col("flipped")
    flips = F.explode(F.get(F.lit(masks).cast("array<array<bigint>>"), left)).alias("flip")
    longer = near.select("a", "start", "flipped", with_third("a").alias("key"), flips)
    return exact.select("b", "start", with_third("b").alias("key")), longer.select("a", "start", F.col("key").bitwiseXOR(F.col("flip")).alias("key"), "flipped")


def _links_in_crowds(members: DataFrame, max_bits: int) -> DataFrame:
    """Links by points in between, as many as there are members times a constant.

    Two fingerprints that differ in `max_bits` bits or fewer have a value
    between them that is at most half as far from the one and the rest from the
    other.  Around each such value all members are linked to the least of the
    nearer ones, from which none of them differs in more than `max_bits` bits.
    """
    nearer = max_bits // 2
    around = members.select("fingerprint", F.col("fingerprint").alias("point"))
    for _ in range(max_bits - nearer):
        around = around.select("fingerprint", F.explode(F.expr("concat(array(point), transform(sequence(0, 63), i -> point ^ shiftleft(1L, i)))")).alias("point"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("point")))
    least = around.where(distance <= nearer).groupBy("point").agg(F.min("fingerprint").alias("b"))
    return around.join(least, "point").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b").distinct()


def _keys(distinct: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Join keys of each fingerprint: its own ones, as b, and those with up to one bit of the second segment flipped, as a."""
    ring = _ring(max_bits + 1)
    bits = F.col("fingerprint")
    keys = [_key(bits, ring, i) for i in range(len(ring))]
    exact = distinct.select(bits.alias("b"), F.posexplode(F.array(*keys)).alias("start", "key"))
    probes = []
    for i, key in enumerate(keys):
        width = ring[(i + 1) % len(ring)][1]
        flips = [key, *(key.bitwiseXOR(F.lit(1 << bit).cast("long")) for bit in range(width))]
        probes += [F.struct(F.lit(i).alias("start"), flip.alias("key"), F.lit(min(n, 1)).alias("flipped")) for n, flip in enumerate(flips)]
    return exact, distinct.select(bits.alias("a"), F.explode(F.array(*probes)).alias("probe")).select("a", "probe.*")


def _pairs(exact: DataFrame, near: DataFrame, max_bits: int) -> DataFrame:
    """Pairs under a common key that pass the rest of the chain and the full Hamming check."""
    ring = _ring(max_bits + 1)
    differ = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.lit(False)
    for i in range(len(ring)):
        chain = chain | ((F.col("near.start") == i) & _within_budget(differ, ring, i, max_bits))
    matches = near.alias("near").join(
        exact.alias("exact"),
        (F.col("near.start") == F.col("exact.start")) & (F.col("near.key") == F.col("exact.key")) & (F.col("a") != F.col("b")) & chain & (F.bit_count(differ) <= max_bits),
    )
    return matches.select("a", "b")


def _ring(segments: int) -> list[tuple[int, int]]:
    """Offset and width of each segment; widths differ by one bit at most."""
    edges = [64 * i // segments for i in range(segments + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _segment(bits: Column, place: tuple[int, int]) -> Column:
    return F.shiftrightunsigned(bits, place[0]).bitwiseAND(F.lit((1 << place[1]) - 1).cast("long"))


def _key(bits: Column, ring: list[tuple[int, int]], start: int) -> Column:
    """The segment at `start` above the one that follows it on the ring."""
    after = ring[(start + 1) % len(ring)]
    return F.shiftleft(_segment(bits, ring[start]), after[1]).bitwiseOR(_segment(bits, after))


def _within_budget(differ: Column, ring: list[tuple[int, int]], start: int, max_bits: int) -> Column:
    """Whether each longer chain from `start` differs in no more bits than its share of the budget."""
    mask, good = 0, F.lit(True)
    for n in range(1, len(ring)):
        offset, width = ring[(start + n - 1) % len(ring)]
        mask |= ((1 << width) - 1) << offset
        if n > 2:
            signed = mask - (1 << 64) if mask >> 63 else mask
            good = good & (F.bit_count(differ.bitwiseAND(F.lit(signed).cast("long"))) <= n * max_bits // len(ring))
    return good
