"""The trie of conversations that share their first turns, forks of stored conversations included.

Training on every shared beginning once saves tokens; the trie says where
beginnings part and how much there is to save.

A beginning is known by a fingerprint that composes: with the fingerprints of
two sequences and the length of the second, that of both in a row follows.  A
fork is therefore never written out.  The fingerprint of its head comes from
the conversation it was forked from, that of its rest from its own turns, and
only numbers travel between tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.sources.storage import LayerStore

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
#: Conversation ids that are listed in one piece before a digest is taken over all pieces.
IDS_AT_ONCE = 50_000

_RUN = "conv_id long, part int, place long, reference long, chars long, before long, product long, chars_so_far long"
_MEMBER = "conv_id long, depth long, reference long, chars long, before long, product long, chars_left long, ends boolean"


def prefix_nodes(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one on.

    `turns` has conv_id, turn, role and text.  Turns are ordered by `turn`, null
    first, those of equal number by role.  Null roles and texts count as empty,
    rows without a conv_id are left out, repeated rows are turns of their own.

    `forks` has conv_id, base_id and head, at most one row per conversation: the
    conversation consists of the first `head` turns of `base_id` (all if there
    are fewer, none if it doesn't exist) and its own turns after its first
    `head`.  Conversations without a row, or with a null in it, stay as they are.

    Returned are conv_id (the smallest conversation that starts so), depth (in
    turns), parent_conv_id (that of the beginning one turn shorter), n_convs,
    n_children, n_leaves (longest beginnings at or below), saved_tokens (code
    points of the last turns at or below that are repeated) and ends_sha256
    (digest of the ids of the conversations that end here, in order, joined by
    commas).  No conversations give no rows.

    Fingerprints are proved, not trusted: if two different turns or beginnings
    share one, all are made anew from another seed.  No step gathers a
    conversation or a beginning in one task, however many rows it has.
    """
    store = LayerStore(turns.sparkSession)
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text"))
    )
    for seed in count():
        named = turns.withColumn("reference", _reference(seed))
        texts = named.select("reference", "role", "text").distinct()
        if not texts.groupBy("reference").count().where("count > 1").isEmpty():
            continue
        members = store.scratch(_members(store, _numbered(store, named), forks), "beginnings_of_each")
        key = ["depth", "product"]
        nodes = members.groupBy(key).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"), F.bool_and("ends").alias("is_leaf"),
            *(how(name).alias(f"{which}_{name}") for which, how in (("least", F.min), ("most", F.max)) for name in ("reference", "before")),
        )
        nodes = store.scratch(nodes, "beginnings")
        if nodes.where("least_reference <> most_reference OR least_before <> most_before").isEmpty():
            break
    return _described(members, nodes, key)


def _reference(seed: int) -> Column:
    """The number that stands for a turn's role and text."""
    return F.xxhash64(F.lit(seed), "role", "text")


def _numbered(store: LayerStore, turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation, with the fingerprint and the length of all turns up to it.

    Turns are sorted over all tasks, so a conversation may lie in several.  Each
    task numbers its own part; what the parts before it held is added after.
    """
    order = ["conv_id", "turn", "role", "reference"]
    turns = turns.select(*order, F.length("text").cast("long").alias("chars"))
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", F.spark_partition_id().alias("part"), "reference", "chars")
    runs = store.scratch(turns.mapInArrow(_run, _RUN), "turns_by_part")
    last = F.max(F.struct("conv_id", "place", "product", "chars_so_far")).alias("last")
    carried: dict[int, tuple[int, int, int, int]] = {}
    held = (None, 0, 0, 0)
    for row in runs.groupBy("part").agg(F.min("conv_id").alias("first"), last).orderBy("part").toLocalIterator():
        conv_id, place, product, chars = row["last"]
        if row["first"] == held[0]:
            carried[row["part"]] = held
            if conv_id == held[0]:
                place, product, chars = place + held[1], product + held[2] * pow(_BASE, place, 1 << 64), chars + held[3]
        held = (conv_id, place, product % (1 << 64), chars)

    def join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").to_numpy()
            columns = {name: batch.column(name).to_numpy(zero_copy_only=False).copy() for name in batch.schema.names}
            for part in np.unique(parts):
                conv_id, place, product, chars = carried.get(int(part), (None, 0, 0, 0))
                if conv_id is not None:
                    own = (parts == part) & (columns["conv_id"] == conv_id)
                    shift = np.uint64(product) * _powers(columns["place"][own])
                    columns["product"].view(np.uint64)[own] += shift
                    columns["before"].view(np.uint64)[own] += shift * np.uint64(_BACK)
                    columns["place"][own] += place
                    columns["chars_so_far"][own] += chars
            yield pa.record_batch(columns)

    return store.scratch(runs.mapInArrow(join_parts, _RUN), "numbered_turns")


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places, fingerprints and lengths within one task; a conversation may span batches."""
    held, place_held, product_held, chars_held = None, 0, np.uint64(0), 0
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        conv_ids, references, chars = (batch.column(name).to_numpy() for name in ("conv_id", "reference", "chars"))
        starts = np.flatnonzero(np.concatenate([[True], conv_ids[1:] != conv_ids[:-1]]))
        sizes = np.diff(np.append(starts, n))
        first = np.repeat(starts, sizes)
        at = np.arange(n)
        forth, back = _powers(at), _powers(at, _BACK)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(references.view(np.uint64) * back)])
        product, place = (sums[1:] - sums[first]) * forth, at - first + 1
        totals = np.concatenate([[0], np.cumsum(chars)])
        so_far = totals[1:] - totals[first]
        if conv_ids[0] == held:
            product[: sizes[0]] += product_held * _powers(place[: sizes[0]])
            place[: sizes[0]] += place_held
            so_far[: sizes[0]] += chars_held
        held, place_held, product_held, chars_held = conv_ids[-1], place[-1], product[-1], so_far[-1]
        before = (product - references.view(np.uint64)) * np.uint64(_BACK)
        columns = [conv_ids, batch.column("part"), place, references, chars, before.view(np.int64), product.view(np.int64), so_far]
        yield pa.record_batch(columns, ["conv_id", "part", "place", "reference", "chars", "before", "product", "chars_so_far"])


def _powers(exponents: np.ndarray, base: int = _BASE) -> np.ndarray:
    """base ** exponent modulo 2 ** 64 for each exponent from 0 on."""
    out = np.ones(len(exponents), np.uint64)
    for bit in range(int(exponents.max(initial=0)).bit_length()):
        out[exponents >> bit & 1 == 1] *= np.uint64(pow(base, 1 << bit, 1 << 64))
    return out


def _members(store: LayerStore, turns: DataFrame, forks: DataFrame) -> DataFrame:
    """Each beginning of each conversation, once forks are followed, by depth and fingerprint."""
    sizes = turns.groupBy("conv_id").agg(F.max("place").alias("n_turns"))
    forks = forks.where("base_id IS NOT NULL AND head > 0").select(*(F.col(name).cast("long") for name in ("conv_id", "base_id", "head")))
    plans = sizes.join(forks, "conv_id", "left").join(sizes.toDF("base_id", "n_base"), "base_id", "left").select(
        "conv_id", "n_turns", "base_id", F.coalesce("head", F.lit(0)).alias("head"), F.least("head", F.coalesce("n_base", F.lit(0))).alias("taken")
    )

    def up_to(side: str, conv_id: str, place: str) -> DataFrame:
        return turns.select(F.col("conv_id").alias(conv_id), F.col("place").alias(place), F.col("product").alias(f"{side}_product"), F.col("chars_so_far").alias(f"{side}_chars"))

    plans = plans.join(up_to("head", "base_id", "taken"), ["base_id", "taken"], "left").join(up_to("own", "conv_id", "head"), ["conv_id", "head"], "left")
    last = turns.select("conv_id", F.col("place").alias("n_turns"), F.col("chars_so_far").alias("all_chars"))
    plans = plans.join(last, ["conv_id", "n_turns"]).na.fill(0, ["head_product", "head_chars", "own_product", "own_chars"])
    rest = F.greatest(F.col("n_turns") - F.col("head"), F.lit(0))
    own_left = F.when(F.col("n_turns") > F.col("head"), F.col("all_chars") - F.col("own_chars")).otherwise(0)
    plans = plans.withColumns({"length": F.col("taken") + rest, "total": F.col("head_chars") + own_left})
    plans = store.scratch(plans, "forks")

    spent = F.col("total") + F.col("chars") - F.col("chars_so_far")
    own = turns.join(plans, "conv_id").where("place > head").select(
        "conv_id", (F.col("taken") + F.col("place") - F.col("head")).alias("depth"), "reference", "chars", "before", "product",
        (spent - F.col("head_chars") + F.col("own_chars")).alias("chars_left"), "length", (F.col("place") - F.col("head")).alias("after"), "head_product", "own_product",
    )
    taken = plans.where("taken > 0").select("conv_id", "base_id", "length", "total", F.explode(F.sequence(F.lit(1), "taken")).alias("place"))
    taken = taken.join(turns.withColumnRenamed("conv_id", "base_id"), ["base_id", "place"]).select(
        "conv_id", F.col("place").alias("depth"), "reference", "chars", "before", "product", spent.alias("chars_left"), (F.col("place") == F.col("length")).alias("ends")
    )
    zero = F.lit(0).cast("long")
    empty = plans.select(
        "conv_id", *(zero.alias(name) for name in ("depth", "reference", "chars", "before", "product")), F.col("total").alias("chars_left"), (F.col("length") == 0).alias("ends")
    )
    return own.mapInArrow(_moved, _MEMBER).unionByName(taken).unionByName(empty)


def _moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns of a fork's own part, with its first turns exchanged for those of the head in all fingerprints."""
    for batch in batches:
        product, before, head, own = (batch.column(name).to_numpy().view(np.uint64) for name in ("product", "before", "head_product", "own_product"))
        shift = (head - own) * _powers(batch.column("after").to_numpy())
        columns = {name: batch.column(name) for name in ("conv_id", "depth", "reference", "chars")}
        columns |= {"before": (before + shift * np.uint64(_BACK)).view(np.int64), "product": (product + shift).view(np.int64)}
        columns |= {"chars_left": batch.column("chars_left"), "ends": pc.equal(batch.column("depth"), batch.column("length"))}
        yield pa.record_batch(columns)


def _described(members: DataFrame, nodes: DataFrame, key: list[str]) -> DataFrame:
    """Counts over everything at or below each beginning, without walking the trie.

    Every beginning belongs to the smallest conversation that starts with it.  A
    conversation owns all its beginnings from some depth on, so what lies below
    a beginning is the sum of what its conversations own from there.
    """
    owners = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own_from"), F.max("is_leaf").alias("owns_leaf"), F.sum("chars").alias("own_chars")
    )
    opens = (F.col("own_from") <= F.col("depth") + 1) & ~F.col("ends")
    distinct = F.when(F.col("depth") >= F.col("own_from"), F.col("chars_left")).otherwise(F.coalesce("own_chars", F.lit(0)))
    below = members.join(owners, "conv_id", "left").groupBy(key).agg(
        F.min("conv_id").alias("conv_id"), F.min("before").alias("before"), F.count("*").alias("n_convs"), F.count_if(opens).alias("n_children"),
        F.count_if("owns_leaf").alias("n_leaves"), F.sum(F.col("chars_left") - distinct).alias("saved_tokens"),
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("product").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    found = below.join(parents, ["depth", "before"], "left").join(_digests(members, key), key, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _digests(members: DataFrame, key: list[str]) -> DataFrame:
    """SHA-256 over the ids of the conversations that end at each beginning; long lists pass in pieces."""
    piece = F.expr(f"conv_id div {IDS_AT_ONCE}").alias("piece")
    listed = members.where("ends").groupBy(*key, piece).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, state = None, hashlib.sha256()
        for batch in batches:
            found = []
            for depth, product, ids in zip(*(batch.column(name).to_pylist() for name in (*key, "ids"))):
                if (depth, product) == held:
                    state.update(b",")
                elif held:
                    found.append((*held, state.hexdigest()))
                    state = hashlib.sha256()
                held = depth, product
                state.update(ids.encode())
            yield _digest_rows(found)
        if held:
            yield _digest_rows([(*held, state.hexdigest())])

    return listed.repartition(*key).sortWithinPartitions(*key, "piece").mapInArrow(digest, "depth long, product long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["depth", "product", "ends_sha256"])
