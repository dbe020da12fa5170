"""Hard negatives for contrastive training: vectors of another label that score almost as high as a true match.

Scores are exact integer inner products, found by the method of the Four
Russians.  A candidate is stored as bit planes: bit b of eight components in
one byte.  For each eight components of an anchor a table holds the sums of all
256 subsets, so that one look-up adds eight products of a plane, and doubling
the running total between planes gives the whole score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinfold.llm.blocks import met, number
from kinfold.sources.storage import LayerStore

ANCHOR_BLOCK, VECTOR_BLOCK = 2048, 4096
#: Anchors scored at once: their tables stay in the processor's cache.
TILE = 128

_PACKED = "vec_id long, label long, size int, least long, planes binary"


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Both tables have vec_id, label and `values`, an array of long.  An anchor's
    positives are the `positives` rows of its label with the highest inner
    products; its own vec_id is none.  A negative has another label and a score
    between `lowest` and `highest` percent of the positive's; of these the
    highest `negatives` are returned.  Ties go to the smaller vec_id.

    Rows with a null vec_id, label, vector or component take no part.  Rows that
    share a vec_id count as rows of their own, but an anchor given twice is
    answered once.  Only vectors of equal length are compared.  Scores have to
    fit a long.  Fewer candidates give fewer rows, none give none.

    Anchors meet all vectors in blocks of bounded size.  Each pair of blocks is
    one unit of work and passes on a few rows for each anchor, so a frequent
    label costs no task more than others.
    """
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND values IS NOT NULL AND NOT exists(values, x -> x IS NULL)"
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("values").cast("array<long>")]
    store = LayerStore(vectors.sparkSession)
    packed = store.scratch(vectors.where(usable).select(columns).mapInArrow(_pack, _PACKED), "bit_planes")
    anchors = anchors.where(usable).select(columns).distinct().withColumn("version", F.xxhash64("label", "values"))
    blocks = number(anchors, ANCHOR_BLOCK), number(packed, VECTOR_BLOCK)

    order = Window.partitionBy("anchor_id", "version").orderBy(F.desc("score"), "vec_id")
    best = met(anchors, packed, blocks, lambda a, v: _positives(a, v, positives), "anchor_id long, version long, vec_id long, score long")
    best = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    asked = best.groupBy(F.col("anchor_id").alias("vec_id"), "version").agg(F.sort_array(F.collect_list(F.struct("place", "score", "vec_id"))).alias("matches"))
    asked = store.scratch(anchors.join(asked, ["vec_id", "version"]), "matched_anchors")

    schema = "anchor_id long, version long, place int, positive_id long, positive_score long, vec_id long, score long"
    found = met(asked, packed, blocks, lambda a, v: _negatives(a, v, negatives, lowest, highest), schema)
    order = Window.partitionBy("anchor_id", "version", "place").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector as its least component and the bit planes of what the others exceed it by."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("values")).to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            values = rows.column("values").flatten().to_numpy().reshape(len(rows), size)
            least = values.min(axis=1) if size else np.zeros(len(rows), np.int64)
            above = values.view(np.uint64) - least.view(np.uint64)[:, None]
            n_planes = int(above.max()).bit_length() if size else 0
            planes = [np.packbits((above >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1, bitorder="little") for bit in range(n_planes)]
            data = np.concatenate([*planes, np.zeros((len(rows), 0), np.uint8)], axis=1)
            columns = {name: rows.column(name) for name in ("vec_id", "label")}
            columns |= {"size": np.full(len(rows), size, np.int32), "least": least, "planes": pa.array([row.tobytes() for row in data], pa.binary())}
            yield pa.record_batch(columns)


def _planes(packed: pa.Table, size: int) -> np.ndarray:
    """Bytes by plane (the highest first), group of eight components and row."""
    groups = -(-size // 8)
    widths = pc.binary_length(packed.column("planes")).to_numpy()
    n_planes = int(widths.max()) // groups if groups else 0
    joined = b"".join(row.ljust(n_planes * groups, b"\0") for row in packed.column("planes").to_pylist())
    data = np.frombuffer(joined, np.uint8).reshape(len(packed), n_planes, groups)
    return np.ascontiguousarray(data.transpose(1, 2, 0)[::-1])


def _scores(values: np.ndarray, planes: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Inner products of every anchor (first axis) with every packed vector."""
    n_planes, groups, n = planes.shape
    fits = int(np.abs(values.astype(np.float64)).sum(axis=1).max()) << n_planes < 1 << 30
    padded = np.zeros((groups * 8, len(values)), np.int32 if fits else np.int64)
    padded[: values.shape[1]] = values.T
    tables = np.zeros((groups, 256, len(values)), padded.dtype)
    for group, part in enumerate(padded.reshape(groups, 8, len(values))):
        for bit in range(8):
            np.add(tables[group, : 1 << bit], part[bit], out=tables[group, 1 << bit : 2 << bit])
    total, found = np.zeros((n, len(values)), padded.dtype), np.empty((n, len(values)), padded.dtype)
    for plane in planes:
        total += total
        for table, subset in zip(tables, plane):
            total += np.take(table, subset, axis=0, out=found, mode="clip")
    return total.T.astype(np.int64) + values.sum(axis=1)[:, None] * least


def _tiles(anchors: pa.Table, packed: pa.Table, same_label: bool) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors, with ids, labels and scores of the vectors that they meet, in order of id."""
    packed, anchors = packed.sort_by("vec_id"), anchors.sort_by("label")
    held_sizes, held_labels = packed.column("size").to_numpy(), packed.column("label").to_numpy()
    sizes, labels = pc.list_value_length(anchors.column("values")).to_numpy(), anchors.column("label").to_numpy()
    for size in np.intersect1d(sizes, held_sizes):
        for label in np.intersect1d(labels[sizes == size], held_labels) if same_label else [None]:
            of_label = (labels == label, held_labels == label) if same_label else (True, True)
            asking = anchors.filter(pa.array((sizes == size) & of_label[0]))
            held = packed.filter(pa.array((held_sizes == size) & of_label[1]))
            if not len(held):
                continue
            planes, columns = _planes(held, size), [held.column(name).to_numpy() for name in ("vec_id", "label", "least")]
            for at in range(0, len(asking), TILE):
                tile = asking.slice(at, TILE)
                values = tile.column("values").combine_chunks().flatten().to_numpy().reshape(len(tile), size)
                yield tile, columns[0], columns[1], _scores(values, planes, columns[2])


def _positives(anchors: pa.Table, packed: pa.Table, k: int) -> pa.Table:
    found = []
    for tile, ids, _, scores in _tiles(anchors, packed, same_label=True):
        for own, version, row in zip(tile.column("vec_id").to_pylist(), tile.column("version").to_pylist(), scores):
            others = np.flatnonzero(ids != own)
            best = others[np.argsort(-row[others], kind="stable")[:k]]
            found += [(own, version, int(ids[i]), int(row[i])) for i in best]
    return _table(found, ["anchor_id", "version", "vec_id", "score"])


def _negatives(anchors: pa.Table, packed: pa.Table, k: int, lowest: int, highest: int) -> pa.Table:
    found = []
    for tile, ids, labels, scores in _tiles(anchors, packed, same_label=False):
        for anchor, row in zip(tile.to_pylist(), scores):
            ranges = [(-(-lowest * match["score"] // 100), highest * match["score"] // 100) for match in anchor["matches"]]
            near = np.flatnonzero((row >= min(low for low, _ in ranges)) & (row <= max(high for _, high in ranges)) & (labels != anchor["label"]))
            near = near[np.argsort(-row[near], kind="stable")]
            for match, (low, high) in zip(anchor["matches"], ranges):
                best = near[(row[near] >= low) & (row[near] <= high)][:k]
                named = anchor["vec_id"], anchor["version"], match["place"], match["vec_id"], match["score"]
                found += [(*named, int(ids[i]), int(row[i])) for i in best]
    return _table(found, ["anchor_id", "version", "place", "positive_id", "positive_score", "vec_id", "score"])


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table({name: pa.array(column, pa.int32() if name == "place" else pa.int64()) for name, column in zip(names, columns)})
