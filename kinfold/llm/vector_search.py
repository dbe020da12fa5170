"""Exact search for the vectors with the highest inner products.

Vector-approximation files: every component is kept as the number of a cell, one
byte wide.  The cells say between which bounds a score lies.  A scan over them
leaves few candidates for each query, whose exact vectors are then read in the
order of their bounds until no unread one can enter the best k.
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

QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192
CELL_BITS = 8
#: Queries scored at once in a block.
TILE = 128

_CELLS = "vec_id long, version long, size int, least long, width long, cells binary"
_BOUNDS = "query_id long, query_version long, vec_id long, version long, lower double, upper double"


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k highest integer inner products of each query.

    Both tables have vec_id and `values`, an array of long.  Ties go to the
    smaller vec_id, and a query's own vec_id is no candidate.  Vectors without
    an id, null ones and those that hold a null take no part.  Rows that share a
    vec_id are candidates of their own; a query given twice is answered once,
    two vectors under one query_id are answered one by one.  Only vectors of
    equal length are compared.  Scores have to fit a long.  Fewer candidates
    give fewer rows, none give none.

    Queries meet the cells of all vectors in blocks of bounded size.  Exact
    vectors are read only for candidates: first for the 2 * k with the highest
    bounds, then for those whose bound reaches the kth score found so far.
    """
    store = LayerStore(vectors.sparkSession)
    vectors, queries = _usable(vectors), _usable(queries).distinct()
    cells = store.scratch(vectors.mapInArrow(_cells, _CELLS), "cells")
    blocks = number(queries, QUERY_BLOCK), number(cells, VECTOR_BLOCK)
    bounds = met(queries, cells, blocks, lambda asked, held: _bounds(asked, held, k), _BOUNDS)

    query = ["query_id", "query_version"]
    by_bound = F.row_number().over(Window.partitionBy(*query).orderBy(F.desc("upper"), "vec_id", "version"))
    candidates = store.scratch(bounds.distinct().withColumn("place", by_bound), "candidates")
    exact = vectors.withColumnRenamed("values", "held")
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("version").alias("query_version"), "values")
    score = F.aggregate(F.zip_with("values", "held", lambda a, b: a * b), F.lit(0).cast("long"), lambda total, x: total + x)

    def read(chosen: DataFrame) -> DataFrame:
        return chosen.join(exact, ["vec_id", "version"]).join(asked, query).select(*query, "vec_id", score.alias("score"))

    best = F.row_number().over(Window.partitionBy(*query).orderBy(F.desc("score"), "vec_id"))
    first = store.scratch(read(candidates.where(F.col("place") <= 2 * k)), "first_scores")
    kth = first.withColumn("rank", best).where(F.col("rank") == k).select(*query, F.col("score").alias("kth"))
    rest = candidates.where(F.col("place") > 2 * k).join(kth, query, "left").where("kth IS NULL OR upper >= kth")
    found = first.unionByName(read(rest)).withColumn("rank", best).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def _usable(rows: DataFrame) -> DataFrame:
    rows = rows.where("vec_id IS NOT NULL AND values IS NOT NULL AND NOT exists(values, x -> x IS NULL)")
    values = F.col("values").cast("array<long>")
    return rows.select(F.col("vec_id").cast("long"), F.xxhash64(values).alias("version"), values.alias("values"))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector as its least component, the width of its cells and their numbers."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("values")).to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            values = rows.column("values").flatten().to_numpy().reshape(len(rows), size)
            least = values.min(axis=1) if size else np.zeros(len(rows), np.int64)
            above = values.view(np.uint64) - least.view(np.uint64)[:, None]
            bits = np.array([max(int(most).bit_length() - CELL_BITS, 0) for most in above.max(axis=1, initial=0)], np.uint64)
            cells = (above >> bits[:, None]).astype(np.uint8)
            columns = {name: rows.column(name) for name in ("vec_id", "version")} | {"size": np.full(len(rows), size, np.int32), "least": least}
            columns |= {"width": (np.uint64(1) << bits).astype(np.int64), "cells": pa.array([row.tobytes() for row in cells], pa.binary())}
            yield pa.record_batch(columns)


def _bounds(asked: pa.Table, held: pa.Table, k: int) -> pa.Table:
    """Per query the vectors of a block that can be among its best k, with the bounds of their scores."""
    found = []
    asked_sizes, held_sizes = pc.list_value_length(asked.column("values")).to_numpy(), held.column("size").to_numpy()
    for size in np.intersect1d(asked_sizes, held_sizes):
        queries, vectors = asked.filter(pa.array(asked_sizes == size)), held.filter(pa.array(held_sizes == size))
        ids, versions, least, width = (vectors.column(name).to_numpy() for name in ("vec_id", "version", "least", "width"))
        cells = np.frombuffer(b"".join(vectors.column("cells").to_pylist()), np.uint8).reshape(len(vectors), size).astype(np.float64)
        for at in range(0, len(queries), TILE):
            tile = queries.slice(at, TILE)
            values = tile.column("values").combine_chunks().flatten().to_numpy().reshape(len(tile), size).astype(np.float64)
            parts = (values @ cells.T) * width, values.sum(axis=1)[:, None] * least
            # Rounding of large scores is far below the share added here.
            spare = 1e-9 * (np.abs(parts[0]) + np.abs(parts[1]) + np.abs(values).sum(axis=1)[:, None] * width) + 1e-3
            lower = parts[0] + parts[1] + np.minimum(values, 0).sum(axis=1)[:, None] * (width - 1) - spare
            upper = parts[0] + parts[1] + np.maximum(values, 0).sum(axis=1)[:, None] * (width - 1) + spare
            for own, version, low, high in zip(tile.column("vec_id").to_pylist(), tile.column("version").to_pylist(), lower, upper):
                others = np.flatnonzero(ids != own)
                if len(others) > k:
                    others = others[high[others] >= np.partition(low[others], -k)[-k]]
                found.append((np.full(len(others), own), np.full(len(others), version), ids[others], versions[others], low[others], high[others]))
    names = ["query_id", "query_version", "vec_id", "version", "lower", "upper"]
    columns = [np.concatenate(column) for column in zip(*found)] or [np.zeros(0, np.int64)] * 4 + [np.zeros(0)] * 2
    return pa.table(dict(zip(names, columns)))
