"""Words and hashes of whole text columns, computed on Arrow buffers with numpy.

Texts reach a task in Arrow batches.  `slabs` cuts a batch into runs of rows
whose texts add up to a few megabytes, so that memory stays bounded however
long single texts are; the other helpers work on one slab at a time.
A word is a run of bytes other than space and the ASCII controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLAB_BYTES = 2 << 20
HASH_BLOCK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_FORTH, _BACKWARD = _powers(_STEP, HASH_BLOCK_BYTES + 1), _powers(_BACK, HASH_BLOCK_BYTES + 1)


@dataclass(frozen=True)
class Texts:
    """UTF-8 bytes of consecutive texts; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return counts_between(np.flatnonzero(flags), self.bounds)


@dataclass(frozen=True)
class Words:
    """Word i is data[starts[i]:ends[i]]; text t holds the words bounds[t] to bounds[t + 1] - 1."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def window_starts(self, n: int) -> np.ndarray:
        """Whether n consecutive words of one text start at each word."""
        room = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.starts))
        return room >= n


def counts_between(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of the sorted positions lie in each half-open range between neighbouring bounds."""
    return np.diff(np.searchsorted(positions, bounds))


def text_arrays(column: pa.Array) -> Texts:
    """The column's bytes without copying them; a null text counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def slabs(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLAB_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Each batch in runs of rows whose texts hold at most `limit` bytes, or of a single longer row."""
    for batch in batches:
        whole = text_arrays(batch.column(column))
        at = 0
        while at < len(whole):
            to = max(at + 1, int(np.searchsorted(whole.bounds, whole.bounds[at] + limit, "right")) - 1)
            bounds = whole.bounds[at : to + 1]
            yield batch.slice(at, to - at), Texts(whole.data[bounds[0] : bounds[-1]], bounds - bounds[0])
            at = to


def words(texts: Texts) -> Words:
    inside = np.zeros(len(texts.data) + 2, bool)
    np.logical_not(_SPACE[texts.data], out=inside[1:-1])
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = texts.bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(texts.data))]
    starts[cuts], ends[cuts - 1] = inside[1:-1][cuts], inside[1:-1][cuts - 1]
    starts = np.flatnonzero(starts)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts.bounds))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for ordered spans that don't overlap.

    A running sum of byte values times powers of an odd number gives each
    span's hash as a difference of two sums, moved back to power zero.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, base + HASH_BLOCK_BYTES, "right")))
        if ends[at] - base > HASH_BLOCK_BYTES:
            out[at] = _long_hash(data[base : ends[at]])
        else:
            values = _BYTE_VALUES[data[base : ends[to - 1]]]
            sums = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(values * _FORTH[: len(values)], out=sums[1:])
            first, last = starts[at:to] - base, ends[at:to] - base
            out[at:to] = (sums[last] - sums[first]) * _BACKWARD[first]
        at = to
    return mix(out + (ends - starts).astype(np.uint64))


def _long_hash(span: np.ndarray) -> np.uint64:
    """The same sum for a span longer than a block, whose higher powers are built block by block."""
    total, power = np.zeros(1, np.uint64), np.ones(1, np.uint64)
    for at in range(0, len(span), HASH_BLOCK_BYTES):
        part = _BYTE_VALUES[span[at : at + HASH_BLOCK_BYTES]]
        total += np.sum(part * _FORTH[: len(part)], dtype=np.uint64) * power
        power *= _FORTH[HASH_BLOCK_BYTES]
    return total[0]


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n consecutive hashes; the last n - 1 places, where no window fits, hold zero."""
    out = np.zeros(len(hashes), np.uint64)
    full = len(hashes) - n + 1
    if full > 0:
        window = hashes[:full].copy()
        for i in range(1, n):
            window *= _STEP
            window += hashes[i : full + i]
        out[:full] = mix(window)
    return out


def covered(window_at: np.ndarray, n: int) -> np.ndarray:
    """Which places lie in a window of length n that starts at a flagged place."""
    edges = np.zeros(len(window_at) + n, np.int64)
    edges[: len(window_at)] += window_at
    edges[n:] -= window_at
    return np.cumsum(edges)[: len(window_at)] > 0


def read_table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quoted(name: str) -> str:
    """A column name as an expression, so that dots in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def together(names: Sequence[str]) -> Column:
    """Columns as one struct, in which no name can clash; a struct can't be empty, so none give one of a null."""
    return F.struct(*map(quoted, names)) if names else F.struct(F.lit(None).cast("string").alias("nothing"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that text operators read; other columns never reach Python."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
