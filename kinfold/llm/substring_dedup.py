"""Remove passages that an earlier document already holds.

Seed and extend.  Every run of `min_words` words contains one winnowed anchor:
the least hash among its short word windows, which depends on those words
alone, so equal runs share their anchor.  Anchors found in two documents are
the seeds.  Around each seed a match is extended both ways by looking at every
run of `min_words` words that holds it; runs that also start in a document with
a smaller id mark their words, and neighbouring marks merge into maximal
repeats.  Runs meet by their hash and not pair by pair, so a passage with n
copies costs n rows.  Hashes have 64 bits: the chance that one run is taken for
another is about the number of runs in the corpus over 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinfold.llm.texts import Texts, Words, covered, mix, slabs, span_hashes, together, window_hashes, words

SEED_WORDS = 4


def drop_repeats(docs: DataFrame, min_words: int = 13, carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, n_words, n_removed, the text without the words of repeated runs, and a struct `carried`.

    A word goes if a run of `min_words` consecutive words around it also starts
    in a document with a smaller doc_id; runs are judged on the texts as given.
    White space stays as it was between the words that are kept.  A null text
    counts as empty and stays null.  Rows without a doc_id are neither earlier
    nor later than others and keep their words.  Rows that share a doc_id are
    not compared with each other.  An empty table gives an empty result.  The
    columns named in `carry` are passed on in `carried`.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), together(carry).alias("carried"))
    known = docs.where(F.col("doc_id").isNotNull())
    copies = _later_copies(known)
    seeds = _seeds(known, min_words).join(copies, "doc_id", "left_anti")
    packed = known.mapInArrow(_pack, T.StructType().add("doc_id", "long").add("text", "binary").add(docs.schema["carried"]))
    packed = packed.where(F.col("doc_id").isNotNull())  # both joins below then read one exchange
    runs = packed.join(seeds, "doc_id").mapInArrow(_runs_at_seeds(min_words), "run long, doc_id long")
    repeats = _later_holders(runs, "run").groupBy("doc_id").agg(F.collect_set("run").alias("runs"))
    found = repeats.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    result = T.StructType().add("doc_id", "long").add("n_words", "long").add("n_removed", "long").add("text", "string").add(docs.schema["carried"])
    unknown = docs.where(F.col("doc_id").isNull()).withColumn("runs", F.lit(None).cast("array<long>")).withColumn("copy", F.lit(False))
    cut = _without_repeats(min_words)
    return packed.join(found, "doc_id", "left").mapInArrow(cut, result).unionByName(unknown.mapInArrow(cut, result))


def _later_copies(docs: DataFrame) -> DataFrame:
    """Ids of documents whose whole text a smaller doc_id has: nothing new can be found in them."""
    texts = docs.select("doc_id", F.md5("text").alias("digest"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    same_id = texts.groupBy("doc_id").agg(F.min("digest").alias("digest"), F.max("digest").alias("other")).where("digest = other")
    # As in _later_holders: by the mirrored digest, the copies of a very frequent text can be split over several tasks.
    first = first.select(F.reverse("digest").alias("mirrored"), "first")
    return same_id.join(first, F.reverse("digest") == F.col("mirrored")).where("first < doc_id").select("doc_id")


def _seeds(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document the anchors that other documents hold too."""
    anchors = docs.mapInArrow(_anchors(min_words), "anchor long, doc_id long")
    holders = _later_holders(anchors, "anchor").select("anchor", F.explode(F.array("first", "doc_id")).alias("doc_id"))
    return holders.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))


def _later_holders(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key a smaller doc_id has too, with the smallest such id as `first`.

    The join is on the inverted key, for which both of its sides are shuffled:
    so Spark can split the rows of a very frequent key over several tasks.
    """
    first = rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    first = first.select(F.bitwise_not(key).alias("inverted"), "first")
    return rows.join(first, F.bitwise_not(key) == F.col("inverted")).where("first < doc_id").select(key, "doc_id", "first")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts one by one: shuffled texts then take two thirds of the room."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = pa.array((pack(text.as_buffer()) if text.is_valid else None for text in batch.column("text")), pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as they were, a few rows at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for at in range(0, len(batch), 512):
            part = batch.slice(at, 512)
            if part.schema.field("text").type == pa.binary():
                texts = pa.array((unpack(text.as_buffer()).decode() if text.is_valid else None for text in part.column("text")), pa.string())
                part = part.set_column(part.schema.get_field_index("text"), "text", texts)
            yield part


def _runs(texts: Texts, found: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: the hash of the run that starts there, the run's anchor, and whether a run fits."""
    hashes = span_hashes(texts.data, found.starts, found.ends)
    if not len(hashes):
        return hashes, hashes, found.window_starts(min_words)
    seed_words = min(SEED_WORDS, min_words)
    # 48 bits are enough for seeds, which only say where to look, and take less room in shuffles.
    anchors, reach = window_hashes(hashes, seed_words) >> np.uint64(16), min_words - seed_words + 1
    padded = np.append(anchors, np.zeros(reach - 1, np.uint64))
    least = np.lib.stride_tricks.sliding_window_view(padded, reach).min(axis=1)
    return window_hashes(hashes, min_words), least, found.window_starts(min_words)


def _anchors(min_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slabs(batches):
            found = words(texts)
            _, anchors, fits = _runs(texts, found, min_words)
            yield _keyed("anchor", anchors[fits], batch, found.owners()[fits])

    return find


def _runs_at_seeds(min_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slabs(_unpack(batches)):
            found = words(texts)
            runs, anchors, fits = _runs(texts, found, min_words)
            seeds = batch.column("anchors").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            at = np.flatnonzero(fits & np.isin(anchors, seeds))
            yield _keyed("run", runs[at], batch, found.owners()[at])

    return find


def _keyed(name: str, hashes: np.ndarray, batch: pa.RecordBatch, owners: np.ndarray) -> pa.RecordBatch:
    """Each hash once per text, with the text's doc_id."""
    _, once = np.unique(hashes ^ mix(owners.astype(np.uint64)), return_index=True)
    once.sort()
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    return pa.record_batch({name: hashes[once].view(np.int64), "doc_id": ids[owners[once]].astype(np.int64)})


def _without_repeats(min_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slabs(_unpack(batches)):
            found = words(texts)
            gone = _repeated_words(batch, texts, found, min_words)
            removed = np.add.reduceat(np.append(gone, False), found.bounds[:-1], dtype=np.int64) * (np.diff(found.bounds) > 0)
            kept = batch.column("text").to_pylist()
            for i in np.flatnonzero(removed):
                kept[i] = _cut(texts, found, gone, i)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": np.diff(found.bounds).astype(np.int64),
                    "n_removed": removed,
                    "text": pa.array(kept, pa.string()),
                    "carried": batch.column("carried"),
                }
            )

    return cut


def _repeated_words(batch: pa.RecordBatch, texts: Texts, found: Words, min_words: int) -> np.ndarray:
    runs, owners = batch.column("runs"), found.owners()
    sizes = runs.value_lengths().fill_null(0).to_numpy()
    copy = batch.column("copy").fill_null(False).to_numpy(zero_copy_only=False)
    fits = found.window_starts(min_words)
    starts = fits & copy[owners]
    if sizes.any():
        keys = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
        repeated = runs.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ np.repeat(keys, sizes)
        hashes = window_hashes(span_hashes(texts.data, found.starts, found.ends), min_words)
        starts |= fits & np.isin(hashes ^ keys[owners], repeated)
    return covered(starts, min_words)


def _cut(texts: Texts, found: Words, gone: np.ndarray, i: int) -> str:
    """Text i without its marked words; each takes the white space after it along."""
    first, last = found.bounds[i], found.bounds[i + 1]
    edges = np.diff(gone[first:last].astype(np.int8), prepend=0, append=0)
    starts = np.append(found.starts[first:last], texts.bounds[i + 1])
    kept, at = [], texts.bounds[i]
    for start, end in zip(starts[edges == 1], starts[edges == -1]):
        kept.append(texts.data[at:start].tobytes())
        at = end
    kept.append(texts.data[at : texts.bounds[i + 1]].tobytes())
    return b"".join(kept).decode()
