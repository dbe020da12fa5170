"""Pack tokenised documents into training sequences of a fixed length.

Bounded-space online best fit: a task holds a fixed number of open sequences,
and one bit per amount of free space tells whether an open sequence has just
that much left.  A piece goes where it leaves the least space; if it fits
nowhere and all places are taken, the fullest sequence closes first.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from kinfold.llm.texts import id_and_text, slabs

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 256
CACHED_WORDS = 900_000

_STOP = re.compile(rb"(?<=[a-z])([.,])(?=[ \n])")

Piece = tuple  # (doc_id, piece, start, ids)


class OpenSequences:
    """Open sequences by free space; `spaces` has bit s set if one of them has s tokens left."""

    def __init__(self, size: int, most: int | None) -> None:
        self.size, self.most, self.count, self.spaces = size, most, 0, 0
        self.by_space: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece; returns the sequence that had to close for it, if any."""
        closed, length = None, len(piece[3])
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count == self.most:
                closed = self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.size, []
        sequence.append(piece)
        self.by_space[space - length].append(sequence)
        self.spaces |= 1 << (space - length)
        self.count += 1
        return closed

    def _take(self, space: int) -> list[Piece]:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.count -= 1
        return sequence

    def rest(self) -> list[list[Piece]]:
        return [sequence for found in self.by_space.values() for sequence in found]


def best_fit(pieces: Iterable[Piece], size: int, most: int) -> Iterator[list[Piece]]:
    """Sequences of pieces.  What is still open at the end is packed anew, longest pieces first."""
    places = OpenSequences(size, most)
    for piece in pieces:
        if closed := places.add(piece):
            yield closed
    again = OpenSequences(size, None)
    for piece in sorted((piece for sequence in places.rest() for piece in sequence), key=lambda piece: -len(piece[3])):
        again.add(piece)
    yield from again.rest()


class WordEncoder:
    """Token ids for tokenizers that ignore case and drop white space: words are encoded one by one and remembered."""

    def __init__(self, description: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        parts = [self._words(text) for text in texts]
        new = list({word for words in parts for word in words} - self.cache.keys())
        found = self.tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
        self.cache |= zip(new, (array("I", x.ids).tobytes() for x in found))
        ids = [np.frombuffer(b"".join(map(self.cache.__getitem__, words)), "<u4") for words in parts]
        if len(self.cache) > CACHED_WORDS:  # frequent words came early and stay
            for word in new:
                del self.cache[word]
        return ids

    def _words(self, text: bytes) -> list[bytes]:
        """Words in lower case without the stop or comma behind them, which is a token of its own: so more words are alike."""
        if b"<|" in text:  # special tokens are sensitive to case
            return text.split()
        return _STOP.sub(rb" \1", text.lower()).split()


@lru_cache(2)
def encoder(description: str) -> WordEncoder:
    """One encoder, with the words it remembers, for all tasks of a Python worker."""
    return WordEncoder(description)


def pack(docs: DataFrame, description: str, end_id: int = 1, size: int = SEQUENCE_TOKENS, most: int = OPEN_SEQUENCES) -> DataFrame:
    """Pieces of documents with their place in a sequence of at most `size` tokens.

    `description` is the content of the JSON file of a tokenizer that splits at
    white space and drops it.  A document is its token ids and `end_id`; only
    longer ones are cut.  Columns: doc_id, piece (from 0), start (the document's
    ids before the piece), length, ids (binary, little-endian unsigned 32-bit),
    sequence_id and offset (the piece's place there).  A null or empty text is
    the end id alone.  Repeated rows are packed each; rows without a doc_id
    are packed too.  Each task packs the rows that it reads and holds `most`
    sequences at a time, so nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        waiting: list[tuple[int, list[Piece]]] = []
        for sequence in best_fit(_pieces(batches, description, end_id, size), size, most):
            waiting.append((number, sequence))
            number += 1
            if len(waiting) == 256:
                yield _table(waiting)
                waiting = []
        if waiting:
            yield _table(waiting)

    return id_and_text(docs).mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


def _pieces(batches: Iterator[pa.RecordBatch], description: str, end_id: int, size: int) -> Iterator[Piece]:
    for batch, texts in slabs(batches):
        found = encoder(description).encode([texts.text(i) for i in range(len(texts))])
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), found):
            ids = np.append(ids, np.uint32(end_id))
            for piece, start in enumerate(range(0, len(ids), size)):
                yield doc_id, piece, start, ids[start : start + size].copy()


def _table(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for number, sequence in sequences:
        offset = 0
        for doc_id, piece, start, ids in sequence:
            rows.append((doc_id, piece, start, len(ids), ids.tobytes(), number, offset))
            offset += len(ids)
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "sequence_id": pa.int64(), "offset": pa.int64()}
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], names=list(kinds))
