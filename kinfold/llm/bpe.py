"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

The leaves of a word's tree hold the merge rank of each pair of neighbouring
tokens, so the root yields the leftmost pair of the lowest rank.  A merge
changes three leaves, and only the paths from them to the root are updated.
Trees of many words are kept in one array and take their merges together.  In a
long word all places of the lowest pair are merged together instead: what a
merge makes can only be merged further at a higher rank.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from kinfold.llm.texts import id_and_text, slabs

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 400_000
TREE_CELLS = 1 << 20
#: Bytes from which a word is merged on its own.
LONG_WORD = 512
_NONE = np.iinfo(np.int64).max


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encodes and decodes with a tokenizer description in the JSON format of the tokenizers library."""

    def __init__(self, description: str) -> None:
        known = json.loads(description)
        vocabulary, merges = known["model"]["vocab"], known["model"]["merges"]
        signs = _byte_signs()
        self.special = {x["content"]: x["id"] for x in known["added_tokens"]}
        self.pieces = {i: bytes(signs[c] for c in token) for token, i in vocabulary.items() if token not in self.special}
        self.pieces |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for sign, byte in signs.items():
            self.byte_ids[byte] = vocabulary[sign]
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        made = np.full(max(vocabulary.values()) + 1, -1, np.int64)
        np.maximum.at(made, self.merged, np.arange(len(pairs)))
        #: Whether each token is made before any merge that uses it.
        self.in_order = bool((np.maximum(made[keys >> 32], made[keys & 0xFFFFFFFF]) < np.arange(len(pairs))).all())
        self.split = regex.compile(SPLIT)
        self.apart = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        parts = [self._words(text) for text in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache = {}
        new = list({word for words in parts for word in words} - self.cache.keys())
        self.cache |= zip(new, self._encode_words([word.encode() for word in new]))
        self.cache |= {token: i.to_bytes(4, "little") for token, i in self.special.items()}
        return [b"".join(map(self.cache.__getitem__, words)) for words in parts]

    def decode(self, ids: bytes) -> str:
        joined = b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return joined.decode("utf-8", "replace")

    def _words(self, text: str) -> list[str]:
        if self.apart is None or not any(token in text for token in self.special):
            return self.split.findall(text)
        parts = self.apart.split(text)
        return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else self.split.findall(part))]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        out = [b""] * len(words)
        sizes = np.array([len(word) for word in words], np.int64)
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        for width in np.unique(widths):
            chosen = np.flatnonzero(widths == width)
            if width >= LONG_WORD and self.in_order:
                for i in chosen:
                    out[i] = self._merge_long(words[i], int(width))
                continue
            for at in range(0, len(chosen), max(1, TREE_CELLS // int(width))):
                group = chosen[at : at + max(1, TREE_CELLS // int(width))]
                for i, ids in zip(group, self._merge([words[i] for i in group], int(width))):
                    out[i] = ids
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """A leaf: the pair's rank with its place, or _NONE for a pair that has no merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((right >= 0) & (self.keys[at] == keys), self.ranks[at] * width + place, _NONE)

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Merge words of at most `width` bytes; `width` is a power of two."""
        n, sizes = len(words), np.array([len(word) for word in words])
        data = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(n, width)
        places = np.arange(width)
        # A column of -1 stands behind the last token; its neighbours are never merged.
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width] = np.where(places < sizes[:, None], self.byte_ids[data], -1)
        after = np.minimum(np.arange(1, width + 2), width) * np.ones((n, 1), np.int64)
        before = np.arange(-1, width) * np.ones((n, 1), np.int64)
        tree = np.full((n, 2 * width), _NONE, np.int64)
        tree[:, width:] = self._rank(ids[:, :width], ids[:, 1:], places, width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            rank, left = np.divmod(tree[rows, 1], width)
            right = after[rows, left]
            ahead, behind = after[rows, right], before[rows, left]
            ids[rows, left], ids[rows, right] = self.merged[rank], -1
            after[rows, left], before[rows, ahead] = ahead, left
            tree[rows, width + right] = _NONE
            tree[rows, width + left] = self._rank(ids[rows, left], ids[rows, ahead], left, width)
            inner = behind >= 0
            tree[rows[inner], width + behind[inner]] = self._rank(ids[rows[inner], behind[inner]], ids[rows[inner], left[inner]], behind[inner], width)
            changed = np.stack([left, right, np.maximum(behind, 0)]) + width
            while changed[0, 0] > 1:
                changed >>= 1
                tree[rows, changed] = np.minimum(tree[rows, 2 * changed], tree[rows, 2 * changed + 1])
            rows = rows[tree[rows, 1] != _NONE]
        kept = ids >= 0
        joined = ids[kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return [joined[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


    def _merge_long(self, word: bytes, width: int) -> bytes:
        """Merge one word; `width` is a power of two and no less than its size."""
        ids = np.full(width + 1, -1, np.int64)
        ids[: len(word)] = self.byte_ids[np.frombuffer(word, np.uint8)]
        places = np.arange(width)
        after, before = np.minimum(np.arange(1, width + 2), width), np.arange(-1, width)
        tree = np.full(2 * width, _NONE, np.int64)
        tree[width:] = self._rank(ids[:width], ids[1:], places, width)
        level = width
        while level > 1:
            tree[level // 2 : level] = np.minimum(tree[level : 2 * level : 2], tree[level + 1 : 2 * level : 2])
            level //= 2
        while tree[1] != _NONE:
            rank, nodes = tree[1] // width, np.ones(1, np.int64)
            while nodes[0] < width:  # down to all leaves of the lowest rank
                nodes = np.column_stack([2 * nodes, 2 * nodes + 1]).ravel()
                nodes = nodes[tree[nodes] // width == rank]
            left = nodes - width
            # Where a pair shares a token with the one before it, as in a run of one sign, every other one is merged.
            free = np.append(True, after[left[:-1]] != left[1:])
            left = left[(np.arange(len(left)) - np.flatnonzero(free)[np.cumsum(free) - 1]) % 2 == 0]
            right = after[left]
            ahead = after[right]
            ids[left], ids[right] = self.merged[rank], -1
            after[left], before[ahead] = ahead, left
            tree[width + right] = _NONE
            behind = before[left]
            changed = np.append(left, behind[behind >= 0])
            tree[width + changed] = self._rank(ids[changed], ids[after[changed]], changed, width)
            nodes = np.unique(np.append(changed, right)) + width
            while nodes[0] > 1:
                nodes = np.unique(nodes >> 1)
                tree[nodes] = np.minimum(tree[2 * nodes], tree[2 * nodes + 1])
        return ids[ids >= 0].astype("<u4").tobytes()


@lru_cache(2)
def codec(description: str) -> ByteBpe:
    """One codec, with its cache of encoded words, for all tasks of a Python worker."""
    return ByteBpe(description)


def encode(docs: DataFrame, description: str) -> DataFrame:
    """doc_id and `ids`, a binary column of little-endian unsigned 32-bit token ids.

    `description` is the content of the tokenizer's JSON file.  Special tokens
    in a text are recognised, none is added.  A null or empty text has no ids.
    Every row gives one row, repeated rows and rows without a doc_id included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slabs(batches):
            ids = codec(description).encode([texts.text(i).decode() for i in range(len(texts))])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())})

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, description: str) -> DataFrame:
    """The rows of `encode` with the decoded text behind them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [codec(description).decode(ids.as_buffer()) for ids in part.column("ids")]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": part.column("ids"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
