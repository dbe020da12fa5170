"""Quality rules with a ledger of failures.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule, so that a policy, a named and versioned set of
rules, is applied later by a single bitwise test, and the effect of leaving out
a rule is counted without reading any text again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinfold.llm.texts import Texts, Words, counts_between, covered, id_and_text, mix, quoted, slabs, span_hashes, window_hashes, words

REPEAT_WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echoes")

#: Rules by name: a document fails if the SQL condition on its measurements holds.
#: A rule's place is its bit in the ledger, so new rules go to the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "duplicate_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "short_or_long_words": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "echoed_words": "2 * n_echoes > n_words",
}

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_NO_CHARACTER = (np.arange(256) & 0xC0) == 0x80
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@dataclass(frozen=True)
class Policy:
    """The rules that a version of a policy enforces."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)

    def keeps(self, failures: Column | str = "failures") -> Column:
        return (F.col(failures) if isinstance(failures, str) else failures).bitwiseAND(F.lit(self.mask).cast("long")) == 0


BASE = Policy("base", 1, ("too_few_words", "repeated_words"))
STRICT = Policy("strict", 1, tuple(RULES))


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements of MEASURES and `failures`, a long with one bit per failed rule.

    A null or empty text measures zero throughout and fails `too_few_words`.
    Every row gives one row, repeated rows and rows without a doc_id included.
    """
    return _with_failures(id_and_text(docs).mapInArrow(_measure("doc_id"), "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES)))


def keep(docs: DataFrame, policy: Policy) -> DataFrame:
    """The rows that the policy keeps, with all their columns."""
    rows = docs.select(F.struct(*map(quoted, docs.columns)).alias("row"), F.col("text").cast("string").alias("text"))
    schema = T.StructType([rows.schema["row"], *(T.StructField(name, T.LongType()) for name in MEASURES)])
    return _with_failures(rows.mapInArrow(_measure("row"), schema)).where(policy.keeps()).select("row.*")


def _with_failures(measured: DataFrame) -> DataFrame:
    failures = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return measured.withColumn("failures", failures)


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents kept if the policy did without it."""
    by_failures = entries.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask).cast("long")).alias("failures")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit")) for rule in policy.rules)))
    rest = F.col("failures").bitwiseAND(F.bitwise_not("rule.bit"))
    return by_failures.select("failures", "count", rules.alias("rule")).groupBy("rule.rule").agg(
        F.sum(F.when(F.col("failures") != rest, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(rest == 0, F.col("count")).otherwise(0)).alias("n_kept_without"),
    )


def _measure(key: str):
    """Measures texts; the column `key` goes along."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slabs(batches):
            found = words(texts)
            n_lines, n_dup_lines = _lines(texts, found)
            n_repeat_words, n_echoes = _repeats(texts, found)
            values = (
                np.diff(found.bounds),
                texts.per_text(~(_BLANK | _NO_CHARACTER)[texts.data]),
                texts.per_text(_SYMBOLS[texts.data]),
                n_lines,
                n_dup_lines,
                n_repeat_words,
                n_echoes,
            )
            yield pa.record_batch({key: batch.column(key)} | {name: v.astype(np.int64) for name, v in zip(MEASURES, values)})

    return measure


def _lines(texts: Texts, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines that hold a word, and those among them that equal an earlier one."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.union1d(texts.bounds[:-1], breaks + 1)
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts[1:], len(texts.data)) if len(starts) else starts
    ends = ends - (texts.data[ends - 1] == 10)
    with_word = counts_between(found.starts, np.append(starts, len(texts.data))) > 0
    starts, ends = starts[with_word], ends[with_word]
    bounds = np.searchsorted(starts, texts.bounds)
    owners = np.repeat(np.arange(len(texts)), np.diff(bounds))
    _, first = np.unique(_own(span_hashes(texts.data, starts, ends), owners), return_index=True)
    n_lines = np.diff(bounds)
    return n_lines, n_lines - np.bincount(owners[first], minlength=len(texts))


def _repeats(texts: Texts, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words in a window that it holds twice or more, first places included; words equal to the one before."""
    owners, fits = found.owners(), found.window_starts(REPEAT_WINDOW)
    hashes = _own(span_hashes(texts.data, found.starts, found.ends), owners)
    windows = window_hashes(hashes, REPEAT_WINDOW)
    ordered = np.sort(windows[fits])
    twice = fits & np.isin(windows, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))
    echoes = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    return counts_between(np.flatnonzero(covered(twice, REPEAT_WINDOW)), found.bounds), counts_between(echoes, found.bounds)


def _own(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return hashes ^ mix(owners.astype(np.uint64) + np.uint64(1))
