"""Prepare a corpus for training: filter, remove duplicates and repeats, hide secrets, pack."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm import packing, quality, secret_scan, simhash, substring_dedup
from kinfold.llm.queries import tokenizer_file
from kinfold.llm.texts import quoted, read_table
from kinfold.sources.storage import checkpoint_root, remove_written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that meet the strict quality policy."""
    return quality.keep(docs, quality.STRICT)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return simhash.first_of_each(docs, shingle_words=4, max_bits=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    cut = substring_dedup.drop_repeats(docs, carry=others)
    return _as_before(docs, cut.select("doc_id", "text", *(f"carried.{quoted(name)}" for name in others)))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each credential in its place."""
    return _as_before(docs, secret_scan.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: the pieces of all documents with their token ids and places."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`; each writes its result to the shared checkpoint folder and the next reads it.

    Null and empty texts fail the quality rules, so they end there.  A stage's
    result is removed once the next one has been written; the last one stays.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_written(spark, f"{folder}/{number - 1}")
    return docs


def _as_before(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """Changed texts in the columns of `docs`, with n_chars brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*map(quoted, docs.columns))
