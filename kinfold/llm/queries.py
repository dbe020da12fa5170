"""The training-data operators over the tables of a folder, each with production settings and its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm import bpe, license_scan, packing, quality, quality_votes, secret_scan, sharding, simhash, substring_dedup, toxicity, vector_search
from kinfold.llm.texts import read_table

SHARD_BYTES = 4 << 20
TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer description in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials per document: counts of the three base kinds, a digest of their places, and all places."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("secrets", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document, how many of them repeat an earlier document, and a digest of the rest."""
    kept = substring_dedup.drop_repeats(read_table(spark, folder, "documents"))
    words = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce(words, F.lit("")), 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence sentences and licences found in each document."""
    return license_scan.find_licenses(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    packed = packing.pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _held_out() -> Column:
    """Whether a document belongs to the quarter whose labels no model sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)).alias("held_out")


def _judged(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", _held_out(), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never sees the labels of a held-out quarter."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return _judged(toxicity.score(docs, toxicity.fit(docs, labels.where(~_held_out()))), TOXIC_FROM)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a vote of labelled ones, none of them from a held-out quarter."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return _judged(quality_votes.score(docs, quality_votes.fit(docs, labels.where(~_held_out()))), GOOD_FROM)


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and failed rules of each document, with the verdicts of the base and the strict policy."""
    entries = quality.ledger(read_table(spark, folder, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.BASE.keeps()).alias("base_failed"), quality.STRICT.keeps().alias("kept"), "failures",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document and digests of its ids and of the text decoded from them."""
    description = tokenizer_file("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), description), description)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def scaled_vectors(embeddings: DataFrame, *others: str) -> DataFrame:
    """vec_id, `values` (components times 256, rounded down) and other columns; vectors with a null or endless component are left out."""
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("values")
    return embeddings.where(finite).select(F.col("vec_id").cast("long"), values, *others)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    vectors = scaled_vectors(read_table(spark, folder, "embeddings"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, with shards of at most SHARD_BYTES bytes of text."""
    return sharding.shards(read_table(spark, folder, "documents"), SHARD_BYTES)
