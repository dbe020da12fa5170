"""Streaming jobs reach the batch result, with late rows and a restart in between."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from kinfold.operators import dna
from kinfold.plans import queries
from kinfold.streaming import jobs
from tests.compare import _norm


def _split_by_arrival(src: str, out_dir: str, parts: int, order: str) -> list[str]:
    """Write the table as `parts` files in arrival order, one file per arrival wave."""
    table = pq.read_table(src).sort_by(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{out_dir}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_dna_stream_with_late_rows_and_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="kinfold-stream-")
    src_dir = f"{work}/in"
    table = pq.read_table(f"{sf001}/dna_match_batches.parquet").sort_by("loaded_at")
    os.makedirs(src_dir)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{src_dir}/part-000.parquet")
    first = jobs.dna_match_stream(spark, src_dir, f"{work}/job", max_files_per_trigger=1)
    assert first.count() > 0
    # the rest arrives after a stop; the job resumes from its checkpoint
    pq.write_table(table.slice(half), f"{src_dir}/part-001.parquet")
    final = jobs.dna_match_stream(spark, src_dir, f"{work}/job", max_files_per_trigger=1)
    want = queries.load_dna_matches(spark, sf001)
    cols = want.columns
    assert _rows(final, cols) == _rows(want, cols)
    # a third run with nothing new changes nothing
    again = jobs.dna_match_stream(spark, src_dir, f"{work}/job", max_files_per_trigger=1)
    assert _rows(again, cols) == _rows(want, cols)


def test_dna_stream_in_many_waves_equals_batch(spark, odd):
    work = tempfile.mkdtemp(prefix="kinfold-stream-")
    os.makedirs(f"{work}/in")
    _split_by_arrival(f"{odd}/dna_match_batches.parquet", f"{work}/in", 5, "loaded_at")
    got = jobs.dna_match_stream(spark, f"{work}/in", f"{work}/job", max_files_per_trigger=1)
    raw = spark.read.parquet(f"{odd}/dna_match_batches.parquet")
    want = dna.load_matches(dna.normalise(raw)).select(*dna.STATE_COLUMNS)
    assert _rows(got, dna.STATE_COLUMNS) == _rows(want, dna.STATE_COLUMNS)


def test_page_stream_keeps_latest_attempt(spark, sf001):
    work = tempfile.mkdtemp(prefix="kinfold-stream-")
    os.makedirs(f"{work}/in")
    _split_by_arrival(f"{sf001}/page_responses.parquet", f"{work}/in", 4, "responded_at")
    catalog = queries.document_catalog(spark, sf001)
    got = jobs.page_transcript_stream(spark, f"{work}/in", catalog, f"{work}/job", max_files_per_trigger=1)
    want = queries.transcribe_documents(spark, sf001)
    cols = ["file_id", "tree_id", "page_number", "text", "confidence", "needs_review"]
    assert _rows(got, cols) == _rows(want, cols)
