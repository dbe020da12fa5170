"""Streaming jobs: DNA match lists and page transcripts kept current as rows arrive.

Both read their table as a file stream, merge every micro-batch into a
versioned state with an idempotent, order-independent merge, and keep their
progress in a checkpoint folder, so a restart resumes without duplicates and
late rows are folded in whenever they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinfold.operators import dna, documents
from kinfold.streaming import state as st


def _file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """A file stream over a table that is a folder of files, or a single file in a folder."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p, _ = st._fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    parent, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def _run(spark: SparkSession, source: DataFrame, work_dir: str, merge) -> None:
    query = (
        source.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def dna_match_stream(spark: SparkSession, source_path: str, work_dir: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """Fold DNA batch rows, in arrival order, into the current match list per kit; returns the state."""
    source = _file_stream(spark, source_path, max_files_per_trigger)
    schema = source.schema
    state_dir = f"{work_dir}/state"

    def merge(batch: DataFrame, epoch_id: int) -> None:
        prev = st.read_state(spark, state_dir)
        new = dna.sync(prev, dna.normalise(batch))
        st.write_version(new, state_dir, epoch_id)

    _run(spark, source, work_dir, merge)
    out = st.read_state(spark, state_dir)
    if out is None:
        out = dna.load_matches(dna.normalise(spark.createDataFrame([], schema)))
    return out


def page_transcript_stream(spark: SparkSession, source_path: str, catalog: DataFrame, work_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest attempt per page as responses arrive; returns transcripts of the current state."""
    source = _file_stream(spark, source_path, max_files_per_trigger)
    schema = source.schema
    state_dir = f"{work_dir}/state"

    def merge(batch: DataFrame, epoch_id: int) -> None:
        prev = st.read_state(spark, state_dir)
        rows = batch if prev is None else prev.unionByName(batch)
        st.write_version(documents.latest_attempts(rows, ["file_id", "page_index"]).select(*schema.names),
                         state_dir, epoch_id)

    _run(spark, source, work_dir, merge)
    pages = st.read_state(spark, state_dir)
    if pages is None:
        pages = spark.createDataFrame([], schema)
    return documents.transcripts(pages, catalog)
