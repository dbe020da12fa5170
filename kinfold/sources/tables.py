"""Reading the raw input tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of the family-history workload.
INPUT_TABLES = (
    "export_lines",
    "export_manifest",
    "ingest_ledger",
    "tree_roots",
    "document_files",
    "page_responses",
    "fact_responses",
    "dna_match_batches",
    "dna_kits",
    "match_overrides",
    "story_status",
    "place_merge_requests",
    "document_pages",
    "score_history",
    "week_plan",
    "tree_settings",
)


# Large line-oriented inputs whose per-row parsing should use every core.
SPREAD_TABLES = ("export_lines",)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer splits than the cluster has cores.

    A large table arrives as many files and splits and is left alone; a table
    held in one or two row groups would otherwise be parsed by one or two tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class TableSource:
    """Reads `<folder>/<name>.parquet` tables of one dataset.

    Reads are lazy: Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        if name in SPREAD_TABLES:
            df = spread(df)
        return df

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)
