"""Whole jobs that write tables: load exports, write entity tables, snapshot scores, calibrate.

Every write is safe to repeat: loads overwrite exactly the partitions of the
files they accept, snapshots check each history table for the date before
appending, and reports overwrite their own folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.operators import ingest, scoring
from kinfold.plans.pipeline import Pipeline


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def ingest_export(p: Pipeline, ledger_path: str, landed_path: str, run_ts: dt.datetime) -> DataFrame:
    """Pick each tree's newest export, gate it against the ledger, land accepted lines and return all landed ones.

    The ledger at `ledger_path` starts as a copy of the dataset's ledger table.  Landed
    lines are written per (tree_id, file_id) partition with dynamic overwrite, so a rerun
    after a stop rewrites the same partitions instead of adding rows; ledger rows are then
    appended.  A second run finds every file in the ledger and lands nothing.
    """
    spark = p.spark
    if not _exists(spark, ledger_path):
        p.table("ingest_ledger").write.parquet(ledger_path)
    ledger = spark.read.parquet(ledger_path)
    fingerprints = p.fingerprints.join(p.latest.select("file_id"), "file_id", "left_semi")
    gate = p.store.scratch(ingest.ingest_gate(p.latest, fingerprints, ledger), "ingest_gate")
    landed = ingest.landed_lines(p.lines, gate, run_ts)
    (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("tree_id", "file_id").parquet(landed_path))
    new_rows = ingest.ledger_rows(gate, run_ts).select(*ledger.columns)
    if not new_rows.isEmpty():
        new_rows.write.mode("append").parquet(ledger_path)
    return spark.read.schema(landed.schema).parquet(landed_path)


def snapshot_scores(p: Pipeline, history: str, snapshot_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """Append dated person and branch scores once per date; each table is guarded on its own."""
    spark = p.spark
    part = f"snapshot_date={snapshot_date.isoformat()}"
    people_path, branch_path = f"{history}/people", f"{history}/branches"
    if not _exists(spark, f"{people_path}/{part}"):
        scoring.person_snapshot(p.weighted, snapshot_date).write.mode("append").partitionBy("snapshot_date").parquet(
            people_path)
    if not _exists(spark, f"{branch_path}/{part}"):
        shape = _tree_shape(p)
        scoring.branch_snapshot(p.branch_scores, shape, p.cousins, snapshot_date).write.mode("append").partitionBy(
            "snapshot_date").parquet(branch_path)
    d = F.lit(snapshot_date)
    return (spark.read.parquet(people_path).where(F.col("snapshot_date") == d),
            spark.read.parquet(branch_path).where(F.col("snapshot_date") == d))


def score_history(p: Pipeline, history: str) -> DataFrame:
    """The dataset's score history, followed by the snapshots that were appended to `history` since."""
    columns = p.table("score_history").columns
    kept = p.table("score_history")
    if _exists(p.spark, f"{history}/people"):
        known = kept.select("tree_id", "snapshot_date").distinct()
        added = p.spark.read.parquet(f"{history}/people").join(known, ["tree_id", "snapshot_date"], "left_anti")
        kept = kept.unionByName(added.select(columns))
    return kept


def _tree_shape(p: Pipeline) -> DataFrame:
    from kinfold.operators import graph

    return graph.tree_shape(p.proximity, p.branches, p.depth)


def calibrate(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write every calibration report under `out_dir` and return (report, rows) for each."""
    from kinfold.plans import queries as q

    reports = {
        "signal_fire_rates": q.signal_fire_rates,
        "score_distribution": q.score_distribution,
        "score_distribution_approx": q.score_distribution_approx,
        "score_histogram": q.score_histogram,
        "signal_contribution": q.signal_contribution,
        "score_crosstab": q.score_crosstab,
        "threshold_sweep": q.threshold_sweep,
        "quality_checks": q.quality_checks,
        "multiplier_breakdown": q.multiplier_breakdown,
    }
    index = []
    for name, fn in reports.items():
        path = f"{out_dir}/{name}"
        fn(spark, folder).write.mode("overwrite").parquet(path)
        index.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(index, "report string, path string, rows bigint")
