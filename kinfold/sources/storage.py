"""Working storage for intermediate layers.

Layers are written as Parquet under the shared folder the cluster names in
``spark.checkpoint.dir``.  Writing a layer cuts the lineage, so a lost executor
only recomputes the stage that was running, and later steps read the layer
with column pruning and filter pushdown.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from the ``spark.checkpoint.dir`` setting, else from the folder set
    on the SparkContext.  A job never invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach"
        )
    return root.rstrip("/")


def ensure_context_checkpoint(spark: SparkSession, root: str | None = None) -> None:
    """Point the SparkContext's checkpoint folder (used by DataFrame.checkpoint) at `root`, by default the
    session's shared checkpoint folder, when the context has none, so both kinds of lineage cut land in
    the same shared place."""
    try:
        present = spark.sparkContext.getCheckpointDir()
    except Exception:
        present = None
    if not present:
        spark.sparkContext.setCheckpointDir(root or checkpoint_root(spark))


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run and no longer needs."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class LayerStore:
    """Writes DataFrames as Parquet layers under one run folder and reads them back."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        base = root or checkpoint_root(spark)
        ensure_context_checkpoint(spark, base)
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.base = f"{base}/kinfold/{self.run_id}"
        self._counter = 0

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def put(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write `df` as layer `name` (overwriting an earlier attempt) and return the read-back.

        Layers stay for the whole session, so they are packed more tightly than Spark does by itself.
        """
        path = self.path(name)
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def scratch(self, df: DataFrame, prefix: str) -> DataFrame:
        """Write an anonymous intermediate (for example one round of a loop)."""
        self._counter += 1
        return self.put(df, f"_{prefix}_{self._counter:05d}")
