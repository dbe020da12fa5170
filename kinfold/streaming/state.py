"""A versioned state table kept by a foreachBatch sink.

Each micro-batch writes a complete new version of the state under the state
folder; a version counts only once its `_SUCCESS` marker exists.  The merge
functions used here are idempotent and order-independent, so a micro-batch
that is replayed after a restart (or rows that arrive late) give the same
final state, and no version is ever changed in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def latest_version(spark: SparkSession, state_dir: str) -> str | None:
    """Path of the newest complete state version, or None."""
    fs, root, jvm = _fs(spark, state_dir)
    if not fs.exists(root):
        return None
    names = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            names.append(name)
    return f"{state_dir}/{max(names)}" if names else None


def read_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    path = latest_version(spark, state_dir)
    return spark.read.parquet(path) if path else None


def write_version(df: DataFrame, state_dir: str, epoch_id: int) -> str:
    path = f"{state_dir}/v={epoch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("error").parquet(path)
    return path
