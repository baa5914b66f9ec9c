"""Where jobs keep their intermediate and output tables.

Jobs that must write (CSV exports, monthly tables, streaming checkpoints) put
their folders under the shared folder named by ``spark.checkpoint.dir``, which
the cluster sets. Each run takes a fresh sub-folder, so concurrent or repeated
runs never touch each other's files and nothing is ever deleted. Only a local
session without that setting falls back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# measured sizes (a side is broadcast only when its measured size is under the
# threshold) and splits skewed shuffle partitions, such as a cell that holds a
# large share of all pickups; RocksDB keeps large streaming state off the heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended(spark: SparkSession) -> None:
    """Set each recommended setting that the cluster's configuration leaves out."""
    explicit = dict(spark.sparkContext.getConf().getAll())
    for key, value in RECOMMENDED_CONF.items():
        if key not in explicit:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, making sure RDD/DataFrame checkpoints use it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getConf().get(CHECKPOINT_DIR_CONF)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="demandgrid-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The table written to the session's checkpoint folder, which is set up if need be."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored_table(df: DataFrame, label: str) -> DataFrame:
    """The table written to a new folder and read back, so that the planner knows its true size."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files in a folder, on whatever file system the path names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hpath).getLength()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
