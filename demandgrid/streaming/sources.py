"""Streaming reads of Parquet tables, and small helpers for exactly-once sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a Parquet table: a folder of files, or one file.

    New files that appear in the folder are picked up as they arrive. A single file
    is streamed from its folder with a file-name filter, since a file source
    watches folders. The schema is taken from the table as it is now.
    """
    schema = spark.read.parquet(path).schema
    # By default files much older than the newest one are ignored; here every file counts.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or "/")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def batch_folder(root: str, batch_id: int) -> str:
    """The folder of one micro-batch's output; rewriting it on replay keeps sinks exactly-once."""
    return f"{root.rstrip('/')}/batch={batch_id:012d}"

