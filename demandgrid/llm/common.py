"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from demandgrid.session import new_run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    This cuts the lineage: an executor lost later costs no recomputation, and the
    planner knows the table's true size when it picks a join.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the table does not have yet (names are matched without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def fold_remainder(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds (null: empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def with_small(small: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """A stored table for a join: broadcast if it is counted to be small, else left to the planner to shuffle."""
    return F.broadcast(small) if small.count() <= max_rows else small


def joined_by_frequency(rows: DataFrame, facts: DataFrame, key: str, weight: str, most: int = 100_000) -> DataFrame:
    """Join rows with the one fact of their key, where a few keys hold most of the rows.

    ``weight`` tells how many rows a key has. Keys that hold at least one row in ``most`` (so there are
    at most ``most`` of them) meet a broadcast table; only the rows of the other keys are shuffled. Both
    tables are read twice, so they should be stored ones.
    """
    total = facts.agg(F.coalesce(F.sum(weight), F.lit(0))).first()[0]
    often = (F.col(weight) * most >= total) & (F.octet_length(F.col(key).cast("string")) <= 64)
    frequent, others = facts.where(often), facts.where(~often)
    met = rows.join(F.broadcast(frequent), key)
    return met.unionByName(rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(others, key))


def in_pieces(batches: Iterator[pa.RecordBatch], text: str = "text", most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Batches of a few megabytes of text, or of one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        steps = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most_bytes, prepend=0)).tolist()
        for start, end in pairwise([0, *(step for step in steps if step), len(batch)]):
            yield batch.slice(start, end - start)
