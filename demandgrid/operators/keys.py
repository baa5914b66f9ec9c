"""Z-order key operators: key-range blocks, proximity search, clustered layout.

A probe's 3x3 block at ``bits`` bits is the cell named by the top ``bits`` bits
of its key plus the eight neighbouring cells (longitude wraps, nothing beyond a
pole). Each cell is one contiguous key range, and ranges of cells with
consecutive prefixes merge. Proximity search joins points to probes on the
prefix itself, an equi-join, rather than testing ranges pairwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions import geohash as gh
from demandgrid.functions import zorder as zo
from demandgrid.operators.cells import block_offsets
from demandgrid.session import stored_table


def block_prefixes(probes: DataFrame, probe_id: str, key: str, bits: int) -> DataFrame:
    """(probe_id, prefix): the distinct key prefixes of each probe's 3x3 block, for 1 to 64 bits.

    A prefix of 64 bits is a whole key, stored bit for bit. Stepping on codes of over 62 bits would leave
    the range of a long, so there the step is taken on the row and column index, of at most 32 bits each.
    """
    if bits <= 62:
        ymask, xmask = gh.axis_masks(bits)
        staged = probes.select(probe_id, zo.key_prefix(F.col(key), bits).alias("__p"), F.inline(block_offsets()))
        staged = staged.select(probe_id, gh.step_code("__p", ymask, xmask, F.col("dy"), F.col("dx")).alias("prefix"))
        return staged.where(F.col("prefix").isNotNull()).distinct()
    ny, nx = zo.prefix_split(bits)
    # Stored, so that the key's own expression is not repeated for every bit step.
    indices = gh.add_deinterleaved(stored_table(probes.select(probe_id, key), "probe-keys"), key, zo.AXIS_BITS, zo.AXIS_BITS, "__y", "__x")
    own = [F.shiftright(F.col(c), zo.AXIS_BITS - n).alias(c) for c, n in (("__y", ny), ("__x", nx))]
    stepped = indices.select(probe_id, *own, F.inline(block_offsets())).select(
        probe_id, (F.col("__y") + F.col("dy")).alias("__y"), F.pmod(F.col("__x") + F.col("dx"), F.lit(2**nx)).alias("__x")
    )
    inside = stepped.where((F.col("__y") >= 0) & (F.col("__y") < 2**ny))
    return inside.select(probe_id, gh.interleave("__y", "__x", ny, nx).alias("prefix")).distinct()


def merged_ranges(prefixes: DataFrame, probe_id: str, bits: int) -> DataFrame:
    """(probe_id, range_no, lo, hi): merged half-open key ranges, unbounded ends as null.

    Consecutive prefixes form one run (a gaps-and-islands pass with ``lag`` and a
    running sum inside each probe, at most nine rows per probe). lo = 0 and
    hi = 2^64 become null.
    """
    prefixes = prefixes.withColumn("prefix", zo.unsigned_decimal("prefix"))
    w = Window.partitionBy(probe_id).orderBy("prefix")
    runs = prefixes.withColumn(
        "__new", F.coalesce((F.col("prefix") != F.lag("prefix").over(w) + 1).cast("int"), F.lit(1))
    ).withColumn("__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = runs.groupBy(probe_id, "__run").agg(F.min("prefix").alias("__lo"), F.max("prefix").alias("__hi"))
    lo = zo.range_bound(F.col("__lo"), bits)
    hi = zo.range_bound(F.col("__hi") + 1, bits)
    top = F.lit(Decimal(2**64)).cast("decimal(21,0)")
    return spans.select(
        probe_id,
        (F.col("__run") - 1).cast("int").alias("range_no"),
        F.when(lo != 0, lo).cast("decimal(20,0)").alias("lo"),
        F.when(hi != top, hi).cast("decimal(20,0)").alias("hi"),
    )


def proximity_pairs(probes: DataFrame, probe_id: str, probe_key: str, points: DataFrame, point_id: str, point_key: str, bits: int) -> DataFrame:
    """(probe_id, point_id) where the point's key lies in the probe's 3x3 block ranges.

    An equi-join on the ``bits``-bit prefix: both sides shuffle on the prefix, or
    adaptive execution broadcasts the probe side when its measured size is small.
    A prefix holding very many points is split by adaptive skew-join handling.
    """
    blocks = block_prefixes(probes, probe_id, probe_key, bits)
    located = points.select(point_id, zo.key_prefix(F.col(point_key), bits).alias("prefix"))
    return blocks.join(located, "prefix").select(probe_id, point_id).distinct()


def zorder_layout(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Range-partition rows by a sortable key and sort each partition by it.

    Written as Parquet, each file then covers one key interval, so min/max
    statistics let key-range filters skip files and row groups. The boundaries
    come from a sample of the keys, so a dense region (an airport cell) is split
    over several partitions rather than landing in one. The partition count
    defaults to the session's shuffle partitions, which a cluster sizes to its
    data.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, key).sortWithinPartitions(key)
