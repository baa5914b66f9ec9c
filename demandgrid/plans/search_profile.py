"""What a proximity search scans and finds at every key precision, to choose the precision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgrid.functions import geohash as gh
from demandgrid.functions import zorder as zo
from demandgrid.operators.cells import block_offsets
from demandgrid.plans.fixes import first_received
from demandgrid.plans.places import gps_fixes, venue_keys
from demandgrid.session import stored_table

KEY_BITS = 2 * zo.AXIS_BITS


def _shifted(name: str, value: Column, bits: Column) -> Column:
    return F.call_function(name, value, bits)


def all_blocks(probes: DataFrame, probe_id: str, key: str) -> DataFrame:
    """(probe_id, p, low): the cells of each probe's 3x3 block at every precision p, named by their lowest key."""
    # Stored, so that the key's own expression is not repeated for every bit step.
    indices = gh.add_deinterleaved(stored_table(probes.select(probe_id, key), "probe-keys"), key, zo.AXIS_BITS, zo.AXIS_BITS, "y", "x")
    each = indices.select(probe_id, "y", "x", F.explode(F.sequence(F.lit(1), F.lit(KEY_BITS))).alias("p"))
    ny = F.floor(F.col("p") / 2).cast("int")
    each = each.select("*", (zo.AXIS_BITS - ny).alias("cut_y"), (zo.AXIS_BITS - F.col("p") + ny).alias("cut_x"), F.inline(block_offsets()))
    # In whole axis units a neighbour is one cell's height or width away.
    moved_y = _shifted("shiftleft", _shifted("shiftright", F.col("y"), F.col("cut_y")) + F.col("dy"), F.col("cut_y"))
    moved_x = _shifted("shiftleft", _shifted("shiftright", F.col("x"), F.col("cut_x")) + F.col("dx"), F.col("cut_x"))
    moved = each.select(probe_id, "p", moved_y.alias("y"), F.pmod(moved_x, F.lit(2**zo.AXIS_BITS)).alias("x"))
    inside = moved.where((F.col("y") >= 0) & (F.col("y") <= zo.AXIS_MAX)).distinct()
    return inside.select(probe_id, "p", gh.interleave("y", "x", zo.AXIS_BITS, zo.AXIS_BITS).alias("low"))


def search_profile(probes: DataFrame, probe_id: str, probe_key: str, points: DataFrame, point_key: str) -> DataFrame:
    """Per precision from 1 to 64 bits: key_ranges, matches and venues_hit of a search around all probes.

    Points are counted per wanted cell, and a probe's matches are the sum over its cells, so no pair of
    probe and point is ever listed. The wanted cells grow with the probes only; Spark sends them to every
    task while they are small.
    """
    blocks = stored_table(all_blocks(probes, probe_id, probe_key), "search-blocks")
    outside = _shifted("shiftleft", F.lit(-1).cast("long"), KEY_BITS - F.col("p"))  # ones above the cell's own keys
    each = points.select(F.col(point_key).alias("key"), F.explode(F.sequence(F.lit(1), F.lit(KEY_BITS))).alias("p"))
    held = each.select("p", F.col("key").bitwiseAND(outside).alias("low")).join(blocks.select("p", "low").distinct(), ["p", "low"])
    totals = held.groupBy("p", "low").agg(F.count("*").alias("points"))
    hits = blocks.join(totals, ["p", "low"]).groupBy("p", probe_id).agg(F.sum("points").alias("matches"))

    first, last = zo.sortable("low"), zo.sortable(F.col("low").bitwiseOR(F.bitwise_not(outside)))
    spans = blocks.select(probe_id, "p", first.alias("first"), last.alias("last"))
    before = F.lag("last").over(Window.partitionBy(probe_id, "p").orderBy("first"))
    starts = spans.withColumn("before", before).where("before is null or before + 1 < first")
    every = probes.sparkSession.range(1, KEY_BITS + 1).select(F.col("id").cast("int").alias("p"))
    every = every.join(starts.groupBy("p").agg(F.count("*").alias("key_ranges")), "p", "left")
    every = every.join(hits.groupBy("p").agg(F.sum("matches").alias("matches"), F.count("*").alias("venues_hit")), "p", "left")
    return every.na.fill(0)


def search_precision_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What searches around all venues scan and find among the GPS fixes, for every key precision."""
    fixes = first_received(gps_fixes(spark, tables_dir).where("zkey is not null"))
    return search_profile(venue_keys(spark, tables_dir), "venue_id", "key", fixes, "zkey")
