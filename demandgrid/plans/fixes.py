"""GPS fix jobs: deduplication, coordinate restore, lateness, supply against demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions import geohash as gh
from demandgrid.functions import timeframes as tfm
from demandgrid.functions import zorder as zo
from demandgrid.operators.endpoints import valid_pickups
from demandgrid.sources import feeds
from demandgrid.sources.tables import read_table

FIX_COLUMNS = ("fix_id", "vehicle_code", "fixed_at", "received_at", "zkey")


def first_received(fixes: DataFrame) -> DataFrame:
    """One row per fix_id: the copy with the earliest received_at, columns unchanged.

    ``min_by`` aggregates partially on the map side, so a fix re-sent many times
    costs one row per task before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in FIX_COLUMNS])
    first = fixes.groupBy("fix_id").agg(F.min_by(row, F.col("received_at")).alias("r"))
    return first.select(*[F.col(f"r.{c}").alias(c) for c in FIX_COLUMNS])


def fix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPS fixes without re-sent copies, keeping the first copy received."""
    return first_received(read_table(spark, tables_dir, "gps_fixes"))


def restored_fixes(fixes: DataFrame) -> DataFrame:
    """(fix_id, lat, lon): the south-west corner of each keyed fix's cell, one row per fix."""
    keyed = fixes.where(F.col("zkey").isNotNull()).groupBy("fix_id").agg(F.min("zkey").alias("zkey"))
    return zo.add_corner(keyed, "zkey").select("fix_id", "lat", "lon")


def fix_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of GPS fixes restored from their Z-order keys."""
    return restored_fixes(read_table(spark, tables_dir, "gps_fixes"))


def late_fix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fix date: fixes, those over an hour and over a day late, and the largest delay."""
    fixes = first_received(read_table(spark, tables_dir, "gps_fixes"))
    delay = F.timestamp_diff("SECOND", "fixed_at", "received_at")
    fixes = fixes.select(F.to_date("fixed_at").alias("fix_date"), delay.alias("delay"))
    return fixes.groupBy("fix_date").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count_if(F.col("delay") > 3600).alias("late_1h"),
        F.count_if(F.col("delay") > 86400).alias("late_1d"),
        F.max("delay").cast("long").alias("max_delay"),
    )


def supply_demand_hourly(spark: SparkSession, tables_dir: str, precision: int = 6) -> DataFrame:
    """Per clock hour and cell: distinct vehicles seen in GPS fixes and valid pickups.

    Both sides are aggregated to (hour, cell) and then stacked and summed, which
    gives the full outer combination without an outer join. A fix counts by its first copy that
    has a position.
    """
    fixes = first_received(read_table(spark, tables_dir, "gps_fixes").where(F.col("zkey").isNotNull()))
    fixes = zo.add_corner(fixes, "zkey").select(tfm.epoch_hours("fixed_at").alias("h"), "vehicle_code", "lat", "lon")
    fixes = gh.add_cell(fixes, "lat", "lon", precision, "cell_code")
    supply = fixes.groupBy("h", "cell_code").agg(F.count_distinct("vehicle_code").alias("vehicles"))
    p = gh.add_cell(valid_pickups(feeds.all_feeds(spark, tables_dir)), "lat", "lon", precision, "cell_code")
    demand = p.groupBy(tfm.epoch_hours("ts").alias("h"), "cell_code").agg(F.count(F.lit(1)).alias("pickups"))
    stacked = supply.withColumn("pickups", F.lit(0).cast("long")).unionByName(
        demand.withColumn("vehicles", F.lit(0).cast("long"))
    )
    both = stacked.groupBy("h", "cell_code").agg(F.sum("vehicles").alias("vehicles"), F.sum("pickups").alias("pickups"))
    return both.select(
        tfm.hour_start("h").alias("hour_start"),
        gh.code_text("cell_code", precision).alias("cell"),
        F.col("vehicles").cast("long"),
        F.col("pickups").cast("long"),
    )
