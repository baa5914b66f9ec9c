"""Dispatch zones of trips: both ends of every trip tagged with its most specific zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgrid.functions import geohash as gh
from demandgrid.operators.validation import SERVICE_AREA, Box
from demandgrid.session import stored_table
from demandgrid.sources import feeds
from demandgrid.sources.tables import read_table


def unless(fault: Column, message: Column, value: Column) -> Column:
    """``value``, or an error that ends the job where ``fault`` holds."""
    return F.when(fault, F.raise_error(message)).otherwise(value)


def zone_of_cell(zones: DataFrame, strict: bool = False) -> DataFrame:
    """(length, prefix, zone_id): one zone per cell, the latest updated one, then the smallest id.

    Zones whose geohash cannot be decoded are left out; a strict run fails on them.
    """
    if strict:
        problem = gh.text_problem("geohash")
        message = F.concat(F.lit("zone "), F.col("zone_id").cast("string"), F.lit(" has no decodable geohash: "), problem)
        zones = zones.withColumn("geohash", unless(problem.isNotNull(), message, F.col("geohash")))
    cells = zones.select(F.char_length("geohash").alias("length"), gh.text_code("geohash").alias("prefix"), "zone_id", "updated_at")
    first = Window.partitionBy("length", "prefix").orderBy(F.desc_nulls_last("updated_at"), "zone_id")
    ranked = cells.where(F.col("prefix").isNotNull()).withColumn("rank", F.row_number().over(first))
    return ranked.where("rank = 1").select("length", "prefix", "zone_id")


def tag_trips(trips: DataFrame, zones: DataFrame, box: Box = SERVICE_AREA, strict: bool = False) -> DataFrame:
    """Add ``pickup_zone`` and ``dropoff_zone``: the zone with the longest geohash that each end's geohash starts with.

    An end without a point in the box has no zone, nor has one outside all zones. Every trip stays, once.
    Each end looks for a zone of every length that zones have, at most twelve. As the zones are stored
    first, Spark knows their size: small ones go to every task and the trips are never shuffled. A strict
    run fails on a zone whose geohash cannot be decoded and on a latitude outside [-90, 90).
    """
    known = stored_table(zone_of_cell(zones, strict), "zones-by-cell")
    lengths = sorted((row.length for row in known.select("length").distinct().collect()), reverse=True)
    longest = gh.MAX_PRECISION
    kept = trips.columns
    for end in ("pickup", "dropoff"):
        lat = F.col(f"{end}_lat")
        if strict:
            message = F.concat(F.lit(f"{end} latitude out of range: "), lat.cast("string"))
            trips = trips.withColumn(f"{end}_lat", unless(F.isnan(lat) | (lat < -90) | (lat >= 90), message, lat))
        trips = gh.add_cell(trips, f"{end}_lat", f"{end}_lon", longest, "__cell")
        trips = trips.withColumn("__cell", F.when(box.contains(f"{end}_lat", f"{end}_lon"), F.col("__cell")))
        for n in lengths:
            zone = known.where(F.col("length") == n).select(F.col("prefix").alias("__prefix"), F.col("zone_id").alias(f"__zone_{n}"))
            trips = trips.join(zone, gh.parent_code("__cell", longest, n) == F.col("__prefix"), "left").drop("__prefix")
        found = F.coalesce(F.lit(None).cast("long"), *[F.col(f"__zone_{n}") for n in lengths])
        kept = [*kept, f"{end}_zone"]
        trips = trips.withColumn(f"{end}_zone", found).select(*kept)
    return trips


def trip_zone_tagging(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every trip of all feeds with the most specific dispatch zone of both its ends."""
    tagged = tag_trips(feeds.all_feeds(spark, tables_dir), read_table(spark, tables_dir, "zone_cells"), strict=strict)
    return tagged.select("layout", "file_month", "pickup_ts", "dropoff_ts", "pickup_zone", "dropoff_zone")
