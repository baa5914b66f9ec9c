"""Venue and dispatch-zone jobs: normalisation, cells, geometry, adjacency, proximity.

Venues are points of interest used as search probes; zones are geohash strings
of any length. Both are small reference tables next to large fact tables
(trips, GPS fixes): the jobs aggregate the fact side first and join the
aggregates, so a hot cell is one row by the time it meets the reference side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions import geohash as gh
from demandgrid.functions import zorder as zo
from demandgrid.operators import cells, keys
from demandgrid.operators.endpoints import valid_pickups
from demandgrid.operators.validation import valid_trips
from demandgrid.session import folder_bytes, new_run_folder
from demandgrid.sources import feeds
from demandgrid.sources.tables import read_table

# -- venues ------------------------------------------------------------------------------


FILE_BYTES = 128 << 20  # of a range-clustered file


def normalise_points(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``norm_lat``, ``norm_lon`` and ``is_valid``.

    Valid: both finite and -90 <= lat < 90. Longitude wraps into [-180, 180).
    Invalid points get null coordinates.
    """
    la, lo = F.col(lat), F.col(lon)
    finite = (
        la.isNotNull()
        & lo.isNotNull()
        & ~F.isnan(la)
        & ~F.isnan(lo)
        & (F.abs(la) != F.lit(float("inf")))
        & (F.abs(lo) != F.lit(float("inf")))
    )
    valid = F.coalesce(finite & (la >= -90.0) & (la < 90.0), F.lit(False))
    wrapped = F.when((lo >= -180.0) & (lo < 180.0), lo).otherwise(F.pmod(lo + F.lit(180.0), F.lit(360.0)) - F.lit(180.0))
    return df.withColumns(
        {"norm_lat": F.when(valid, la), "norm_lon": F.when(valid, wrapped), "is_valid": valid}
    )


def normalise_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue coordinates checked and normalised; bad points become null."""
    v = normalise_points(read_table(spark, tables_dir, "venues"))
    return v.select("venue_id", "norm_lat", "norm_lon", "is_valid")


def valid_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalise_venues(spark, tables_dir).where("is_valid").select("venue_id", "norm_lat", "norm_lon")


def venue_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid venue's 12-character geohash cell and 6-character parent."""
    v = gh.add_cell(valid_venues(spark, tables_dir), "norm_lat", "norm_lon", 12, "c12")
    return v.select(
        "venue_id",
        gh.code_text("c12", 12).alias("cell12"),
        gh.code_text(gh.parent_code("c12", 12, 6), 6).alias("cell6"),
    )


def venue_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zo.add_key(valid_venues(spark, tables_dir), "norm_lat", "norm_lon", "key")


def venue_key_ranges(spark: SparkSession, tables_dir: str, bits: int = 50) -> DataFrame:
    """Merged Z-order key ranges covering each valid venue's 3x3 block at ``bits`` bits."""
    prefixes = keys.block_prefixes(venue_keys(spark, tables_dir), "venue_id", "key", bits)
    return keys.merged_ranges(prefixes, "venue_id", bits)


def gps_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gps_fixes")


def venue_nearby_fixes(spark: SparkSession, tables_dir: str, bits: int = 36) -> DataFrame:
    """GPS fixes whose keys fall in each venue's 3x3 block of ``bits``-bit cells."""
    fixes = gps_fixes(spark, tables_dir).where(F.col("zkey").isNotNull())
    return keys.proximity_pairs(venue_keys(spark, tables_dir), "venue_id", "key", fixes, "fix_id", "zkey", bits)


def pickup_cell_totals(spark: SparkSession, tables_dir: str, precision: int = 6) -> DataFrame:
    p = gh.add_cell(valid_pickups(feeds.all_feeds(spark, tables_dir)), "lat", "lon", precision, "cell_code")
    return p.groupBy("cell_code").agg(F.count(F.lit(1)).alias("pickups"))


def venue_area_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups in each valid venue's 6-character cell and its neighbours (0 when none)."""
    v = gh.add_cell(valid_venues(spark, tables_dir), "norm_lat", "norm_lon", 6, "cell_code")
    blocks = v.select("venue_id", F.col("cell_code").alias("__own"), F.inline(cells.block_offsets()))
    blocks = blocks.select("venue_id", gh.neighbour_code("__own", 6, F.col("dy"), F.col("dx")).alias("cell_code"))
    blocks = blocks.where(F.col("cell_code").isNotNull()).distinct()
    near = blocks.join(pickup_cell_totals(spark, tables_dir), "cell_code").groupBy("venue_id").agg(
        F.sum("pickups").alias("pickups")
    )
    return v.select("venue_id").join(near, "venue_id", "left").select(
        "venue_id", F.coalesce("pickups", F.lit(0)).cast("long").alias("pickups")
    )


# -- zones -------------------------------------------------------------------------------


def zone_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zone_cells")


def zone_cell_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's geohash decoded to centre, half-height and half-width (nulls if invalid)."""
    z = gh.add_text_cell(zone_cells(spark, tables_dir), "geohash", "c")
    rows = F.pow(F.lit(2.0), F.col("c_ny"))
    cols = F.pow(F.lit(2.0), F.col("c_nx"))
    b = gh.cell_bounds("c_y", "c_x", "c_ny", "c_nx")
    lat_err = F.lit(90.0) / rows
    lon_err = F.lit(180.0) / cols
    return z.select(
        "zone_id",
        (b["s"] + lat_err).alias("lat"),
        (b["w"] + lon_err).alias("lon"),
        lat_err.alias("lat_err"),
        lon_err.alias("lon_err"),
    )


def distinct_valid_zone_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    z = zone_cells(spark, tables_dir)
    return z.where(gh.is_valid_text("geohash")).select(F.col("geohash").alias("cell")).distinct()


def zone_cell_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box of every distinct valid zone geohash."""
    z = gh.add_text_cell(distinct_valid_zone_cells(spark, tables_dir), "cell", "c")
    b = gh.cell_bounds("c_y", "c_x", "c_ny", "c_nx")
    return z.select("cell", *[b[k].alias(k) for k in ("s", "w", "n", "e")])


def zone_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight same-size neighbours of each distinct valid zone geohash, in fixed order."""
    return cells.text_neighbours(distinct_valid_zone_cells(spark, tables_dir), "cell")


def zone_problems(zones: DataFrame) -> DataFrame:
    return zones.select("zone_id", "geohash", gh.text_problem("geohash").alias("problem"))


def zone_cells_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone with the problem that keeps its geohash from decoding (null if none).

    The rejected zones are also written to a quarantine table.
    """
    checked = zone_problems(zone_cells(spark, tables_dir))
    out = new_run_folder(spark, "zone-quarantine")
    checked.where(F.col("problem").isNotNull()).write.mode("errorifexists").parquet(out)
    return checked


def zone_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pickups per zone: every pickup whose geohash starts with the zone's.

    Each pickup is offered to the prefix lengths that zones have (at most 12) and
    meets the distinct zone cells before anything is counted, so only pickups inside
    a zone are aggregated. Zones that share a cell share its count.
    """
    zones = zone_cells(spark, tables_dir).where(gh.is_valid_text("geohash")).select(
        "zone_id", F.char_length("geohash").alias("len"), gh.text_code("geohash").alias("prefix")
    )
    lengths = sorted(r[0] for r in zones.select("len").distinct().collect())
    if not lengths:
        return spark.createDataFrame([], "zone_id bigint, pickup_date date, pickups bigint")
    longest = max(lengths)
    p = gh.add_cell(valid_pickups(feeds.all_feeds(spark, tables_dir)), "lat", "lon", longest, "cell_code")
    prefixes = [F.struct(F.lit(n).alias("len"), gh.parent_code("cell_code", longest, n).alias("prefix")) for n in lengths]
    offers = p.select(F.to_date("ts").alias("pickup_date"), F.inline(F.array(*prefixes)))
    inside = offers.join(zones.select("len", "prefix").distinct(), ["len", "prefix"])
    daily = inside.groupBy("len", "prefix", "pickup_date").agg(F.count(F.lit(1)).alias("pickups"))
    joined = daily.join(zones, ["len", "prefix"])
    return joined.select("zone_id", "pickup_date", "pickups")


# -- Z-order layout --------------------------------------------------------------------------


def trip_zorder_layout_job(trips: DataFrame, out_dir: str, partitions: int | None = None) -> DataFrame:
    """Valid trips with a sortable pickup key, written range-clustered and sorted by it.

    Range partitioning samples its input in a pass of its own before the shuffle;
    the keyed trips are written first so the feeds are scanned and parsed once. Their
    size sets the number of output files.
    """
    spark = trips.sparkSession
    keyed = zo.add_key(valid_trips(trips), "pickup_lat", "pickup_lon", "__key")
    keyed = keyed.withColumn("pickup_key", zo.sortable("__key")).drop("__key")
    unsorted = new_run_folder(spark, "keyed-trips")
    keyed.write.parquet(unsorted)
    files = partitions or math.ceil(folder_bytes(spark, unsorted) / FILE_BYTES) or 1
    rows = spark.read.schema(keyed.schema).parquet(unsorted)
    keys.zorder_layout(rows, "pickup_key", files).write.mode("errorifexists").parquet(out_dir)
    return trips.sparkSession.read.parquet(out_dir)


def trip_zorder_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid trips keyed by the Z-order of their pickup, stored clustered by the key."""
    return trip_zorder_layout_job(feeds.all_feeds(spark, tables_dir), new_run_folder(spark, "trips-by-pickup-key"))
