"""Demand-table jobs: single feed, monthly two-feed runs, all feeds, and variants.

Each ``*_job`` function takes explicit input and output paths. The functions
taking ``(spark, tables_dir)`` run a job over the standard tables of a table
folder, writing into a fresh run folder under the session's checkpoint folder,
and return the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandgrid.functions import geohash as gh
from demandgrid.functions import timeframes as tfm
from demandgrid.operators import demand as dm
from demandgrid.operators.endpoints import split_ends, valid_ends
from demandgrid.operators.validation import SERVICE_AREA, Box, valid_trips
from demandgrid.session import new_run_folder
from demandgrid.sources import feeds
from demandgrid.sources.tables import table_path

ENDPOINT = "endpoint"
TRIP = "trip"

DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("tf", T.LongType()),
        T.StructField("lat", T.FloatType()),
        T.StructField("lon", T.FloatType()),
        T.StructField("d_cnt", T.LongType()),
        T.StructField("p_cnt", T.IntegerType()),
    ]
)
MONTHLY_DEMAND_SCHEMA = T.StructType([T.StructField("file_month", T.StringType())] + DEMAND_SCHEMA.fields)
HOURLY_DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("cell", T.StringType()),
        T.StructField("lat", T.FloatType()),
        T.StructField("lon", T.FloatType()),
        T.StructField("d_cnt", T.LongType()),
        T.StructField("p_cnt", T.IntegerType()),
    ]
)


def trip_ends(trips: DataFrame, validity: str, box: Box = SERVICE_AREA, keep=("layout", "file_month")) -> DataFrame:
    """Valid ends under a validity mode: each end alone, or whole trips only."""
    if validity == ENDPOINT:
        return valid_ends(trips, box, keep)
    if validity == TRIP:
        return split_ends(valid_trips(trips, box), keep)
    raise ValueError(f"validity must be {ENDPOINT!r} or {TRIP!r}, got {validity!r}")


def feed_demand(
    trips: DataFrame,
    validity: str = ENDPOINT,
    keys=(),
    box: Box = SERVICE_AREA,
    precision: int = 6,
    frame_modulus: int | None = tfm.FRAME_HOURS,
    lookback: int | None = None,
    lookahead: int = 2,
    measure: str = dm.HOURS,
    keep_unmatched: bool = False,
) -> DataFrame:
    """The published demand table (keys, tf, lat, lon, d_cnt, p_cnt) of canonical trips."""
    ends = trip_ends(trips, validity, box, keep=keys)
    table = dm.demand_table(ends, keys, precision, frame_modulus, lookback, lookahead, measure, keep_unmatched)
    return dm.published(table, keys, precision)


def write_single_csv(df: DataFrame, out_dir: str, order) -> None:
    """Write ``df`` as one CSV file with header into a new folder, sorted by ``order``.

    Fails if the folder exists. The single file is a requirement of the consumers
    of this output; the table it holds is aggregated to cell-hours, so its size is
    bounded by cells times hours rather than by the trips behind it.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .option("header", True)
        .csv(out_dir)
    )


def read_demand_csv(spark: SparkSession, path: str, schema: T.StructType = DEMAND_SCHEMA) -> DataFrame:
    """Read demand CSV output with its declared schema (never inferred)."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


# -- single feed ------------------------------------------------------------------------


def feed_demand_job(
    spark: SparkSession,
    source,
    out_dir: str,
    layout: feeds.Layout = feeds.GREEN,
    fmt: str = "parquet",
    **options,
) -> DataFrame:
    """Demand table of one feed (file, glob or list), each end judged alone, as one CSV file."""
    trips = feeds.read_feed(spark, source, layout, fmt)
    table = feed_demand(trips, **options)
    write_single_csv(table, out_dir, [F.desc("tf"), "lat", "lon"])
    return read_demand_csv(spark, out_dir)


def green_feed_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand of the whole green feed, each trip end validated on its own, written as one CSV."""
    out = new_run_folder(spark, "green-demand")
    return feed_demand_job(spark, table_path(tables_dir, feeds.GREEN.table), out)


def _green(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.read_feed_table(spark, tables_dir, feeds.GREEN)


def green_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand table of the whole green feed, each trip end validated on its own."""
    return feed_demand(_green(spark, tables_dir))


def green_demand_absolute_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green-feed demand with frames as hours since 1970, without the yearly wrap."""
    return feed_demand(_green(spark, tables_dir), frame_modulus=None)


def green_demand_no_lookahead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green-feed demand whose drop-off measure looks only at the trailing 24 frames."""
    return feed_demand(_green(spark, tables_dir), lookback=23, lookahead=0)


def green_demand_trip_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green-feed demand whose measure counts drop-offs rather than hours with one."""
    return feed_demand(_green(spark, tables_dir), measure=dm.TRIPS)


def green_demand_keep_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green-feed demand keeping pickup cell-hours without drop-off activity (d_cnt = 0)."""
    return feed_demand(_green(spark, tables_dir), keep_unmatched=True)


def green_demand_by_run_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green-feed demand per monthly file, beside the measure over all files, to compare monthly and one-run tables.

    ``d_cnt`` counts drop-off hours of the same file, ``d_cnt_one_run`` those of all files. All
    windows share one shuffle by cell; a cell has at most one row per file and hour.
    """
    ends = trip_ends(_green(spark, tables_dir), ENDPOINT, keep=("file_month",))
    activity = dm.cell_hour_activity(ends, ["file_month"]).repartition("cell_code")
    # An hour with drop-offs in several files counts once: in its busiest file.
    busiest = Window.partitionBy("cell_code", "tf").orderBy(F.desc("dropoffs"), "file_month")
    once = activity.withColumn("counts", (F.row_number().over(busiest) == 1) & (F.col("dropoffs") > 0))
    upto = Window.partitionBy("cell_code").orderBy("tf").rangeBetween(Window.unboundedPreceding, 2)
    once = once.withColumn("d_cnt_one_run", F.count_if("counts").over(upto))
    measured = dm.with_dropoff_measure(once, ["file_month"]).where("pickups > 0 and d_cnt_one_run > 0")
    return dm.with_centre(measured).select(
        "file_month", "tf", "lat", "lon", "d_cnt", "d_cnt_one_run", F.col("pickups").cast("int").alias("p_cnt")
    )


def latest_frames(demand: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` latest-frame rows in a total order (tf desc, lat, lon), ranked from 1."""
    return (
        demand.orderBy(F.desc("tf"), "lat", "lon")
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("tf"), "lat", "lon")).cast("int"))
        .select("rank", "tf", "lat", "lon", "d_cnt", "p_cnt")
    )


def green_latest_frames_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview of the 30 latest-frame rows of the green-feed demand table."""
    return latest_frames(feed_demand(_green(spark, tables_dir)), 30)


# -- all feeds, absolute hours ------------------------------------------------------------


def hourly_demand(trips: DataFrame, box: Box = SERVICE_AREA, precision: int = 6, **options) -> DataFrame:
    """Whole-trip demand per clock hour and cell: hour_start, cell, lat, lon, d_cnt, p_cnt."""
    ends = trip_ends(trips, TRIP, box, keep=())
    table = dm.demand_table(ends, (), precision, frame_modulus=None, **options)
    table = dm.with_centre(table, precision)
    return table.select(
        tfm.hour_start("tf").alias("hour_start"),
        gh.code_text("cell_code", precision).alias("cell"),
        "lat",
        "lon",
        "d_cnt",
        "p_cnt",
    )


def all_feeds_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One demand table over all three feeds and both years, per absolute clock hour."""
    return hourly_demand(feeds.all_feeds(spark, tables_dir))


def demand_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the all-feeds demand table as CSV with header and read it back with its schema."""
    out = new_run_folder(spark, "all-feeds-demand-csv")
    all_feeds_demand(spark, tables_dir).write.mode("errorifexists").option("header", True).csv(out)
    return read_demand_csv(spark, out, HOURLY_DEMAND_SCHEMA)
