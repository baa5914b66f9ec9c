"""Feed-level jobs: canonical trips, validation with quarantine, trip ends, quality, dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions import geohash as gh
from demandgrid.operators.endpoints import valid_ends
from demandgrid.operators.validation import SERVICE_AREA, Box, is_complete, with_status
from demandgrid.session import new_run_folder
from demandgrid.sources import feeds
from demandgrid.sources.tables import table_path

LAYOUTS = (feeds.GREEN, feeds.YELLOW_2014, feeds.YELLOW_2015)


def harmonise_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the canonical trips of all layouts as Parquet partitioned by layout and file_month."""
    trips = feeds.all_feeds(spark, tables_dir, LAYOUTS)
    clustered = trips.hint("rebalance", "layout", "file_month")
    clustered.write.mode("errorifexists").partitionBy("layout", "file_month").parquet(out_dir)
    return spark.read.schema(feeds.TRIP_SCHEMA).parquet(out_dir).select(*feeds.TRIP_COLUMNS)


def trip_feed_harmonise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three layouts as one canonical typed trip table, one row per raw row."""
    return harmonise_job(spark, tables_dir, new_run_folder(spark, "canonical-trips"))


def validation_job(trips: DataFrame, out_dir: str, box: Box = SERVICE_AREA) -> DataFrame:
    """Tag every trip and write it once, partitioned by status.

    ``{out_dir}/status=valid`` is the valid trips table and
    ``{out_dir}/status=rejected`` the quarantine, each rejected row with its reason.
    Writing one tagged table scans the feeds a single time.
    """
    with_status(trips, box).write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    return trips.sparkSession.read.parquet(out_dir)


def trip_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every canonical trip with status and first failing rule; valid and rejected tables written."""
    trips = feeds.all_feeds(spark, tables_dir, LAYOUTS)
    out = validation_job(trips, new_run_folder(spark, "trip-validation"))
    return out.select(*feeds.TRIP_COLUMNS, "status", "reason")


def valid_trip_ends(spark: SparkSession, tables_dir: str, precision: int = 6) -> DataFrame:
    """Every trip end that is valid on its own, with its geohash cell."""
    ends = valid_ends(feeds.all_feeds(spark, tables_dir, LAYOUTS))
    ends = gh.add_cell(ends, "lat", "lon", precision, "cell_code")
    return ends.select(
        "layout", "file_month", "side", "ts", "lat", "lon", gh.code_text("cell_code", precision).alias("cell")
    )


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows (nulls equal, text exact) with ``copies``, the raw rows each stands for."""
    return raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("copies"))


def deduplicated_feed(spark: SparkSession, path, layout: feeds.Layout, fmt: str = "parquet") -> DataFrame:
    """Canonical trips of one feed with exact repeats merged, harmonised after deduplication."""
    unique = distinct_rows(feeds.read_raw(spark, path, fmt))
    return feeds.harmonise(unique, layout, carry=[F.col("copies")])


def trip_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated trip rows removed per feed; copies = raw rows each trip stood for."""
    frames = [deduplicated_feed(spark, table_path(tables_dir, lay.table), lay) for lay in LAYOUTS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quality_counts(unique: DataFrame, box: Box = SERVICE_AREA) -> DataFrame:
    """Defect counts per (layout, file_month) from deduplicated canonical trips with ``copies``.

    Working on distinct rows weighted by their copies gives the repeat count and all
    other counts from one scan and one shuffle of each feed.
    """
    w = F.col("copies")

    def weighted(cond):
        return F.sum(F.when(cond, w).otherwise(F.lit(0))).cast("long")

    def at_origin(lat, lon):
        return (F.col(lat) == 0.0) & (F.col(lon) == 0.0)

    complete = is_complete()
    ends_inside = box.contains("pickup_lat", "pickup_lon") & box.contains("dropoff_lat", "dropoff_lon")
    both_times = F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull()
    late = F.col("pickup_ts").isNotNull() & (F.date_format("pickup_ts", "yyyy-MM") != F.col("file_month"))
    return unique.groupBy("layout", "file_month").agg(
        F.sum(w).cast("long").alias("n_rows"),
        weighted(~complete),
        weighted(F.coalesce(at_origin("pickup_lat", "pickup_lon"), F.lit(False)) | F.coalesce(at_origin("dropoff_lat", "dropoff_lon"), F.lit(False))),
        weighted(complete & ~ends_inside),
        weighted(both_times & (F.col("dropoff_ts") <= F.col("pickup_ts"))),
        weighted(F.coalesce(late, F.lit(False))),
        F.sum(w - F.lit(1)).cast("long").alias("n_repeats"),
    ).toDF("layout", "file_month", "n_rows", "n_missing", "n_zero", "n_out_of_box", "n_bad_time", "n_late", "n_repeats")


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and file month: raw rows and each kind of defect the demand jobs meet."""
    return quality_counts(trip_dedup(spark, tables_dir))
