"""Structured Streaming jobs over arriving trip rows and GPS fixes.

Every job keeps its progress in a checkpoint folder; stopping and restarting
with the same checkpoint resumes without losing or repeating rows. Sinks are
exactly-once: the Parquet file sink commits through its own log, and
``foreachBatch`` sinks write into folders named by the batch id with overwrite,
so a batch replayed after a failure replaces its own output.

Each job function takes explicit source, output and checkpoint paths and runs
until the input available now is consumed (``availableNow``); on a live feed
the same plan runs with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandgrid.functions import geohash as gh
from demandgrid.functions import timeframes as tfm
from demandgrid.functions import zorder as zo
from demandgrid.operators.endpoints import valid_ends
from demandgrid.operators.validation import pickup_is_valid, with_status
from demandgrid.plans.fixes import FIX_COLUMNS, first_received
from demandgrid.session import new_run_folder, path_exists
from demandgrid.sources import feeds
from demandgrid.streaming.sources import batch_folder, run_to_end, stream_parquet

PRECISION = 6


def _start(writer, checkpoint: str, trigger_once: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# -- cell-hour tables kept in versions of 30 days ---------------------------------------------------


# Shorter periods rewrite less per batch, but leave one small file per period when rows are spread widely.
PERIOD_HOURS = 30 * 24
WINDOW_SCHEMA = "h long, cell_code long, pickups long, period int, version long"
UPSERT_SCHEMA = "h long, cell_code long, pickups long, dropoffs long, period int, version long"


def newest_periods(spark: SparkSession, target: str, schema: str, periods: list[int] | None = None, before: int | None = None) -> DataFrame:
    """The newest version of every period of a table, or of the given ones from before a version."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    versions = spark.read.schema(schema).parquet(target)
    if periods is not None:
        versions = versions.where(F.col("period").isin(periods))
    if before is not None:
        versions = versions.where(F.col("version") < before)
    # One row per period; both columns are folder names, so no data is read for them.
    newest = versions.groupBy("period").agg(F.max("version").alias("version")).collect()
    if not newest:
        return spark.createDataFrame([], schema)
    folders = [f"{target.rstrip('/')}/period={row.period}/version={row.version}" for row in newest]
    return spark.read.schema(schema).option("basePath", target).parquet(*folders)


def merge_periods(target: str, delta: DataFrame, version: int, *merged: Column) -> None:
    """Merge rows per (``h``, ``cell_code``) into a table, writing a new version of the periods they touch.

    Each new version starts from the newest earlier one of its period and replaces itself when it is
    written again, so a replayed batch counts once. Other periods are neither read nor written. Older
    versions stay until a retention job of the table's owner removes them.
    """
    spark = delta.sparkSession
    delta = delta.withColumn("period", F.floor(F.col("h") / PERIOD_HOURS).cast("int")).withColumn("version", F.lit(version).cast("long"))
    changes = new_run_folder(spark, "merged-rows")
    delta.write.parquet(changes)
    delta = spark.read.schema(delta.schema).parquet(changes)
    periods = [row.period for row in delta.select("period").distinct().collect()]
    if not periods:
        return
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in delta.schema)
    earlier = newest_periods(spark, target, schema, periods, before=version)
    table = earlier.unionByName(delta).groupBy("period", "h", "cell_code").agg(*merged).withColumn("version", F.lit(version).cast("long"))
    writer = table.hint("rebalance", "period").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("period", "version").parquet(target)


# -- hourly pickups, late rows update their hour -----------------------------------------------


def pickup_windows(trips: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Streaming count of valid pickups per (clock hour, cell), no watermark: no row is too late."""
    p = trips.where(pickup_is_valid())
    p = gh.add_cell(p, "pickup_lat", "pickup_lon", precision, "cell_code")
    return p.groupBy(tfm.epoch_hours("pickup_ts").alias("h"), "cell_code").agg(F.count(F.lit(1)).alias("pickups"))


def streaming_pickup_counts_job(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, layout: feeds.Layout = feeds.YELLOW_2015, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain hourly pickups per cell; every batch publishes what it changed.

    The state holds one running count per (hour, cell). Update mode emits the new total of each
    changed window. Totals only grow, so the larger of two is the newer one.
    """
    trips = feeds.harmonise(stream_parquet(spark, source, max_files_per_trigger), layout)

    def publish(batch: DataFrame, batch_id: int) -> None:
        merge_periods(out_dir, batch, batch_id, F.max("pickups").alias("pickups"))

    run_to_end(_start(pickup_windows(trips).writeStream.outputMode("update").foreachBatch(publish), checkpoint))
    return current_pickup_windows(spark, out_dir)


def current_pickup_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published table: every (window, cell) with its latest count."""
    return newest_periods(spark, out_dir, WINDOW_SCHEMA).select(
        tfm.hour_start("h").alias("window_start"), gh.code_text("cell_code", PRECISION).alias("cell"), "pickups"
    )


# -- upsert of cell-hour pickups and drop-offs ---------------------------------------------------------


def current_counts(spark: SparkSession, target: str) -> DataFrame:
    """The upserted cell-hour table as it stands, rendered."""
    return newest_periods(spark, target, UPSERT_SCHEMA).select(
        tfm.hour_start("h").alias("hour_start"),
        gh.code_text("cell_code", PRECISION).alias("cell"),
        "pickups",
        "dropoffs",
    )


def streaming_demand_upsert_job(
    spark: SparkSession, source: str, target: str, checkpoint: str, layout: feeds.Layout = feeds.YELLOW_2015, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge each arriving batch of trips into a cell-hour table of pickups and drop-offs."""
    trips = feeds.harmonise(stream_parquet(spark, source, max_files_per_trigger), layout)

    def merge(batch: DataFrame, batch_id: int) -> None:
        ends = gh.add_cell(valid_ends(batch, keep=()), "lat", "lon", PRECISION, "cell_code")
        delta = ends.groupBy(tfm.epoch_hours("ts").alias("h"), "cell_code").agg(
            F.count_if(F.col("side") == "pickup").alias("pickups"),
            F.count_if(F.col("side") == "dropoff").alias("dropoffs"),
        )
        merge_periods(target, delta, batch_id, *[F.sum(c).alias(c) for c in ("pickups", "dropoffs")])

    run_to_end(_start(trips.writeStream.foreachBatch(merge), checkpoint))
    return current_counts(spark, target)


# -- fix deduplication -------------------------------------------------------------------------------


FIX_SCHEMA = T.StructType(
    [
        T.StructField("fix_id", T.LongType()),
        T.StructField("vehicle_code", T.StringType()),
        T.StructField("fixed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("zkey", T.LongType()),
    ]
)


def new_fixes(fixes: DataFrame) -> DataFrame:
    """Streaming: the fixes that a batch brings for the first time, or in a copy received earlier than any before.

    The state holds a fix's first copy received, the time of the batch that brought it and that of the
    latest batch that brought any copy. All rows of a batch carry the batch's own time, also when it is
    replayed, so the two are equal only in the batch whose copy is passed on.
    """
    known = fixes.withColumn("brought", F.current_timestamp()).groupBy("fix_id").agg(
        F.min_by(F.struct(*FIX_COLUMNS), "received_at").alias("first"),
        F.min_by("brought", "received_at").alias("since"),
        F.max("brought").alias("latest"),
    )
    return known.where(F.col("since") == F.col("latest")).select("first.*")


def passed_fixes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fixes passed on so far, each as its first copy received."""
    return first_received(spark.read.schema(FIX_SCHEMA).parquet(f"{out_dir}/passed"))


def streaming_fix_dedup_job(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pass on the first copy received of each fix; other copies are dropped, never for lateness.

    A copy that arrives late but was received earlier than the one passed on takes its place: it is
    passed on too, and ``passed_fixes`` reads the earlier one. A batch looks up its own fixes in keyed
    state and reads nothing of what was passed on before. Output goes to one folder per batch, rewritten
    on replay.
    """
    fixes = stream_parquet(spark, source, max_files_per_trigger).select(*FIX_COLUMNS)

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(f"{out_dir}/passed", batch_id))

    run_to_end(_start(new_fixes(fixes).writeStream.outputMode("update").foreachBatch(pass_on), checkpoint))
    return passed_fixes(spark, out_dir)


# -- fixes per cell in event-time windows ----------------------------------------------------------


def fix_cell_windows(fixes: DataFrame, precision: int = PRECISION, window: str = "15 minutes", watermark: str = "2 hours") -> DataFrame:
    """Fixes per cell in tumbling event-time windows, final once the watermark passes.

    Event time is the wall-clock ``fixed_at`` read as UTC. Re-sent copies share
    fix_id and fixed_at, so deduplicating within the watermark drops them with
    bounded state.
    """
    timed = fixes.where(F.col("zkey").isNotNull()).withColumn("event_time", tfm.as_instant("fixed_at"))
    timed = timed.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["fix_id"])
    located = zo.add_corner(timed.select("event_time", "zkey"), "zkey")
    located = gh.add_cell(located.select("event_time", "lat", "lon"), "lat", "lon", precision, "cell_code")
    counts = located.groupBy(F.window("event_time", window).alias("w"), "cell_code").agg(
        F.count(F.lit(1)).alias("fixes")
    )
    return counts.select(
        tfm.wall_clock("w.start").alias("window_start"),
        tfm.wall_clock("w.end").alias("window_end"),
        gh.code_text("cell_code", precision).alias("cell"),
        "fixes",
    )


def streaming_fix_cell_counts_job(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each closed 15-minute window's fix counts per cell to a Parquet table."""
    fixes = stream_parquet(spark, source, max_files_per_trigger).select(*FIX_COLUMNS)
    writer = fix_cell_windows(fixes).writeStream.outputMode("append").format("parquet").option("path", out_dir)
    run_to_end(_start(writer, checkpoint))
    return spark.read.parquet(out_dir)


# -- validation with quarantine ------------------------------------------------------------------------------


def streaming_trip_validation_job(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, layout: feeds.Layout = feeds.GREEN, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Validate arriving trips; valid rows go to ``status=valid``, rejects with reason to ``status=rejected``.

    Each batch replaces its own partition of either table, so a replayed batch counts once and both
    folders can be read on their own.
    """
    trips = feeds.harmonise(stream_parquet(spark, source, max_files_per_trigger), layout)

    def publish(batch: DataFrame, batch_id: int) -> None:
        tagged = with_status(batch).withColumn("batch", F.lit(batch_id).cast("long"))
        writer = tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("status", "batch").parquet(out_dir)

    run_to_end(_start(trips.writeStream.foreachBatch(publish), checkpoint))
    out = spark.read.parquet(out_dir)
    return out.select("file_month", *feeds.CANONICAL_FIELDS, "reason")
