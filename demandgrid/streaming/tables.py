"""Streaming jobs run over the tables of a table folder, each in a fresh run folder.

The source table is streamed as it is now; output tables and checkpoints live
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandgrid.session import new_run_folder
from demandgrid.sources import feeds
from demandgrid.sources.tables import table_path
from demandgrid.streaming import jobs


def _run(spark: SparkSession, label: str) -> tuple[str, str]:
    run = new_run_folder(spark, label)
    return f"{run}/out", f"{run}/checkpoint"


def streaming_pickup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly pickups per cell kept up to date as yellow 2015 trips arrive."""
    out, ck = _run(spark, "stream-pickup-counts")
    return jobs.streaming_pickup_counts_job(spark, table_path(tables_dir, feeds.YELLOW_2015.table), out, ck)


def streaming_demand_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving yellow 2015 trips merged into a cell-hour table of pickups and drop-offs."""
    out, ck = _run(spark, "stream-demand-upsert")
    return jobs.streaming_demand_upsert_job(spark, table_path(tables_dir, feeds.YELLOW_2015.table), out, ck)


def streaming_fix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The GPS fix stream with only the first copy received of each fix passed on."""
    out, ck = _run(spark, "stream-fix-dedup")
    return jobs.streaming_fix_dedup_job(spark, table_path(tables_dir, "gps_fixes"), out, ck)


def streaming_fix_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes per cell in 15-minute event-time windows with a two-hour watermark."""
    out, ck = _run(spark, "stream-fix-cells")
    return jobs.streaming_fix_cell_counts_job(spark, table_path(tables_dir, "gps_fixes"), out, ck)


def streaming_trip_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips validated as they arrive, routed to trips and quarantine tables."""
    out, ck = _run(spark, "stream-trip-validation")
    return jobs.streaming_trip_validation_job(spark, table_path(tables_dir, feeds.GREEN.table), out, ck)
