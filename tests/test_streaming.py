"""Streaming jobs fed in several batches, stopped and restarted, end equal to the batch result."""

import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows, duckdb_result
from conftest import odd_tables, small_tables
from pyspark.sql import functions as F

from demandgrid.functions import geohash as gh
from demandgrid.functions import zorder as zo
from demandgrid.plans import reference_sql as sql
from demandgrid.streaming import jobs


def _split(table_file: str, folder: str, parts: int, order: str | None = None) -> list[str]:
    """Cut a Parquet table into ``parts`` files in row order (or ``order``); returns their paths."""
    table = pq.read_table(table_file)
    if order:
        table = table.sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def _feed_in_two_runs(scratch, table, run_job, order=None):
    """Deliver the first half of the files, run, deliver the rest, run again on the same checkpoint."""
    src = os.path.join(scratch, "incoming")
    staged = os.path.join(scratch, "staged")
    os.makedirs(src)
    os.makedirs(staged)
    parts = _split(os.path.join(odd_tables(), f"{table}.parquet"), staged, 4, order)
    for p in parts[:2]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    run_job(src)
    for p in parts[2:]:
        # late deliveries may carry a modification time far behind the files already read
        os.utime(p, (time.time() - 10 * 86400,) * 2)
        os.rename(p, os.path.join(src, os.path.basename(p)))
    return run_job(src)


def _forget_last_batch(checkpoint):
    """Take back the last batch's commit, as if the job had died right after writing its output."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_pickup_counts_survive_a_restart(spark, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    result = _feed_in_two_runs(
        scratch, "yellow_trips_2015", lambda src: jobs.streaming_pickup_counts_job(spark, src, out, ck, max_files_per_trigger=1)
    )
    assert_same_rows(result, duckdb_result(odd_tables(), sql.STREAMING_PICKUP_COUNTS), context="pickup windows")
    _forget_last_batch(ck)
    replayed = jobs.streaming_pickup_counts_job(spark, os.path.join(scratch, "incoming"), out, ck)
    assert_same_rows(replayed, duckdb_result(odd_tables(), sql.STREAMING_PICKUP_COUNTS), context="replayed windows")


def test_upsert_applies_each_batch_once(spark, scratch):
    out, ck = os.path.join(scratch, "target"), os.path.join(scratch, "ck")
    result = _feed_in_two_runs(
        scratch, "yellow_trips_2015", lambda src: jobs.streaming_demand_upsert_job(spark, src, out, ck, max_files_per_trigger=1)
    )
    assert_same_rows(result, duckdb_result(odd_tables(), sql.STREAMING_DEMAND_UPSERT), context="upsert")
    _forget_last_batch(ck)
    replayed = jobs.streaming_demand_upsert_job(spark, os.path.join(scratch, "incoming"), out, ck)
    assert_same_rows(replayed, duckdb_result(odd_tables(), sql.STREAMING_DEMAND_UPSERT), context="replayed upsert")


def test_merge_leaves_other_periods_alone(spark, scratch):
    out = os.path.join(scratch, "target")

    def merge(version, *rows):
        delta = spark.createDataFrame(list(rows), "h long, cell_code long, pickups long")
        jobs.merge_periods(out, delta, version, F.sum("pickups").alias("pickups"))

    merge(0, (5, 1, 2), (1000, 1, 7))
    merge(1, (6, 1, 1), (5, 1, 3))
    merge(1, (6, 1, 1), (5, 1, 3))
    table = jobs.newest_periods(spark, out, jobs.WINDOW_SCHEMA)
    assert sorted(map(tuple, table.collect())) == [(5, 1, 5, 0, 1), (6, 1, 1, 0, 1), (1000, 1, 7, 1, 0)]
    assert os.listdir(os.path.join(out, "period=1")) == ["version=0"]


@pytest.mark.parametrize("order", ["ascending", "descending"])
def test_fix_dedup_keeps_the_first_copy_received(spark, scratch, order):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    result = _feed_in_two_runs(
        scratch,
        "gps_fixes",
        lambda src: jobs.streaming_fix_dedup_job(spark, src, out, ck, max_files_per_trigger=1),
        order=[("received_at", order)],
    )
    assert_same_rows(result, duckdb_result(odd_tables(), sql.STREAMING_FIX_DEDUP), context="fix dedup")
    _forget_last_batch(ck)
    replayed = jobs.streaming_fix_dedup_job(spark, os.path.join(scratch, "incoming"), out, ck)
    assert_same_rows(replayed, duckdb_result(odd_tables(), sql.STREAMING_FIX_DEDUP), context="replayed fix dedup")


def test_trip_validation_routes_every_row_once(spark, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    result = _feed_in_two_runs(
        scratch, "green_trips", lambda src: jobs.streaming_trip_validation_job(spark, src, out, ck, max_files_per_trigger=1)
    )
    assert_same_rows(result, duckdb_result(odd_tables(), sql.STREAMING_TRIP_VALIDATION), context="validation")
    assert sorted(os.listdir(out))[-2:] == ["status=rejected", "status=valid"]


def test_fix_cell_windows_close_and_count_every_fix(spark, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    src = os.path.join(small_tables(), "gps_fixes.parquet")
    result = jobs.streaming_fix_cell_counts_job(spark, src, out, ck)
    rows = result.collect()
    assert rows and all((r["window_end"] - r["window_start"]).total_seconds() == 900 for r in rows)
    # One batch drops nothing for lateness, so each closed window holds every distinct fix of its span.
    fixes = zo.add_corner(spark.read.parquet(src).where("zkey IS NOT NULL").dropDuplicates(["fix_id"]), "zkey")
    fixes = gh.add_cell(fixes, "lat", "lon").withColumn("cell", gh.code_text("cell_code"))
    closed = max(r["window_end"] for r in rows)
    expected = Counter(
        (r["fixed_at"].replace(minute=r["fixed_at"].minute // 15 * 15, second=0, microsecond=0), r["cell"]) for r in fixes.collect()
    )
    expected = {key: n for key, n in expected.items() if key[0] < closed}
    assert {(r["window_start"], r["cell"]): r["fixes"] for r in rows} == expected
