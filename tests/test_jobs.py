"""Jobs without a single fixed answer: incremental builds, key ranges, sketches, forecast, plans."""

import math
import os
from decimal import Decimal

import numpy as np
import pytest
from compare import assert_same_rows, duckdb_result
from conftest import small_tables
from pyspark.sql import functions as F

from demandgrid.functions import zorder as zo
from demandgrid.operators import keys
from demandgrid.plans import cell_reports, demand_jobs, monthly, places
from demandgrid.plans import reference_sql as sql
from demandgrid.sources import feeds
from demandgrid.sources.tables import table_path


def test_incremental_build_skips_done_months_and_replaces_redone_ones(spark, scratch):
    tables = small_tables()
    target = os.path.join(scratch, "demand")
    args = (
        spark,
        table_path(tables, feeds.YELLOW_2015.table),
        table_path(tables, feeds.GREEN.table),
        feeds.YELLOW_2015,
    )
    first = monthly.incremental_monthly_demand_job(*args, "2015-0[1-6]", target)
    assert {r[0] for r in first.select("file_month").distinct().collect()} <= {f"2015-0{i}" for i in range(1, 7)}
    full = monthly.incremental_monthly_demand_job(*args, "2015-*", target)
    assert_same_rows(full, duckdb_result(tables, sql.DEMAND_2015_LAYOUT), context="incremental")
    # a rerun finds nothing to do and leaves the table unchanged
    again = monthly.incremental_monthly_demand_job(*args, "2015-*", target)
    assert again.count() == full.count()
    # forgetting a month in the ledger redoes it by replacing its partition, never appending
    ledger = spark.read.parquet(f"{target}/_done").where("file_month <> '2015-03'")
    ledger.write.mode("overwrite").parquet(os.path.join(scratch, "ledger"))
    spark.read.parquet(os.path.join(scratch, "ledger")).write.mode("overwrite").parquet(f"{target}/_done")
    redone = monthly.incremental_monthly_demand_job(*args, "2015-*", target)
    assert_same_rows(redone, duckdb_result(tables, sql.DEMAND_2015_LAYOUT), context="redone month")


RANGE_VECTORS = {
    3: [(None, 5), (6, 7), (8, 10), (12, 13)],
    12: [(3, 4), (6, 8), (9, 10), (11, None)],
    0: [(None, 4), (10, 12)],
    15: [(4, 6), (12, None)],
}


def test_key_ranges_at_four_bits(spark):
    def signed(k):
        return k - 2**64 if k >= 2**63 else k

    probes = spark.createDataFrame([(p, signed(p << 60)) for p in RANGE_VECTORS], "id long, key long")
    ranges = keys.merged_ranges(keys.block_prefixes(probes, "id", "key", 4), "id", 4).collect()
    unit = Decimal(2**60)
    got = {}
    for r in sorted(ranges, key=lambda r: (r["id"], r["range_no"])):
        lo = None if r["lo"] is None else int(r["lo"] / unit)
        hi = None if r["hi"] is None else int(r["hi"] / unit)
        got.setdefault(r["id"], []).append((lo, hi))
    assert got == RANGE_VECTORS


def test_everything_below_three_bits(spark):
    probes = spark.createDataFrame([(1, 123456789)], "id long, key long")
    for bits in (1, 2):
        rows = keys.merged_ranges(keys.block_prefixes(probes, "id", "key", bits), "id", bits).collect()
        assert [(r["lo"], r["hi"]) for r in rows] == [(None, None)]


def test_venue_ranges_select_the_same_fixes_as_the_block_join(spark):
    tables = small_tables()
    bits = 36
    ranges = places.venue_key_ranges(spark, tables, bits)
    fixes = spark.read.parquet(table_path(tables, "gps_fixes")).where("zkey IS NOT NULL")
    fixes = fixes.select("fix_id", zo.unsigned_decimal("zkey").alias("k"))
    inside = (F.col("lo").isNull() | (F.col("k") >= F.col("lo"))) & (F.col("hi").isNull() | (F.col("k") < F.col("hi")))
    by_range = ranges.join(fixes, inside).select("venue_id", "fix_id").distinct()
    by_prefix = places.venue_nearby_fixes(spark, tables, bits)
    assert sorted(by_range.collect()) == sorted(by_prefix.collect())


def test_distinct_cells_estimate_within_five_percent(spark):
    tables = os.path.join(os.path.dirname(small_tables()), "sf0.01")
    est = cell_reports.approx_distinct_cells_daily(spark, tables)
    p = cell_reports.pickup_cells(spark, tables)
    exact = p.groupBy(F.to_date("ts").alias("pickup_date")).agg(F.count_distinct("cell_code").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, "pickup_date", "full").collect()
    assert rows
    for r in rows:
        assert r["cells"] >= 1 and r["pickups"] == r["n"]
        assert abs(r["cells"] - r["exact"]) <= 0.05 * r["exact"]


def test_duration_quantiles_within_rank_error(spark):
    tables = small_tables()
    got = {r["layout"]: r for r in cell_reports.approx_duration_quantiles(spark, tables).collect()}
    trips = feeds.all_feeds(spark, tables).where("pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL")
    d = trips.select("layout", F.timestamp_diff("SECOND", "pickup_ts", "dropoff_ts").alias("d"))
    for layout, r in got.items():
        values = sorted(x["d"] for x in d.where(F.col("layout") == layout).collect())
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.001 * n)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_demand_plan_is_native_with_one_scan_and_pruned_columns(spark):
    trips = feeds.read_feed_table(spark, small_tables(), feeds.GREEN)
    plan = _plan(demand_jobs.feed_demand(trips))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("FileScan parquet") == 1
    assert "fare_amount" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_valid_pickup_filters_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(cell_reports.pickup_counts_hourly(spark, small_tables()))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime)" in plan or "IsNotNull(pickup_latitude)" in plan
    assert "GreaterThan(pickup_latitude,35.0)" in plan


def test_no_job_plan_uses_python_or_a_cross_product(spark):
    tables = small_tables()
    for job in (
        cell_reports.neighbourhood_pickups_hourly,
        cell_reports.cell_prefix_rollup,
        places.venue_nearby_fixes,
        places.venue_area_pickups,
        demand_jobs.all_feeds_demand,
    ):
        plan = _plan(job(spark, tables))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, f"{job.__name__}: {bad}"


@pytest.mark.parametrize("validity", ["endpoint", "trip"])
def test_join_form_equals_window_form(spark, validity):
    from demandgrid.operators import demand as dm

    trips = feeds.all_feeds(spark, small_tables())
    ends = demand_jobs.trip_ends(trips, validity, keep=())
    window = dm.demand_table(ends).select("cell_code", "tf", "d_cnt", "p_cnt")
    joined = dm.demand_table_by_join(ends).select("cell_code", "tf", "d_cnt", "p_cnt")
    assert sorted(window.collect()) == sorted(joined.collect())


def test_results_do_not_depend_on_the_session_time_zone(spark):
    tables = small_tables()
    before = sorted(cell_reports.hourly_pickups_citywide(spark, tables).collect())
    demand_before = sorted(demand_jobs.all_feeds_demand(spark, tables).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(cell_reports.hourly_pickups_citywide(spark, tables).collect()) == before
        assert sorted(demand_jobs.all_feeds_demand(spark, tables).collect()) == demand_before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
