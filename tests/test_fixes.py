"""Fixes whose first copy lacks a position still count as supply."""

import datetime as dt
import os
import shutil

from conftest import small_tables

from demandgrid.plans import fixes


def test_vehicle_counts_by_its_first_located_copy(spark, scratch):
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)  # not copied as a folder, which may be read-only
    for name in os.listdir(small_tables()):
        if not name.startswith("gps_fixes"):
            shutil.copyfile(os.path.join(small_tables(), name), os.path.join(tables, name))
    at = dt.datetime(2014, 3, 1, 10, 30)
    rows = [(1, "TX00001", at, at, None), (1, "TX00001", at, at + dt.timedelta(minutes=1), 4_000_000_000_000_000_000)]
    schema = "fix_id long, vehicle_code string, fixed_at timestamp_ntz, received_at timestamp_ntz, zkey long"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(tables, "gps_fixes.parquet"))
    supply = fixes.supply_demand_hourly(spark, tables).where("vehicles > 0").collect()
    assert [(row.hour_start, row.vehicles) for row in supply] == [(dt.datetime(2014, 3, 1, 10), 1)]
