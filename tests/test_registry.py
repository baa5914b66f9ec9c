"""The job registry and the command line."""

import os
import tempfile

from conftest import small_tables

from demandgrid import __main__ as cli
from demandgrid.jobs import JOBS


def test_every_job_is_a_function_of_session_and_folder():
    assert len(JOBS) >= 64
    for name, job in JOBS.items():
        assert callable(job), name
        assert job.__code__.co_argcount >= 2, name


def test_command_line_writes_a_job_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="demandgrid-cli-"), "busiest")
    assert cli.main(["run", "busiest_cells_top", small_tables(), out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["rank", "cell", "pickups", "lat", "lon"]
    assert 0 < back.count() <= 20


def test_command_line_monthly_demand_from_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="demandgrid-cli-"), "monthly")
    tables = small_tables()
    args = [
        "monthly-demand",
        os.path.join(tables, "yellow_trips_2015.parquet"),
        os.path.join(tables, "green_trips.parquet"),
        "2015-0[1-3]",
        out,
        "--year-layout",
        "2015",
        "--input-format",
        "parquet",
    ]
    assert cli.main(args) == 0
    months = sorted(d for d in os.listdir(os.path.join(out, "demand")) if d.startswith("file_month="))
    assert months == ["file_month=2015-01", "file_month=2015-02", "file_month=2015-03"]
    stages = spark.read.parquet(os.path.join(out, "stage_counts"))
    assert stages.count() == 3 * 7
