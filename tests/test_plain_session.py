"""Jobs that checkpoint run first in a session without any configuration."""

import os
import subprocess
import sys

import pytest
from conftest import small_tables

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.mark.parametrize("job", ["cell_reports.hotspot_components", "forecast.forecast_evaluation"])
def test_job_runs_first_in_a_plain_session(job):
    code = (
        "from pyspark.sql import SparkSession\n"
        "from demandgrid.plans import cell_reports, forecast\n"
        "spark = SparkSession.builder.master('local[4]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        f"assert {job}(spark, {small_tables()!r}).count() >= 0\n"
    )
    done = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
