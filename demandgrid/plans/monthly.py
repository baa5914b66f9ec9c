"""Monthly two-feed demand runs (a yellow layout plus green), stage counts, incremental builds.

A run is one ``file_month``: the yellow and green rows delivered in that month's
files. All runs of a job are computed in one Spark job with ``file_month`` as an
extra key of the aggregation and of the window, so drop-off activity never
crosses runs, and the output is written partitioned by month: one folder per
run. The cell-hour activity of the runs is written once and both the demand
tables and the stage counts are derived from it, so the feeds are scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandgrid.operators import demand as dm
from demandgrid.operators.endpoints import split_ends
from demandgrid.operators.validation import valid_trips
from demandgrid.plans.demand_jobs import MONTHLY_DEMAND_SCHEMA, read_demand_csv
from demandgrid.session import checkpointed, new_run_folder, path_exists
from demandgrid.sources import feeds
from demandgrid.sources.tables import table_path

RUN = ("file_month",)
ACTIVITY_SCHEMA = T.StructType(
    [T.StructField("file_month", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("cell_code", "tf", "pickups", "dropoffs", "green_pickups", "d_cnt")]
)
DEMAND_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("file_month", T.StringType()),
        T.StructField("tf", T.LongType()),
        T.StructField("lat", T.FloatType()),
        T.StructField("lon", T.FloatType()),
        T.StructField("d_cnt", T.LongType()),
        T.StructField("p_cnt", T.IntegerType()),
    ]
)
STAGES = ("yellow", "green", "union", "pickups", "dropoffs", "joined", "final")
YEAR_LAYOUTS = {"2014": feeds.YELLOW_2014, "2015": feeds.YELLOW_2015}


def run_trips(spark: SparkSession, yellow_path, green_path, yellow_layout: feeds.Layout, months: str, fmt: str = "parquet") -> DataFrame:
    """Canonical yellow and green trips of the months matching ``months`` (a month or a glob)."""
    keep = feeds.month_pattern_filter(months)
    yellow = feeds.read_feed(spark, yellow_path, yellow_layout, fmt).where(keep)
    green = feeds.read_feed(spark, green_path, feeds.GREEN, fmt).where(keep)
    return yellow.unionByName(green)


def run_activity(trips: DataFrame) -> DataFrame:
    """Per run, cell and frame: pickups, drop-offs and the drop-off measure, whole trips only.

    ``green_pickups`` counts the pickups of green trips; with whole-trip validation
    every valid trip has exactly one pickup, so summing the pickup columns per run
    gives the valid trips of each feed without another pass over the feeds.
    """
    ends = split_ends(valid_trips(trips), keep=(*RUN, "layout"))
    green_pickup = (F.col("side") == "pickup") & (F.col("layout") == feeds.GREEN.name)
    activity = dm.cell_hour_activity(ends, RUN, extra=[F.count_if(green_pickup).alias("green_pickups")])
    return dm.with_dropoff_measure(activity, RUN)


def run_demand(activity: DataFrame) -> DataFrame:
    """The published monthly demand rows (file_month, tf, lat, lon, d_cnt, p_cnt)."""
    return dm.published(dm.demand_rows(activity), RUN)


def stage_counts(trips: DataFrame, activity: DataFrame, layout_label: str) -> DataFrame:
    """(layout, file_month, stage, n_rows) for every run with a raw row in either feed.

    'joined' is the number of (pickup cell-hour, drop-off cell-hour) pairs with the
    same cell and a drop-off frame at most two after the pickup frame; it equals the
    sum of the running measure over pickup cell-hours, so no join is needed.
    """
    runs = trips.select("file_month").distinct()
    has_pickup = F.col("pickups") > 0
    grid = activity.groupBy("file_month").agg(
        (F.sum("pickups") - F.sum("green_pickups")).alias("yellow"),
        F.sum("green_pickups").alias("green"),
        F.count_if(has_pickup).alias("pickups"),
        F.count_if(F.col("dropoffs") > 0).alias("dropoffs"),
        F.sum(F.when(has_pickup, F.col("d_cnt")).otherwise(F.lit(0))).alias("joined"),
        F.count_if(has_pickup & (F.col("d_cnt") > 0)).alias("final"),
    )
    wide = runs.join(grid, "file_month", "left").na.fill(0)
    wide = wide.withColumn("union", F.col("yellow") + F.col("green"))
    wide = wide.select("file_month", *[F.col(s).cast("long").alias(s) for s in STAGES])
    long = wide.unpivot("file_month", list(STAGES), "stage", "n_rows")
    return long.select(F.lit(layout_label).alias("layout"), "file_month", "stage", "n_rows")


def monthly_demand_job(
    spark: SparkSession,
    yellow_path,
    green_path,
    yellow_layout: feeds.Layout,
    months: str,
    out_dir: str,
    layout_label: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Run every month matching ``months``; write per-month CSV folders and the stage counts.

    Writes ``{out_dir}/activity`` (Parquet, the shared intermediate),
    ``{out_dir}/demand/file_month=YYYY-MM`` (CSV with header, one folder per run)
    and ``{out_dir}/stage_counts`` (Parquet). Returns the demand rows read back.
    """
    trips = run_trips(spark, yellow_path, green_path, yellow_layout, months, fmt)
    run_activity(trips).hint("rebalance", "file_month").write.mode("errorifexists").partitionBy("file_month").parquet(f"{out_dir}/activity")
    activity = spark.read.schema(ACTIVITY_SCHEMA).parquet(f"{out_dir}/activity")
    (
        run_demand(activity)
        .hint("rebalance", "file_month")
        .write.mode("errorifexists")
        .partitionBy("file_month")
        .option("header", True)
        .csv(f"{out_dir}/demand")
    )
    stage_counts(trips, activity, layout_label).write.mode("errorifexists").parquet(f"{out_dir}/stage_counts")
    demand = read_demand_csv(spark, f"{out_dir}/demand", MONTHLY_DEMAND_SCHEMA)
    return demand.select("file_month", "tf", "lat", "lon", "d_cnt", "p_cnt")


def _year_job(spark: SparkSession, tables_dir: str, year: str) -> DataFrame:
    layout = YEAR_LAYOUTS[year]
    return monthly_demand_job(
        spark,
        table_path(tables_dir, layout.table),
        table_path(tables_dir, feeds.GREEN.table),
        layout,
        f"{year}-*",
        new_run_folder(spark, f"monthly-demand-{year}"),
        year,
    )


def demand_2014_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly demand tables of 2014 from the yellow 2014 layout plus green, whole trips only."""
    return _year_job(spark, tables_dir, "2014")


def demand_2015_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly demand tables of 2015 from the yellow 2015 layout plus green, whole trips only."""
    return _year_job(spark, tables_dir, "2015")


def demand_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage row counts of the monthly runs of both years."""
    frames = []
    for year, layout in YEAR_LAYOUTS.items():
        trips = run_trips(
            spark, table_path(tables_dir, layout.table), table_path(tables_dir, feeds.GREEN.table), layout, f"{year}-*"
        )
        frames.append(stage_counts(trips, run_activity(trips), year))
    return frames[0].unionByName(frames[1])


# -- incremental ----------------------------------------------------------------------------


def incremental_monthly_demand_job(
    spark: SparkSession,
    yellow_path,
    green_path,
    yellow_layout: feeds.Layout,
    months: str,
    target: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Bring a month-partitioned demand table up to date, safe to stop and restart.

    The months still to do are those with input rows and no entry in the
    ``{target}/_done`` ledger. They are computed together and written with
    dynamic partition overwrite, so each written month replaces its partition and
    never appends to it; only after that commit are the months added to the
    ledger. A run that stops before the commit leaves no partial month behind, and
    one that stops between commit and ledger only redoes (and replaces) those
    months on restart.
    """
    ledger = f"{target}/_done"
    trips = run_trips(spark, yellow_path, green_path, yellow_layout, months, fmt)
    todo = trips.select("file_month").distinct()
    if path_exists(spark, ledger):
        todo = todo.join(spark.read.parquet(ledger), "file_month", "left_anti")
    todo = checkpointed(todo)
    if todo.limit(1).count() > 0:
        # the pending months are at most the months of the period, so broadcasting them is bounded
        pending = trips.join(F.broadcast(todo), "file_month", "left_semi")
        table = run_demand(run_activity(pending))
        (
            table.hint("rebalance", "file_month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_month")
            .parquet(f"{target}/demand")
        )
        todo.write.mode("append").parquet(ledger)
    return spark.read.schema(DEMAND_TABLE_SCHEMA).parquet(f"{target}/demand").select(
        "file_month", "tf", "lat", "lon", "d_cnt", "p_cnt"
    )


def incremental_monthly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2015 monthly demand tables built incrementally into a month-partitioned table."""
    return incremental_monthly_demand_job(
        spark,
        table_path(tables_dir, feeds.YELLOW_2015.table),
        table_path(tables_dir, feeds.GREEN.table),
        feeds.YELLOW_2015,
        "2015-*",
        new_run_folder(spark, "incremental-demand-2015"),
    )
