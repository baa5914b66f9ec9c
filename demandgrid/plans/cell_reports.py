"""Cell and hour reports over valid trip ends of all feeds.

Every report groups on integer keys (the epoch hour, the cell code) and renders
timestamps and geohash text only after aggregating, so the shuffles carry
fixed-width rows. Skewed cells (an airport stand holds a large share of all
pickups) are absorbed by partial aggregation before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgrid.functions import geohash as gh
from demandgrid.functions import timeframes as tfm
from demandgrid.operators import cells
from demandgrid.operators.endpoints import DROPOFF, PICKUP, valid_ends, valid_pickups
from demandgrid.operators.validation import valid_trips
from demandgrid.session import checkpointed
from demandgrid.sources import feeds

PRECISION = 6


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.all_feeds(spark, tables_dir)


def pickup_cells(spark: SparkSession, tables_dir: str, precision: int = PRECISION) -> DataFrame:
    """Valid pickups of all feeds: layout, file_month, ts, lat, lon, cell_code."""
    return gh.add_cell(valid_pickups(_trips(spark, tables_dir)), "lat", "lon", precision, "cell_code")


def end_cells(spark: SparkSession, tables_dir: str, precision: int = PRECISION) -> DataFrame:
    """Valid ends of all feeds, each judged alone: layout, file_month, side, ts, lat, lon, cell_code."""
    return gh.add_cell(valid_ends(_trips(spark, tables_dir)), "lat", "lon", precision, "cell_code")


def _cell_text(precision: int = PRECISION):
    return gh.code_text("cell_code", precision).alias("cell")


# -- hourly counts ---------------------------------------------------------------------


def hourly_pickups_citywide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pickups per clock hour and feed layout."""
    p = pickup_cells(spark, tables_dir)
    counts = p.groupBy(tfm.epoch_hours("ts").alias("h"), "layout").agg(F.count(F.lit(1)).alias("pickups"))
    return counts.select(tfm.hour_start("h").alias("hour_start"), "layout", "pickups")


def pickup_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pickups per 6-character cell per clock hour over all feeds."""
    p = pickup_cells(spark, tables_dir)
    counts = p.groupBy(tfm.epoch_hours("ts").alias("h"), "cell_code").agg(F.count(F.lit(1)).alias("pickups"))
    return counts.select(tfm.hour_start("h").alias("hour_start"), _cell_text(), "pickups")


def dropoff_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid drop-offs per 6-character cell per clock hour over all feeds."""
    e = end_cells(spark, tables_dir).where(F.col("side") == DROPOFF)
    counts = e.groupBy(tfm.epoch_hours("ts").alias("h"), "cell_code").agg(F.count(F.lit(1)).alias("dropoffs"))
    return counts.select(tfm.hour_start("h").alias("hour_start"), _cell_text(), "dropoffs")


# -- cell rankings and profiles ----------------------------------------------------------


def cell_pickup_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cell_code, pickups) over all feeds."""
    return pickup_cells(spark, tables_dir).groupBy("cell_code").agg(F.count(F.lit(1)).alias("pickups"))


def busiest_cells_top(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` cells with the most valid pickups, ties by cell, with their centres."""
    top = cell_pickup_totals(spark, tables_dir).orderBy(F.desc("pickups"), "cell_code").limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("pickups"), "cell_code")))
    ranked = gh.add_centre(ranked, "cell_code", PRECISION)
    return ranked.select(F.col("rank").cast("int"), _cell_text(), "pickups", "lat", "lon")


WEEKEND_DAYS_2014_2015 = 208
WEEKDAYS_2014_2015 = 522


def cell_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pickups per cell, hour of day and weekday/weekend over 2014 and 2015."""
    p = pickup_cells(spark, tables_dir).where(
        (F.col("ts") >= F.lit("2014-01-01 00:00:00").cast("timestamp_ntz"))
        & (F.col("ts") < F.lit("2016-01-01 00:00:00").cast("timestamp_ntz"))
    )
    counts = p.groupBy(
        "cell_code",
        F.hour("ts").alias("hour_of_day"),
        F.dayofweek("ts").isin(1, 7).alias("is_weekend"),
    ).agg(F.count(F.lit(1)).alias("pickups"))
    days = F.when(F.col("is_weekend"), F.lit(WEEKEND_DAYS_2014_2015)).otherwise(F.lit(WEEKDAYS_2014_2015))
    return counts.select(
        _cell_text(),
        F.col("hour_of_day").cast("int"),
        "is_weekend",
        "pickups",
        (F.col("pickups") / days).alias("mean_pickups"),
    )


def cell_balance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and cell: valid pickups, valid drop-offs and drop-offs minus pickups."""
    e = end_cells(spark, tables_dir)
    counts = e.groupBy(F.to_date("ts").alias("day"), "cell_code").agg(
        F.count_if(F.col("side") == PICKUP).alias("pickups"),
        F.count_if(F.col("side") == DROPOFF).alias("dropoffs"),
    )
    return counts.select("day", _cell_text(), "pickups", "dropoffs", (F.col("dropoffs") - F.col("pickups")).alias("net"))


def cell_dwell_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clock hour and cell: drop-offs minus pickups accumulated since midnight, to show where idle cabs build up.

    The running sum covers at most the 24 hours of one cell and day.
    """
    counts = end_cells(spark, tables_dir).groupBy(tfm.epoch_hours("ts").alias("h"), "cell_code").agg(
        F.count_if(F.col("side") == PICKUP).alias("pickups"),
        F.count_if(F.col("side") == DROPOFF).alias("dropoffs"),
    )
    since_midnight = Window.partitionBy("cell_code", F.floor(F.col("h") / 24)).orderBy("h")
    balance = F.sum(F.col("dropoffs") - F.col("pickups")).over(since_midnight)
    return counts.withColumn("balance", balance).select(
        tfm.hour_start("h").alias("hour_start"), _cell_text(), "pickups", "dropoffs", "balance"
    )


def demand_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly pickup counts that rows in later monthly files change: as published, restated, and the last such file."""
    p = pickup_cells(spark, tables_dir)
    late = F.coalesce(F.col("file_month") > F.substring(F.col("ts").cast("string"), 1, 7), F.lit(False))
    counts = p.groupBy(tfm.epoch_hours("ts").alias("h"), "cell_code").agg(
        F.count_if(~late).alias("published"),
        F.count(F.lit(1)).alias("restated"),
        F.max(F.when(late, F.col("file_month"))).alias("last_file"),
    )
    changed = counts.where("restated > published")
    return changed.select(tfm.hour_start("h").alias("hour_start"), _cell_text(), "published", "restated", "last_file")


def balanced_regions(spark: SparkSession, tables_dir: str, parts: int = 1000) -> DataFrame:
    """The map cut into cells that each hold at most one part in ``parts`` of all pickups.

    A cell above that bound is split into its 32 children, down to 12 characters. At most
    ``parts`` cells of one length can be above it, so the table of split cells stays small.
    """
    longest = gh.MAX_PRECISION
    counts = pickup_cells(spark, tables_dir, longest).groupBy("cell_code").agg(F.count(F.lit(1)).alias("pickups"))
    prefixes = [
        F.struct(F.lit(n).alias("precision"), gh.parent_code("cell_code", longest, n).alias("prefix"))
        for n in range(1, longest + 1)
    ]
    levels = counts.select("pickups", F.inline(F.array(*prefixes)))
    levels = checkpointed(levels.groupBy("precision", "prefix").agg(F.sum("pickups").alias("pickups")))
    total = levels.where("precision = 1").select(F.sum("pickups")).scalar()
    crowded = F.col("pickups") * parts > total
    split = levels.where(crowded).select((F.col("precision") + 1).alias("precision"), F.col("prefix").alias("parent"))
    children = levels.withColumn("parent", F.shiftright("prefix", 5)).join(split, ["precision", "parent"], "left_semi")
    cells_of_all = levels.where("precision = 1").unionByName(children.drop("parent"))
    regions = cells_of_all.where(~crowded | (F.col("precision") == longest))
    return regions.select(gh.code_text_of_length("prefix", "precision").alias("region"), "precision", "pickups")


def approx_distinct_cells_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per day: exact pickups and a HyperLogLog++ estimate of distinct pickup cells."""
    p = pickup_cells(spark, tables_dir)
    return p.groupBy(F.to_date("ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("pickups"),
        F.greatest(F.approx_count_distinct("cell_code", rsd), F.lit(1)).cast("long").alias("cells"),
    )


def approx_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per layout: trip count and approximate 50th, 90th and 99th percentile durations (seconds).

    ``percentile_approx`` keeps a mergeable sketch per group, so each task
    summarises its rows before the shuffle; the rank error is at most n / accuracy.
    """
    t = _trips(spark, tables_dir).where(F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull())
    t = t.withColumn("duration", F.timestamp_diff("SECOND", "pickup_ts", "dropoff_ts"))
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    out = t.groupBy("layout").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "layout",
        "n",
        F.col("q")[0].cast("long").alias("q50"),
        F.col("q")[1].cast("long").alias("q90"),
        F.col("q")[2].cast("long").alias("q99"),
    )


def daily_top_cells(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per day, the ``k`` cells with the most valid pickups, ties by cell."""
    counts = pickup_cells(spark, tables_dir).groupBy(F.to_date("ts").alias("pickup_date"), "cell_code").agg(
        F.count(F.lit(1)).alias("pickups")
    )
    w = Window.partitionBy("pickup_date").orderBy(F.desc("pickups"), "cell_code")
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("pickup_date", F.col("rank").cast("int"), _cell_text(), "pickups")


def od_flows(spark: SparkSession, tables_dir: str, precision: int = 5) -> DataFrame:
    """Valid trips between pickup and drop-off cells of ``precision`` characters."""
    t = valid_trips(_trips(spark, tables_dir))
    t = gh.add_cell(t, "pickup_lat", "pickup_lon", precision, "o_code")
    t = gh.add_cell(t, "dropoff_lat", "dropoff_lon", precision, "d_code")
    flows = t.groupBy("o_code", "d_code").agg(F.count(F.lit(1)).alias("trips"))
    return flows.select(
        gh.code_text("o_code", precision).alias("origin"),
        gh.code_text("d_code", precision).alias("destination"),
        "trips",
    )


def od_flows_hourly(spark: SparkSession, tables_dir: str, precision: int = 5) -> DataFrame:
    """Valid trips per pickup clock hour between pickup and drop-off cells, for dispatch by time of day."""
    t = valid_trips(_trips(spark, tables_dir))
    t = gh.add_cell(t, "pickup_lat", "pickup_lon", precision, "o_code")
    t = gh.add_cell(t, "dropoff_lat", "dropoff_lon", precision, "d_code")
    flows = t.groupBy(tfm.epoch_hours("pickup_ts").alias("h"), "o_code", "d_code").agg(F.count(F.lit(1)).alias("trips"))
    return flows.select(
        tfm.hour_start("h").alias("hour_start"),
        gh.code_text("o_code", precision).alias("origin"),
        gh.code_text("d_code", precision).alias("destination"),
        "trips",
    )


# -- geometry and neighbourhoods -----------------------------------------------------------


def occupied_cell_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds of every 6-character cell holding a valid trip end, with the number of ends."""
    counts = end_cells(spark, tables_dir).groupBy("cell_code").agg(F.count(F.lit(1)).alias("ends"))
    counts = gh.add_bounds(counts, "cell_code", PRECISION)
    return counts.select(_cell_text(), "s", "w", "n", "e", "ends")


def neighbourhood_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell with pickups: its pickups and those of its 3x3 block."""
    summed = cells.block_sum(cell_pickup_totals(spark, tables_dir), "pickups")
    return summed.select(_cell_text(), "pickups", "block_pickups")


def neighbourhood_pickups_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clock hour and cell with pickups: pickups of its 3x3 block in the same hour."""
    counts = pickup_cells(spark, tables_dir).groupBy(tfm.epoch_hours("ts").alias("h"), "cell_code").agg(
        F.count(F.lit(1)).alias("pickups")
    )
    summed = cells.block_sum(counts, "pickups", keys=("h",))
    return summed.select(tfm.hour_start("h").alias("hour_start"), _cell_text(), "pickups", "block_pickups")


def cell_prefix_rollup(spark: SparkSession, tables_dir: str, precisions=(4, 5, 6)) -> DataFrame:
    """Hourly pickups of 6-character cells rolled up to their shorter parents."""
    counts = pickup_cells(spark, tables_dir).groupBy(tfm.epoch_hours("ts").alias("h"), "cell_code").agg(
        F.count(F.lit(1)).alias("pickups")
    )
    levels = F.array(*[F.lit(p) for p in precisions])
    expanded = counts.select("h", "cell_code", "pickups", F.explode(levels).alias("precision"))
    expanded = expanded.withColumn(
        "parent", F.call_function("shiftright", F.col("cell_code"), (F.lit(PRECISION) - F.col("precision")) * 5)
    )
    rolled = expanded.groupBy("precision", "parent", "h").agg(F.sum("pickups").alias("pickups"))
    # render the parent as the leading characters of its first 6-character child
    child = F.call_function("shiftleft", F.col("parent"), (F.lit(PRECISION) - F.col("precision")) * 5)
    return rolled.select(
        F.col("precision").cast("int"),
        F.substr(gh.code_text(child, PRECISION), F.lit(1), F.col("precision")).alias("cell"),
        tfm.hour_start("h").alias("hour_start"),
        F.col("pickups").cast("long"),
    )


def hotspot_components(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Busy pickup cells grouped into connected hotspots of neighbouring cells.

    A cell is busy when it holds at least ``share`` of all valid pickups, so there
    are at most ``1 / share`` busy cells whatever the data size. The total comes
    from a scalar subquery, evaluated once as its own small job.
    """
    totals = checkpointed(cell_pickup_totals(spark, tables_dir))
    overall = totals.select(F.sum("pickups")).scalar()
    busy = totals.where(F.col("pickups") >= F.lit(share) * overall).select("cell_code", "pickups")
    links = cells.neighbours(busy, PRECISION)
    edges = links.join(busy.select(F.col("cell_code").alias("neighbour_code")), "neighbour_code").select(
        F.col("cell_code").alias("src"), F.col("neighbour_code").alias("dst")
    )
    comp = cells.connected_components(busy.select(F.col("cell_code").alias("node")), edges)
    tagged = busy.join(comp.withColumnRenamed("node", "cell_code"), "cell_code")
    sizes = tagged.groupBy("component").agg(
        F.count(F.lit(1)).cast("int").alias("component_cells"), F.sum("pickups").alias("component_pickups")
    )
    out = tagged.join(sizes, "component")
    return out.select(
        _cell_text(),
        "pickups",
        gh.code_text("component", PRECISION).alias("component"),
        "component_cells",
        "component_pickups",
    )
