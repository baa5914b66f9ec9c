"""The cell-hour demand table.

For every (run, cell, frame) with pickups the table pairs the pickup count
``p_cnt`` with a measure of drop-off activity ``d_cnt`` in the same cell. By
default ``d_cnt`` is the number of distinct frames ``f <= tf + 2`` in which the
cell had a drop-off: all earlier frames, the current one and two ahead.

The measure is computed as a running window over one small table rather than
as a join of pickup counts with drop-off counts. Both ends are first counted
per (run, cell, frame) in a single aggregation (partial aggregation on the map
side makes a hot cell cheap), then a RANGE window ordered by frame runs inside
each (run, cell). A window partition holds at most one row per frame of a cell,
so its size is bounded by the number of hours, never by the number of trips;
the join form would instead grow with the square of the active hours per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions import geohash as gh
from demandgrid.functions import timeframes as tfm
from demandgrid.operators.endpoints import DROPOFF, PICKUP

HOURS = "hours"
TRIPS = "trips"


def cell_hour_activity(
    ends: DataFrame,
    keys=(),
    precision: int = 6,
    frame_modulus: int | None = tfm.FRAME_HOURS,
    extra=(),
) -> DataFrame:
    """Pickups and drop-offs per (keys, cell, frame) from valid ends (side, ts, lat, lon).

    ``tf`` is the hour frame (epoch hours modulo ``frame_modulus``, or absolute
    epoch hours when it is None) and ``cell_code`` the interleaved geohash code.
    ``extra`` adds aggregate columns computed in the same pass.
    """
    framed = ends.withColumn("tf", tfm.hour_frame("ts", frame_modulus))
    framed = gh.add_cell(framed, "lat", "lon", precision, "cell_code")
    return framed.groupBy(*keys, "cell_code", "tf").agg(
        F.count_if(F.col("side") == PICKUP).alias("pickups"),
        F.count_if(F.col("side") == DROPOFF).alias("dropoffs"),
        *extra,
    )


def _frame_window(keys, lookback: int | None, lookahead: int):
    start = Window.unboundedPreceding if lookback is None else -lookback
    return Window.partitionBy(*keys, "cell_code").orderBy("tf").rangeBetween(start, lookahead)


def dropoff_measure(measure: str) -> Column:
    if measure == HOURS:
        return F.count_if(F.col("dropoffs") > 0)
    if measure == TRIPS:
        return F.sum("dropoffs")
    raise ValueError(f"measure must be {HOURS!r} or {TRIPS!r}, got {measure!r}")


def with_dropoff_measure(
    activity: DataFrame,
    keys=(),
    lookback: int | None = None,
    lookahead: int = 2,
    measure: str = HOURS,
) -> DataFrame:
    """Add ``d_cnt``: drop-off activity in frames [tf - lookback, tf + lookahead] of the cell.

    Frames are compared as numbers, with no wrap. Rows with only drop-offs stay in
    the table until after the window, which is what lets them count.
    """
    window = _frame_window(keys, lookback, lookahead)
    return activity.withColumn("d_cnt", F.coalesce(dropoff_measure(measure).over(window), F.lit(0)).cast("long"))


def demand_rows(measured: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Keep pickup cell-hours; without ``keep_unmatched`` also require d_cnt > 0."""
    out = measured.where(F.col("pickups") > 0)
    if not keep_unmatched:
        out = out.where(F.col("d_cnt") > 0)
    return out.withColumn("p_cnt", F.col("pickups").cast("int"))


def demand_table(
    ends: DataFrame,
    keys=(),
    precision: int = 6,
    frame_modulus: int | None = tfm.FRAME_HOURS,
    lookback: int | None = None,
    lookahead: int = 2,
    measure: str = HOURS,
    keep_unmatched: bool = False,
) -> DataFrame:
    """(keys, cell_code, tf, d_cnt, p_cnt) from valid ends (side, ts, lat, lon)."""
    activity = cell_hour_activity(ends, keys, precision, frame_modulus)
    measured = with_dropoff_measure(activity, keys, lookback, lookahead, measure)
    return demand_rows(measured, keep_unmatched).select(*keys, "cell_code", "tf", "d_cnt", "p_cnt")


def demand_table_by_join(
    ends: DataFrame,
    keys=(),
    precision: int = 6,
    frame_modulus: int | None = tfm.FRAME_HOURS,
    lookahead: int = 2,
) -> DataFrame:
    """The default demand table computed as a join of pickup and drop-off counts.

    Pickup counts per (cell, frame) join drop-off counts of the same cell with
    ``d_tf <= p_tf + lookahead``; the pairs are regrouped per pickup cell-hour and
    counted. Same rows as :func:`demand_table`, but the join emits one pair per
    pickup hour and earlier drop-off hour of a cell, which grows with the square
    of a cell's active hours. Kept as the plain statement of the measure and for
    comparison; jobs use the window form.
    """
    activity = cell_hour_activity(ends, keys, precision, frame_modulus)
    p = activity.where(F.col("pickups") > 0).select(*keys, "cell_code", "tf", "pickups")
    d = activity.where(F.col("dropoffs") > 0).select(
        *keys, "cell_code", F.col("tf").alias("d_tf"), F.col("dropoffs").alias("d_n")
    )
    pairs = p.join(d, [*keys, "cell_code"]).where(F.col("d_tf") <= F.col("tf") + lookahead)
    return pairs.groupBy(*keys, "cell_code", "tf").agg(
        F.count("d_n").alias("d_cnt"), F.avg("pickups").cast("int").alias("p_cnt")
    )


def with_centre(df: DataFrame, precision: int = 6, as_float: bool = True) -> DataFrame:
    """Add the cell centre ``lat``, ``lon`` of ``cell_code`` (single precision by default)."""
    return gh.add_centre(df, "cell_code", precision, "lat", "lon", as_float)


def published(demand: DataFrame, keys=(), precision: int = 6) -> DataFrame:
    """The published demand schema: keys, tf, lat, lon (float), d_cnt, p_cnt."""
    return with_centre(demand, precision).select(*keys, "tf", "lat", "lon", "d_cnt", "p_cnt")
