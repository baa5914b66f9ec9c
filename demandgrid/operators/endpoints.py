"""Split trips into their pickup and drop-off ends in a single pass.

``inline(array(struct, struct))`` turns each trip into two rows without a
second scan of the feed, so both ends of every trip are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.operators.validation import SERVICE_AREA, Box, end_is_valid

PICKUP = "pickup"
DROPOFF = "dropoff"


def split_ends(trips: DataFrame, keep=("layout", "file_month")) -> DataFrame:
    """One row per trip end: ``keep`` columns, side, ts, lat, lon."""

    def end(side: str, prefix: str):
        return F.struct(
            F.lit(side).alias("side"),
            F.col(f"{prefix}_ts").alias("ts"),
            F.col(f"{prefix}_lat").alias("lat"),
            F.col(f"{prefix}_lon").alias("lon"),
        )

    both = F.array(end(PICKUP, "pickup"), end(DROPOFF, "dropoff"))
    return trips.select(*keep, F.inline(both))


def valid_ends(trips: DataFrame, box: Box = SERVICE_AREA, keep=("layout", "file_month")) -> DataFrame:
    """Every end that is valid on its own, whatever the other end of its trip."""
    return split_ends(trips, keep).where(end_is_valid("ts", "lat", "lon", box))


def valid_pickups(trips: DataFrame, box: Box = SERVICE_AREA, keep=("layout", "file_month")) -> DataFrame:
    """Valid pickup ends only, as (keep..., ts, lat, lon); no split needed."""
    return trips.where(end_is_valid("pickup_ts", "pickup_lat", "pickup_lon", box)).select(
        *keep,
        F.col("pickup_ts").alias("ts"),
        F.col("pickup_lat").alias("lat"),
        F.col("pickup_lon").alias("lon"),
    )
