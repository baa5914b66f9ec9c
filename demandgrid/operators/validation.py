"""Trip validation: completeness and the service-area box.

A trip end is valid when its time and both coordinates are set and the point
lies strictly inside the box (35 < lat < 50, -80 < lon < -50 by default). Jobs
either judge each end on its own (``endpoint`` validity) or keep a trip only
when both ends pass (``trip`` validity). Rejected trips are tagged with the
first rule they fail so they can be quarantined rather than silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.sources.feeds import CANONICAL_FIELDS

MISSING_FIELD = "missing_field"
PICKUP_OUT_OF_BOX = "pickup_out_of_box"
DROPOFF_OUT_OF_BOX = "dropoff_out_of_box"


@dataclass(frozen=True)
class Box:
    """An open latitude/longitude box; every bound is strict."""

    lat_min: float = 35.0
    lat_max: float = 50.0
    lon_min: float = -80.0
    lon_max: float = -50.0

    def contains(self, lat, lon) -> Column:
        lat = F.col(lat) if isinstance(lat, str) else lat
        lon = F.col(lon) if isinstance(lon, str) else lon
        return (
            (lat > self.lat_min) & (lat < self.lat_max) & (lon > self.lon_min) & (lon < self.lon_max)
        )


SERVICE_AREA = Box()


def end_is_valid(ts: str, lat: str, lon: str, box: Box = SERVICE_AREA) -> Column:
    """A trip end with its time and coordinates set and inside the box.

    A plain conjunction, so that as a filter each comparison can reach the Parquet
    scan; it is null (not false) for a missing field, which filters treat as false.
    """
    complete = F.col(ts).isNotNull() & F.col(lat).isNotNull() & F.col(lon).isNotNull()
    return complete & box.contains(lat, lon)


def pickup_is_valid(box: Box = SERVICE_AREA) -> Column:
    return end_is_valid("pickup_ts", "pickup_lat", "pickup_lon", box)


def dropoff_is_valid(box: Box = SERVICE_AREA) -> Column:
    return end_is_valid("dropoff_ts", "dropoff_lat", "dropoff_lon", box)


def is_complete() -> Column:
    """All six time and coordinate fields are set."""
    cond = F.lit(True)
    for f in CANONICAL_FIELDS:
        cond = cond & F.col(f).isNotNull()
    return cond


def rejection_reason(box: Box = SERVICE_AREA) -> Column:
    """The first failing rule of a canonical trip, or null when it passes."""
    return (
        F.when(~is_complete(), F.lit(MISSING_FIELD))
        .when(~box.contains("pickup_lat", "pickup_lon"), F.lit(PICKUP_OUT_OF_BOX))
        .when(~box.contains("dropoff_lat", "dropoff_lon"), F.lit(DROPOFF_OUT_OF_BOX))
    )


def valid_trips(trips: DataFrame, box: Box = SERVICE_AREA) -> DataFrame:
    """Trips whose both ends pass; duplicates stay."""
    return trips.where(pickup_is_valid(box) & dropoff_is_valid(box))


def with_status(trips: DataFrame, box: Box = SERVICE_AREA) -> DataFrame:
    """Every trip with ``status`` ('valid' / 'rejected') and ``reason`` (null when valid)."""
    return trips.withColumn("reason", rejection_reason(box)).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    )
