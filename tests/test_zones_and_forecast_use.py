"""Strict zone tagging, key ranges of whole keys, long-run cab shares and the saved forecast. All rows are made up for the tests."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandgrid.operators import keys
from demandgrid.plans import  steady_state, zone_tags
from demandgrid.sources.feeds import TRIP_SCHEMA

AT = dt.datetime(2015, 12, 7, 8)
ZONES = "zone_id long, geohash string, updated_at timestamp_ntz"


def _trip(lat, lon, at=AT):
    return ("green", "2015-12", at, at + dt.timedelta(minutes=9), lat, lon, 40.75, -73.98)


def test_strict_tagging_fails_on_bad_input(spark):
    good = spark.createDataFrame([(1, "dr5r", AT), (2, "dr5", AT), (3, "dr5r", AT + dt.timedelta(1)), (4, "dr5r", None)], ZONES)
    bad = good.unionByName(spark.createDataFrame([(5, "DR5", AT)], ZONES))
    trips = spark.createDataFrame([_trip(40.75, -73.98), _trip(None, -73.98), _trip(12.0, 7.0)], TRIP_SCHEMA)
    pole = trips.unionByName(spark.createDataFrame([_trip(90.0, 0.0)], TRIP_SCHEMA))
    for zones in (good, bad):
        assert sorted(map(tuple, zone_tags.tag_trips(pole, zones).select(F.coalesce("pickup_zone", F.lit(0)), "dropoff_zone").collect())) == [(0, 3)] * 3 + [(3, 3)]
    assert zone_tags.tag_trips(trips, good, strict=True).count() == 3
    with pytest.raises(Exception, match="no decodable geohash"):
        zone_tags.tag_trips(trips, bad, strict=True).collect()
    with pytest.raises(Exception, match="latitude out of range"):
        zone_tags.tag_trips(pole, good, strict=True).collect()
    assert zone_tags.tag_trips(trips, good.limit(0)).where("pickup_zone is null").count() == 3


@pytest.mark.parametrize("bits", [62, 63, 64])
def test_ranges_of_nearly_whole_keys(spark, bits):
    cells = [(5, 9), (0, 0), (2**32 - 1, 2**32 - 1), (2**31, 2**31 - 1)]
    ny, nx = bits // 2, bits - bits // 2
    code = lambda y, x, rows, columns: int("".join(a + b for a, b in zip(f"{x:0{columns}b}", f"{y:0{rows}b}" + "_" * (columns - rows))).replace("_", ""), 2)
    signed = lambda v: v - 2**64 if v >= 2**63 else v
    probes = spark.createDataFrame([(i, signed(code(y, x, 32, 32))) for i, (y, x) in enumerate(cells)], "id long, key long")
    got = keys.merged_ranges(keys.block_prefixes(probes, "id", "key", bits), "id", bits).collect()
    for i, (y, x) in enumerate(cells):
        rows, columns = y >> (32 - ny), x >> (32 - nx)
        block = {code(rows + a, (columns + b) % 2**nx, ny, nx) for a in (-1, 0, 1) for b in (-1, 0, 1) if 0 <= rows + a < 2**ny}
        width = 2 ** (64 - bits)
        lows = {c * width for c in block if c - 1 not in block}
        highs = {(c + 1) * width for c in block if c + 1 not in block}
        assert {int(r.lo or 0) for r in got if r.id == i} == lows and {int(r.hi or 2**64) for r in got if r.id == i} == highs


def test_long_run_shares_equal_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    trips = rng.poisson(0.6, (12, 12)) * rng.integers(1, 40, (12, 12))
    trips[[3, 7]] = 0  # cells where no trip starts
    trips[:, 5] = 0
    flows = [(f"c{i}", f"c{j}", int(n)) for (i, j), n in np.ndenumerate(trips) if n]
    got = {r.cell: r for r in steady_state.steady_state(spark.createDataFrame(flows, "origin string, destination string, trips long")).collect()}
    at = [int(c[1:]) for c in got]
    out = trips[np.ix_(at, at)].astype(float)
    moves = np.where(out.sum(1, keepdims=True) > 0, 0.15 / len(at) + 0.85 * out / np.maximum(out.sum(1, keepdims=True), 1), 1 / len(at))
    exact = np.linalg.lstsq(np.vstack([moves.T - np.eye(len(at)), np.ones(len(at))]), np.append(np.zeros(len(at)), 1), rcond=None)[0]
    assert np.allclose([r.share for r in got.values()], exact, rtol=0.001)
    assert [(r.trips_out, r.trips_in) for r in got.values()] == [(out[i].sum(), out[:, i].sum()) for i in range(len(at))]
    assert steady_state.steady_state(spark.createDataFrame([], "origin string, destination string, trips long")).count() == 0
