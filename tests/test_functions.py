"""Column expressions: geohash cells, bounds, neighbours, Z-order keys, frames, text parsing."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandgrid.functions import geohash as gh
from demandgrid.functions import parsing, timeframes
from demandgrid.functions import zorder as zo
from demandgrid.operators import cells

CELL_VECTORS = [
    (57.64911, 10.40744, "u4pruydqqvj8"),
    (42.6, -5.6, "ezs42e44yx96"),
    (40.758, -73.9855, "dr5ru7v2scus"),
    (0.0, 0.0, "s00000000000"),
    (-90.0, -180.0, "000000000000"),
    (-1e-20, -1e-20, "7zzzzzzzzzzz"),
    (89.999999, 179.999999, "zzzzzzzzzzz6"),
]


def test_cells_at_every_precision(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in CELL_VECTORS], "lat double, lon double")
    for p in range(1, 13):
        df = gh.add_cell(df, "lat", "lon", p, f"c{p}")
    rows = df.select("lat", "lon", *[gh.code_text(f"c{p}", p).alias(f"g{p}") for p in range(1, 13)]).collect()
    expected = {(a, b): g for a, b, g in CELL_VECTORS}
    for r in rows:
        full = expected[(r["lat"], r["lon"])]
        for p in range(1, 13):
            assert r[f"g{p}"] == full[:p]


def test_points_outside_the_domain_have_no_cell(spark):
    df = spark.createDataFrame([(90.0, 0.0), (float("nan"), 1.0), (1.0, float("inf")), (None, 2.0)], "lat double, lon double")
    df = gh.add_cell(df, "lat", "lon", 6, "c")
    assert [r["c"] for r in df.collect()] == [None, None, None, None]


def test_bounds_and_neighbours_of_text_cells(spark):
    df = spark.createDataFrame([("dr5ru7",), ("ezs42",), ("x",), ("b",)], "g string")
    staged = gh.add_text_cell(df, "g", "c")
    b = gh.cell_bounds("c_y", "c_x", "c_ny", "c_nx")
    got = {r["g"]: (r["s"], r["n"], r["w"], r["e"]) for r in staged.select("g", *[b[k].alias(k) for k in "snwe"]).collect()}
    assert got["dr5ru7"] == (40.7537841796875, 40.75927734375, -73.992919921875, -73.98193359375)
    assert got["ezs42"] == (42.5830078125, 42.626953125, -5.625, -5.5810546875)
    assert got["x"] == (0.0, 45.0, 135.0, 180.0)
    adj = cells.text_neighbours(df, "g").collect()
    by = {}
    for r in adj:
        by.setdefault(r["g"], {})[r["direction"]] = r["neighbour"]
    assert [by["dr5ru7"][d] for d, _, _ in gh.NEIGHBOUR_OFFSETS] == "dr5ru5 dr5rue dr5ruh dr5ruk dr5rus dr5ru4 dr5ru6 dr5rud".split()
    assert [by["ezs42"][d] for d, _, _ in gh.NEIGHBOUR_OFFSETS] == "ezefr ezs43 ezefx ezs48 ezs49 ezefp ezs40 ezs41".split()
    assert [by["x"][d] for d, _, _ in gh.NEIGHBOUR_OFFSETS] == "w 8 y z b q r 2".split()
    assert by["b"] == {"W": "z", "E": "c", "SW": "x", "S": "8", "SE": "9"}


def test_invalid_geohash_text(spark):
    values = ["dr5ru7", "DR5RU7", " dr5", "", None, "dr5ru7v2scusx", "dr5a", "dr5é", "dr5\n"]
    df = spark.createDataFrame([(v,) for v in values], "g string")
    got = [r["p"] for r in df.select(gh.text_problem("g").alias("p")).collect()]
    assert got == [None, "bad_char", "bad_char", "empty", "null", "too_long", "bad_char", "bad_char", "bad_char"]


def test_point_key_vector_and_round_trip(spark):
    df = spark.createDataFrame([(40.758, -73.9855)], "lat double, lon double")
    row = zo.add_key(df, "lat", "lon", "k").select("k", zo.sortable("k").alias("s")).first()
    assert row["k"] == 0x65CB7D1F62C2F58B
    assert row["s"] == -1888278044997388917
    corner = zo.add_corner(spark.range(1).select(F.lit(row["k"]).alias("k")), "k")
    back = zo.add_key(corner, "lat", "lon", "k2").first()
    assert back["k2"] == row["k"]


def test_last_double_below_the_edge_keeps_the_top_index(spark):
    df = spark.createDataFrame([(math.nextafter(90.0, 0.0), math.nextafter(180.0, 0.0))], "lat double, lon double")
    k = zo.add_key(df, "lat", "lon", "k").first()["k"]
    assert k == -1  # all 64 bits set: both indices are 2^32 - 1


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.tuples(st.floats(-89.999, 89.999, allow_nan=False), st.floats(-179.999, 179.999, allow_nan=False)),
        min_size=1,
        max_size=20,
    )
)
def test_cell_properties(spark, points):
    df = spark.createDataFrame(points, "lat double, lon double")
    df = gh.add_cell(gh.add_cell(df, "lat", "lon", 6, "c6"), "lat", "lon", 5, "c5")
    out = gh.add_centre(gh.add_bounds(df, "c6", 6), "c6", 6, "clat", "clon")
    out = out.withColumn("parent", gh.parent_code("c6", 6, 5))
    out = gh.add_cell(out, "clat", "clon", 6, "again")
    for r in out.collect():
        assert r["s"] <= r["lat"] < r["n"] and r["w"] <= r["lon"] < r["e"]
        assert r["parent"] == r["c5"]
        assert r["again"] == r["c6"]


def test_adjacency_is_symmetric(spark):
    pts = [(40.7 + i * 0.01, -74.0 + j * 0.013) for i in range(4) for j in range(4)] + [(89.99, 179.99), (-89.99, -179.99)]
    df = gh.add_cell(spark.createDataFrame(pts, "lat double, lon double"), "lat", "lon", 6, "cell_code").select("cell_code").distinct()
    links = cells.neighbours(df, 6).select("cell_code", "neighbour_code")
    back = cells.neighbours(links.select(F.col("neighbour_code").alias("cell_code")).distinct(), 6)
    pairs = {(r[0], r[1]) for r in links.collect()}
    reverse = {(r["neighbour_code"], r["cell_code"]) for r in back.collect()}
    assert pairs <= reverse


FRAME_VECTORS = [
    ("2014-01-01 00:00:00", 264, 4, 264),
    ("2014-07-04 00:00:00", 4680, 6, 300),
    ("2014-12-20 00:00:00", 8736, 0, 341),
    ("2014-12-21 00:00:00", 0, 0, 0),
    ("2015-01-01 00:00:00", 264, 4, 264),
]


def test_frames(spark):
    df = spark.createDataFrame([(s,) for s, *_ in FRAME_VECTORS], "s string").withColumn("ts", parsing.parse_timestamp("s"))
    tf = timeframes.hour_frame("ts")
    rows = df.select("s", tf.alias("tf"), timeframes.frame_day_code(tf).alias("day"), F.pmod(tf, F.lit(365)).alias("m")).collect()
    assert [(r["s"], r["tf"], r["day"], r["m"]) for r in rows] == FRAME_VECTORS


def test_frame_before_1970_is_never_negative(spark):
    df = spark.createDataFrame([("1969-12-31 23:30:00",)], "s string").withColumn("ts", parsing.parse_timestamp("s"))
    row = df.select(timeframes.epoch_hours("ts").alias("h"), timeframes.hour_frame("ts").alias("tf")).first()
    assert (row["h"], row["tf"]) == (-1, 8759)


@pytest.mark.parametrize(
    "text, value",
    [(" 40.5", 40.5), ("40,7512", None), ("NA", None), ("0   ", 0.0), ("", None), ("-73.9", -73.9), ("4O.75", None), ("-", None), (None, None)],
)
def test_decimal_parsing(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(parsing.parse_decimal("s")).first()[0]
    assert got == value


@pytest.mark.parametrize(
    "text, valid",
    [("2014-01-01 05:06:07", True), (" 2014-01-01 05:06:07 ", True), ("2014-02-30 10:15:00", False), ("0000-00-00 00:00:00", False), ("NULL", False), ("2014-01-01", False)],
)
def test_timestamp_parsing(spark, text, valid):
    got = spark.createDataFrame([(text,)], "s string").select(parsing.parse_timestamp("s")).first()[0]
    assert (got is not None) == valid


def test_wall_clock_instant_round_trip(spark):
    df = spark.createDataFrame([("2014-03-09 02:30:00.123456",)], "s string").select(F.to_timestamp_ntz("s").alias("t"))
    row = df.select("t", timeframes.wall_clock(timeframes.as_instant("t")).alias("back")).first()
    assert row["t"] == row["back"]


def test_subnormal_negative_coordinates_stay_west_and_south(spark):
    df = spark.createDataFrame([(0.0, -5e-324), (-5e-324, 0.0)], "lat double, lon double")
    rows = gh.add_cell(df, "lat", "lon", 12, "c").select(gh.code_text("c", 12).alias("g")).collect()
    assert [r["g"] for r in rows] == ["ebpbpbpbpbpb", "kpbpbpbpbpbp"]
