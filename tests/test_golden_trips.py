"""Eight hand-made trips that pin the demand measure, its look-ahead and both validity modes.

The trips are made up for this test. All times are on 2014-01-01, where hour 0 is
frame 264. A = (40.758, -73.9855) lies in cell dr5ru7, B = (40.6413, -73.7781) in dr5x1n.
"""

import csv
import os

import pytest

from demandgrid.plans import demand_jobs
from demandgrid.sources import feeds

A = (40.758, -73.9855)
B = (40.6413, -73.7781)
ORIGIN = (0.0, 0.0)
NORTH_EDGE = (50.0, -73.9855)
LONELY = (40.7, -74.01)

GOLDEN = [
    ("00:10", A, "00:40", B),
    ("00:20", A, "00:50", B),
    ("01:05", B, "02:10", A),
    ("02:00", B, "02:30", A),
    ("02:30", A, "03:00", A),
    ("04:00", A, "05:00", ORIGIN),
    ("05:00", NORTH_EDGE, "06:00", A),
    ("00:00", LONELY, "00:30", B),
]

A_CENTRE = (40.75653076171875, -73.9874267578125)
B_CENTRE = (40.64117431640625, -73.7786865234375)
BOTH_MODES = [(266, A_CENTRE, 2, 1), (266, B_CENTRE, 1, 1), (265, B_CENTRE, 1, 1), (264, A_CENTRE, 1, 2)]
ENDPOINT_ONLY = [(268, A_CENTRE, 3, 1)]

# (time, lat, lon) column names per layout, as monthly files spell them
HEADERS = {
    "green": ("lpep_pickup_datetime", "Lpep_dropoff_datetime", "Pickup_latitude", "Pickup_longitude", "Dropoff_latitude", "Dropoff_longitude"),
    "yellow_2014": (" pickup_datetime", " dropoff_datetime", " pickup_latitude", " pickup_longitude", " dropoff_latitude", " dropoff_longitude"),
    "yellow_2015": ("tpep_pickup_datetime", "tpep_dropoff_datetime", "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"),
}


def _row(trip):
    pt, (plat, plon), dt, (dlat, dlon) = trip
    return [f"2014-01-01 {pt}:00", f"2014-01-01 {dt}:00", str(plat), str(plon), str(dlat), str(dlon)]


def _write(path, header, rows, extra_lines=()):
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(["vendor_id", *header, "fare_amount"])
        for r in rows:
            w.writerow(["1", *r, "9.5"])
        for line in extra_lines:
            f.write(line)


def _expected(rows):
    return sorted((tf, lat, lon, d, p) for tf, (lat, lon), d, p in rows)


def _result(df):
    import numpy as np

    return sorted(
        (r["tf"], float(np.float32(r["lat"])), float(np.float32(r["lon"])), r["d_cnt"], r["p_cnt"]) for r in df.collect()
    )


def _as_float(rows):
    import numpy as np

    return sorted((tf, float(np.float32(a)), float(np.float32(b)), d, p) for tf, a, b, d, p in rows)


@pytest.mark.parametrize("layout", sorted(HEADERS))
@pytest.mark.parametrize("validity", ["endpoint", "trip"])
def test_golden_demand_from_csv(spark, scratch, layout, validity):
    src = os.path.join(scratch, f"{layout}_tripdata_2014-01.csv")
    _write(src, HEADERS[layout], [_row(t) for t in GOLDEN])
    out = os.path.join(scratch, "out")
    df = demand_jobs.feed_demand_job(spark, src, out, feeds.LAYOUTS[layout], fmt="csv", validity=validity)
    want = BOTH_MODES + (ENDPOINT_ONLY if validity == "endpoint" else [])
    assert _result(df) == _as_float(_expected(want))
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as f:
        lines = f.read().splitlines()
    assert lines[0] == "tf,lat,lon,d_cnt,p_cnt"
    frames = [int(x.split(",")[0]) for x in lines[1:]]
    assert frames == sorted(frames, reverse=True)


def test_output_folder_must_be_new(spark, scratch):
    src = os.path.join(scratch, "green_tripdata_2014-01.csv")
    _write(src, HEADERS["green"], [_row(t) for t in GOLDEN])
    out = os.path.join(scratch, "out")
    demand_jobs.feed_demand_job(spark, src, out, feeds.GREEN, fmt="csv")
    with pytest.raises(Exception):
        demand_jobs.feed_demand_job(spark, src, out, feeds.GREEN, fmt="csv")


def test_odd_csv_rows(spark, scratch):
    """A repeated trip counts twice; junk fields void only their end; layout quirks are absorbed."""
    src = os.path.join(scratch, "green_tripdata_2014-01.csv")
    header = HEADERS["green"]
    # reordered columns: longitude before latitude
    order = [0, 1, 3, 2, 5, 4]
    rows = [[_row(t)[i] for i in order] for t in GOLDEN + [GOLDEN[0]]]
    reordered = [header[i] for i in order]
    junk = [
        "1,,2014-01-01 00:45:00,-73.9855,40.758,-73.7781,NA,9.5\n",  # empty pickup time, text coordinate
        "\n",  # blank line
        "1,2014-01-01 00:15:00,2014-01-01 00:35:00,-73.9855,40,758,-73.7781,40.6413,9.5,,\n",  # decimal comma
    ]
    _write(src, reordered, rows, junk)
    out = os.path.join(scratch, "out")
    df = demand_jobs.feed_demand_job(spark, src, out, feeds.GREEN, fmt="csv")
    want = [(268, A_CENTRE, 3, 1), (266, A_CENTRE, 2, 1), (266, B_CENTRE, 1, 1), (265, B_CENTRE, 1, 1), (264, A_CENTRE, 1, 3)]
    assert _result(df) == _as_float(_expected(want))
