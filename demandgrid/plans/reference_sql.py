"""Reference SQL (DuckDB dialect) for the jobs whose result is fixed.

Each constant states, as plain SQL over the tables registered as views under
their names, what one job returns. The SQL is written independently of the
Spark plans: geohash cells come from a per-bit loop instead of ``conv``, the
demand measure from the join of pickup and drop-off counts instead of a window,
and neighbourhoods from a brute-force join instead of a scatter. Tests compare
each job with its constant.

The constants are composed from shared fragments below (canonical trips,
strict text parsing, cell indices and text).
"""

from __future__ import annotations

# Geohash base-32 digits, in value order.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
BOX = "{lat} > 35 AND {lat} < 50 AND {lon} > -80 AND {lon} < -50"


def _trimmed(v: str) -> str:
    return f"trim({v})"


def _text_ts(v: str) -> str:
    t = _trimmed(v)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END"
    )


def _text_num(v: str) -> str:
    t = _trimmed(v)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({t} AS DOUBLE) END"


def _feed(layout: str, table: str, pts: str, dts: str, text: bool) -> str:
    ts = _text_ts if text else (lambda v: v)
    num = _text_num if text else (lambda v: v)
    return (
        f"SELECT '{layout}' AS layout, file_month, {ts(pts)} AS pickup_ts, {ts(dts)} AS dropoff_ts, "
        f"{num('pickup_latitude')} AS pickup_lat, {num('pickup_longitude')} AS pickup_lon, "
        f"{num('dropoff_latitude')} AS dropoff_lat, {num('dropoff_longitude')} AS dropoff_lon FROM {table}"
    )


GREEN_TRIPS = _feed("green", "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime", False)
YELLOW_2014_TRIPS = _feed("yellow_2014", "yellow_trips_2014", "pickup_datetime", "dropoff_datetime", True)
YELLOW_2015_TRIPS = _feed("yellow_2015", "yellow_trips_2015", "tpep_pickup_datetime", "tpep_dropoff_datetime", False)
ALL_TRIPS = f"trips AS ({GREEN_TRIPS} UNION ALL {YELLOW_2014_TRIPS} UNION ALL {YELLOW_2015_TRIPS})"


def _valid(prefix: str) -> str:
    return (
        f"{prefix}_ts IS NOT NULL AND {prefix}_lat IS NOT NULL AND {prefix}_lon IS NOT NULL AND "
        + BOX.format(lat=f"{prefix}_lat", lon=f"{prefix}_lon")
    )


PICKUP_VALID = _valid("pickup")
DROPOFF_VALID = _valid("dropoff")
TRIP_VALID = f"({PICKUP_VALID}) AND ({DROPOFF_VALID})"


def _bits(precision: int) -> tuple[int, int]:
    b = 5 * precision
    return b // 2, b - b // 2


def _lat_idx(v: str, precision: int) -> str:
    ny, _ = _bits(precision)
    h = 2 ** (ny - 1)
    return f"(CASE WHEN {v} < 0 AND {v} / 90 * {h}.0 = 0 THEN -1 ELSE CAST(floor({v} / 90 * {h}.0) AS BIGINT) END + {h})"


def _lon_idx(v: str, precision: int) -> str:
    _, nx = _bits(precision)
    h = 2 ** (nx - 1)
    return f"(CASE WHEN {v} < 0 AND {v} / 180 * {h}.0 = 0 THEN -1 ELSE CAST(floor({v} / 180 * {h}.0) AS BIGINT) END + {h})"


def _code(y: str, x: str, ny: int, nx: int) -> str:
    sx, sy = (1, 0) if nx == ny else (0, 1)
    return (
        f"CAST(list_sum(list_transform(range({nx}), lambda k: (({x} >> k) & 1) << (2 * k + {sx}))) "
        f"+ list_sum(list_transform(range({ny}), lambda k: (({y} >> k) & 1) << (2 * k + {sy}))) AS BIGINT)"
    )


def _text(y: str, x: str, precision: int) -> str:
    ny, nx = _bits(precision)
    code = _code(y, x, ny, nx)
    return (
        f"array_to_string(list_transform(range({precision}), lambda i: substr('{ALPHABET}', "
        f"CAST(({code} >> (5 * ({precision - 1} - i))) & 31 AS INTEGER) + 1, 1)), '')"
    )


def _centre(y: str, x: str, precision: int, as_float: bool) -> tuple[str, str]:
    ny, nx = _bits(precision)
    lat = f"({y} * 180.0 / {2**ny} - 90 + 90.0 / {2**ny})"
    lon = f"({x} * 360.0 / {2**nx} - 180 + 180.0 / {2**nx})"
    if as_float:
        return f"CAST({lat} AS FLOAT)", f"CAST({lon} AS FLOAT)"
    return lat, lon


EPOCH_HOURS = "date_diff('hour', TIMESTAMP '1970-01-01', {ts})"
FRAME = "CAST(((" + EPOCH_HOURS + " % 8760) + 8760) % 8760 AS BIGINT)"

# -- trip feeds --------------------------------------------------------------------------------

TRIP_FEED_HARMONISE = f"WITH {ALL_TRIPS} SELECT * FROM trips"

TRIP_VALIDATION_QUARANTINE = f"""
WITH {ALL_TRIPS}, tagged AS (
  SELECT *, CASE
    WHEN pickup_ts IS NULL OR dropoff_ts IS NULL OR pickup_lat IS NULL OR pickup_lon IS NULL
      OR dropoff_lat IS NULL OR dropoff_lon IS NULL THEN 'missing_field'
    WHEN NOT ({BOX.format(lat='pickup_lat', lon='pickup_lon')}) THEN 'pickup_out_of_box'
    WHEN NOT ({BOX.format(lat='dropoff_lat', lon='dropoff_lon')}) THEN 'dropoff_out_of_box'
  END AS reason FROM trips)
SELECT layout, file_month, pickup_ts, dropoff_ts, pickup_lat, pickup_lon, dropoff_lat, dropoff_lon,
  CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason
FROM tagged
"""

ENDS = f"""ends AS (
  SELECT layout, file_month, 'pickup' AS side, pickup_ts AS ts, pickup_lat AS lat, pickup_lon AS lon FROM trips
  WHERE {PICKUP_VALID}
  UNION ALL
  SELECT layout, file_month, 'dropoff', dropoff_ts, dropoff_lat, dropoff_lon FROM trips WHERE {DROPOFF_VALID})"""

VALID_ENDPOINTS = f"""
WITH {ALL_TRIPS}, {ENDS}
SELECT layout, file_month, side, ts, lat, lon, {_text(_lat_idx('lat', 6), _lon_idx('lon', 6), 6)} AS cell FROM ends
"""


def _with_copies(layout: str, table: str, pts: str, dts: str, text: bool) -> str:
    """A feed grouped on all its raw columns, with copies, then harmonised."""
    feed = _feed(layout, f"g_{table}", pts, dts, text).replace("SELECT ", "SELECT copies, ", 1)
    return f"g_{table} AS (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL), h_{table} AS ({feed})"


DEDUP_FEEDS = ", ".join(
    [
        _with_copies("green", "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime", False),
        _with_copies("yellow_2014", "yellow_trips_2014", "pickup_datetime", "dropoff_datetime", True),
        _with_copies("yellow_2015", "yellow_trips_2015", "tpep_pickup_datetime", "tpep_dropoff_datetime", False),
    ]
)
DEDUP_UNION = (
    "dedup AS (SELECT * FROM h_green_trips UNION ALL SELECT * FROM h_yellow_trips_2014 "
    "UNION ALL SELECT * FROM h_yellow_trips_2015)"
)

TRIP_DEDUP = f"""
WITH {DEDUP_FEEDS}, {DEDUP_UNION}
SELECT layout, file_month, pickup_ts, dropoff_ts, pickup_lat, pickup_lon, dropoff_lat, dropoff_lon,
  CAST(copies AS BIGINT) AS copies FROM dedup
"""

FEED_QUALITY_REPORT = f"""
WITH {DEDUP_FEEDS}, {DEDUP_UNION}, flags AS (
  SELECT layout, file_month, copies,
    (pickup_ts IS NULL OR dropoff_ts IS NULL OR pickup_lat IS NULL OR pickup_lon IS NULL
      OR dropoff_lat IS NULL OR dropoff_lon IS NULL) AS missing,
    (coalesce(pickup_lat = 0 AND pickup_lon = 0, false) OR coalesce(dropoff_lat = 0 AND dropoff_lon = 0, false)) AS zero,
    (pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND dropoff_ts <= pickup_ts) AS bad_time,
    coalesce(pickup_ts IS NOT NULL AND strftime(pickup_ts, '%Y-%m') <> file_month, false) AS late,
    ({BOX.format(lat='pickup_lat', lon='pickup_lon')}) AND ({BOX.format(lat='dropoff_lat', lon='dropoff_lon')}) AS inside
  FROM dedup)
SELECT layout, file_month,
  CAST(sum(copies) AS BIGINT) AS n_rows,
  CAST(sum(CASE WHEN missing THEN copies ELSE 0 END) AS BIGINT) AS n_missing,
  CAST(sum(CASE WHEN zero THEN copies ELSE 0 END) AS BIGINT) AS n_zero,
  CAST(sum(CASE WHEN NOT missing AND NOT inside THEN copies ELSE 0 END) AS BIGINT) AS n_out_of_box,
  CAST(sum(CASE WHEN bad_time THEN copies ELSE 0 END) AS BIGINT) AS n_bad_time,
  CAST(sum(CASE WHEN late THEN copies ELSE 0 END) AS BIGINT) AS n_late,
  CAST(sum(copies - 1) AS BIGINT) AS n_repeats
FROM flags GROUP BY layout, file_month
"""

# -- hourly and daily cell counts ---------------------------------------------------------------

PICKUPS = f"""pickups AS (
  SELECT layout, pickup_ts AS ts, {_lat_idx('pickup_lat', 6)} AS y, {_lon_idx('pickup_lon', 6)} AS x
  FROM trips WHERE {PICKUP_VALID})"""

HOURLY_PICKUPS_CITYWIDE = f"""
WITH {ALL_TRIPS}
SELECT date_trunc('hour', pickup_ts) AS hour_start, layout, count(*) AS pickups
FROM trips WHERE {PICKUP_VALID} GROUP BY ALL
"""

PICKUP_COUNTS_HOURLY = f"""
WITH {ALL_TRIPS}, {PICKUPS}
SELECT date_trunc('hour', ts) AS hour_start, {_text('y', 'x', 6)} AS cell, count(*) AS pickups
FROM pickups GROUP BY date_trunc('hour', ts), y, x
"""

DROPOFF_COUNTS_HOURLY = f"""
WITH {ALL_TRIPS}, d AS (
  SELECT dropoff_ts AS ts, {_lat_idx('dropoff_lat', 6)} AS y, {_lon_idx('dropoff_lon', 6)} AS x
  FROM trips WHERE {DROPOFF_VALID})
SELECT date_trunc('hour', ts) AS hour_start, {_text('y', 'x', 6)} AS cell, count(*) AS dropoffs
FROM d GROUP BY date_trunc('hour', ts), y, x
"""

_C_LAT, _C_LON = _centre("y", "x", 6, False)
BUSIEST_CELLS_TOP = f"""
WITH {ALL_TRIPS}, {PICKUPS}, c AS (
  SELECT y, x, {_text('y', 'x', 6)} AS cell, count(*) AS pickups FROM pickups GROUP BY y, x)
SELECT CAST(row_number() OVER (ORDER BY pickups DESC, cell) AS INTEGER) AS rank, cell, pickups,
  {_C_LAT} AS lat, {_C_LON} AS lon
FROM c ORDER BY pickups DESC, cell LIMIT 20
"""

CELL_HOUR_PROFILE = f"""
WITH {ALL_TRIPS}, {PICKUPS}
SELECT {_text('y', 'x', 6)} AS cell, CAST(hour(ts) AS INTEGER) AS hour_of_day,
  dayofweek(ts) IN (0, 6) AS is_weekend, count(*) AS pickups,
  count(*) / CASE WHEN dayofweek(ts) IN (0, 6) THEN 208.0 ELSE 522.0 END AS mean_pickups
FROM pickups
WHERE ts >= TIMESTAMP '2014-01-01' AND ts < TIMESTAMP '2016-01-01'
GROUP BY y, x, hour(ts), dayofweek(ts) IN (0, 6)
"""

CELL_BALANCE_DAILY = f"""
WITH {ALL_TRIPS}, {ENDS}, e AS (SELECT side, CAST(ts AS DATE) AS day, {_lat_idx('lat', 6)} AS y, {_lon_idx('lon', 6)} AS x FROM ends)
SELECT day, {_text('y', 'x', 6)} AS cell, count(*) FILTER (WHERE side = 'pickup') AS pickups,
  count(*) FILTER (WHERE side = 'dropoff') AS dropoffs,
  count(*) FILTER (WHERE side = 'dropoff') - count(*) FILTER (WHERE side = 'pickup') AS net
FROM e GROUP BY day, y, x
"""

CELL_DWELL_BALANCE = f"""
WITH {ALL_TRIPS}, {ENDS}, e AS (SELECT side, date_trunc('hour', ts) AS h, {_lat_idx('lat', 6)} AS y, {_lon_idx('lon', 6)} AS x FROM ends),
c AS (SELECT h, y, x, count(*) FILTER (WHERE side = 'pickup') AS pickups, count(*) FILTER (WHERE side = 'dropoff') AS dropoffs
  FROM e GROUP BY h, y, x)
SELECT c.h AS hour_start, {_text('c.y', 'c.x', 6)} AS cell, c.pickups, c.dropoffs, CAST(sum(b.dropoffs - b.pickups) AS BIGINT) AS balance
FROM c JOIN c AS b ON b.y = c.y AND b.x = c.x AND CAST(b.h AS DATE) = CAST(c.h AS DATE) AND b.h <= c.h
GROUP BY c.h, c.y, c.x, c.pickups, c.dropoffs
"""

DEMAND_RESTATEMENTS = f"""
WITH {ALL_TRIPS}, {ENDS}, e AS (
  SELECT date_trunc('hour', ts) AS h, {_lat_idx('lat', 6)} AS y, {_lon_idx('lon', 6)} AS x, file_month,
    coalesce(file_month > strftime(ts, '%Y-%m'), false) AS late
  FROM ends WHERE side = 'pickup')
SELECT h AS hour_start, {_text('y', 'x', 6)} AS cell, count(*) FILTER (WHERE NOT late) AS published, count(*) AS restated,
  max(file_month) FILTER (WHERE late) AS last_file
FROM e GROUP BY h, y, x HAVING bool_or(late)
"""

BALANCED_REGIONS = f"""
WITH {ALL_TRIPS}, {ENDS},
u AS (SELECT {_text(_lat_idx('lat', 12), _lon_idx('lon', 12), 12)} AS g, count(*) AS k FROM ends WHERE side = 'pickup' GROUP BY g),
e AS (SELECT g, k, n, substr(g, 1, n) AS prefix FROM u, range(1, 13) AS r(n)),
l AS (SELECT prefix, sum(k) AS held FROM e GROUP BY prefix),
r AS (SELECT g, any_value(k) AS k, coalesce(min(n) FILTER (WHERE held * 1000 <= (SELECT sum(k) FROM u)), 12) AS n
  FROM e JOIN l USING (prefix) GROUP BY g)
SELECT substr(g, 1, n) AS region, CAST(n AS INTEGER) AS precision, CAST(sum(k) AS BIGINT) AS pickups FROM r GROUP BY 1, 2
"""

DAILY_TOP_CELLS = f"""
WITH {ALL_TRIPS}, {PICKUPS}, c AS (
  SELECT CAST(ts AS DATE) AS pickup_date, {_text('y', 'x', 6)} AS cell, count(*) AS pickups
  FROM pickups GROUP BY CAST(ts AS DATE), y, x),
r AS (SELECT *, row_number() OVER (PARTITION BY pickup_date ORDER BY pickups DESC, cell) AS rank FROM c)
SELECT pickup_date, CAST(rank AS INTEGER) AS rank, cell, pickups FROM r WHERE rank <= 5
"""

OD_FLOWS = f"""
WITH {ALL_TRIPS}, t AS (
  SELECT {_lat_idx('pickup_lat', 5)} AS oy, {_lon_idx('pickup_lon', 5)} AS ox,
    {_lat_idx('dropoff_lat', 5)} AS dy, {_lon_idx('dropoff_lon', 5)} AS dx FROM trips WHERE {TRIP_VALID})
SELECT {_text('oy', 'ox', 5)} AS origin, {_text('dy', 'dx', 5)} AS destination, count(*) AS trips
FROM t GROUP BY oy, ox, dy, dx
"""

OD_FLOWS_HOURLY = f"""
WITH {ALL_TRIPS}, t AS (
  SELECT date_trunc('hour', pickup_ts) AS h, {_lat_idx('pickup_lat', 5)} AS oy, {_lon_idx('pickup_lon', 5)} AS ox,
    {_lat_idx('dropoff_lat', 5)} AS dy, {_lon_idx('dropoff_lon', 5)} AS dx FROM trips WHERE {TRIP_VALID})
SELECT h AS hour_start, {_text('oy', 'ox', 5)} AS origin, {_text('dy', 'dx', 5)} AS destination, count(*) AS trips
FROM t GROUP BY h, oy, ox, dy, dx
"""

OCCUPIED_CELL_BOUNDS = f"""
WITH {ALL_TRIPS}, {ENDS}, e AS (SELECT {_lat_idx('lat', 6)} AS y, {_lon_idx('lon', 6)} AS x FROM ends)
SELECT {_text('y', 'x', 6)} AS cell, y * 180.0 / 32768 - 90 AS s, x * 360.0 / 32768 - 180 AS w,
  y * 180.0 / 32768 - 90 + 180.0 / 32768 AS n, x * 360.0 / 32768 - 180 + 360.0 / 32768 AS e, count(*) AS ends
FROM e GROUP BY y, x
"""

_NEAR = "n.y BETWEEN c.y - 1 AND c.y + 1 AND (n.x = c.x OR n.x = (c.x + 1) % 32768 OR n.x = (c.x + 32767) % 32768)"

NEIGHBOURHOOD_PICKUPS = f"""
WITH {ALL_TRIPS}, {PICKUPS}, c AS (SELECT y, x, count(*) AS pickups FROM pickups GROUP BY y, x)
SELECT {_text('c.y', 'c.x', 6)} AS cell, c.pickups, CAST(sum(n.pickups) AS BIGINT) AS block_pickups
FROM c JOIN c AS n ON {_NEAR} GROUP BY c.y, c.x, c.pickups
"""

NEIGHBOURHOOD_PICKUPS_HOURLY = f"""
WITH {ALL_TRIPS}, {PICKUPS}, c AS (SELECT date_trunc('hour', ts) AS h, y, x, count(*) AS pickups FROM pickups GROUP BY ALL)
SELECT c.h AS hour_start, {_text('c.y', 'c.x', 6)} AS cell, c.pickups, CAST(sum(n.pickups) AS BIGINT) AS block_pickups
FROM c JOIN c AS n ON n.h = c.h AND {_NEAR} GROUP BY c.h, c.y, c.x, c.pickups
"""

CELL_PREFIX_ROLLUP = f"""
WITH {ALL_TRIPS}, {PICKUPS}, c AS (SELECT date_trunc('hour', ts) AS h, {_text('y', 'x', 6)} AS cell6 FROM pickups),
p AS (SELECT unnest([4, 5, 6]) AS precision)
SELECT CAST(p.precision AS INTEGER) AS precision, substr(cell6, 1, p.precision) AS cell, h AS hour_start, count(*) AS pickups
FROM c, p GROUP BY ALL
"""

ZONE_PICKUPS = f"""
WITH {ALL_TRIPS}, p AS (
  SELECT CAST(pickup_ts AS DATE) AS pickup_date,
    {_text(_lat_idx('pickup_lat', 12), _lon_idx('pickup_lon', 12), 12)} AS cell12
  FROM trips WHERE {PICKUP_VALID}),
z AS (SELECT zone_id, geohash FROM zone_cells WHERE regexp_full_match(geohash, '[{ALPHABET}]{{1,12}}'))
SELECT z.zone_id, p.pickup_date, count(*) AS pickups FROM p JOIN z ON starts_with(p.cell12, z.geohash)
GROUP BY z.zone_id, p.pickup_date
"""

HOTSPOT_COMPONENTS = f"""
WITH RECURSIVE {ALL_TRIPS}, {PICKUPS}, c AS (SELECT y, x, count(*) AS pickups FROM pickups GROUP BY y, x),
busy AS (SELECT y, x, pickups, {_text('y', 'x', 6)} AS cell FROM c WHERE pickups >= 0.001 * (SELECT sum(pickups) FROM c)),
edge AS (SELECT c.cell AS a, n.cell AS b FROM busy c JOIN busy n ON {_NEAR} AND n.cell <> c.cell),
reach(cell, other) AS (SELECT cell, cell FROM busy UNION SELECT e.b, r.other FROM reach r JOIN edge e ON e.a = r.cell),
comp AS (SELECT cell, min(other) AS component FROM reach GROUP BY cell),
sized AS (SELECT component, CAST(count(*) AS INTEGER) AS component_cells, CAST(sum(pickups) AS BIGINT) AS component_pickups
  FROM comp JOIN busy USING (cell) GROUP BY component)
SELECT busy.cell, busy.pickups, comp.component, sized.component_cells, sized.component_pickups
FROM busy JOIN comp USING (cell) JOIN sized USING (component)
"""

# -- demand tables --------------------------------------------------------------------------------


def _demand(
    trips_cte: str,
    validity: str,
    keys: list[str] | None = None,
    frame: str = FRAME,
    condition: str = "d.tf <= p.tf + 2",
    measure: str = "count(d.d_cnt)",
    join: str = "JOIN",
    centre_float: bool = True,
    extra_where: str = "TRUE",
    cell_columns: bool = False,
) -> str:
    """Demand in the join form: pickup counts joined to drop-off counts of the same cell."""
    keys = keys or []
    k = "".join(f"{c}, " for c in keys)
    pk = "".join(f"p.{c}, " for c in keys)
    on_keys = "".join(f"p.{c} = d.{c} AND " for c in keys)
    if validity == "endpoint":
        ends = f"""ends AS (
  SELECT {k}'p' AS side, pickup_ts AS ts, pickup_lat AS lat, pickup_lon AS lon FROM trips WHERE {PICKUP_VALID} AND {extra_where}
  UNION ALL SELECT {k}'d', dropoff_ts, dropoff_lat, dropoff_lon FROM trips WHERE {DROPOFF_VALID} AND {extra_where})"""
    else:
        ends = f"""v AS (SELECT * FROM trips WHERE {TRIP_VALID} AND {extra_where}), ends AS (
  SELECT {k}'p' AS side, pickup_ts AS ts, pickup_lat AS lat, pickup_lon AS lon FROM v
  UNION ALL SELECT {k}'d', dropoff_ts, dropoff_lat, dropoff_lon FROM v)"""
    lat, lon = _centre("y", "x", 6, centre_float)
    return f"""
WITH {trips_cte}, {ends},
e AS (SELECT {k}side, {frame.format(ts='ts')} AS tf, {_lat_idx('lat', 6)} AS y, {_lon_idx('lon', 6)} AS x FROM ends),
p AS (SELECT {k}tf, y, x, count(*) AS p_cnt FROM e WHERE side = 'p' GROUP BY ALL),
d AS (SELECT {k}tf, y, x, count(*) AS d_cnt FROM e WHERE side = 'd' GROUP BY ALL),
j AS (SELECT {pk}p.tf, p.y, p.x, CAST({measure} AS BIGINT) AS d_cnt, CAST(any_value(p.p_cnt) AS INTEGER) AS p_cnt
  FROM p {join} d ON {on_keys}p.y = d.y AND p.x = d.x AND {condition}
  GROUP BY {pk}p.tf, p.y, p.x)
SELECT {k}tf, {"y, x, " if cell_columns else ""}{lat} AS lat, {lon} AS lon, d_cnt, p_cnt FROM j"""


GREEN_ONLY = f"trips AS ({GREEN_TRIPS})"

DEMAND_GREEN_FEED = _demand(GREEN_ONLY, "endpoint")
DEMAND_ABSOLUTE_FRAMES = _demand(GREEN_ONLY, "endpoint", frame="CAST(" + EPOCH_HOURS + " AS BIGINT)")
DEMAND_NO_LOOKAHEAD = _demand(GREEN_ONLY, "endpoint", condition="d.tf BETWEEN p.tf - 23 AND p.tf")
DEMAND_TRIP_MEASURE = _demand(GREEN_ONLY, "endpoint", measure="sum(d.d_cnt)")
DEMAND_KEEP_UNMATCHED = _demand(GREEN_ONLY, "endpoint", join="LEFT JOIN")

_CENTRE_LAT, _CENTRE_LON = _centre("p.y", "p.x", 6, True)
DEMAND_BY_RUN_WINDOW = f"""
WITH {GREEN_ONLY}, {ENDS},
e AS (SELECT file_month, side, {FRAME.format(ts='ts')} AS tf, {_lat_idx('lat', 6)} AS y, {_lon_idx('lon', 6)} AS x FROM ends),
p AS (SELECT file_month, tf, y, x, CAST(count(*) AS INTEGER) AS p_cnt FROM e WHERE side = 'pickup' GROUP BY ALL),
d AS (SELECT DISTINCT file_month, tf, y, x FROM e WHERE side = 'dropoff')
SELECT p.file_month, p.tf, {_CENTRE_LAT} AS lat, {_CENTRE_LON} AS lon,
  count(DISTINCT d.tf) FILTER (WHERE d.file_month IS NOT DISTINCT FROM p.file_month) AS d_cnt,
  count(DISTINCT d.tf) AS d_cnt_one_run, p.p_cnt
FROM p JOIN d ON d.y = p.y AND d.x = p.x AND d.tf <= p.tf + 2
GROUP BY p.file_month, p.tf, p.y, p.x, p.p_cnt
"""

LATEST_FRAMES_TOP = f"""
WITH g AS ({DEMAND_GREEN_FEED})
SELECT CAST(row_number() OVER (ORDER BY tf DESC, lat, lon) AS INTEGER) AS rank, tf, lat, lon, d_cnt, p_cnt
FROM g ORDER BY tf DESC, lat, lon LIMIT 30
"""

_HOURLY = _demand(ALL_TRIPS, "trip", frame="CAST(" + EPOCH_HOURS + " AS BIGINT)", cell_columns=True)
DEMAND_ALL_FEEDS = f"""
WITH hourly AS ({_HOURLY})
SELECT TIMESTAMP '1970-01-01' + to_hours(tf) AS hour_start, {_text('y', 'x', 6)} AS cell, lat, lon, d_cnt, p_cnt FROM hourly
"""
DEMAND_CSV_EXPORT = DEMAND_ALL_FEEDS

CALENDAR_TRUE_FEATURES = f"""
WITH a AS ({DEMAND_ALL_FEEDS})
SELECT *, CAST(dayofweek(hour_start) + 1 AS INTEGER) AS day_of_week, CAST(hour(hour_start) AS INTEGER) AS hour,
  CAST(dayofyear(hour_start) AS INTEGER) AS day_of_year,
  CAST(CASE WHEN year(hour_start) = 2014 AND dayofyear(hour_start) IN (1, 20, 48, 106, 131, 146, 167, 185, 244, 286, 315, 331, 332, 359, 360) THEN 1
    WHEN year(hour_start) = 2015 AND dayofyear(hour_start) IN (1, 19, 47, 106, 130, 145, 172, 184, 250, 285, 315, 330, 331, 359) THEN 1
    ELSE 0 END AS INTEGER) AS is_holiday
FROM a
"""


def _monthly_trips(yellow_sql: str, year: str) -> str:
    return f"trips AS (SELECT * FROM ({yellow_sql} UNION ALL {GREEN_TRIPS}) WHERE file_month LIKE '{year}-%')"


DEMAND_2014_LAYOUT = _demand(_monthly_trips(YELLOW_2014_TRIPS, "2014"), "trip", keys=["file_month"])
DEMAND_2015_LAYOUT = _demand(_monthly_trips(YELLOW_2015_TRIPS, "2015"), "trip", keys=["file_month"])
INCREMENTAL_MONTHLY_DEMAND = DEMAND_2015_LAYOUT


def _stage_counts(yellow_sql: str, year: str) -> str:
    return f"""SELECT '{year}' AS layout, file_month, stage, n_rows FROM (
WITH {_monthly_trips(yellow_sql, year)}, v AS (SELECT * FROM trips WHERE {TRIP_VALID}),
e AS (
  SELECT file_month, 'p' AS side, {FRAME.format(ts='pickup_ts')} AS tf, {_lat_idx('pickup_lat', 6)} AS y, {_lon_idx('pickup_lon', 6)} AS x FROM v
  UNION ALL
  SELECT file_month, 'd', {FRAME.format(ts='dropoff_ts')}, {_lat_idx('dropoff_lat', 6)}, {_lon_idx('dropoff_lon', 6)} FROM v),
p AS (SELECT DISTINCT file_month, tf, y, x FROM e WHERE side = 'p'),
d AS (SELECT DISTINCT file_month, tf, y, x FROM e WHERE side = 'd'),
j AS (SELECT p.file_month, p.tf, p.y, p.x, count(*) AS n FROM p JOIN d ON p.file_month = d.file_month AND p.y = d.y AND p.x = d.x AND d.tf <= p.tf + 2 GROUP BY ALL),
runs AS (SELECT DISTINCT file_month FROM trips),
w AS (
  SELECT r.file_month,
    (SELECT count(*) FROM v WHERE v.file_month = r.file_month AND v.layout <> 'green') AS yellow,
    (SELECT count(*) FROM v WHERE v.file_month = r.file_month AND v.layout = 'green') AS green,
    (SELECT count(*) FROM p WHERE p.file_month = r.file_month) AS pickups,
    (SELECT count(*) FROM d WHERE d.file_month = r.file_month) AS dropoffs,
    (SELECT coalesce(sum(n), 0) FROM j WHERE j.file_month = r.file_month) AS joined,
    (SELECT count(*) FROM j WHERE j.file_month = r.file_month) AS final
  FROM runs r)
SELECT file_month, stage, CAST(n_rows AS BIGINT) AS n_rows FROM (
  SELECT file_month, yellow, green, yellow + green AS "union", pickups, dropoffs, joined, final FROM w)
UNPIVOT (n_rows FOR stage IN (yellow, green, "union", pickups, dropoffs, joined, final)))"""


DEMAND_STAGE_COUNTS = (
    _stage_counts(YELLOW_2014_TRIPS, "2014") + "\nUNION ALL\n" + _stage_counts(YELLOW_2015_TRIPS, "2015")
)

# -- demand extracts and features ------------------------------------------------------------------

EXTRACT_CLEAN = "SELECT extract_year, tf, lat, lon, d_cnt, p_cnt FROM demand_extract WHERE tf IS NOT NULL"
DEMAND_EXTRACT_CLEAN = EXTRACT_CLEAN

_HOLIDAY = """CAST(CASE WHEN extract_year = 2014 AND tf % 365 IN (1, 20, 48, 106, 131, 146, 167, 185, 244, 286, 315, 331, 332, 359, 360) THEN 1
  WHEN extract_year = 2015 AND tf % 365 IN (1, 19, 47, 106, 130, 145, 172, 184, 250, 285, 315, 330, 331, 359) THEN 1 ELSE 0 END AS INTEGER)"""

CALENDAR_FEATURES = f"""
SELECT extract_year, tf, lat, lon, d_cnt, p_cnt, CAST(floor(tf / 24) AS BIGINT) % 7 AS day, tf % 24 AS hour,
  {_HOLIDAY} AS is_holiday
FROM ({EXTRACT_CLEAN})
"""

LABEL_RANKS = f"""
WITH c AS (SELECT extract_year, p_cnt, count(*) AS n_rows FROM ({EXTRACT_CLEAN}) GROUP BY ALL)
SELECT extract_year, p_cnt, n_rows,
  CAST(row_number() OVER (PARTITION BY extract_year ORDER BY n_rows DESC, CAST(p_cnt AS VARCHAR) ASC NULLS LAST) - 1 AS DOUBLE) AS label
FROM c
"""

CATEGORICAL_FEATURES = f"""
WITH f AS ({CALENDAR_FEATURES}), t AS (SELECT * FROM f WHERE extract_year = 2014),
n AS (
  SELECT 'day' AS feature, 0 AS position, count(DISTINCT day) AS n_distinct FROM t
  UNION ALL SELECT 'hour', 1, count(DISTINCT hour) FROM t
  UNION ALL SELECT 'is_holiday', 2, count(DISTINCT is_holiday) FROM t
  UNION ALL SELECT 'lat', 3, count(DISTINCT lat) FROM t
  UNION ALL SELECT 'lon', 4, count(DISTINCT lon) FROM t
  UNION ALL SELECT 'd_cnt', 5, count(DISTINCT d_cnt) FROM t)
SELECT feature, CAST(position AS INTEGER) AS position, CAST(n_distinct AS BIGINT) AS n_distinct, n_distinct <= 4 AS is_categorical FROM n
"""

FORECAST_TRAINING_TABLE = f"""
WITH f AS ({CALENDAR_FEATURES}), r AS ({LABEL_RANKS})
SELECT f.extract_year, f.tf, f.p_cnt, CAST(day AS DOUBLE) AS day, CAST(hour AS DOUBLE) AS hour,
  CAST(is_holiday AS DOUBLE) AS is_holiday, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon,
  CAST(d_cnt AS DOUBLE) AS d_cnt, r.label
FROM f JOIN r ON f.extract_year = r.extract_year AND f.p_cnt IS NOT DISTINCT FROM r.p_cnt
"""

BASELINE_METRICS = f"""
WITH t AS ({FORECAST_TRAINING_TABLE}), train AS (SELECT * FROM t WHERE extract_year = 2014),
test AS (SELECT * FROM t WHERE extract_year = 2015),
hm AS (SELECT hour, avg(label) AS m FROM train GROUP BY hour),
s AS (SELECT test.label, coalesce(hm.m, (SELECT avg(label) FROM train)) AS prediction FROM test LEFT JOIN hm USING (hour)),
mean AS (SELECT avg(label) AS mu FROM s)
SELECT CAST(count(*) AS BIGINT) AS n_test, sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
  CASE WHEN sum((label - mu) * (label - mu)) > 0
    THEN 1 - sum((label - prediction) * (label - prediction)) / sum((label - mu) * (label - mu)) END AS r2
FROM s, mean
"""

# -- venues and zones ----------------------------------------------------------------------------------

NORMALISED_VENUES = """
SELECT venue_id,
  CASE WHEN ok THEN latitude END AS norm_lat,
  CASE WHEN ok THEN CASE WHEN longitude >= -180 AND longitude < 180 THEN longitude
    ELSE (((longitude + 180) % 360 + 360) % 360) - 180 END END AS norm_lon,
  ok AS is_valid
FROM (SELECT *, coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
  AND latitude >= -90 AND latitude < 90, false) AS ok FROM venues)
"""
NORMALISE_VENUES = NORMALISED_VENUES

VENUE_CELLS = f"""
WITH v AS ({NORMALISED_VENUES}), c AS (
  SELECT venue_id, {_text(_lat_idx('norm_lat', 12), _lon_idx('norm_lon', 12), 12)} AS cell12 FROM v WHERE is_valid)
SELECT venue_id, cell12, substr(cell12, 1, 6) AS cell6 FROM c
"""

_VALID_ZONE = f"regexp_full_match(geohash, '[{ALPHABET}]{{1,12}}')"
# per-character digit values, then the row and column bits read back from the interleaved stream
_ZONE_BITS = f"""zb AS (
  SELECT *, length(geohash) AS len, 5 * length(geohash) AS b,
    list_transform(range(5 * length(geohash)), lambda i: (
      (instr('{ALPHABET}', substr(geohash, CAST(i // 5 AS INTEGER) + 1, 1)) - 1) >> (4 - i % 5)) & 1) AS bits
  FROM zones),
zn AS (SELECT *, b // 2 AS ny, b - b // 2 AS nx FROM zb),
zi AS (
  SELECT *,
    list_sum(list_transform(range(b), lambda i: CASE WHEN i % 2 = 1 THEN bits[i + 1] << (ny - 1 - i // 2) ELSE 0 END)) AS y,
    list_sum(list_transform(range(b), lambda i: CASE WHEN i % 2 = 0 THEN bits[i + 1] << (nx - 1 - i // 2) ELSE 0 END)) AS x
  FROM zn)"""

ZONE_CELL_CENTRES = f"""
WITH zones AS (SELECT zone_id, geohash FROM zone_cells WHERE {_VALID_ZONE}), {_ZONE_BITS}
SELECT z.zone_id, y * 180.0 / (2 ** ny) - 90 + 90.0 / (2 ** ny) AS lat, x * 360.0 / (2 ** nx) - 180 + 180.0 / (2 ** nx) AS lon,
  90.0 / (2 ** ny) AS lat_err, 180.0 / (2 ** nx) AS lon_err
FROM zone_cells z LEFT JOIN zi USING (zone_id)
"""

ZONE_CELL_BOUNDS = f"""
WITH zones AS (SELECT DISTINCT geohash FROM zone_cells WHERE {_VALID_ZONE}), {_ZONE_BITS}
SELECT geohash AS cell, y * 180.0 / (2 ** ny) - 90 AS s, x * 360.0 / (2 ** nx) - 180 AS w,
  y * 180.0 / (2 ** ny) - 90 + 180.0 / (2 ** ny) AS n, x * 360.0 / (2 ** nx) - 180 + 360.0 / (2 ** nx) AS e
FROM zi
"""

ZONE_ADJACENCY = f"""
WITH zones AS (SELECT DISTINCT geohash FROM zone_cells WHERE {_VALID_ZONE}), {_ZONE_BITS},
o AS (SELECT * FROM (VALUES (0, 'W', 0, -1), (1, 'E', 0, 1), (2, 'NW', 1, -1), (3, 'N', 1, 0), (4, 'NE', 1, 1),
  (5, 'SW', -1, -1), (6, 'S', -1, 0), (7, 'SE', -1, 1)) AS t(position, direction, dy, dx)),
nb AS (
  SELECT geohash, len, b, ny, nx, o.position, o.direction, y + o.dy AS y2, ((x + o.dx) % (2 ** nx) + (2 ** nx)) % (2 ** nx) AS x2
  FROM zi, o WHERE y + o.dy >= 0 AND y + o.dy < 2 ** ny),
nbits AS (
  SELECT *, list_transform(range(b), lambda i: CASE WHEN i % 2 = 0
      THEN (CAST(x2 AS BIGINT) >> (nx - 1 - i // 2)) & 1
      ELSE (CAST(y2 AS BIGINT) >> (ny - 1 - i // 2)) & 1 END) AS bits2
  FROM nb)
SELECT geohash AS cell, CAST(position AS INTEGER) AS position, direction,
  array_to_string(list_transform(range(len), lambda c: substr('{ALPHABET}',
    CAST(list_sum(list_transform(range(5), lambda j: bits2[c * 5 + j + 1] << (4 - j))) AS INTEGER) + 1, 1)), '') AS neighbour
FROM nbits
"""

ZONE_CELLS_VALIDATION = f"""
SELECT zone_id, geohash, CASE WHEN geohash IS NULL THEN 'null' WHEN length(geohash) = 0 THEN 'empty'
  WHEN length(geohash) > 12 THEN 'too_long' WHEN NOT regexp_full_match(geohash, '[{ALPHABET}]+') THEN 'bad_char' END AS problem
FROM zone_cells
"""

# -- GPS fixes and Z-order keys ---------------------------------------------------------------------------

FIX_DEDUP = """
SELECT fix_id, vehicle_code, fixed_at, received_at, zkey FROM (
  SELECT *, row_number() OVER (PARTITION BY fix_id ORDER BY received_at) AS k FROM gps_fixes) WHERE k = 1
"""

_KEY_Y = "list_sum(list_transform(range(32), lambda k: ((zkey >> (2 * k)) & 1) << k))"
_KEY_X = "list_sum(list_transform(range(32), lambda k: ((zkey >> (2 * k + 1)) & 1) << k))"

FIX_RESTORE = f"""
SELECT fix_id, {_KEY_Y} * 180.0 / 4294967296 - 90 AS lat, {_KEY_X} * 360.0 / 4294967296 - 180 AS lon
FROM (SELECT fix_id, min(zkey) AS zkey FROM gps_fixes WHERE zkey IS NOT NULL GROUP BY fix_id)
"""

LATE_FIX_REPORT = f"""
WITH f AS ({FIX_DEDUP}), d AS (SELECT CAST(fixed_at AS DATE) AS fix_date,
  CAST(trunc(date_diff('microsecond', fixed_at, received_at) / 1000000.0) AS BIGINT) AS delay FROM f)
SELECT fix_date, count(*) AS fixes, count(*) FILTER (WHERE delay > 3600) AS late_1h,
  count(*) FILTER (WHERE delay > 86400) AS late_1d, max(delay) AS max_delay FROM d GROUP BY fix_date
"""

SUPPLY_DEMAND_HOURLY = f"""
WITH {ALL_TRIPS}, {PICKUPS},
f AS (SELECT vehicle_code, fixed_at, {_KEY_Y} * 180.0 / 4294967296 - 90 AS lat, {_KEY_X} * 360.0 / 4294967296 - 180 AS lon
  FROM ({FIX_DEDUP.replace("gps_fixes", "(SELECT * FROM gps_fixes WHERE zkey IS NOT NULL)")})),
s AS (SELECT date_trunc('hour', fixed_at) AS h, {_lat_idx('lat', 6)} AS y, {_lon_idx('lon', 6)} AS x, count(DISTINCT vehicle_code) AS vehicles FROM f GROUP BY ALL),
d AS (SELECT date_trunc('hour', ts) AS h, y, x, count(*) AS pickups FROM pickups GROUP BY ALL)
SELECT h AS hour_start, {_text('y', 'x', 6)} AS cell, CAST(coalesce(s.vehicles, 0) AS BIGINT) AS vehicles,
  CAST(coalesce(d.pickups, 0) AS BIGINT) AS pickups
FROM s FULL OUTER JOIN d USING (h, y, x)
"""

_KEY_IDX = "LEAST(CAST(floor(({v} + {off}) / {span} * 4294967296.0) AS BIGINT), 4294967295)"
_VENUE_KEYS = f"""vk AS (
  SELECT venue_id, {_KEY_IDX.format(v='norm_lat', off=90, span=180)} AS ky, {_KEY_IDX.format(v='norm_lon', off=180, span=360)} AS kx
  FROM ({NORMALISED_VENUES}) WHERE is_valid)"""

VENUE_NEARBY_FIXES = f"""
WITH {_VENUE_KEYS},
v AS (SELECT venue_id, ky >> 14 AS vy, kx >> 14 AS vx FROM vk),
f AS (SELECT DISTINCT fix_id, {_KEY_Y} >> 14 AS fy, {_KEY_X} >> 14 AS fx FROM gps_fixes WHERE zkey IS NOT NULL)
SELECT DISTINCT v.venue_id, f.fix_id FROM v JOIN f
  ON f.fy BETWEEN v.vy - 1 AND v.vy + 1 AND ((f.fx - v.vx + 262144) % 262144 IN (0, 1, 262143))
"""

VENUE_AREA_PICKUPS = f"""
WITH {ALL_TRIPS}, {PICKUPS}, c AS (SELECT y, x, count(*) AS pickups FROM pickups GROUP BY y, x),
v AS (SELECT venue_id, {_lat_idx('norm_lat', 6)} AS y, {_lon_idx('norm_lon', 6)} AS x FROM ({NORMALISED_VENUES}) WHERE is_valid)
SELECT v.venue_id, CAST(coalesce(sum(n.pickups), 0) AS BIGINT) AS pickups
FROM v LEFT JOIN c AS n ON n.y BETWEEN v.y - 1 AND v.y + 1 AND (n.x = v.x OR n.x = (v.x + 1) % 32768 OR n.x = (v.x + 32767) % 32768)
GROUP BY v.venue_id
"""

TRIP_ZORDER_LAYOUT = f"""
WITH {ALL_TRIPS}, k AS (
  SELECT *, {_KEY_IDX.format(v='pickup_lat', off=90, span=180)} AS ky, {_KEY_IDX.format(v='pickup_lon', off=180, span=360)} AS kx
  FROM trips WHERE {TRIP_VALID})
SELECT layout, file_month, pickup_ts, dropoff_ts, pickup_lat, pickup_lon, dropoff_lat, dropoff_lon,
  CAST(list_sum(list_transform(range(32), lambda i:
    (CAST((kx >> i) & 1 AS HUGEINT) << (2 * i + 1)) + (CAST((ky >> i) & 1 AS HUGEINT) << (2 * i))))
    - CAST(9223372036854775808 AS HUGEINT) AS BIGINT) AS pickup_key
FROM k
"""

# -- streaming results (the final tables equal their batch counterparts) -------------------------------------

_Y2015 = f"trips AS ({YELLOW_2015_TRIPS})"

STREAMING_PICKUP_COUNTS = f"""
WITH {_Y2015}, {PICKUPS}
SELECT date_trunc('hour', ts) AS window_start, {_text('y', 'x', 6)} AS cell, count(*) AS pickups
FROM pickups GROUP BY date_trunc('hour', ts), y, x
"""

STREAMING_DEMAND_UPSERT = f"""
WITH {_Y2015}, {ENDS}, e AS (SELECT side, date_trunc('hour', ts) AS h, {_lat_idx('lat', 6)} AS y, {_lon_idx('lon', 6)} AS x FROM ends)
SELECT h AS hour_start, {_text('y', 'x', 6)} AS cell, count(*) FILTER (WHERE side = 'pickup') AS pickups,
  count(*) FILTER (WHERE side = 'dropoff') AS dropoffs
FROM e GROUP BY h, y, x
"""

STREAMING_FIX_DEDUP = FIX_DEDUP

STREAMING_TRIP_VALIDATION = f"""
WITH trips AS ({GREEN_TRIPS})
SELECT file_month, pickup_ts, dropoff_ts, pickup_lat, pickup_lon, dropoff_lat, dropoff_lon, CASE
    WHEN pickup_ts IS NULL OR dropoff_ts IS NULL OR pickup_lat IS NULL OR pickup_lon IS NULL
      OR dropoff_lat IS NULL OR dropoff_lon IS NULL THEN 'missing_field'
    WHEN NOT ({BOX.format(lat='pickup_lat', lon='pickup_lon')}) THEN 'pickup_out_of_box'
    WHEN NOT ({BOX.format(lat='dropoff_lat', lon='dropoff_lon')}) THEN 'dropoff_out_of_box'
  END AS reason
FROM trips
"""

_END_TEXT = {
    end: f"CASE WHEN {BOX.format(lat=f'{end}_lat', lon=f'{end}_lon')} THEN "
    f"{_text(_lat_idx(f'{end}_lat', 12), _lon_idx(f'{end}_lon', 12), 12)} END"
    for end in ("pickup", "dropoff")
}

TRIP_ZONE_TAGGING = f"""
WITH {ALL_TRIPS}, t AS (SELECT *, {_END_TEXT['pickup']} AS p, {_END_TEXT['dropoff']} AS d FROM trips),
ends AS (SELECT p AS cell FROM t UNION SELECT d FROM t),
zoned AS (SELECT cell, zone_id FROM ends JOIN zone_cells ON {_VALID_ZONE} AND starts_with(cell, geohash)
  QUALIFY row_number() OVER (PARTITION BY cell ORDER BY length(geohash) DESC, updated_at DESC NULLS LAST, zone_id) = 1)
SELECT layout, file_month, pickup_ts, dropoff_ts, pz.zone_id AS pickup_zone, dz.zone_id AS dropoff_zone
FROM t LEFT JOIN zoned AS pz ON pz.cell = p LEFT JOIN zoned AS dz ON dz.cell = d
"""

# All 3x3 blocks of all precisions as rows and columns of the grid; a key's code interleaves both, columns first.
SEARCH_PRECISION_PROFILE = f"""
WITH {_VENUE_KEYS},
grid AS (SELECT p, p // 2 AS ny, p - p // 2 AS nx FROM (SELECT unnest(range(1, 65)) AS p)),
f AS (SELECT {_KEY_Y} AS fy, {_KEY_X} AS fx FROM (SELECT *, row_number() OVER (PARTITION BY fix_id ORDER BY received_at) AS k
  FROM gps_fixes WHERE zkey IS NOT NULL) WHERE k = 1),
blocks AS (SELECT DISTINCT p, ny, nx, venue_id, (ky >> (32 - ny)) + dy AS y, ((kx >> (32 - nx)) + dx + (1::BIGINT << nx)) % (1::BIGINT << nx) AS x
  FROM vk, grid, (SELECT unnest([-1, 0, 1]) AS dy), (SELECT unnest([-1, 0, 1]) AS dx)
  WHERE (ky >> (32 - ny)) + dy >= 0 AND (ky >> (32 - ny)) + dy < (1::BIGINT << ny)),
codes AS (SELECT p, venue_id, list_sum(list_transform(range(32), lambda k:
  (((x >> k) & 1)::HUGEINT << (2 * k + CASE WHEN nx = ny THEN 1 ELSE 0 END)) + (((y >> k) & 1)::HUGEINT << (2 * k + CASE WHEN nx = ny THEN 0 ELSE 1 END))))
  ::HUGEINT AS code FROM blocks),
runs AS (SELECT p, count(*) AS key_ranges FROM (SELECT p, code - lag(code) OVER (PARTITION BY p, venue_id ORDER BY code) AS step FROM codes)
  WHERE step IS NULL OR step > 1 GROUP BY p),
held AS (SELECT p, fy >> (32 - ny) AS y, fx >> (32 - nx) AS x, count(*) AS n FROM f, grid GROUP BY ALL),
hits AS (SELECT p, venue_id, sum(n) AS n FROM blocks JOIN held USING (p, y, x) GROUP BY p, venue_id),
met AS (SELECT p, sum(n) AS matches, count(*) AS venues_hit FROM hits GROUP BY p)
SELECT CAST(p AS INTEGER) AS p, CAST(coalesce(key_ranges, 0) AS BIGINT) AS key_ranges, CAST(coalesce(matches, 0) AS BIGINT) AS matches,
  coalesce(venues_hit, 0) AS venues_hit FROM grid LEFT JOIN runs USING (p) LEFT JOIN met USING (p)
"""
