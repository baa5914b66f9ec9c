"""Hour frames and calendar features as native column expressions.

Times are wall-clock ``timestamp_ntz`` values, so nothing here depends on the
session time zone. Hours since 1970-01-01 00:00 are computed from the epoch day
and the hour of day, which is exact for any year and never needs a cast of a
timestamp to seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_HOURS = 365 * 24

# Holiday lists per year, as day numbers that the demand extracts compare with.
HOLIDAYS = {
    2014: (1, 20, 48, 106, 131, 146, 167, 185, 244, 286, 315, 331, 332, 359, 360),
    2015: (1, 19, 47, 106, 130, 145, 172, 184, 250, 285, 315, 330, 331, 359),
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_hours(ts) -> Column:
    """Whole hours from 1970-01-01 00:00 to ``ts`` (floor, so negative before 1970)."""
    t = _col(ts)
    return F.unix_date(F.to_date(t)).cast("long") * F.lit(24) + F.hour(t).cast("long")


def hour_frame(ts, modulus: int | None = FRAME_HOURS) -> Column:
    """Hour frame: epoch hours modulo ``modulus`` (never negative); absolute when None."""
    h = epoch_hours(ts)
    return h if modulus is None else F.pmod(h, F.lit(modulus).cast("long"))


def hour_start(hours) -> Column:
    """The timestamp_ntz at the start of epoch hour ``hours``."""
    h = _col(hours)
    day = F.date_from_unix_date(F.floor(h / F.lit(24)).cast("int"))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.pmod(h, F.lit(24)).cast("int"), F.lit(0), F.lit(0)
    )


def truncate_hour(ts) -> Column:
    """``ts`` truncated to the hour, staying timestamp_ntz."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def frame_day_code(tf) -> Column:
    """Day code of a frame: floor(tf / 24) mod 7. A code, not a weekday."""
    return F.pmod(F.floor(_col(tf) / F.lit(24)), F.lit(7)).cast("long")


def frame_hour(tf) -> Column:
    """Hour of day of a frame: tf mod 24."""
    return F.pmod(_col(tf), F.lit(24)).cast("long")


def holiday_flag(day_number, year, holidays: dict[int, tuple[int, ...]] = HOLIDAYS) -> Column:
    """1 when ``day_number`` is in ``year``'s holiday list, else 0 (also for null)."""
    d, y = _col(day_number), _col(year)
    expr = F.lit(0)
    for yr, days in sorted(holidays.items(), reverse=True):
        expr = F.when((y == F.lit(yr)) & d.isin(list(days)), F.lit(1)).otherwise(expr)
    return expr.cast("int")


def _epoch_ntz() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def as_instant(ts) -> Column:
    """A wall-clock timestamp_ntz as the timestamp of the same reading in UTC.

    Event-time operators (watermarks, ``window``) need zoned timestamps; this
    conversion is exact and does not depend on the session time zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ts)))


def wall_clock(instant) -> Column:
    """Inverse of :func:`as_instant`: the UTC reading of a timestamp as timestamp_ntz."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), _epoch_ntz())
