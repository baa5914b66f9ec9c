"""64-bit Z-order keys as native Spark column expressions.

A point's key interleaves 32 bits of ``x = floor((lon + 180) / 360 * 2^32)`` and
32 bits of ``y = floor((lat + 90) / 180 * 2^32)`` from the top, longitude first,
so bit 63 is the top bit of x and bit 62 the top bit of y. The key is unsigned;
Spark stores it bit for bit in a long, where keys at or above 2^63 read as
negative. ``sortable`` flips the top bit so that signed order equals unsigned
order, which is what range partitioning and Parquet min/max statistics need.

A key prefix of ``p`` bits names a cell of ``p // 2`` latitude bits and
``p - p // 2`` longitude bits; the cell covers the half-open key range
``[prefix * 2^(64-p), (prefix + 1) * 2^(64-p))``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandgrid.functions import geohash as gh

AXIS_BITS = 32
AXIS_CELLS = float(2**32)
AXIS_MAX = 2**32 - 1
SIGN_BIT = -(2**63)  # the long whose only set bit is bit 63


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def axis_index(value, offset: float, span: float) -> Column:
    """floor((value + offset) / span * 2^32), kept at most 2^32 - 1."""
    idx = F.floor((_col(value) + F.lit(offset)) / F.lit(span) * F.lit(AXIS_CELLS))
    return F.least(idx, F.lit(AXIS_MAX))


def add_key(df, lat, lon, name: str = "key"):
    """Add the unsigned 64-bit Z-order key of (lat, lon) as column ``name``.

    Null outside -90 <= lat < 90, -180 <= lon < 180 or for NaN. The axis indices are
    staged in their own projection so the interleaving reads plain columns.
    """
    ty, tx = f"__{name}_y", f"__{name}_x"
    ok = gh.in_domain(lat, lon)
    df = df.withColumns(
        {
            ty: F.when(ok, axis_index(lat, 90.0, 180.0)),
            tx: F.when(ok, axis_index(lon, 180.0, 360.0)),
        }
    )
    return gh.add_interleaved(df, ty, tx, AXIS_BITS, AXIS_BITS, name).drop(ty, tx)


def sortable(key) -> Column:
    """key XOR 2^63: a signed long whose order equals the unsigned order of ``key``."""
    return _col(key).bitwiseXOR(F.lit(SIGN_BIT))


def add_corner(df, key: str, lat: str = "lat", lon: str = "lon"):
    """Add the south-west corner (lat, lon) of each key's cell, the key's 64 bits read unsigned."""
    ty, tx = f"__{key}_ky", f"__{key}_kx"
    df = gh.add_deinterleaved(df, key, AXIS_BITS, AXIS_BITS, ty, tx)
    return df.withColumns(
        {
            lat: F.col(ty) * F.lit(180.0) / F.lit(AXIS_CELLS) - F.lit(90.0),
            lon: F.col(tx) * F.lit(360.0) / F.lit(AXIS_CELLS) - F.lit(180.0),
        }
    ).drop(ty, tx)


def prefix_split(bits: int) -> tuple[int, int]:
    """(ny, nx) of a ``bits``-bit key prefix."""
    if not 1 <= bits <= 64:
        raise ValueError(f"key prefix bits must be 1..64, got {bits}")
    return bits // 2, bits - bits // 2


def key_prefix(key, bits: int) -> Column:
    """The top ``bits`` bits of an unsigned key, as a non-negative long when bits < 64."""
    return F.shiftrightunsigned(_col(key), 64 - bits)


def unsigned_decimal(key) -> Column:
    """An unsigned key as decimal(20,0)."""
    k = _col(key)
    as_dec = k.cast("decimal(20,0)")
    return F.when(k < 0, as_dec + F.lit(Decimal(2**64))).otherwise(as_dec).cast("decimal(20,0)")


def range_bound(prefix, bits: int) -> Column:
    """prefix * 2^(64 - bits) as decimal(20,0); the value 2^64 is allowed as an upper bound."""
    scale = Decimal(2 ** (64 - bits))
    return (_col(prefix).cast("decimal(20,0)") * F.lit(scale)).cast("decimal(21,0)")
