"""Geohash cells as native Spark column expressions.

A geohash of ``P`` characters names a cell of a regular grid with ``b = 5P``
bits: ``ny = b // 2`` bits of latitude and ``nx = b - ny`` bits of longitude.
The integer cell indices are

    y = floor(lat / 90 * 2^(ny-1)) + 2^(ny-1)
    x = floor(lon / 180 * 2^(nx-1)) + 2^(nx-1)

and the text interleaves their bits from the top, longitude first, five bits
per character. Everything here is built from JVM-side functions (bit shifts,
``conv``, ``translate``), so it stays inside whole-stage code generation.

Jobs group on the integer ``code`` (the interleaved bits as a long) and render
the text only after aggregating; for equal lengths the text sorts in the same
order as the code because the alphabet is in ascending byte order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Geohash base-32 digits, in value order (digit d is ALPHABET[d]).
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# Standard base-32 digits that Spark's conv() reads and writes, in value order.
CONV_DIGITS = "0123456789abcdefghijklmnopqrstuv"
CONV_DIGITS_UPPER = CONV_DIGITS.upper()

MAX_PRECISION = 12
# A valid geohash: 1 to 12 characters, all from the alphabet. \z anchors at the
# very end so that a trailing line break is not accepted.
VALID_PATTERN = r"^[0123456789bcdefghjkmnpqrstuvwxyz]{1,12}\z"

# Neighbour order and offsets (dy, dx): W, E, NW, N, NE, SW, S, SE.
NEIGHBOUR_OFFSETS = (
    ("W", 0, -1),
    ("E", 0, 1),
    ("NW", 1, -1),
    ("N", 1, 0),
    ("NE", 1, 1),
    ("SW", -1, -1),
    ("S", -1, 0),
    ("SE", -1, 1),
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bit_split(precision: int) -> tuple[int, int]:
    """(ny, nx): latitude and longitude bit counts of a ``precision``-character cell."""
    if not 1 <= precision <= MAX_PRECISION:
        raise ValueError(f"geohash precision must be 1..{MAX_PRECISION}, got {precision}")
    b = 5 * precision
    return b // 2, b - b // 2


# Magic-mask steps that move bit k of a 32-bit value to bit 2k, and back.
SPREAD_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)
GATHER_STEPS = (
    (1, 0x3333333333333333),
    (2, 0x0F0F0F0F0F0F0F0F),
    (4, 0x00FF00FF00FF00FF),
    (8, 0x0000FFFF0000FFFF),
    (16, 0x00000000FFFFFFFF),
)
EVEN_BITS = 0x5555555555555555
LOW_32 = 0xFFFFFFFF


def spread(v) -> Column:
    """Bit k of ``v`` (a value below 2^32) moved to bit 2k, by five mask-and-shift steps.

    Each step reads the previous one twice; whole-stage code generation evaluates
    the repeated sub-expressions once, so the generated code stays small.
    """
    v = _col(v).cast("long").bitwiseAND(F.lit(LOW_32))
    for shift, mask in SPREAD_STEPS:
        v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
    return v


def gather(v, offset: int = 0) -> Column:
    """Bits offset, offset + 2, offset + 4, ... of ``v`` packed into bits 0, 1, 2, ..."""
    v = F.shiftrightunsigned(_col(v).cast("long"), offset).bitwiseAND(F.lit(EVEN_BITS))
    for shift, mask in GATHER_STEPS:
        v = v.bitwiseOR(F.shiftrightunsigned(v, shift)).bitwiseAND(F.lit(mask))
    return v


def interleave(y, x, ny: int, nx: int) -> Column:
    """nx bits of x and ny bits of y interleaved from the top, x first (ny, nx <= 32)."""
    sx, sy = (1, 0) if nx == ny else (0, 1)  # an even bit count puts x on the odd positions
    return F.shiftleft(spread(x), sx).bitwiseOR(F.shiftleft(spread(y), sy))


def deinterleave(code, ny: int, nx: int) -> tuple[Column, Column]:
    """(y, x): the two axes of an interleaved code of nx + ny bits, x first."""
    oy, ox = (0, 1) if nx == ny else (1, 0)
    return gather(code, oy), gather(code, ox)


def add_interleaved(df: DataFrame, y: str, x: str, ny: int, nx: int, name: str) -> DataFrame:
    """Add ``name``: the interleaved code of index columns ``y`` and ``x``."""
    return df.withColumn(name, interleave(y, x, ny, nx))


def add_deinterleaved(df: DataFrame, code: str, ny: int, nx: int, y: str, x: str) -> DataFrame:
    """Add ``y`` and ``x``: the two axes of an interleaved code column."""
    cy, cx = deinterleave(code, ny, nx)
    return df.withColumns({y: cy, x: cx})


def _signed_floor(v: Column, quotient: Column) -> Column:
    """floor(quotient), except that a negative ``v`` whose quotient underflowed to zero
    (a subnormal coordinate) stays on the negative side, as exact arithmetic would."""
    return F.when((v < 0) & (quotient == 0), F.lit(-1).cast("long")).otherwise(F.floor(quotient))


def lat_index(lat, ny: int) -> Column:
    """Row index of the cell holding ``lat`` on a grid of 2^ny rows."""
    half = float(2 ** (ny - 1))
    return _signed_floor(_col(lat), _col(lat) / F.lit(90.0) * F.lit(half)) + F.lit(2 ** (ny - 1))


def lon_index(lon, nx: int) -> Column:
    """Column index of the cell holding ``lon`` on a grid of 2^nx columns."""
    half = float(2 ** (nx - 1))
    return _signed_floor(_col(lon), _col(lon) / F.lit(180.0) * F.lit(half)) + F.lit(2 ** (nx - 1))


def in_domain(lat, lon) -> Column:
    """True for a finite point with -90 <= lat < 90 and -180 <= lon < 180."""
    lat, lon = _col(lat), _col(lon)
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & (lat >= -90.0)
        & (lat < 90.0)
        & (lon >= -180.0)
        & (lon < 180.0)
    )


def add_cell(df: DataFrame, lat, lon, precision: int = 6, name: str = "cell_code") -> DataFrame:
    """Add the interleaved cell code of (lat, lon) as column ``name`` (null outside the domain)."""
    ny, nx = bit_split(precision)
    ty, tx = f"__{name}_y", f"__{name}_x"
    ok = in_domain(lat, lon)
    df = df.withColumns({ty: F.when(ok, lat_index(lat, ny)), tx: F.when(ok, lon_index(lon, nx))})
    return add_interleaved(df, ty, tx, ny, nx, name).drop(ty, tx)


def add_indices(df: DataFrame, code: str, precision: int = 6, y: str = "cell_y", x: str = "cell_x") -> DataFrame:
    """Add the row and column indices of a fixed-precision code column."""
    ny, nx = bit_split(precision)
    return add_deinterleaved(df, code, ny, nx, y, x)


def add_centre(
    df: DataFrame, code: str, precision: int = 6, lat: str = "lat", lon: str = "lon", as_float: bool = False
) -> DataFrame:
    """Add the centre of each code's cell: south edge plus half the height, likewise west."""
    ny, nx = bit_split(precision)
    df = add_indices(df, code, precision, f"__{code}_cy", f"__{code}_cx")
    clat, clon = cell_centre(f"__{code}_cy", f"__{code}_cx", F.lit(ny), F.lit(nx))
    if as_float:
        clat, clon = clat.cast("float"), clon.cast("float")
    return df.withColumns({lat: clat, lon: clon}).drop(f"__{code}_cy", f"__{code}_cx")


def add_bounds(df: DataFrame, code: str, precision: int = 6, names=("s", "w", "n", "e")) -> DataFrame:
    """Add the south, west, north and east edges of each code's cell."""
    ny, nx = bit_split(precision)
    df = add_indices(df, code, precision, f"__{code}_by", f"__{code}_bx")
    b = cell_bounds(f"__{code}_by", f"__{code}_bx", F.lit(ny), F.lit(nx))
    return df.withColumns({n: b[k] for n, k in zip(names, ("s", "w", "n", "e"))}).drop(f"__{code}_by", f"__{code}_bx")


def axis_masks(bits: int) -> tuple[int, int]:
    """(ymask, xmask): the bit positions of each axis in a ``bits``-bit interleaved code."""
    even = sum(1 << i for i in range(0, bits, 2))
    odd = sum(1 << i for i in range(1, bits, 2))
    return (even, odd) if bits % 2 == 0 else (odd, even)


def step_code(code, ymask, xmask, dy, dx) -> Column:
    """Code of the cell at offset (dy, dx) from ``code``, computed on the interleaved bits.

    Dilated-integer arithmetic: filling the other axis's bits with ones lets a +1
    carry run straight through them (and zeros let a -1 borrow through), so no
    de-interleaving is needed. Masking wraps longitude around the globe; a step
    beyond a pole (the latitude bits all ones going north, all zeros going south)
    gives null. ``dy`` and ``dx`` are -1, 0 or 1 and may be columns, as may the masks
    (for codes of varying length).
    """
    c = _col(code)
    ym = ymask if isinstance(ymask, Column) else F.lit(ymask)
    xm = xmask if isinstance(xmask, Column) else F.lit(xmask)
    dy = dy if isinstance(dy, Column) else F.lit(dy)
    dx = dx if isinstance(dx, Column) else F.lit(dx)
    ys, xs = c.bitwiseAND(ym), c.bitwiseAND(xm)
    x2 = (
        F.when(dx == 1, (c.bitwiseOR(ym) + F.lit(1)).bitwiseAND(xm))
        .when(dx == -1, (xs - F.lit(1)).bitwiseAND(xm))
        .otherwise(xs)
    )
    y2 = (
        F.when(dy == 1, (c.bitwiseOR(xm) + F.lit(1)).bitwiseAND(ym))
        .when(dy == -1, (ys - F.lit(1)).bitwiseAND(ym))
        .otherwise(ys)
    )
    beyond_pole = ((dy == 1) & (ys == ym)) | ((dy == -1) & (ys == 0))
    return F.when(~beyond_pole, x2.bitwiseOR(y2))


def neighbour_code(code, precision: int, dy, dx) -> Column:
    """Code of a fixed-precision cell's neighbour at (dy, dx); null beyond a pole."""
    ymask, xmask = axis_masks(5 * precision)
    return step_code(code, ymask, xmask, dy, dx)


def code_text(code, precision: int = 6) -> Column:
    """Render an interleaved code of ``precision`` characters as geohash text."""
    digits = F.conv(_col(code).cast("string"), 10, 32)
    return F.lpad(F.translate(digits, CONV_DIGITS_UPPER, ALPHABET), precision, "0")


def parent_code(code, precision: int, parent_precision: int) -> Column:
    """Code of the enclosing cell ``parent_precision`` characters long."""
    return F.shiftright(_col(code), 5 * (precision - parent_precision))


def is_valid_text(text) -> Column:
    """True when ``text`` is a geohash of 1 to 12 alphabet characters, as given."""
    t = _col(text)
    return F.coalesce(t.rlike(VALID_PATTERN), F.lit(False))


def text_problem(text) -> Column:
    """Why a geohash string cannot be decoded: null, empty, too_long, bad_char, or null if valid."""
    t = _col(text)
    n = F.char_length(t)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(n == 0, F.lit("empty"))
        .when(n > MAX_PRECISION, F.lit("too_long"))
        .when(~t.rlike(r"^[0123456789bcdefghjkmnpqrstuvwxyz]+\z"), F.lit("bad_char"))
    )


def text_code(text) -> Column:
    """Interleaved code of a valid geohash string; null for an invalid one."""
    t = _col(text)
    value = F.conv(F.translate(t, ALPHABET, CONV_DIGITS), 32, 10).cast("long")
    return F.when(is_valid_text(t), value)


def cell_bounds(y, x, ny, nx) -> dict[str, Column]:
    """South, west, north and east edges of cell (y, x); ny and nx may be columns."""
    rows = F.pow(F.lit(2.0), ny)
    cols = F.pow(F.lit(2.0), nx)
    s = _col(y) * F.lit(180.0) / rows - F.lit(90.0)
    w = _col(x) * F.lit(360.0) / cols - F.lit(180.0)
    return {"s": s, "w": w, "n": s + F.lit(180.0) / rows, "e": w + F.lit(360.0) / cols}


def cell_centre(y, x, ny, nx) -> tuple[Column, Column]:
    """Centre (lat, lon) of cell (y, x) as doubles."""
    rows = F.pow(F.lit(2.0), ny)
    cols = F.pow(F.lit(2.0), nx)
    lat = _col(y) * F.lit(180.0) / rows - F.lit(90.0) + F.lit(90.0) / rows
    lon = _col(x) * F.lit(360.0) / cols - F.lit(180.0) + F.lit(180.0) / cols
    return lat, lon


def block_offsets() -> list[tuple[int, int]]:
    """The nine (dy, dx) offsets of a 3x3 block: the cell itself first, then its neighbours."""
    return [(0, 0)] + [(dy, dx) for _, dy, dx in NEIGHBOUR_OFFSETS]


def _shift(name: str, v: Column, n: Column) -> Column:
    return F.call_function(name, v, n)


def add_text_cell(df: DataFrame, text, prefix: str = "cell") -> DataFrame:
    """Decode a geohash text column of any valid length into indices, in staged projections.

    Adds ``{prefix}_code``, ``{prefix}_len``, ``{prefix}_ny``, ``{prefix}_nx``,
    ``{prefix}_y`` and ``{prefix}_x``; all are null for an invalid string. The code
    is left-aligned to 60 bits, split into 30 + 30 bits and shifted back to the
    string's own bit counts, so one plan serves every length.
    """
    t = _col(text)
    code, length, ny, nx = (f"{prefix}_{k}" for k in ("code", "len", "ny", "nx"))
    aligned = f"__{prefix}_aligned"
    df = df.withColumns({code: text_code(t), length: F.when(is_valid_text(t), F.char_length(t))})
    bits = F.col(length) * F.lit(5)
    df = df.withColumns(
        {
            ny: F.floor(bits / F.lit(2)).cast("int"),
            nx: (bits - F.floor(bits / F.lit(2))).cast("int"),
            aligned: _shift("shiftleft", F.col(code), F.lit(60) - bits),
        }
    )
    df = add_deinterleaved(df, aligned, 30, 30, f"__{prefix}_y30", f"__{prefix}_x30")
    df = df.withColumns(
        {
            f"{prefix}_y": _shift("shiftright", F.col(f"__{prefix}_y30"), F.lit(30) - F.col(ny)),
            f"{prefix}_x": _shift("shiftright", F.col(f"__{prefix}_x30"), F.lit(30) - F.col(nx)),
        }
    )
    return df.drop(aligned, f"__{prefix}_y30", f"__{prefix}_x30")


ALIGNED_YMASK, ALIGNED_XMASK = axis_masks(60)


def text_masks(length) -> tuple[Column, Column]:
    """(ymask, xmask) of a code of ``length`` characters (a column)."""
    shift = F.lit(60) - _col(length) * F.lit(5)
    return (
        _shift("shiftright", F.lit(ALIGNED_YMASK), shift),
        _shift("shiftright", F.lit(ALIGNED_XMASK), shift),
    )


def code_text_of_length(code, length) -> Column:
    """Geohash text of a code whose length in characters is a column."""
    digits = F.conv(_col(code).cast("string"), 10, 32)
    return F.lpad(F.translate(digits, CONV_DIGITS_UPPER, ALPHABET), _col(length), "0")
