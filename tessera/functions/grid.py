"""Column expressions of the map grid.

Web Mercator XYZ tiles, each split into a lat/lon grid of cells whose nominal
area is set per zoom.  Everything here is a native Spark expression, so it
runs inside whole-stage code generation and needs no shuffle.

Order of floating-point operations follows the definition of the grid, so
that a point on a boundary falls on the same side everywhere:

* tile x = floor(((lon + 180) / 360) * 2^z)
* tile y = floor(((1 - ln(tan(lat*pi/180) + 1/cos(lat*pi/180)) / pi) / 2) * 2^z)
* west  = (x / 2^z) * 360 - 180,  north = (180/pi) * atan(sinh(pi - (2*pi*y) / 2^z))
* rows  = ceil((north - south) / side), cols = ceil((east - west) / side)
* cell  = floor((lon - west) / d_lon) + floor((lat - south) / d_lat) * cols

Tile x, y, cell column and row are capped to their ranges, so a point at
longitude 180 or on the south edge stays inside the last tile or cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latitude and longitude limits of the Web Mercator square.
MIN_LAT, MAX_LAT = -85.051128, 85.051128
MIN_LON, MAX_LON = -180.0, 180.0
# An exact zero coordinate is moved to this value before indexing.
ZERO_NUDGE = 1e-8



def _pi():
    return F.lit(math.pi)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True for a null or NaN coordinate."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def usable_coordinates(lat="lat", lon="lon") -> Column:
    return ~is_missing(lat) & ~is_missing(lon)


def _nudge(c: Column) -> Column:
    return F.when(c == 0.0, F.lit(ZERO_NUDGE)).otherwise(c)


def clamp_lon(lon="lon") -> Column:
    """Longitude limited to [-180, 180], exact zero nudged; null when unusable."""
    lon = _col(lon)
    clamped = F.least(F.greatest(lon, F.lit(MIN_LON)), F.lit(MAX_LON))
    return F.when(~is_missing(lon), _nudge(clamped))


def clamp_lat(lat="lat") -> Column:
    """Latitude limited to the Mercator extent, exact zero nudged; null when unusable."""
    lat = _col(lat)
    clamped = F.least(F.greatest(lat, F.lit(MIN_LAT)), F.lit(MAX_LAT))
    return F.when(~is_missing(lat), _nudge(clamped))


def out_of_range(lat="lat", lon="lon") -> Column:
    """True when clamping or nudging changes a usable coordinate pair."""
    lat, lon = _col(lat), _col(lon)
    return (
        (lon < MIN_LON) | (lon > MAX_LON) | (lat < MIN_LAT) | (lat > MAX_LAT)
        | (lat == 0.0) | (lon == 0.0)
    )


def mercator_x(lon) -> Column:
    """Fraction of the world west of `lon`, in [0, 1]."""
    return (_col(lon) + F.lit(180.0)) / F.lit(360.0)


def mercator_y(lat) -> Column:
    """Fraction of the world north of `lat` on the Mercator square."""
    phi = (_col(lat) * _pi()) / F.lit(180.0)
    return (F.lit(1.0) - F.ln(F.tan(phi) + F.lit(1.0) / F.cos(phi)) / _pi()) / F.lit(2.0)


def _cap(v: Column, hi: Column) -> Column:
    return F.least(F.greatest(v, F.lit(0)), hi)


def tile_coordinate(fraction: Column, n: Column) -> Column:
    """Tile x or y from a Mercator fraction, capped to [0, n-1], as int."""
    return _cap(F.floor(fraction * n), (n - F.lit(1.0)).cast("long")).cast("int")


def zoom_size(zoom) -> Column:
    """2^zoom as a double column."""
    return F.pow(F.lit(2.0), _col(zoom).cast("double"))


def tile_pos(x, y, zoom) -> Column:
    """Flattened tile id x + y * 2^zoom as bigint."""
    return _col(x).cast("long") + _col(y).cast("long") * tiles_per_side(zoom)


def tiles_per_side(zoom) -> Column:
    """2^zoom as bigint."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), _col(zoom).cast("int"))


def tile_west(x, n) -> Column:
    return (_col(x).cast("double") / _col(n)) * F.lit(360.0) - F.lit(180.0)


def tile_north(y, n) -> Column:
    return F.lit(180.0 / math.pi) * F.atan(F.sinh(_pi() - (F.lit(2.0 * math.pi) * _col(y).cast("double")) / _col(n)))


def grid_rows_cols(north, south, east, west, side):
    """(rows, cols, d_lat, d_lon) of a tile's cell grid."""
    north, south, east, west, side = map(_col, (north, south, east, west, side))
    rows = F.ceil((north - south) / side).cast("int")
    cols = F.ceil((east - west) / side).cast("int")
    return rows, cols, (north - south) / rows, (east - west) / cols


def cell_column(lon, west, d_lon, cols) -> Column:
    return _cap(F.floor((_col(lon) - _col(west)) / _col(d_lon)), _col(cols).cast("long") - 1).cast("int")


def cell_row(lat, south, d_lat, rows) -> Column:
    return _cap(F.floor((_col(lat) - _col(south)) / _col(d_lat)), _col(rows).cast("long") - 1).cast("int")


def with_tile_geometry(df, n="n", side="side", x="x", y="y"):
    """Add west, east, north, south, rows, cols, d_lat and d_lon for tile (x, y)."""
    df = df.withColumns({
        "west": tile_west(x, n),
        "east": tile_west(_col(x) + 1, n),
        "north": tile_north(y, n),
        "south": tile_north(_col(y) + 1, n),
    })
    rows, cols, d_lat, d_lon = grid_rows_cols("north", "south", "east", "west", side)
    return df.withColumns({"rows": rows, "cols": cols}).withColumns(
        {"d_lat": (F.col("north") - F.col("south")) / F.col("rows"),
         "d_lon": (F.col("east") - F.col("west")) / F.col("cols")}
    )


def cols_at_zoom(zoom: int, side: float) -> int:
    """Cell columns of every tile of a zoom (the same for all tiles)."""
    n = 2.0 ** zoom
    east, west = (1.0 / n) * 360.0 - 180.0, (0.0 / n) * 360.0 - 180.0
    return math.ceil((east - west) / side)


def cell_address(column, row, cols) -> Column:
    """Cell number of grid column and row: cols * row + column."""
    return _col(cols).cast("long") * _col(row).cast("long") + _col(column).cast("long")


def cell_origin(cell, cols, south, west, d_lat, d_lon):
    """South-west corner (lat, lon) of a cell."""
    cell, cols = _col(cell), _col(cols)
    row = F.floor(cell / cols)
    col = F.pmod(cell, cols)
    return (_col(south) + row * _col(d_lat), _col(west) + col * _col(d_lon))


def regrid_square(cell, from_n: int, to_n: int) -> Column:
    """Cell of a square from_n grid moved onto a coarser square to_n grid."""
    cell = _col(cell).cast("long")
    if from_n == to_n:
        return cell
    ratio = F.lit(from_n / to_n)
    col = F.pmod(cell, F.lit(from_n))
    row = F.floor(cell / F.lit(float(from_n)))
    return F.floor(row / ratio) * F.lit(to_n) + F.floor(col / ratio)


def square_origin(cell, num: int, north, south, east, west):
    """North-west corner of a cell on a square grid whose rows run southward."""
    cell = _col(cell).cast("long")
    d_lat = F.abs((_col(north) - _col(south)) / F.lit(float(num)))
    d_lon = F.abs((_col(east) - _col(west)) / F.lit(float(num)))
    col = F.pmod(cell, F.lit(num))
    row = F.floor(cell / F.lit(float(num)))
    return (_col(north) - row * d_lat, _col(west) + col * d_lon)
