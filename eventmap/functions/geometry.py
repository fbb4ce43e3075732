"""Point geometry as plain Spark expressions.

A point is ``struct<x: double, y: double>`` in degrees (x longitude, y
latitude).  Keeping it a plain struct lets Parquet push ``geom.x`` /
``geom.y`` predicates down and read the columns vectorised.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmap.schema import EARTH_RADIUS_M, RING_SEGMENTS


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def valid_lon_lat(lon: Column, lat: Column) -> Column:
    return (is_finite(lon) & is_finite(lat)
            & (F.abs(lon) <= F.lit(180.0)) & (F.abs(lat) <= F.lit(90.0)))


def make_point(lon: Column | str, lat: Column | str) -> Column:
    """A WGS84 point, longitude first; NULL unless both are finite and in range."""
    lon, lat = _c(lon).cast("double"), _c(lat).cast("double")
    return F.when(valid_lon_lat(lon, lat),
                  F.struct(lon.alias("x"), lat.alias("y")))


def strictly_inside(x: Column, y: Column, box: tuple[float, float, float, float]) -> Column:
    """x and y strictly inside (west, south, east, north); edges and NULL fail.

    NaN compares greater than every number in Spark, so it fails the upper
    bound and never passes.
    """
    west, south, east, north = box
    return ((x > F.lit(float(west))) & (x < F.lit(float(east)))
            & (y > F.lit(float(south))) & (y < F.lit(float(north))))


def strictly_inside_cols(x: Column, y: Column, west: Column, south: Column,
                         east: Column, north: Column) -> Column:
    """Strict containment against box columns (for joins with area tables)."""
    return (x > west) & (x < east) & (y > south) & (y < north)


def valid_box(west: Column, south: Column, east: Column, north: Column) -> Column:
    """Four non-null bounds with west < east and south < north."""
    return (west.isNotNull() & south.isNotNull() & east.isNotNull() & north.isNotNull()
            & (west < east) & (south < north))


# ---------------------------------------------------------------- Z-order cells

def _axis_cells(bits: int) -> int:
    if bits % 2 or not 0 <= bits <= 62:
        raise ValueError(f"Z-order bits must be even and at most 62, got {bits}")
    return 1 << (bits // 2)


def cell_index_x(x: Column, bits: int) -> Column:
    """Column index of longitude x on a grid of 2^(bits/2) columns."""
    m = _axis_cells(bits)
    return F.least(F.floor((x + F.lit(180.0)) / F.lit(360.0) * F.lit(float(m))), F.lit(m - 1))


def cell_index_y(y: Column, bits: int) -> Column:
    """Row index of latitude y on a grid of 2^(bits/2) rows."""
    m = _axis_cells(bits)
    return F.least(F.floor((y + F.lit(90.0)) / F.lit(180.0) * F.lit(float(m))), F.lit(m - 1))


def _spread_bits(v: Column) -> Column:
    """Move bit k of a value below 2^31 to bit 2k (Morton spreading)."""
    masks = [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
             (2, 0x3333333333333333), (1, 0x5555555555555555)]
    v = v.cast("long")
    for shift, mask in masks:
        v = F.shiftleft(v, shift).bitwiseOR(v).bitwiseAND(F.lit(mask))
    return v


def interleave(ix: Column, iy: Column) -> Column:
    """Z-order (Morton) code: bit k of ix to bit 2k, bit k of iy to bit 2k+1."""
    return _spread_bits(ix).bitwiseOR(F.shiftleft(_spread_bits(iy), 1))


def z2_cell(geom: Column | str, bits: int = 4, as_long: bool = False) -> Column:
    """Cell of a point on a two-dimensional Z-order curve of ``bits`` bits.

    ``bits`` counts both axes (4 bits = a 4 x 4 grid).  A NULL point gives a
    NULL cell (without the guard ``least`` would put it in the top cell).
    """
    g = _c(geom)
    x, y = g.getField("x"), g.getField("y")
    code = interleave(cell_index_x(x, bits), cell_index_y(y, bits))
    code = code if as_long else code.cast("int")
    return F.when(g.isNotNull() & x.isNotNull() & y.isNotNull(), code)


def _range_lo(v: Column, lo: float, span: float, m: int) -> Column:
    """First grid index touched by values strictly greater than v."""
    return F.greatest(F.least(F.floor((v - F.lit(lo)) / F.lit(span) * F.lit(float(m))),
                              F.lit(m - 1)), F.lit(0))


def _range_hi(v: Column, lo: float, span: float, m: int) -> Column:
    """Last grid index touched by values strictly less than v."""
    return F.greatest(F.least(F.ceil((v - F.lit(lo)) / F.lit(span) * F.lit(float(m))) - 1,
                              F.lit(m - 1)), F.lit(0))


def cover_index_ranges(west: Column, south: Column, east: Column, north: Column,
                       bits: int) -> tuple[Column, Column, Column, Column]:
    """Column and row index ranges touched by the open box (ix0, ix1, iy0, iy1)."""
    m = _axis_cells(bits)
    return (_range_lo(west, -180.0, 360.0, m), _range_hi(east, -180.0, 360.0, m),
            _range_lo(south, -90.0, 180.0, m), _range_hi(north, -90.0, 180.0, m))


def cover_cells(west: Column, south: Column, east: Column, north: Column,
                bits: int) -> Column:
    """Array of the Z-order cells that some point strictly inside the box has.

    Built from the index ranges with ``sequence`` and ``flatten``; the caller
    explodes it.  Bounds outside the world are clamped to the grid.
    """
    ix0, ix1, iy0, iy1 = cover_index_ranges(west, south, east, north, bits)
    cells = F.flatten(F.transform(
        F.sequence(iy0, iy1),
        lambda iy: F.transform(F.sequence(ix0, ix1), lambda ix: interleave(ix, iy))))
    # sequence() counts down when start > stop; an empty range has no cells.
    return F.when((ix0 <= ix1) & (iy0 <= iy1), cells).otherwise(F.array().cast("array<bigint>"))


# ---------------------------------------------------------------- distances

def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
                radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


# ---------------------------------------------------------------- buffers

def buffer_ring(geom: Column | str, metres: Column | float = 100.0,
                segments: int = RING_SEGMENTS, radius: float = EARTH_RADIUS_M) -> Column:
    """The closed ring of points at ``metres`` around a point (spherical earth).

    Vertex i = 0..segments has bearing t = 2*pi*(i mod segments)/segments
    measured from north, so the ring starts due north, runs anticlockwise and
    its last vertex equals its first.  Longitudes are not wrapped.  NULL for
    a NULL point, a non-positive distance, or a circle that reaches a pole.
    """
    g = _c(geom)
    dist = metres if isinstance(metres, Column) else F.lit(float(metres))
    x, y = g.getField("x"), g.getField("y")
    d = dist.cast("double") / F.lit(radius)
    p, lam = F.radians(y), F.radians(x)
    sin_p, cos_p, sin_d, cos_d = F.sin(p), F.cos(p), F.sin(d), F.cos(d)

    def vertex(i: Column) -> Column:
        t = F.lit(2.0 * math.pi) * (i % F.lit(segments)) / F.lit(float(segments))
        y2 = F.asin(sin_p * cos_d + cos_p * sin_d * F.cos(t))
        x2 = lam + F.atan2(-F.sin(t) * sin_d * cos_p, cos_d - sin_p * F.sin(y2))
        return F.struct(F.degrees(x2).alias("x"), F.degrees(y2).alias("y"))

    ok = (g.isNotNull() & is_finite(x) & is_finite(y) & dist.isNotNull()
          & (dist > F.lit(0.0)) & (F.abs(y) + F.degrees(d) < F.lit(90.0)))
    return F.when(ok, F.transform(F.sequence(F.lit(0), F.lit(segments)), vertex))


def ring_bounds(ring: Column | str) -> Column:
    """struct(west, south, east, north) of a ring's vertices."""
    r = _c(ring)
    xs = F.transform(r, lambda v: v.getField("x"))
    ys = F.transform(r, lambda v: v.getField("y"))
    return F.struct(F.array_min(xs).alias("west"), F.array_min(ys).alias("south"),
                    F.array_max(xs).alias("east"), F.array_max(ys).alias("north"))
