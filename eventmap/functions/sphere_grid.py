"""Grid cells of about equal size all over the sphere, and the cells near a point.

Rows are bands of latitude.  Each has as many columns as keep a cell no wider than
it is high, so cells don't shrink towards the poles as those of a degree grid do.
Columns go round, across the date line.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmap.schema import EARTH_RADIUS_M

_ROW_BITS = 32


def _rows(metres: float) -> int:
    return math.ceil(math.pi * EARTH_RADIUS_M / metres)


def _columns(row: Column, metres: float) -> Column:
    """The number of columns of a row: its longest parallel, cut into cells of ``metres``."""
    height = math.pi / _rows(metres)
    south = row * F.lit(height) - F.lit(math.pi / 2)
    widest = F.when(south > 0, south).when(south + F.lit(height) < 0, south + F.lit(height)).otherwise(F.lit(0.0))
    return F.greatest(F.ceil(F.cos(widest) * F.lit(2 * math.pi * EARTH_RADIUS_M / metres)), F.lit(1)).cast("long")


def _row(y: Column, metres: float) -> Column:
    rows = _rows(metres)
    return F.greatest(F.lit(0), F.least(F.floor((y + 90.0) / 180.0 * rows), F.lit(rows - 1))).cast("long")


def sphere_cell(geom: Column, metres: float) -> Column:
    """The cell of a point; no side of a cell is longer than ``metres``."""
    row = _row(geom["y"], metres)
    columns = _columns(row, metres)
    column = F.pmod(F.floor((geom["x"] + 180.0) / 360.0 * columns), columns)
    return F.shiftleft(row, _ROW_BITS).bitwiseOR(column.cast("long"))


def cells_within(geom: Column, radius: float, metres: float) -> Column:
    """All cells (each once) that may hold a point within ``radius`` metres of a point."""
    reach = radius / EARTH_RADIUS_M + 1e-9
    degrees = math.degrees(reach)
    x, y = geom["x"], geom["y"]
    ratio = F.lit(math.sin(reach)) / F.cos(F.radians(y))
    half = F.when((F.abs(y) + degrees >= 90.0) | (ratio >= 1.0), F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + 1e-9)

    def of_row(row: Column) -> Column:
        columns = _columns(row, metres)
        first = F.floor((x - half + 180.0) / 360.0 * columns).cast("long")
        last = F.floor((x + half + 180.0) / 360.0 * columns).cast("long")
        last = F.least(last, first + columns - 1)
        return F.transform(F.sequence(first, last), lambda column: F.shiftleft(row, _ROW_BITS).bitwiseOR(
            F.pmod(column, columns)))

    return F.flatten(F.transform(F.sequence(_row(y - degrees, metres), _row(y + degrees, metres)), of_row))
