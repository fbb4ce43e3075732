"""Spatial functions callable from SQL text.

They are SQL-language temporary functions (``CREATE TEMPORARY FUNCTION …
RETURN <expression>``), so they expand into built-in expressions inside the
plan: no Python runs per row and Catalyst still optimises around them.  The
formulas are those of :mod:`eventmap.functions.geometry`, written in SQL.

* ``st_point(lon, lat)`` - a point, NULL unless finite and in range.
* ``st_bufferPoint(point, metres)`` - the closed 33-vertex ring at a distance.
* ``st_z2(point, bits)`` - the Z-order cell of a point.
* ``st_distanceSphere(a, b)`` - great-circle distance in metres.
* ``st_contains_box(west, south, east, north, point)`` - strict containment.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from eventmap.schema import EARTH_RADIUS_M, RING_SEGMENTS

_POINT = "STRUCT<x: DOUBLE, y: DOUBLE>"
_R = f"{EARTH_RADIUS_M!r}D"
_N = RING_SEGMENTS


def _finite(v: str) -> str:
    return f"({v} IS NOT NULL AND NOT isnan({v}) AND abs({v}) < double('inf'))"


_POINT_BODY = f"""
CASE WHEN {_finite('double(lon)')} AND {_finite('double(lat)')}
      AND abs(double(lon)) <= 180D AND abs(double(lat)) <= 90D
     THEN named_struct('x', double(lon), 'y', double(lat)) END"""

_THETA = f"(2.0D * pi() * (i % {_N}) / {float(_N)!r}D)"
_D = f"(double(metres) / {_R})"
_P = "radians(p.y)"
_LAT2 = f"asin(sin({_P}) * cos({_D}) + cos({_P}) * sin({_D}) * cos({_THETA}))"
_BUFFER_BODY = f"""
CASE WHEN p IS NOT NULL AND {_finite('p.x')} AND {_finite('p.y')}
      AND metres IS NOT NULL AND metres > 0 AND abs(p.y) + degrees({_D}) < 90D
     THEN transform(sequence(0, {_N}), i -> named_struct(
          'x', degrees(radians(p.x) + atan2(-sin({_THETA}) * sin({_D}) * cos({_P}),
                                            cos({_D}) - sin({_P}) * sin({_LAT2}))),
          'y', degrees({_LAT2})))
END"""


def _index(v: str, lo: str, span: str) -> str:
    m = "double(shiftleft(1L, int(bits / 2)))"
    return f"least(floor(({v} + {lo}) / {span} * {m}), shiftleft(1L, int(bits / 2)) - 1)"


_Z2_BODY = f"""
CASE WHEN p IS NOT NULL AND p.x IS NOT NULL AND p.y IS NOT NULL AND bits % 2 = 0
     THEN int(aggregate(sequence(0, int(bits / 2) - 1), 0L,
          (acc, k) -> acc
            | shiftleft(shiftright({_index('p.x', '180.0D', '360.0D')}, k) & 1L, 2 * k)
            | shiftleft(shiftright({_index('p.y', '90.0D', '180.0D')}, k) & 1L, 2 * k + 1)))
END"""

_DISTANCE_BODY = f"""
2.0D * {_R} * asin(sqrt(least(1.0D,
  pow(sin((radians(b.y) - radians(a.y)) / 2), 2)
  + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin((radians(b.x) - radians(a.x)) / 2), 2))))"""

_CONTAINS_BODY = "p.x > west AND p.x < east AND p.y > south AND p.y < north"

FUNCTIONS = {
    "st_point": (f"lon DOUBLE, lat DOUBLE", _POINT, _POINT_BODY),
    "st_bufferPoint": (f"p {_POINT}, metres DOUBLE", f"ARRAY<{_POINT}>", _BUFFER_BODY),
    "st_z2": (f"p {_POINT}, bits INT", "INT", _Z2_BODY),
    "st_distanceSphere": (f"a {_POINT}, b {_POINT}", "DOUBLE", _DISTANCE_BODY),
    "st_contains_box": (f"west DOUBLE, south DOUBLE, east DOUBLE, north DOUBLE, p {_POINT}",
                        "BOOLEAN", _CONTAINS_BODY),
}


def register_spatial_functions(spark: SparkSession) -> list[str]:
    """Register the spatial SQL functions as temporary functions of the session."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
                  f"RETURNS {returns} RETURN {body}")
    return list(FUNCTIONS)
