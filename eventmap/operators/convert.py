"""Positional export lines to typed point features.

One ``select`` turns a line into the 27 declared attributes and the
content-derived id ``fid`` (lower-case hex MD5 of the untrimmed line's UTF-8
bytes, so identical lines share it and any changed byte changes it).

Rules: fields are split at every tab (quotes are ordinary characters),
trimmed of spaces, and empty means NULL.  Numbers must be plain: ints an
optional sign and digits within 32 bits, doubles finite decimals.  ``dtg``
(required) is a real calendar date ``yyyyMMdd`` at midnight; ``geom``
(required) takes x from field 41 and y from field 40, finite and in range.
``reject_reason`` is the first of bad_date, bad_point, bad_number that
applies; a rejected row keeps its fid and has NULL attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmap.functions.geometry import make_point, strictly_inside
from eventmap.functions.parsing import (decimal_ok, int_ok, parse_day, parse_decimal, parse_int,
                                        split_fields)
from eventmap.schema import DEFAULT_BOX, FEATURE_ATTRIBUTES

_FIELDS = "_fields"


def fid_of(line: Column | str) -> Column:
    """Content id: lower-case hex MD5 of the line's UTF-8 bytes."""
    line = F.col(line) if isinstance(line, str) else line
    return F.md5(line.cast("binary"))


def with_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Split the line once into a ``_fields`` array of trimmed fields (empty
    as NULL) that later steps index, instead of trimming field by field."""
    if _FIELDS in df.columns:
        return df
    return df.withColumn(_FIELDS, F.transform(
        split_fields(line), lambda v: F.nullif(F.trim(v), F.lit(""))))


def _f(fields: Column, n: int) -> Column:
    """Trimmed field n (from 1) of a ``_fields`` array; NULL when missing."""
    return F.get(fields, n - 1)


def raw_coordinates(fields: Column) -> tuple[Column, Column]:
    """Longitude (field 41) and latitude (field 40) read as decimal numbers."""
    return parse_decimal(_f(fields, 41)), parse_decimal(_f(fields, 40))


def in_box(df: DataFrame, box: tuple[float, float, float, float] = DEFAULT_BOX,
           line: str = "line") -> DataFrame:
    """Keep lines whose text coordinates are strictly inside the box.

    Edges, empty, missing, NaN and unreadable coordinates fail without error;
    swapped axes are not corrected.  Every column is kept.
    """
    df = with_fields(df, line)
    lon, lat = raw_coordinates(F.col(_FIELDS))
    return df.where(F.coalesce(strictly_inside(lon, lat, box), F.lit(False)))


def box_flag(df: DataFrame, box: tuple[float, float, float, float] = DEFAULT_BOX,
             line: str = "line", name: str = "in_box") -> DataFrame:
    """Add a boolean column telling whether the line passes :func:`in_box`."""
    df = with_fields(df, line)
    lon, lat = raw_coordinates(F.col(_FIELDS))
    return df.withColumn(name, F.coalesce(strictly_inside(lon, lat, box), F.lit(False)))


def _attribute_values(fields: Column, attributes=FEATURE_ATTRIBUTES
                      ) -> tuple[dict[str, Column], Column, Column, Column]:
    values: dict[str, Column] = {}
    number_checks = []
    date_ok = point_ok = None
    for name, pos, kind in attributes:
        if kind == "string":
            values[name] = _f(fields, pos)
        elif kind == "int":
            text = _f(fields, pos)
            values[name] = parse_int(text)
            number_checks.append(int_ok(text))
        elif kind == "double":
            text = _f(fields, pos)
            values[name] = parse_decimal(text)
            number_checks.append(decimal_ok(text))
        elif kind == "date":
            values[name] = parse_day(_f(fields, pos))
            date_ok = values[name].isNotNull()
        else:
            x_pos, y_pos = pos
            values[name] = make_point(parse_decimal(_f(fields, x_pos)),
                                      parse_decimal(_f(fields, y_pos)))
            point_ok = values[name].isNotNull()
    numbers_ok = F.lit(True)
    for c in number_checks:
        numbers_ok = numbers_ok & c
    if date_ok is None or point_ok is None:
        raise ValueError("a feature type needs one date and one point attribute")
    return values, date_ok, point_ok, numbers_ok


def convert_lines(df: DataFrame, line: str = "line", keep: tuple[str, ...] = (),
                  attributes=FEATURE_ATTRIBUTES) -> DataFrame:
    """Convert every line: ``keep`` columns, fid, the attributes, reject_reason.

    ``attributes`` is the feature type as (name, source field, kind) entries
    (kinds string, int, double, date, point), by default the event type of
    :mod:`eventmap.schema`.  Accepted and rejected rows come out of the same
    pass; :func:`accepted` keeps the former.
    """
    df = with_fields(df, line)
    values, date_ok, point_ok, numbers_ok = _attribute_values(F.col(_FIELDS), attributes)
    names = [name for name, _, _ in attributes]
    reason = (F.when(~date_ok, F.lit("bad_date"))
              .when(~point_ok, F.lit("bad_point"))
              .when(~numbers_ok, F.lit("bad_number")))
    staged = df.select(*keep, fid_of(line).alias("fid"),
                       *[values[n].alias(n) for n in names],
                       reason.alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    return staged.select(*keep, "fid", *[F.when(ok, F.col(n)).alias(n) for n in names],
                         "reject_reason")


def accepted(converted: DataFrame) -> DataFrame:
    return converted.where(F.col("reject_reason").isNull()).drop("reject_reason")
