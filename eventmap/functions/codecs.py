"""Message encodings: 8-byte big-endian longs and feature JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmap.functions.geometry import make_point
from eventmap.schema import FEATURE_ATTRIBUTES

DTG_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
DTG_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def long_to_bytes(n: Column) -> Column:
    """A long as exactly 8 bytes, big-endian two's complement (3 -> 00..03)."""
    return F.unhex(F.lpad(F.hex(n.cast("long")), 16, "0"))


def bytes_to_long(b: Column) -> Column:
    """Inverse of :func:`long_to_bytes` (signed)."""
    return F.conv(F.hex(b), 16, -10).cast("long")


def utf8(c: Column) -> Column:
    """Decode bytes as UTF-8 text (NULL stays NULL, empty bytes give '')."""
    return c.cast("string")


def feature_json(prefix: str = "") -> Column:
    """JSON object of the 27 attributes, nulls kept, dtg as zone-free text."""
    parts = [F.col(prefix + name).alias(name) for name, _, _ in FEATURE_ATTRIBUTES]
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false", "timestampNTZFormat": DTG_TEXT_FORMAT})


def parse_feature_json(text: Column) -> Column:
    """Parse a feature message value into a struct of checks and typed values.

    Result fields: ``is_object`` (one JSON object), ``dtg_ok``, ``geom_ok``
    (NULL geom allowed), ``attrs`` (struct of the 27 typed attributes; absent
    names and JSON null give NULL).
    """
    # In brackets, more than one object or text after it is an error or a longer array.
    # Values are read as JSON text first, so that one mistyped value does not
    # make the whole object unreadable.
    objects = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>",
                          {"allowSingleQuotes": "false"})
    p = F.get(objects, 0)
    # A parser stops at the bracket that closes the array, so a text such as "{...}] x"
    # is tested inside an object too, where that bracket is an error.
    closed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "end int",
                         {"allowSingleQuotes": "false"}).getField("end")
    is_object = F.coalesce((F.size(objects) == 1) & p.isNotNull() & (closed == 1), F.lit(False))

    dtg_text = p.getField("dtg")
    dtg_date = F.try_to_date(F.substring(dtg_text, 1, 10), "yyyy-MM-dd")
    hh = F.substring(dtg_text, 12, 2).try_cast("int")
    mi = F.substring(dtg_text, 15, 2).try_cast("int")
    ss = F.substring(dtg_text, 18, 2).try_cast("int")
    dtg_ok = (dtg_text.rlike(DTG_TEXT_PATTERN) & dtg_date.isNotNull()
              & (hh < 24) & (mi < 60) & (ss < 60))
    dtg = F.when(dtg_ok, F.make_timestamp_ntz(F.year(dtg_date), F.month(dtg_date),
                                             F.dayofmonth(dtg_date), hh, mi, ss))

    geom_text = p.getField("geom")
    g = F.from_json(geom_text, "x double, y double")  # numbers in quotes give NULL
    point = make_point(g.getField("x"), g.getField("y"))
    geom_ok = geom_text.isNull() | point.isNotNull()

    typed = []
    for name, _, kind in FEATURE_ATTRIBUTES:
        if kind == "date":
            typed.append(dtg.alias(name))
        elif kind == "point":
            typed.append(point.alias(name))
        elif kind == "string":
            typed.append(p.getField(name).alias(name))
        else:
            typed.append(p.getField(name).try_cast(kind).alias(name))
    return F.struct(is_object.alias("is_object"), F.coalesce(dtg_ok, F.lit(False)).alias("dtg_ok"),
                    F.coalesce(geom_ok, F.lit(False)).alias("geom_ok"),
                    F.struct(*typed).alias("attrs"))
