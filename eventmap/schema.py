"""The event feature type: its attributes, their source fields and types.

The export format is a headerless tab-separated line of 42 fields.  The
feature type picks 27 of them, plus a content-derived id ``fid``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Number of fields in an export line (extra fields are ignored, missing
# fields read as empty).
EXPORT_FIELDS = 42

# Feature attributes in declared order: (name, 1-based source field, type).
# The point takes x (longitude) from field 41 and y (latitude) from field 40.
FEATURE_ATTRIBUTES: list[tuple[str, int | tuple[int, int], str]] = [
    ("globalEventId", 1, "string"),
    ("eventCode", 27, "string"),
    ("eventBaseCode", 28, "string"),
    ("eventRootCode", 29, "string"),
    ("isRootEvent", 26, "int"),
    ("actor1Name", 7, "string"),
    ("actor1Code", 6, "string"),
    ("actor1CountryCode", 8, "string"),
    ("actor1GroupCode", 9, "string"),
    ("actor1EthnicCode", 10, "string"),
    ("actor1Religion1Code", 11, "string"),
    ("actor1Religion2Code", 12, "string"),
    ("actor2Name", 17, "string"),
    ("actor2Code", 16, "string"),
    ("actor2CountryCode", 18, "string"),
    ("actor2GroupCode", 19, "string"),
    ("actor2EthnicCode", 20, "string"),
    ("actor2Religion1Code", 21, "string"),
    ("actor2Religion2Code", 22, "string"),
    ("quadClass", 30, "int"),
    ("goldsteinScale", 31, "double"),
    ("numMentions", 32, "int"),
    ("numSources", 33, "int"),
    ("numArticles", 34, "int"),
    ("avgTone", 35, "double"),
    ("dtg", 2, "date"),
    ("geom", (41, 40), "point"),
]

ATTRIBUTE_NAMES = [name for name, _, _ in FEATURE_ATTRIBUTES]
FEATURE_COLUMNS = ["fid"] + ATTRIBUTE_NAMES

POINT_TYPE = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.TimestampNTZType(),
    "point": POINT_TYPE,
}

ATTRIBUTE_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind]) for name, _, kind in FEATURE_ATTRIBUTES])

# Default query box (west, south, east, north): mainland Australia.
DEFAULT_BOX = (112.8, -43.9, 154.0, -9.1)

# Mean earth radius in metres (GRS 80 mean radius R1).
EARTH_RADIUS_M = 6371008.7714

# Vertices per buffer ring (segments; the ring repeats the first vertex).
RING_SEGMENTS = 32
