"""Successive versions of each event, with the days on which they were current."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmap.functions.parsing import file_day_of
from eventmap.operators.convert import accepted, convert_lines
from eventmap.schema import ATTRIBUTE_NAMES, ATTRIBUTE_SCHEMA
from eventmap.sources.versions import read_version, write_version

_VALUES = ["fid", *[name for name in ATTRIBUTE_NAMES if name != "globalEventId"]]
_KEY = ["globalEventId", "valid_from", "valid_to"]
_TYPES = {f.name: f.dataType for f in ATTRIBUTE_SCHEMA} | {
    "fid": T.StringType(), "valid_from": T.DateType(), "valid_to": T.DateType()}
HISTORY_SCHEMA = T.StructType([T.StructField(name, _TYPES[name]) for name in [*_KEY, *_VALUES]])
# The partition of the versions that are still current.
_CURRENT = "valid_to=__HIVE_DEFAULT_PARTITION__"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions; none if there is no history yet."""
    return read_version(spark, path, HISTORY_SCHEMA).select(*HISTORY_SCHEMA.names)


def read_as_of(spark: SparkSession, path: str, day: datetime.date) -> DataFrame:
    """The events as they stood at the end of a file day, one row each."""
    left = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))
    return read_history(spark, path).where(left & (F.col("valid_from") <= F.lit(day)))


def add_to_history(lines: DataFrame, path: str) -> None:
    """Add export lines (file_name, line_no, line) of later file days to the history in ``path``.

    The last line published on a day stands for it, and opens a version if its content differs
    from the version before.  Lines that can't be converted, or that have no event id or
    file day, take no part.  Days up to the last change that the history holds are known and
    skipped, so a repeated run changes nothing; a correction of an earlier day needs a new history.

    The table is partitioned by ``valid_to``.  Versions that have ended are never
    rewritten, and a read for some day skips those that ended before it.
    """
    history = read_history(lines.sparkSession, path)
    known = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    day = file_day_of("file_name")
    later = lines.where(day.isNotNull() if known is None else day > F.lit(known))
    published = accepted(convert_lines(later, keep=("file_name", "line_no"))).where("globalEventId is not null")
    # Grouped by day first, so that a window holds at most one row a day of an event.
    standing = (published.groupBy("globalEventId", day.alias("valid_from"))
                .agg(F.max_by(F.struct(*_VALUES), F.struct("file_name", "line_no")).alias("last"))
                .select("globalEventId", "valid_from", "last.*"))
    event = Window.partitionBy("globalEventId").orderBy("valid_from")
    versions = (history.where("valid_to is null").drop("valid_to").unionByName(standing)
                .withColumn("_before", F.lag("fid").over(event))
                .where("_before is null or _before <> fid").drop("_before")
                .withColumn("valid_to", F.lead("valid_from").over(event)))
    write_version(versions, path, "valid_to", replaced=[_CURRENT])
