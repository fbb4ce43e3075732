"""Small summaries of a feature store that keep counts of distinct events current.

For each load and event day, a sketch of a few kilobytes stands for the event ids of its
rows.  Sketches can be united, so an event that is stored on several days or by
several loads counts once in any period, and the rows are never read again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmap.sources.versions import read_version, write_version

# 2 ** 13 registers: a standard error of about one percent.
SKETCH_BITS = 13
_SCHEMA = "load_id string, day date, events binary"


def summarise_loads(features: DataFrame, path: str, load_ids: Iterable[str] | None = None) -> None:
    """Store the summaries of some loads (or of all there are), in place of their old ones.

    ``features`` has load_id, dtg and globalEventId.  Only the rows of these loads are read, if
    the store is laid out by load.  A load without rows loses its summaries.
    """
    if load_ids is not None:
        load_ids = sorted(set(load_ids))
        features = features.where(F.col("load_id").isin(load_ids))
    days = features.where("dtg is not null").groupBy("load_id", F.to_date("dtg").alias("day")).agg(
        F.hll_sketch_agg("globalEventId", SKETCH_BITS).alias("events"))
    write_version(days, path, "load_id", replaced=None if load_ids is None else [f"load_id={i}" for i in load_ids])


def rolling_distinct_events(spark: SparkSession, path: str, periods: Iterable[int] = (7, 30)) -> DataFrame:
    """Per event day with rows, the estimated number of distinct events of that day and the days
    before it, for periods of so many days: day, events_7d, events_30d."""
    daily = read_version(spark, path, T.StructType.fromDDL(_SCHEMA)).groupBy("day").agg(F.hll_union_agg("events").alias("events"))
    ahead = F.sequence(F.lit(0), F.lit(max(periods) - 1))
    later = daily.select(F.explode(ahead).alias("ago"), "day", "events").select(
        F.date_add("day", F.col("ago")).alias("day"), "ago", "events")
    return later.join(daily.select("day"), "day", "semi").groupBy("day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < days, F.col("events")))).cast("double").alias(
            f"events_{days}d") for days in periods])
