"""The trips of moving features between their stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmap.functions.geometry import haversine_m
from eventmap.operators.stays import distinct_positions, stay_groups

TRIP_SCHEMA = ("fid string, departed_at timestamp, arrived_at timestamp, positions long, distance_m double, "
               "line array<struct<x: double, y: double>>, day date")
_DAY = 86_400_000_000  # microseconds


def trips(positions: DataFrame, metres: float = 1_000.0, seconds: int = 1_800) -> DataFrame:
    """When, how far and along which line each feature travelled between its stays.

    ``positions`` and the stays are as in :func:`eventmap.operators.stays.stays`.  A trip goes from the
    last position of a stay to the first of the next; the first trip starts at the
    feature's first position, and the last one ends at its last.  A single position is no trip.

    Positions find their trip by feature and day, of which a busy feature has many, so
    its positions are spread over tasks.  Only the line of one trip has to fit in memory.
    """
    seen = distinct_positions(positions).select("fid", F.struct("at", "x", "y").alias("place"))
    found = stay_groups(seen.select("fid", "place.*"), metres, seconds).select(
        "fid", F.struct(F.col("opened").alias("at"), "x", "y").alias("arrived"),
        F.struct(F.col("end.last").alias("at"), F.col("end.last_x").alias("x"), F.col("end.last_y").alias("y")).alias("left"))
    # A feature's first and last position bound its trips like stays of one position.
    ends = seen.groupBy("fid").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    stops = found.union(ends.select("fid", "first", "first")).union(ends.select("fid", "last", "last"))
    next_stop = F.lead("arrived").over(Window.partitionBy("fid").orderBy("left", "arrived"))
    legs = (stops.withColumn("until", next_stop).where("left < until").select("fid", "left", "until")
            .withColumn("day", F.explode(F.expr(f"sequence(left.at div {_DAY}, until.at div {_DAY})"))))
    line = (seen.withColumn("day", F.expr(f"place.at div {_DAY}")).join(legs, ["fid", "day"])
            .where("place between left and until").groupBy("fid", "left", "until")
            .agg(F.array_sort(F.collect_list("place")).alias("line")))

    def travelled(total, i):
        a, b = F.get("line", i - 1), F.get("line", i)
        return total + haversine_m(a["x"], a["y"], b["x"], b["y"])

    return line.select(
        "fid", F.timestamp_micros("left.at").alias("departed_at"), F.timestamp_micros("until.at").alias("arrived_at"),
        F.size("line").cast("long").alias("positions"),
        F.aggregate(F.sequence(F.lit(1), F.size("line") - 1), F.lit(0.0), travelled).alias("distance_m"),
        F.transform("line", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))).alias("line"))
