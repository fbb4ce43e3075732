"""Where and when moving features stayed in one place."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmap.schema import EARTH_RADIUS_M
from eventmap.session import written

# A group: when and where it was opened, its last position, and how many it has.
_GROUPS = "fid string, chunk int, opened long, x double, y double, last long, last_x double, last_y double, positions long"
_OPENER = ["opened", "x", "y"]


def stays(positions: DataFrame, metres: float = 1_000.0, seconds: int = 1_800) -> DataFrame:
    """Times in which a feature kept within ``metres`` of one of its positions.

    ``positions`` has fid, timestamp and geom.  In order of time (then x, y), a position joins the
    current group while it is that close to the one that opened the group; otherwise it opens the
    next.  A group of ``seconds`` or more is a stay: fid, start_at, end_at, positions, x and y.
    Repeated positions count once; rows with a null don't count.

    The order decides, so positions are dealt into chunks of that order, and a busy feature has
    several.  All are grouped at once, each as if it began a group.  Then chunks whose
    feature goes on from the one before are grouped again from the group that was open there,
    until none of these changes; tracks soon agree, so this ends after a few rounds.
    """
    whole = stay_groups(distinct_positions(positions), metres, seconds)
    return whole.select("fid", F.timestamp_micros("opened").alias("start_at"),
                        F.timestamp_micros("end.last").alias("end_at"), "positions", "x", "y")


def distinct_positions(positions: DataFrame) -> DataFrame:
    """Each position once: fid, at (microseconds), x and y.  Rows with a null are left out."""
    return written(positions.select("fid", F.unix_micros("timestamp").alias("at"), F.col("geom.x").alias("x"),
                                    F.col("geom.y").alias("y")).dropna().distinct(), "positions")


def stay_groups(seen: DataFrame, metres: float, seconds: int) -> DataFrame:
    """The stays with their first position (opened, x, y) and their last one (``end``)."""
    order = ["fid", "at", "x", "y"]
    chunks = written(seen.repartitionByRange(*order).withColumn("chunk", F.spark_partition_id()), "chunks")
    nothing = F.lit(None).cast("double")
    todo = chunks.select("*", F.lit(None).cast("long").alias("opened"), nothing.alias("open_x"), nothing.alias("open_y"))
    found = written(_grouped(todo, metres), "groups")
    before = Window.partitionBy("fid").orderBy("chunk")
    entered = None
    while True:
        # The group that was open when a feature's next chunk began.
        exits = found.groupBy("fid", "chunk").agg(F.max_by(F.struct(*_OPENER), F.struct("last", *_OPENER)).alias("open"))
        now = exits.select("fid", "chunk", F.lag("open").over(before).alias("open")).where("open is not null")
        changed = now if entered is None else now.join(entered, ["fid", "chunk"]).where("open <> earlier").drop("earlier")
        changed = written(changed, "open-groups")
        if changed.isEmpty():
            break
        todo = chunks.join(changed, ["fid", "chunk"]).select(
            *chunks.columns, "open.opened", F.col("open.x").alias("open_x"), F.col("open.y").alias("open_y"))
        entered = written(now.withColumnRenamed("open", "earlier"), "entered")
        found = written(found.join(changed, ["fid", "chunk"], "anti").unionByName(_grouped(todo, metres)), "groups")
    whole = found.groupBy("fid", *_OPENER).agg(F.max(F.struct("last", "last_x", "last_y")).alias("end"),
                                               F.sum("positions").alias("positions"))
    return whole.where(F.col("end.last") - F.col("opened") >= seconds * 1_000_000)


def _grouped(chunks: DataFrame, metres: float) -> DataFrame:
    """The groups of each feature and chunk, the first of which may go on from an open group."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("at", "x", "y")])
        group = [rows[c][0].as_py() for c in ("opened", "open_x", "open_y")] + [None, None, None, 0]
        groups = [group] if group[0] is not None else []
        for at, x, y in zip(*(rows[c].to_pylist() for c in ("at", "x", "y"))):
            if not groups or _distance(group[1], group[2], x, y) > metres:
                group = [at, x, y, at, x, y, 0]
                groups.append(group)
            group[3:6] = at, x, y
            group[6] += 1
        groups = [g for g in groups if g[6]]
        same = [pa.array([k.as_py()] * len(groups), t) for k, t in zip(key, (pa.string(), pa.int32()))]
        place = (pa.int64(), pa.float64(), pa.float64())
        kinds = (*place, *place, pa.int64())
        return pa.table([*same, *map(pa.array, zip(*groups), kinds)],
                        names=["fid", "chunk", "opened", "x", "y", "last", "last_x", "last_y", "positions"])

    return chunks.groupBy("fid", "chunk").applyInArrow(run, _GROUPS)


def _distance(x1: float, y1: float, x2: float, y2: float) -> float:
    x1, y1, x2, y2 = map(math.radians, (x1, y1, x2, y2))
    part = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(part)))
