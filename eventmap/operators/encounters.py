"""Pairs of moving features that come close to each other in space and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmap.functions.geometry import haversine_m
from eventmap.functions.sphere_grid import cells_within, sphere_cell

# Positions of one cell and time slot that one task pairs with as many others.
CROWD = 2_000


def encounters(positions: DataFrame, metres: float = 1_000.0, seconds: int = 600) -> DataFrame:
    """Pairs of features with positions within ``metres`` and ``seconds`` of each other.

    ``positions`` has fid, timestamp and geom.  Returns for each pair that meets: fid_a and
    fid_b (the smaller text first); first_at, the earliest time by which both
    had been there; and min_distance_m.  Positions without a fid, time or point don't
    count, and repeated ones change nothing.

    Positions meet in cells of twice the distance and slots of twice the time.  A
    crowded cell and slot is cut into parts on both sides, and each two parts meet in a
    task of their own.
    """
    slot = 2_000_000 * seconds
    at = F.unix_micros("timestamp")
    seen = positions.where("geom is not null").select("fid", at.alias("at"), "geom").dropna().distinct()
    placed = seen.withColumn("cell", sphere_cell(F.col("geom"), 2 * metres)).withColumn("slot", F.floor(F.col("at") / slot))
    crowds = placed.groupBy("cell", "slot").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select(
        "cell", "slot", F.ceil(F.col("n") / CROWD).alias("parts"))

    nearby = (seen.withColumn("cell", F.explode(cells_within(F.col("geom"), metres, 2 * metres)))
              .withColumn("slot", F.explode(F.sequence(F.floor((F.col("at") - slot // 2) / slot),
                                                       F.floor((F.col("at") + slot // 2) / slot)))))
    own = F.pmod(F.xxhash64("fid", "at"), F.coalesce("parts", F.lit(1)))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
    # One side's part is its own and the other side's any, so two positions meet once.
    left = placed.join(crowds, ["cell", "slot"], "left").withColumn("part_a", own).withColumn("part_b", every)
    right = nearby.join(crowds, ["cell", "slot"], "left").withColumn("part_b", own).withColumn("part_a", every)
    left, right = (side.select("cell", "slot", "part_a", "part_b", *[F.col(c).alias(f"{c}_{name}") for c in ("fid", "at", "geom")])
                   for side, name in ((left, "a"), (right, "b")))

    distance = haversine_m(*_xy("geom_a"), *_xy("geom_b"))
    met = (left.join(right, ["cell", "slot", "part_a", "part_b"])
           .where((F.col("fid_a") < F.col("fid_b")) & (F.abs(F.col("at_a") - F.col("at_b")) <= slot // 2))
           .withColumn("distance", distance).where(F.col("distance") <= metres))
    return met.groupBy("fid_a", "fid_b").agg(
        F.timestamp_micros(F.min(F.greatest("at_a", "at_b"))).alias("first_at"), F.min("distance").alias("min_distance_m"))


def _xy(geom: str) -> tuple[Column, Column]:
    return F.col(f"{geom}.x"), F.col(f"{geom}.y")
