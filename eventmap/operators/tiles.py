"""Summaries of features per map tile, for all zoom levels of a web map."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmap.operators.spatial import top_k
from eventmap.session import written

TILE_SCHEMA = "tile_x int, tile_y int, features long, mentions long, top_fids array<string>, zoom int"


def tile_of(geom: str, zoom: int) -> tuple[Column, Column]:
    """Column and row of a point's tile in the web Mercator grid of 2^zoom x 2^zoom tiles."""
    n = 1 << zoom
    slope = F.tan(F.radians(F.col(f"{geom}.y")))
    # asinh is odd; of negative numbers, Spark's loses digits.
    north = F.signum(slope) * F.asinh(F.abs(slope)) / math.pi
    shares = (F.col(f"{geom}.x") + 180.0) / 360.0, (1.0 - north) / 2.0
    return tuple(F.greatest(F.lit(0), F.least(F.lit(n - 1), F.floor(s * n))).cast("int") for s in shares)


def map_tiles(features: DataFrame, deepest: int = 12, top: int = 10) -> DataFrame:
    """Per zoom level 0..``deepest`` and tile with features: their number, their mentions, and the
    fids of the ``top`` ones with the most mentions (ties by fid).

    ``features`` has fid, geom and numMentions; rows with equal fid are one feature, and those
    without a point are in no tile.  Features are read once, for the deepest level.  All
    other levels come from its sums and its leading features, which are few.
    """
    x, y = tile_of("geom", deepest)
    placed = written(features.where("geom is not null").groupBy("fid")
                     .agg(F.first("geom").alias("geom"), F.max("numMentions").alias("numMentions"))
                     .select("fid", "numMentions", x.alias("tile_x"), y.alias("tile_y")), "placed-features")
    tile = ["zoom", "tile_x", "tile_y"]
    order = [F.desc_nulls_last("numMentions"), F.asc("fid")]

    def all_levels(deepest_level: DataFrame) -> DataFrame:
        return deepest_level.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest)))).withColumns(
            {c: F.expr(f"shiftright({c}, {deepest} - zoom)") for c in ("tile_x", "tile_y")})

    sums = placed.groupBy("tile_x", "tile_y").agg(F.count("*").alias("features"), F.sum("numMentions").alias("mentions"))
    sums = all_levels(sums).groupBy(*tile).agg(F.sum("features").alias("features"), F.sum("mentions").alias("mentions"))
    leading = top_k(placed, ["tile_x", "tile_y"], order, top, "fid").drop("rank")
    leading = (top_k(all_levels(leading), tile, order, top, "fid").groupBy(*tile)
               .agg(F.array_sort(F.collect_list(F.struct("rank", "fid")))["fid"].alias("top_fids")))
    return sums.join(leading, tile)
