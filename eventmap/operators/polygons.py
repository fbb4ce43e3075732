"""Which points lie in which polygons, concave ones included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmap.functions.geometry import cover_index_ranges, interleave, ring_bounds, z2_cell
from eventmap.operators.spatial import choose_bits


def _inside(edges: Column, x: Column, y: Column) -> Column:
    """Whether a line from the point to the east crosses an odd number of edges."""
    def crossed(e: Column) -> Column:
        at = (e["x2"] - e["x1"]) * (y - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return ((e["y1"] > y) != (e["y2"] > y)) & (x < at)
    return F.size(F.filter(edges, crossed)) % 2 == 1


def join_points_polygons(points: DataFrame, polygons: DataFrame, geom: str = "geom", ring: str = "ring") -> DataFrame:
    """Pairs (point row, polygon row) with the point inside the polygon.

    ``ring`` is a closed ring of points whose edges are straight in longitude and latitude.
    It may go beyond 180 degrees; longitudes 360 degrees apart are the same place.
    Polygons without a ring and points without a position match nothing.  A point on
    an edge may match or not.

    Each polygon is cut into grid cells.  Points in cells that no edge comes near need no
    test; those in others are tested with the edges at their height only.
    """
    corner = F.col(ring)
    edges = F.transform(F.sequence(F.lit(1), F.size(ring) - 1), lambda i: F.struct(
        (F.get(corner, i - 1)["x"] + F.col("_turn")).alias("x1"), F.get(corner, i - 1)["y"].alias("y1"),
        (F.get(corner, i)["x"] + F.col("_turn")).alias("x2"), F.get(corner, i)["y"].alias("y2")))
    turned = (polygons.where(F.size(ring) > 3).withColumn("_bounds", ring_bounds(ring))
              .withColumn("_turn", F.explode(F.array(*[F.lit(d) for d in (-360.0, 0.0, 360.0)])))
              .withColumn("west", F.greatest(F.col("_bounds.west") + F.col("_turn"), F.lit(-180.0)))
              .withColumn("east", F.least(F.col("_bounds.east") + F.col("_turn"), F.lit(180.0)))
              .withColumn("south", F.col("_bounds.south")).withColumn("north", F.col("_bounds.north"))
              .where("west <= east"))
    bits = choose_bits(turned)
    size = 1 << (bits // 2)
    # A little more on each side, so that points on the rim of a cell or of the world are covered.
    ix0, ix1, iy0, iy1 = cover_index_ranges(F.col("west") - 1e-9, F.col("south") - 1e-9, F.col("east") + 1e-9,
                                            F.col("north") + 1e-9, bits)
    west, south = F.col("_ix") * (360.0 / size) - 180.0, F.col("_iy") * (180.0 / size) - 90.0
    east, north = west + 360.0 / size, south + 180.0 / size

    def level(e: Column) -> Column:
        return (F.least(e["y1"], e["y2"]) <= north + 1e-9) & (F.greatest(e["y1"], e["y2"]) >= south - 1e-9)

    def near(e: Column) -> Column:
        return (F.least(e["x1"], e["x2"]) <= east + 1e-9) & (F.greatest(e["x1"], e["x2"]) >= west - 1e-9)

    cells = (turned.withColumn("_edges", edges).withColumn("_iy", F.explode(F.sequence(iy0, iy1)))
             .withColumn("_edges", F.filter("_edges", level)).withColumn("_ix", F.explode(F.sequence(ix0, ix1)))
             .withColumn("_rim", F.exists("_edges", near))
             .where(F.col("_rim") | _inside(F.col("_edges"), (west + east) / 2, (south + north) / 2))
             .select(*polygons.columns, interleave(F.col("_ix"), F.col("_iy")).alias("_cell"),
                     F.when(F.col("_rim"), F.filter("_edges", lambda e: F.greatest(e["x1"], e["x2"]) >= west - 1e-9))
                     .alias("_edges")))
    keyed = points.where(F.col(geom).isNotNull()).withColumn("_cell", z2_cell(geom, bits, as_long=True))
    return keyed.join(cells, "_cell").where(
        F.col("_edges").isNull() | _inside(F.col("_edges"), F.col(f"{geom}.x"), F.col(f"{geom}.y"))).drop("_cell", "_edges")
