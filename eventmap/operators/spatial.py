"""Spatial joins of points with boxes and circles, as grid equi-joins.

Each box (or circle's bounding box) is exploded into the Z-order cells it
covers and each point gets its one cell, so the join is an equi-join on the
cell followed by the exact test.  The cell size follows from the size of the
boxes, whatever their number.  Spark broadcasts the cell table while it is
small by its own measure, and otherwise shuffles both sides and splits crowded cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmap.functions.geometry import (cell_index_x, cell_index_y, cover_index_ranges, haversine_m,
                                         interleave, strictly_inside_cols, valid_box, z2_cell)
from eventmap.schema import EARTH_RADIUS_M
from eventmap.session import written

# Cells that a box may cover on average; a short list of boxes may use more.
CELLS_PER_BOX, CELLS_AT_LEAST = 32, 50_000
# Cell sizes tried, finest first.
LEVELS = tuple(range(30, 1, -2))
# Salt buckets for per-site top-k, so one site with a crowd of candidates is
# ranked by many tasks.
TOPK_SALT = 32
# Cell sizes of the nearest-feature search, coarse to fine.
NEAREST_LEVELS = (6, 12, 18, 24, 30)
# Up to this size a grid has at most 262,144 cells, whatever the data, and is broadcast.
BROADCAST_BITS = 18


def choose_bits(boxes: DataFrame) -> int:
    """Finest cell size (in bits) at which the boxes cover few cells each.

    A box spanning dx degrees of longitude and dy of latitude touches at
    most (dx*m/360 + 2) * (dy*m/180 + 2) cells of an m x m grid.  Summed over
    the boxes this bound needs only four sums, taken in one small aggregate;
    the finest level whose bound fits is chosen.
    """
    dx = F.least(F.col("east"), F.lit(180.0)) - F.greatest(F.col("west"), F.lit(-180.0))
    dy = F.least(F.col("north"), F.lit(90.0)) - F.greatest(F.col("south"), F.lit(-90.0))
    dx, dy = F.greatest(dx, F.lit(0.0)), F.greatest(dy, F.lit(0.0))
    row = boxes.agg(F.coalesce(F.sum(dx * dy), F.lit(0.0)).alias("a"),
                    F.coalesce(F.sum(dx), F.lit(0.0)).alias("sx"),
                    F.coalesce(F.sum(dy), F.lit(0.0)).alias("sy"),
                    F.count(F.lit(1)).alias("n")).collect()[0]

    def bound(b: int) -> int:
        m = float(1 << (b // 2))
        return math.ceil(row.a * m * m / (360.0 * 180.0) + 2 * row.sx * m / 360.0
                         + 2 * row.sy * m / 180.0 + 4 * row.n)

    most = max(CELLS_AT_LEAST, CELLS_PER_BOX * row.n)
    return next((b for b in LEVELS if bound(b) <= most), LEVELS[-1])


def explode_box_cells(boxes: DataFrame, bits: int) -> DataFrame:
    """One row per (box row, covered cell): the box columns plus ``cell``.

    Rows and columns of the grid are exploded one after the other and
    interleaved as plain expressions, which keeps the step code-generated.
    """
    ix0, ix1, iy0, iy1 = cover_index_ranges(F.col("west"), F.col("south"),
                                            F.col("east"), F.col("north"), bits)
    ranged = boxes.where((ix0 <= ix1) & (iy0 <= iy1))
    return (ranged.withColumn("_iy", F.explode(F.sequence(iy0, iy1)))
            .withColumn("_ix", F.explode(F.sequence(ix0, ix1)))
            .withColumn("cell", interleave(F.col("_ix"), F.col("_iy")))
            .drop("_ix", "_iy"))


def join_points_boxes(points: DataFrame, boxes: DataFrame, geom: str = "geom") -> DataFrame:
    """Pairs (point row, box row) with the point strictly inside the box.

    ``boxes`` needs west, south, east, north (degrees, west < east); the
    output has all point and box columns.  Invalid boxes match nothing.
    """
    boxes = boxes.where(valid_box(F.col("west"), F.col("south"), F.col("east"), F.col("north")))
    bits = choose_bits(boxes)
    cells = explode_box_cells(boxes, bits)
    keyed = points.where(F.col(geom).isNotNull()).withColumn(
        "cell", z2_cell(geom, bits, as_long=True))
    joined = keyed.join(cells, "cell")
    return joined.where(strictly_inside_cols(
        F.col(f"{geom}.x"), F.col(f"{geom}.y"), F.col("west"), F.col("south"),
        F.col("east"), F.col("north"))).drop("cell")


def boxes_by_cell(boxes: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Per cell, the boxes that touch it (``boxes``: array of ``key`` and the four bounds),
    and the cell size in bits.

    A join with this table keeps one row per point, as streams need it.
    """
    boxes = boxes.where(valid_box(F.col("west"), F.col("south"), F.col("east"), F.col("north")))
    bits = choose_bits(boxes)
    bounds = F.struct(key, "west", "south", "east", "north")
    return explode_box_cells(boxes, bits).groupBy("cell").agg(F.collect_list(bounds).alias("boxes")), bits


def circle_boxes(sites: DataFrame, lon: str = "lon", lat: str = "lat",
                 radius: str = "radius_m") -> DataFrame:
    """Bounding boxes (one or two, split at the date line) of site circles.

    For angular radius d at latitude p the longitude half-width is
    asin(sin d / cos p); a circle around a pole spans all longitudes.  A
    tiny margin keeps points at exactly the radius inside the box.
    """
    d = F.col(radius) / F.lit(EARTH_RADIUS_M)
    dlat = F.degrees(d) * F.lit(1.0 + 1e-9) + F.lit(1e-9)
    p = F.radians(F.col(lat))
    ratio = F.sin(d) / F.cos(p)
    polar = (F.abs(F.col(lat)) + F.degrees(d) >= F.lit(90.0)) | (ratio >= F.lit(1.0))
    dlon = F.when(polar, F.lit(360.0)).otherwise(
        F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) * F.lit(1.0 + 1e-9) + F.lit(1e-9))
    west, east = F.col(lon) - dlon, F.col(lon) + dlon
    south = F.greatest(F.col(lat) - dlat, F.lit(-90.0)) - F.lit(1e-9)
    north = F.least(F.col(lat) + dlat, F.lit(90.0)) + F.lit(1e-9)
    # Pieces never overlap: a circle wider than a hemisphere of longitude
    # takes the whole range as one piece; otherwise the part past the date
    # line wraps round as a second piece.
    whole = dlon >= F.lit(180.0)
    pieces = F.array(
        F.struct(F.when(whole, F.lit(-180.0)).otherwise(F.greatest(west, F.lit(-180.0))).alias("w"),
                 F.when(whole, F.lit(180.0)).otherwise(F.least(east, F.lit(180.0))).alias("e")),
        F.when(~whole & (east > F.lit(180.0)),
               F.struct(F.lit(-180.0).alias("w"), (east - F.lit(360.0)).alias("e"))),
        F.when(~whole & (west < F.lit(-180.0)),
               F.struct((west + F.lit(360.0)).alias("w"), F.lit(180.0).alias("e"))))
    # Open boxes: widen by an epsilon so closed-circle edges are covered.
    return (sites.withColumn("_piece", F.explode(F.filter(pieces, lambda s: s.isNotNull())))
            .withColumn("west", F.col("_piece.w") - F.lit(1e-9))
            .withColumn("east", F.col("_piece.e") + F.lit(1e-9))
            .withColumn("south", south).withColumn("north", north).drop("_piece"))


def join_points_within(points: DataFrame, sites: DataFrame, geom: str = "geom",
                       lon: str = "lon", lat: str = "lat", radius: str = "radius_m") -> DataFrame:
    """Pairs (point row, site row) with the point within the site's radius.

    Distances are great-circle (haversine) in metres, returned as
    ``distance_m``.  Sites need a position and a positive radius.
    """
    valid = sites.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()
                        & F.col(radius).isNotNull() & (F.col(radius) > 0))
    boxes = circle_boxes(valid, lon, lat, radius)
    pairs = join_points_boxes(points, boxes, geom)
    dist = haversine_m(F.col(lon), F.col(lat), F.col(f"{geom}.x"), F.col(f"{geom}.y"))
    # A circle split at the date line gives two boxes; a point lies in one.
    return (pairs.withColumn("distance_m", dist)
            .where(F.col("distance_m") <= F.col(radius))
            .drop("west", "south", "east", "north"))


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          tiebreak_key: str, salt: int = TOPK_SALT) -> DataFrame:
    """Exact top-k rows per group, ranked by ``order``; adds ``rank``.

    Ranking runs in two rounds: first inside (group, salt) buckets (salt from
    a hash of ``tiebreak_key``), keeping k rows per bucket, then over the at
    most salt * k survivors per group.  A crowded group is therefore ranked
    by many tasks, and the top k of the union of per-bucket top k is exact.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(tiebreak_key)), F.lit(salt)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    first = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (first.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
            .drop("_salt", "_r"))


def nearest_k(points: DataFrame, sites: DataFrame, k: int = 5, key: str = "fid",
              geom: str = "geom", site_key: str = "site_id", lon: str = "lon",
              lat: str = "lat") -> DataFrame:
    """The k nearest points of every site, exact, ties by ``key`` ascending.

    The search goes from coarse cells to fine ones.  At each size, the number of
    points per cell bounds how far a site's k-th point can be, and only cells that
    reach within that bound are split further.  So a site meets the points of a few small
    cells, wherever on the globe they lie.  Of many points at one place only
    the k first by ``key`` can rank, and only they are searched.
    Returns site_key, rank, key, distance_m.
    """
    finest = NEAREST_LEVELS[-1]
    at = points.where(F.col(geom).isNotNull()).select(
        key, F.col(f"{geom}.x").alias("_x"), F.col(f"{geom}.y").alias("_y"))
    placed = written(top_k(at, ["_x", "_y"], [F.col(key)], k, key).select(
        key, "_x", "_y", cell_index_x(F.col("_x"), finest).alias("_ix"),
        cell_index_y(F.col("_y"), finest).alias("_iy")), "nearest-points")
    counts = written(placed.groupBy("_ix", "_iy").agg(F.count(F.lit(1)).alias("_n")), "nearest-cells")
    found = sites.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).select(
        site_key, lon, lat, F.lit(0).cast("long").alias("_ix"), F.lit(0).cast("long").alias("_iy"))
    above = 0
    for bits in NEAREST_LEVELS:
        found = _cells_in_reach(found, _coarser(counts, finest, bits, above), k, bits, site_key, lon, lat)
        above = bits
    distance = haversine_m(F.col(lon), F.col(lat), F.col("_x"), F.col("_y"))
    hits = found.join(placed, ["_ix", "_iy"]).select(site_key, key, distance.alias("distance_m"))
    return top_k(hits, [site_key], [F.col("distance_m"), F.col(key)], k, key).select(
        site_key, F.col("rank").cast("int").alias("rank"), key, "distance_m")


def _coarser(counts: DataFrame, finest: int, bits: int, above: int) -> DataFrame:
    """Points per cell of ``bits`` bits (_cx, _cy, _n), with the cell of ``above`` bits it lies in."""
    down, up = (finest - bits) // 2, (bits - above) // 2
    cells = (counts.groupBy(F.shiftright("_ix", down).alias("_cx"), F.shiftright("_iy", down).alias("_cy"))
             .agg(F.sum("_n").alias("_n"))
             .withColumns({"_ix": F.shiftright("_cx", up), "_iy": F.shiftright("_cy", up)}))
    return F.broadcast(cells) if bits <= BROADCAST_BITS else cells


def _cells_in_reach(found: DataFrame, cells: DataFrame, k: int, bits: int, site_key: str, lon: str,
                    lat: str) -> DataFrame:
    """The cells within those found so far that can hold one of a site's k nearest points."""
    width, height = 360.0 / (1 << bits // 2), 180.0 / (1 << bits // 2)
    x = (F.col("_cx") + 0.5) * width - 180.0
    y = (F.col("_cy") + 0.5) * height - 90.0
    # No point of a cell is farther from its centre than its farthest corner.
    radius = F.greatest(*[haversine_m(x, y, x + width / 2, y + side) for side in (-height / 2, height / 2)])
    centre = haversine_m(F.col(lon), F.col(lat), x, y)
    split = found.join(cells, ["_ix", "_iy"]).withColumns({"_far": centre + radius, "_near": centre - radius})
    of_site = Window.partitionBy(site_key)
    within = F.sum("_n").over(of_site.orderBy("_far").rowsBetween(Window.unboundedPreceding, 0))
    bound = F.min(F.when(F.col("_within") >= k, F.col("_far"))).over(of_site)
    # A metre of slack covers rounding.  Without a bound, the site needs all points.
    return (split.withColumn("_within", within).withColumn("_bound", bound)
            .where("_bound is null or _near <= _bound + 1")
            .select(site_key, lon, lat, F.col("_cx").alias("_ix"), F.col("_cy").alias("_iy")))
