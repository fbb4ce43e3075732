"""Density clusters of located features, free of grid and area borders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmap.functions.geometry import haversine_m
from eventmap.functions.sphere_grid import cells_within, sphere_cell
from eventmap.operators.components import connected_components
from eventmap.session import written


def _distance(a: str, b: str) -> Column:
    return haversine_m(F.col(f"{a}.x"), F.col(f"{a}.y"), F.col(f"{b}.x"), F.col(f"{b}.y"))


def hotspots(features: DataFrame, metres: float = 50_000.0, at_least: int = 4) -> DataFrame:
    """Cluster the features of each day by density.

    ``features`` has day, fid and geom.  A feature with ``at_least`` features of its day within
    ``metres``, itself included, is a core; cores within that distance of each other,
    directly or through others, form a hotspot; another feature near a core joins the
    hotspot of its nearest one (ties: the smaller fid).  Returns day, fid, hotspot (the
    least fid of its cores) and core.  Features near no core give no row; repeated rows
    and rows with a null change nothing.

    Features at the same place are one spot with a weight.  Spots are put in cells so
    small that all in one are near each other: where a cell holds enough features, all are
    cores of one hotspot without a comparison.  Only the few spots of other
    cells are compared with their surroundings, and then cells with cores are linked.
    """
    side = 0.7 * metres  # the diagonal is shorter than ``metres``
    features = features.select("day", "fid", "geom").dropna().distinct()
    spots = features.groupBy("day", "geom").agg(F.count("*").alias("n"), F.min("fid").alias("first"))
    spots = written(spots.withColumn("cell", sphere_cell(F.col("geom"), side)), "spots")
    crowded = spots.groupBy("day", "cell").agg(F.sum("n").alias("of_cell")).where(F.col("of_cell") >= at_least)
    dense = spots.join(crowded, ["day", "cell"], "semi")
    sparse = spots.join(crowded, ["day", "cell"], "anti")

    around = sparse.select("day", F.col("geom").alias("spot"), F.explode(
        cells_within(F.col("geom"), metres, side)).alias("cell"))
    near = written(around.join(spots, ["day", "cell"]).withColumn("distance", _distance("spot", "geom"))
                   .where(F.col("distance") <= metres), "near-spots")
    found = near.groupBy("day", F.col("spot").alias("geom")).agg(F.sum("n").alias("around")).where(
        F.col("around") >= at_least)
    cores = written(dense.unionByName(sparse.join(found, ["day", "geom"], "semi")), "cores")

    links = _linked_cells(cores, metres, side)
    node = F.struct("day", "cell")
    joined = connected_components(links).select("node.*", "component") if not links.isEmpty() else None
    placed = (cores if joined is None else cores.join(joined, ["day", "cell"], "left").withColumn(
        "component", F.coalesce("component", node))).withColumn("component", node if joined is None else F.col("component"))
    names = placed.groupBy("component").agg(F.min("first").alias("hotspot"))
    named = written(placed.join(names, "component").select("day", "geom", "first", "hotspot"), "named-cores")

    nearest = near.join(cores.select("day", F.col("geom").alias("spot")), ["day", "spot"], "anti").join(
        named.select("day", "geom", "hotspot"), ["day", "geom"])
    others = nearest.groupBy("day", "spot").agg(F.min_by("hotspot", F.struct("distance", "first")).alias("hotspot"))
    labels = named.select("day", "geom", "hotspot", F.lit(True).alias("core")).union(
        others.select("day", "spot", "hotspot", F.lit(False)))
    return features.join(labels, ["day", "geom"]).select("day", "fid", "hotspot", "core")


def _linked_cells(cores: DataFrame, metres: float, side: float) -> DataFrame:
    """Pairs of cells (a, b) that hold cores within ``metres`` of each other.

    One core stands for each small block of a cell.  Two blocks whose cores are
    near link their cells; blocks too far apart for any of their cores can't.  Only
    blocks between these bounds, of cells not linked yet, are cut into smaller
    blocks, and at last into single cores.
    """
    keys, sizes = ["day", "cell"], (side / 8, side / 64, 0.0)
    linked, unsure = None, None
    for level, size in enumerate(sizes):
        block = f"block_{level}"
        cores = cores.withColumn(block, sphere_cell(F.col("geom"), size) if size else F.xxhash64("geom"))
        keys = [*keys, block]
        slack = 3.0 * size  # twice a block's diagonal
        blocks = cores.groupBy(*keys).agg(F.min("geom").alias("geom"))
        a, b = (blocks.select("day", *[F.col(c).alias(f"{c}_{s}") for c in (*keys[1:], "geom")]) for s in "ab")
        if unsure is None:
            reach = a.withColumn("cell_b", F.explode(cells_within(F.col("geom_a"), metres + slack, side)))
            pairs = reach.where("cell_a < cell_b").join(b, ["day", "cell_b"])
        else:
            pairs = unsure.join(a, ["day", *[f"{c}_a" for c in keys[1:-1]]]).join(b, ["day", *[f"{c}_b" for c in keys[1:-1]]])
        pairs = written(pairs.withColumn("distance", _distance("geom_a", "geom_b"))
                        .where(F.col("distance") <= metres + slack).drop("geom_a", "geom_b"), "block-pairs")
        now = pairs.where(F.col("distance") <= metres).select("day", "cell_a", "cell_b").distinct()
        linked = now if linked is None else linked.union(now)
        unsure = pairs.drop("distance").join(now, ["day", "cell_a", "cell_b"], "anti")
    return written(linked.select(F.struct("day", F.col("cell_a").alias("cell")).alias("a"),
                                 F.struct("day", F.col("cell_b").alias("cell")).alias("b")), "linked-cells")
