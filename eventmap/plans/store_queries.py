"""Jobs over the stored features (fid, 27 attributes, load_id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmap.functions.geometry import buffer_ring, ring_bounds, z2_cell
from eventmap.operators.hotspots import hotspots
from eventmap.operators.rebalance import rebalance_cells
from eventmap.operators.tiles import TILE_SCHEMA, map_tiles
from eventmap.operators.views import preview
from eventmap.plans.ingest import FEATURE_NAME, buffer_query_sql
from eventmap.plans.tables import stored_features
from eventmap.schema import FEATURE_COLUMNS
from eventmap.session import new_run_dir
from eventmap.sources import store as fstore
from eventmap.sources.text_tables import read_text_table, write_text_table
from eventmap.sources.versions import read_version, write_version


def daily_cell_counts(spark: SparkSession, folder: str, bits: int = 8) -> DataFrame:
    """Rows and distinct fids per event day and Z-order cell."""
    sf = stored_features(spark, folder)
    return (sf.select(F.to_date("dtg").alias("day"), z2_cell("geom", bits).alias("z2"), "fid")
            .groupBy("day", "z2")
            .agg(F.count(F.lit(1)).alias("features"), F.count_distinct("fid").alias("distinct_fids")))


def store_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    sf = stored_features(spark, folder)
    return (sf.groupBy(F.to_date("dtg").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("fid").alias("distinct_fids"),
                 F.count_distinct("load_id").alias("loads"),
                 F.min("geom.x").alias("min_x"), F.min("geom.y").alias("min_y"),
                 F.max("geom.x").alias("max_x"), F.max("geom.y").alias("max_y")))


def actor_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    sf = stored_features(spark, folder)
    return (sf.groupBy("actor1Code", F.to_date("dtg").alias("day"))
            .agg(F.count(F.lit(1)).alias("features"), F.sum("numMentions").alias("mentions")))


def approx_distinct_fids_per_day(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct fids per event day (1% relative standard deviation)."""
    sf = stored_features(spark, folder)
    return (sf.groupBy(F.to_date("dtg").alias("day"))
            .agg(F.approx_count_distinct("fid", rsd).cast("double").alias("distinct_fids")))


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first n stored rows by fid then load_id, numbered from 1."""
    top = preview(stored_features(spark, folder), n, ["fid", "load_id"], number="rn")
    return top.select("rn", "fid", "load_id", "globalEventId", "dtg", "actor1Name", "actor2Name")


def distinct_points(spark: SparkSession, folder: str) -> DataFrame:
    """One (fid, geom) per fid; rows with equal fid have equal points."""
    return (stored_features(spark, folder).groupBy("fid")
            .agg(F.first("geom", ignorenulls=True).alias("geom")))


def point_z2_cells(spark: SparkSession, folder: str) -> DataFrame:
    pts = distinct_points(spark, folder)
    return pts.select("fid", z2_cell("geom", 4).alias("z2_4"), z2_cell("geom", 8).alias("z2_8"))


def buffer_ring_bounds(spark: SparkSession, folder: str, metres: float = 100.0) -> DataFrame:
    pts = distinct_points(spark, folder)
    b = ring_bounds(buffer_ring("geom", metres))
    return pts.select("fid", b.west.alias("west"), b.south.alias("south"),
                      b.east.alias("east"), b.north.alias("north"))


def store_buffer_query(spark: SparkSession, folder: str) -> DataFrame:
    """The spatial SQL of the store, over a view of stored_features."""
    return buffer_query_sql(stored_features(spark, folder))


def cell_rebalance(spark: SparkSession, folder: str) -> DataFrame:
    return rebalance_cells(stored_features(spark, folder).select("geom"))


def dedupe_feature_store(spark: SparkSession, root: str, name: str = FEATURE_NAME) -> DataFrame:
    """Rewrite a store with one row per fid, the copy of the latest load, and read it back."""
    fstore.keep_latest_copies(spark, root, name)
    return fstore.read_features(spark, root, name)


def store_load_compaction(spark: SparkSession, root: str, name: str = FEATURE_NAME) -> DataFrame:
    """Merge the small files of every load of a store and read the store back."""
    fstore.compact_loads(spark, root, name)
    return fstore.read_features(spark, root, name)


def read_feature_store(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write stored_features as a store (by load, day, 4-bit cell) and load it
    back from root and type name alone."""
    root = root or new_run_dir(spark, "store")
    fstore.write_features(stored_features(spark, folder), root, FEATURE_NAME, bits=4,
                          mode="overwrite", by_load=True)
    return fstore.read_features(spark, root, FEATURE_NAME)


def pruned_store_read(spark: SparkSession, folder: str, days=("2023-12-25", "2024-01-02"),
                      box=(150.5, -34.2, 151.4, -33.5), root: str | None = None) -> DataFrame:
    """Lay stored_features out by day and 8-bit cell, then read a day range
    inside a box touching only partitions that can match."""
    root = root or new_run_dir(spark, "store8")
    fstore.write_features(stored_features(spark, folder), root, FEATURE_NAME, bits=8,
                          mode="overwrite")
    return fstore.read_pruned(spark, root, FEATURE_NAME, box=box, days=days)


def copy_feature_store(spark: SparkSession, folder: str, src_root: str | None = None,
                       dst_root: str | None = None, bits: int = 8) -> DataFrame:
    """Copy a 4-bit store to a new root at 8-bit cells and read the copy back."""
    src_root = src_root or new_run_dir(spark, "store4")
    dst_root = dst_root or new_run_dir(spark, "store-copy")
    fstore.write_features(stored_features(spark, folder), src_root, FEATURE_NAME, bits=4,
                          mode="overwrite")
    fstore.copy_store(spark, src_root, dst_root, FEATURE_NAME, bits=bits)
    return fstore.read_features(spark, dst_root, FEATURE_NAME, keep_layout=True).select(
        *FEATURE_COLUMNS, "load_id", "day", "z2")



def actor_pair_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows and mentions per (actor1Code, actor2Code) pair and event day.

    Shows which actor pairs dominate each day; a NULL code forms its own
    group.  Partial counts per task come first, so a dominant pair is
    pre-summed before the shuffle.
    """
    sf = stored_features(spark, folder)
    return (sf.groupBy("actor1Code", "actor2Code", F.to_date("dtg").alias("day"))
            .agg(F.count(F.lit(1)).alias("features"), F.sum("numMentions").alias("mentions")))


def cell_day_tone(spark: SparkSession, folder: str, bits: int = 8) -> DataFrame:
    """Per event day and Z-order cell: rows, mean tone and the Goldstein range.

    The map layer a dashboard draws from the store, one row per occupied
    (day, cell).
    """
    sf = stored_features(spark, folder)
    return (sf.groupBy(F.to_date("dtg").alias("day"), z2_cell("geom", bits).alias("z2"))
            .agg(F.count(F.lit(1)).alias("features"), F.avg("avgTone").alias("avg_tone"),
                 F.min("goldsteinScale").alias("min_goldstein"),
                 F.max("goldsteinScale").alias("max_goldstein")))


def daily_event_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Where events piled up each day: density clusters of the stored features."""
    return hotspots(stored_features(spark, folder).select(F.to_date("dtg").alias("day"), "fid", "geom"))


def store_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the store as tab-separated text with header lines, and load the files back."""
    path = f"{new_run_dir(spark, 'text-export')}/features"
    flat = {"geom": [F.col("geom.x").alias("lon"), F.col("geom.y").alias("lat")]}
    rows = stored_features(spark, folder).select(
        *[c for name in [*FEATURE_COLUMNS, "load_id"] for c in flat.get(name, [F.col(name)])])
    write_text_table(rows, path)
    return read_text_table(spark, path, rows.schema)


def build_map_tiles(spark: SparkSession, folder: str, tiles: str | None = None) -> DataFrame:
    """Write the tiles of a web map, partitioned by zoom level, and read them back."""
    tiles = tiles or new_run_dir(spark, "map-tiles")
    features = stored_features(spark, folder).select("fid", "geom", "numMentions")
    write_version(map_tiles(features), tiles, "zoom")
    return read_version(spark, tiles, TILE_SCHEMA).select(
        "zoom", "tile_x", "tile_y", "features", "mentions", "top_fids")
