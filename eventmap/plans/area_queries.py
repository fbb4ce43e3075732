"""Jobs joining stored features with watch areas (boxes) and sites (circles)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmap.functions.geometry import buffer_ring, cover_cells, make_point, valid_box
from eventmap.functions.sql import register_spatial_functions
from eventmap.operators.polygons import join_points_polygons
from eventmap.operators.spatial import join_points_boxes, join_points_within, nearest_k
from eventmap.plans.tables import stored_features, table

# Spatial SQL over the sites: point, 32-segment ring and 8-bit cell.
SITE_FUNCTIONS_SQL = """
SELECT site_id,
       st_bufferPoint(st_point(lon, lat), radius_m) AS ring,
       st_z2(st_point(lon, lat), 8) AS cell
FROM watch_sites
"""


def valid_areas(spark: SparkSession, folder: str) -> DataFrame:
    a = table(spark, folder, "watch_areas")
    return a.where(valid_box(F.col("west"), F.col("south"), F.col("east"), F.col("north")))


def multi_area_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid area: rows strictly inside, distinct event ids, first and last dtg."""
    areas = valid_areas(spark, folder).select("area_id", "west", "south", "east", "north")
    pts = stored_features(spark, folder).select("geom", "globalEventId", "dtg")
    hits = join_points_boxes(pts, areas)
    agg = hits.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("features"),
        F.count_distinct("globalEventId").alias("distinct_events"),
        F.min("dtg").alias("first_dtg"), F.max("dtg").alias("last_dtg"))
    return (areas.select("area_id").join(agg, "area_id", "left")
            .select("area_id", F.coalesce("features", F.lit(0)).cast("long").alias("features"),
                    F.coalesce("distinct_events", F.lit(0)).cast("long").alias("distinct_events"),
                    "first_dtg", "last_dtg"))


def area_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    areas = valid_areas(spark, folder).select("area_id", "west", "south", "east", "north")
    pts = stored_features(spark, folder).select("geom", "dtg", "numMentions")
    hits = join_points_boxes(pts, areas)
    return (hits.groupBy("area_id", F.to_date("dtg").alias("day"))
            .agg(F.count(F.lit(1)).alias("features"), F.sum("numMentions").alias("mentions")))


def points_near_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, the (fid, load_id) within its radius with row count and distance.

    Rows are counted per (fid, load_id, point) before the join, so repeated
    rows are joined once.
    """
    sites = table(spark, folder, "watch_sites").select("site_id", "lon", "lat", "radius_m")
    pts = (stored_features(spark, folder).groupBy("fid", "load_id", "geom")
           .agg(F.count(F.lit(1)).alias("n")))
    hits = join_points_within(pts, sites)
    return hits.select("site_id", "fid", "load_id", "n", "distance_m")


def site_nearest_features(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    sites = table(spark, folder, "watch_sites").select("site_id", "lon", "lat")
    pts = (stored_features(spark, folder).groupBy("fid")
           .agg(F.first("geom", ignorenulls=True).alias("geom")))
    return nearest_k(pts, sites, k=k)


def point_buffers(spark: SparkSession, folder: str) -> DataFrame:
    """Every site replaced by its 33 ring vertices: site_id, vertex, x, y."""
    sites = table(spark, folder, "watch_sites")
    ring = buffer_ring(make_point("lon", "lat"), F.col("radius_m"))
    return (sites.select("site_id", F.posexplode(ring).alias("vertex", "v"))
            .select("site_id", F.col("vertex").cast("int"), F.col("v.x").alias("x"),
                    F.col("v.y").alias("y")))


def spatial_sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Register the spatial functions and call them from SQL text."""
    register_spatial_functions(spark)
    table(spark, folder, "watch_sites").createOrReplaceTempView("watch_sites")
    return spark.sql(SITE_FUNCTIONS_SQL)


def area_cover_cells(spark: SparkSession, folder: str, bits: int = 8) -> DataFrame:
    areas = valid_areas(spark, folder)
    cells = areas.select("area_id", F.explode(cover_cells(
        F.col("west"), F.col("south"), F.col("east"), F.col("north"), bits)).alias("z2"))
    return cells.select("area_id", F.col("z2").cast("int"))


def features_in_polygons(features: DataFrame, polygons: DataFrame, key: str) -> DataFrame:
    """The distinct features inside each polygon: ``key`` and fid.

    ``polygons`` has ``key`` and ring, a closed ring of points."""
    points = features.select("fid", "geom").distinct()
    return join_points_polygons(points, polygons.select(key, "ring")).select(key, "fid").distinct()
