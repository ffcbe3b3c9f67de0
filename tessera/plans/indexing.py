"""Jobs over raw positions: validation, clamping, buckets, tiles, cells and the pyramid.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.functions import grid as G
from tessera.functions.timebucket import bucket_of
from tessera.operators import pyramid as P
from tessera.operators.interaction import zipped_cells
from tessera.plans.datasets import AIS, VMS, dataset_levels, dataset_spec, positions, read_table
from tessera.spec import DatasetSpec

LEVEL_COLUMNS = ["zoom", "pos", "cell", "htime", "lat", "lon", "timestamp",
                 "vessel_id", "flag", "gear", "hours", "point_id"]


def clamp_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every position with clamped coordinates; null when a coordinate is unusable."""
    return P.clamp_coordinates(positions(spark, root)).select("point_id", "lat_c", "lon_c")


def position_time_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Hour, day and ten-day bucket numbers of every position's time."""
    return positions(spark, root).select(
        "point_id",
        bucket_of("timestamp", 3600).alias("htime_hour"),
        bucket_of("timestamp", 86400).alias("htime_day"),
        bucket_of("timestamp", 864000).alias("htime_10days"),
    )


def _valid_positions(spark, root):
    return P.usable_points(positions(spark, root))


def position_tiles(spark: SparkSession, root: str, zooms=(5, 12)) -> DataFrame:
    """Tile x, y and pos of every valid position at the given zooms."""
    lv = P.index_points(_valid_positions(spark, root).select("point_id", "lat", "lon", "timestamp"),
                        DatasetSpec("positions"), list(zooms), keep_grid=True)
    return lv.select("point_id", "zoom", "x", "y", "pos")


def position_cells(spark: SparkSession, root: str, zooms=(2, 9)) -> DataFrame:
    """Grid column, row and cell of every valid position at the given zooms."""
    lv = P.index_points(_valid_positions(spark, root).select("point_id", "lat", "lon", "timestamp"),
                        DatasetSpec("positions"), list(zooms), keep_grid=True)
    return lv.select("point_id", "zoom", "pos", "column", "row", "cell")


def _occupied(spark, root, zooms, with_cells=False) -> DataFrame:
    pts = _valid_positions(spark, root).select("lat", "lon", "timestamp")
    lv = P.index_points(pts, DatasetSpec("positions"), list(zooms))
    keys = ["zoom", "pos", "cell"] if with_cells else ["zoom", "pos"]
    return lv.select(*keys).distinct()


def occupied_tile_bounds(spark: SparkSession, root: str, zooms=range(0, 9)) -> DataFrame:
    """Edges in degrees of every tile holding a valid position."""
    t = P.tile_geometry(_occupied(spark, root, zooms), DatasetSpec("positions"))
    return t.select("zoom", "pos", "x", "y", "west", "east", "north", "south")


def occupied_grid_shapes(spark: SparkSession, root: str, zooms=range(0, 9)) -> DataFrame:
    """Cell rows, columns and actual cell size of every tile holding a valid position."""
    t = P.tile_geometry(_occupied(spark, root, zooms), DatasetSpec("positions"))
    return t.select("zoom", "pos", "rows", "cols", "d_lat", "d_lon")


def _occupied_cells(spark, root, zooms) -> DataFrame:
    cells = _occupied(spark, root, zooms, with_cells=True)
    t = P.tile_geometry(cells, DatasetSpec("positions"))
    lat0, lon0 = G.cell_origin("cell", "cols", "south", "west", "d_lat", "d_lon")
    return t.withColumns({"cell_lat": lat0, "cell_lon": lon0})


def occupied_cell_origins(spark: SparkSession, root: str, zooms=range(0, 7)) -> DataFrame:
    """South-west corner of every occupied cell."""
    return _occupied_cells(spark, root, zooms).select("zoom", "pos", "cell", "cell_lat", "cell_lon")


def occupied_cell_polygons(spark: SparkSession, root: str, zooms=range(0, 5)) -> DataFrame:
    """Closed ring SW, SE, NE, NW, SW and its GeoJSON text for every occupied cell."""
    c = _occupied_cells(spark, root, zooms)
    lat0, lon0 = F.col("cell_lat"), F.col("cell_lon")
    lat1, lon1 = lat0 + F.col("d_lat"), lon0 + F.col("d_lon")
    ring = F.array(F.array(lon0, lat0), F.array(lon1, lat0), F.array(lon1, lat1),
                   F.array(lon0, lat1), F.array(lon0, lat0))
    c = c.withColumn("ring", ring)
    geometry = F.to_json(F.struct(F.lit("Polygon").alias("type"), F.array(F.col("ring")).alias("coordinates")))
    return c.select("zoom", "pos", "cell", "ring", geometry.alias("geometry"))


def interaction_cell_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Cell numbers of the zipped column and row lists of interaction requests."""
    spec = DatasetSpec("grid")
    cols_by_zoom = F.array(*[F.lit(G.cols_at_zoom(z, spec.side(z))) for z in spec.zooms])
    req = read_table(spark, root, "tile_requests").where(F.col("kind") == "interaction")
    pairs = zipped_cells(req.select("request_id", "z", "cell_columns", "cell_rows"))
    return pairs.select(
        "request_id", "idx", "column", "row",
        G.cell_address("column", "row", F.element_at(cols_by_zoom, F.col("z") + 1)).alias("cell"),
    )


def regrid_square_hours(spark: SparkSession, root: str, zoom=3, from_n=128, to_n=32) -> DataFrame:
    """Hours and rows per coarser square cell, reading cells on a from_n square grid."""
    lv = dataset_levels(spark, root, AIS, [zoom])
    return (lv.withColumn("new_cell", G.regrid_square("cell", from_n, to_n))
            .groupBy("pos", "new_cell").agg(F.sum("hours").alias("hours"), F.count(F.lit(1)).alias("rows")))


def square_cell_corners(spark: SparkSession, root: str, zoom=3, num=128) -> DataFrame:
    """North-west corner of each occupied cell read on a num-by-num square grid."""
    lv = dataset_levels(spark, root, AIS, [zoom]).select("zoom", "pos", "cell").distinct()
    t = P.tile_geometry(lv, DatasetSpec("grid"))
    nw_lat, nw_lon = G.square_origin("cell", num, "north", "south", "east", "west")
    return t.select("pos", "cell", nw_lat.alias("nw_lat"), nw_lon.alias("nw_lon"))


def classify_positions(spark: SparkSession, root: str) -> DataFrame:
    """Status, reason and indexing coordinates of every raw position."""
    return P.validate_positions(positions(spark, root)).select(
        "point_id", "status", "reason", "lat_out", "lon_out")


def position_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, rejected, clamped and ok per source."""
    return P.ingest_counts(positions(spark, root), by="source").select(
        "source", "rows_read", "rows_rejected", "rows_clamped", "rows_ok")


def position_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """Every valid position, all sources, at zooms 0 to 12."""
    spec = dataset_spec(spark, root, AIS)
    raw = positions(spark, root).select("lat", "lon", "timestamp", "vessel_id", "flag", "gear",
                                        "hours", "point_id", "source")
    return P.zoom_pyramid(raw, spec).select(*LEVEL_COLUMNS, "source")


def position_extents(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest time and valid row count of the AIS and VMS datasets."""
    src = F.when(F.col("source") == "ais", F.lit(AIS)).when(F.col("source") == "vms", F.lit(VMS))
    pts = P.usable_points(positions(spark, root).where(F.col("source").isin("ais", "vms")))
    return pts.groupBy(src.alias("dataset_id")).agg(
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"),
        F.count(F.lit(1)).alias("point_rows"))


def pyramid_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Rows, hours and distinct cells per zoom, and whether they agree with zoom 0."""
    lv = position_pyramid(spark, root)
    per_zoom = lv.groupBy("zoom").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("hours").alias("hours"),
        F.count_distinct("pos", "cell").alias("cells"))
    # per_zoom holds one row per zoom (13 rows), so one window partition is tiny.
    everything = Window.partitionBy(F.lit(0))
    j = per_zoom.withColumns({
        "_r0": F.max(F.when(F.col("zoom") == 0, F.col("rows"))).over(everything),
        "_h0": F.max(F.when(F.col("zoom") == 0, F.col("hours"))).over(everything),
    })
    same_hours = (F.col("hours").isNull() & F.col("_h0").isNull()) | (
        F.abs(F.col("hours") - F.col("_h0")) <= F.lit(1e-9) * F.greatest(F.abs(F.col("_h0")), F.lit(1.0)))
    consistent = F.coalesce((F.col("rows") == F.col("_r0")) & same_hours, F.lit(False))
    return j.select("zoom", "rows", "hours", "cells", consistent.alias("consistent"))


def zoom0_point_geometry(spark: SparkSession, root: str) -> DataFrame:
    """SRID 4326 point geometry as EWKT text for every zoom-0 AIS level row."""
    lv = dataset_levels(spark, root, AIS, [0])
    geom = F.concat(F.lit("SRID=4326;POINT("), F.col("lon").cast("string"), F.lit(" "),
                    F.col("lat").cast("string"), F.lit(")"))
    return lv.select("point_id", "lat", "lon", geom.alias("geom"))
