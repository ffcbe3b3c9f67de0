"""Point validation and the zoom pyramid.

`index_points` gives every usable point a tile, a cell and a time bucket at
each requested zoom.  It is a narrow transformation: the per-point Mercator
fractions are computed once, the zoom list is a literal array expanded with
`inline`, and every other column is arithmetic, so the whole pyramid is one
scan-project stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import grid as G
from tessera.functions.timebucket import bucket_of, truncate_millis
from tessera.spec import DatasetSpec

# Columns every level row starts with, in order.
LEVEL_KEY_COLUMNS = ["zoom", "pos", "cell", "htime", "lat", "lon", "timestamp"]

# About how many points one task indexes at all zooms.
POINTS_PER_TASK = 100_000

# Helper columns of the grid that `index_points` can keep.
GRID_COLUMNS = ["x", "y", "n", "side", "west", "east", "north", "south",
                "rows", "cols", "d_lat", "d_lon", "column", "row"]


def validate_positions(df: DataFrame, lat="lat", lon="lon", ts="timestamp") -> DataFrame:
    """Add status ('ok', 'clamped', 'rejected'), reason, lat_out and lon_out.

    A row is rejected when a coordinate is null or NaN or the time is null;
    the reason is the first failing check.  Usable rows are 'clamped' when
    clamping or nudging changes them.
    """
    lat_bad, lon_bad = G.is_missing(lat), G.is_missing(lon)
    ts_bad = F.col(ts).isNull()
    rejected = lat_bad | lon_bad | ts_bad
    reason = (F.when(lat_bad, F.lit("lat_missing"))
              .when(lon_bad, F.lit("lon_missing"))
              .when(ts_bad, F.lit("timestamp_missing")))
    status = (F.when(rejected, F.lit("rejected"))
              .when(G.out_of_range(lat, lon), F.lit("clamped"))
              .otherwise(F.lit("ok")))
    return df.withColumns({
        "status": status,
        "reason": reason,
        "lat_out": F.when(~rejected, G.clamp_lat(lat)),
        "lon_out": F.when(~rejected, G.clamp_lon(lon)),
    })


def clamp_coordinates(df: DataFrame, lat="lat", lon="lon") -> DataFrame:
    """Add lat_c and lon_c: clamped, nudged, and null when either is unusable."""
    ok = G.usable_coordinates(lat, lon)
    return df.withColumns({"lat_c": F.when(ok, G.clamp_lat(lat)), "lon_c": F.when(ok, G.clamp_lon(lon))})


def usable_points(df: DataFrame, lat="lat", lon="lon", ts="timestamp", require_time=True) -> DataFrame:
    """Keep rows that can be indexed, with clamped coordinates and millisecond time."""
    cond = G.usable_coordinates(lat, lon)
    if require_time:
        cond = cond & F.col(ts).isNotNull()
    return df.where(cond).withColumns({
        lat: G.clamp_lat(lat),
        lon: G.clamp_lon(lon),
        ts: truncate_millis(ts),
    })


def index_points(points: DataFrame, spec: DatasetSpec, zooms=None, keep_grid=False) -> DataFrame:
    """Level rows: one row per usable point and zoom with zoom, pos, cell and htime.

    `points` must already hold clamped `lat`, `lon` and a `timestamp` (see
    `usable_points`).  Other columns pass through unchanged.
    """
    zooms = list(spec.zooms if zooms is None else zooms)
    if not zooms:
        raise ValueError("no zoom to index")
    for z in zooms:
        if not 0 <= z <= spec.max_zoom:
            raise ValueError(f"zoom {z} outside 0..{spec.max_zoom} of {spec.name}")
    passthrough = [c for c in points.columns]
    df = points.withColumns({"_mx": G.mercator_x("lon"), "_my": G.mercator_y("lat")})
    if len(zooms) == 1:
        z = zooms[0]
        df = df.withColumns({
            "zoom": F.lit(z).cast("int"),
            "n": F.lit(float(2 ** z)),
            "side": F.lit(spec.side(z)),
        })
    else:
        levels = F.array(*[
            F.struct(F.lit(z).cast("int").alias("zoom"), F.lit(float(2 ** z)).alias("n"),
                     F.lit(spec.side(z)).alias("side"))
            for z in zooms
        ])
        df = df.select("*", F.inline(levels))
    df = df.withColumns({"x": G.tile_coordinate(F.col("_mx"), F.col("n")),
                         "y": G.tile_coordinate(F.col("_my"), F.col("n"))})
    df = G.with_tile_geometry(df)
    df = df.withColumns({
        "column": G.cell_column("lon", "west", "d_lon", "cols"),
        "row": G.cell_row("lat", "south", "d_lat", "rows"),
    })
    df = df.withColumns({
        "pos": G.tile_pos("x", "y", "zoom"),
        "cell": (F.col("column") + F.col("row") * F.col("cols")).cast("int"),
        "htime": bucket_of("timestamp", spec.step_seconds),
    })
    rest = [c for c in passthrough if c not in LEVEL_KEY_COLUMNS]
    out = LEVEL_KEY_COLUMNS + rest + (GRID_COLUMNS if keep_grid else [])
    return df.select(*out)


def zoom_pyramid(raw: DataFrame, spec: DatasetSpec, zooms=None, keep_grid=False) -> DataFrame:
    """Validate, clamp and index raw points at every zoom of the spec."""
    return index_points(usable_points(raw), spec, zooms, keep_grid)


def spread_points(points: DataFrame, *keys, per_task: int = POINTS_PER_TASK) -> DataFrame:
    """Rows dealt to tasks in ranges of `keys`, at most about `per_task` to each.

    What `index_points` makes of a point stays in the point's task.  So storing
    or grouping level rows moves each point once instead of once for every zoom,
    and a task can sort its level rows in memory.
    """
    tasks = max(points.sparkSession.sparkContext.defaultParallelism, -(-points.count() // per_task))
    return points.repartitionByRange(tasks, *keys)


def spread_by_place(points: DataFrame, period) -> DataFrame:
    """Usable points dealt to tasks by `period`, then by ever smaller tiles, so that a task holds few tiles of any zoom."""
    x, y = G.mercator_x("lon"), G.mercator_y("lat")
    tiles = [G.tile_pos(*(G.tile_coordinate(part, F.lit(float(2 ** z))) for part in (x, y)), F.lit(z)) for z in (2, 4, 6, 8)]
    return spread_points(points, period, *tiles, "timestamp")


def spread_by_time(points: DataFrame, step_seconds: int) -> DataFrame:
    """Usable points dealt to tasks by their time bucket, so that the rows of a cell and bucket lie in one task at every zoom."""
    return spread_points(points, bucket_of("timestamp", step_seconds))


def ingest_counts(df: DataFrame, by="source", lat="lat", lon="lon", ts="timestamp") -> DataFrame:
    """Rows read, rejected, clamped and accepted unchanged per group, in one aggregation."""
    v = validate_positions(df.select(by, lat, lon, ts), lat, lon, ts)
    return v.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rows_rejected"),
        F.count(F.when(F.col("status") == "clamped", 1)).alias("rows_clamped"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("rows_ok"),
    )


def tile_geometry(tiles: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Edges and cell grid of distinct (zoom, pos) tiles."""
    df = tiles.withColumns({
        "n": G.zoom_size("zoom"),
        "side": F.element_at(F.array(*[F.lit(spec.side(z)) for z in spec.zooms]), F.col("zoom") + 1),
    })
    nl = G.tiles_per_side("zoom")
    df = df.withColumns({"x": F.pmod(F.col("pos"), nl).cast("int"),
                         "y": F.floor(F.col("pos") / nl).cast("int")})
    return G.with_tile_geometry(df)


def cell_area(zoom_col, spec: DatasetSpec):
    """Nominal cell area in square metres of a zoom column."""
    return F.element_at(F.array(*[F.lit(float(a)) for a in spec.cell_areas]), zoom_col + 1)
