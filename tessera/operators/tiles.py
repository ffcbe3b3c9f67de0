"""Tile assembly over many tiles at once: scaled series, integer arrays, encodings.

Values are first reduced to one row per (tile, cell, bucket), then to one
row per (tile, cell) holding its zero-filled series, and only then grouped
by tile, so no tile group ever sees raw points: its size is the tile's
cells times its buckets, the size of the tile itself.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tessera.functions import encoding as E
from tessera.functions import mvt
from tessera.operators.pyramid import tile_geometry
from tessera.session import ship_package
from tessera.spec import DatasetSpec


def scaled_buckets(tagged: DataFrame, keys, bucket: str, layers, column="hours", tag="tag") -> DataFrame:
    """Per key and bucket, each layer's exact decimal sum scaled to uint32 (0 when absent).

    Output: keys, bucket and `scaled`, an array with one element per layer.
    """
    aggs = []
    for i, layer in enumerate(layers):
        cond = F.col(tag).isin(list(layer))
        aggs.append(F.sum(F.when(cond, E.exact(column))).alias(f"_s{i}"))
    g = tagged.groupBy(*keys, bucket).agg(*aggs)
    return g.select(*keys, bucket, F.array(*[E.scale_to_uint32(f"_s{i}") for i in range(len(layers))]).alias("scaled"))


def cell_series(scaled: DataFrame, keys, bucket: str, width: int) -> DataFrame:
    """Per cell: first and last bucket and the zero-filled, bucket-major, layer-minor values."""
    g = scaled.groupBy(*keys).agg(
        F.min(bucket).alias("first"), F.max(bucket).alias("last"),
        F.array_sort(F.collect_list(F.struct(F.col(bucket).alias("bucket"), "scaled"))).alias("_buckets"))
    return g.select(*keys, "first", "last", E.dense_values("_buckets", width).alias("values"))


def cell_totals(tagged: DataFrame, keys, layers, column="hours", tag="tag") -> DataFrame:
    """Per cell, each layer's value over all buckets, summed exactly then scaled once."""
    aggs = [F.sum(F.when(F.col(tag).isin(list(layer)), E.exact(column))).alias(f"_s{i}")
            for i, layer in enumerate(layers)]
    g = tagged.groupBy(*keys).agg(*aggs)
    return g.select(*keys, F.array(*[E.scale_to_uint32(f"_s{i}") for i in range(len(layers))]).alias("values"))


def int_array_tiles(cells: DataFrame, spec: DatasetSpec, tile_keys=("zoom", "pos"), with_time=True) -> DataFrame:
    """One integer array per tile: rows, cols, then each non-empty cell in ascending order.

    With time a cell contributes cell, first, last, values...; without, cell
    and its values (one per layer).
    """
    if with_time:
        body = F.concat(F.array(F.col("cell").cast("long"), F.col("first").cast("long"), F.col("last").cast("long")),
                        F.col("values"))
    else:
        body = F.concat(F.array(F.col("cell").cast("long")), F.col("values"))
    per_tile = cells.groupBy(*tile_keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("cell"), body.alias("b")))).alias("_cells"))
    geo = tile_geometry(per_tile, spec)
    head = F.array(F.col("rows").cast("long"), F.col("cols").cast("long"))
    data = F.concat(head, F.flatten(F.transform("_cells", lambda e: e["b"])))
    return geo.select(*tile_keys, "x", "y", data.alias("data"))


def encode_int_arrays(tiles: DataFrame, data="data") -> DataFrame:
    """Add `tile`: the packed uint32 protobuf of each tile's array.

    Encoded per Arrow batch with vectorised NumPy (`functions.protobuf`);
    `functions.encoding.packed_uint32_message` is the same encoding as a
    JVM expression, fine for small tiles but slow for multi-million-value ones.
    """
    from tessera.functions.protobuf import packed_uint32
    from tessera.session import ship_package

    ship_package(tiles.sparkSession)
    return tiles.withColumn("tile", packed_uint32(F.col(data)))


HEATMAP_MVT_SCHEMA = StructType([StructField("zoom", IntegerType()), StructField("pos", LongType()),
                                 StructField("x", IntegerType()), StructField("y", IntegerType()),
                                 StructField("tile", BinaryType())])


def _heatmap_mvt_group(pdf: pd.DataFrame) -> pd.DataFrame:
    z, x, y = int(pdf["zoom"].iat[0]), int(pdf["x"].iat[0]), int(pdf["y"].iat[0])
    feats = []
    for r in pdf.sort_values("cell").itertuples(index=False):
        lat0, lon0, lat1, lon1 = r.cell_lat, r.cell_lon, r.cell_lat + r.d_lat, r.cell_lon + r.d_lon
        sw, nw = mvt.pixel(lat0, lon0, z, x, y), mvt.pixel(lat1, lon0, z, x, y)
        ne, se = mvt.pixel(lat1, lon1, z, x, y), mvt.pixel(lat0, lon1, z, x, y)
        props = {"cell": int(r.cell), "lat": float(lat0), "lon": float(lon0)}
        for b, v in zip(r.buckets, r.bucket_values):
            props[b] = int(v) if isinstance(v, float) and v.is_integer() else v
        feats.append((mvt.GEOM_POLYGON, mvt.polygon_geometry([sw, nw, ne, se]), props))
    return pdf.iloc[:1, : pdf.columns.get_loc("y") + 1].assign(tile=[mvt.encode_layer("main", feats)])


def heatmap_mvt(values: DataFrame, spec: DatasetSpec, keys=()) -> DataFrame:
    """Vector heatmap tiles: one polygon per cell with cell, lat, lon and one property per bucket.

    `values` has zoom, pos, cell, bucket and value; without a time axis the
    bucket is null and the property is called `value`.  Values are carried times
    100, with their sign and decimals; null and NaN give 0.  Buckets are
    gathered per cell before tiles are grouped, and each tile is encoded by a
    small Python helper inside `applyInPandas`.  Further `keys` tell tiles of
    the same place apart.
    """
    hundredfold = F.col("value").try_cast("decimal(36,6)") * E.TILE_SCALE
    values = values.withColumn("value", F.coalesce(hundredfold.cast("double"), F.lit(0.0)))
    per_cell = values.groupBy(*keys, "zoom", "pos", "cell").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "value"))).alias("_bv"))
    per_cell = per_cell.select(*keys, "zoom", "pos", "cell", F.transform("_bv", lambda b: F.coalesce(b["bucket"].cast("string"), F.lit("value"))).alias("buckets"),
                               F.col("_bv.value").alias("bucket_values"))
    return encode_cells(per_cell, spec, keys)


def encode_cells(per_cell: DataFrame, spec: DatasetSpec, keys=()) -> DataFrame:
    """One vector tile for each zoom and pos, and each value of the further `keys`.

    `per_cell` has one row per cell: the names of its `buckets` and their
    `bucket_values`, numbers or text.
    """
    from tessera.functions.grid import cell_origin

    geo = tile_geometry(per_cell, spec)
    lat0, lon0 = cell_origin("cell", "cols", "south", "west", "d_lat", "d_lon")
    geo = geo.select(*keys, "zoom", "pos", "x", "y", "cell", "d_lat", "d_lon", lat0.alias("cell_lat"),
                     lon0.alias("cell_lon"), "buckets", "bucket_values")
    schema = StructType([*(geo.schema[k] for k in keys), *HEATMAP_MVT_SCHEMA])
    return geo.groupBy(*keys, "zoom", "pos").applyInPandas(_heatmap_mvt_group, schema)


def _position_mvt_group(name: str, columns):
    def encode(pdf: pd.DataFrame) -> pd.DataFrame:
        z, x, y = int(pdf["zoom"].iat[0]), int(pdf["x"].iat[0]), int(pdf["y"].iat[0])
        feats = []
        for r in pdf.itertuples(index=False):
            px, py = mvt.pixel(r.lat, r.lon, z, x, y)
            props = {"htime": int(r.htime)}
            for c in columns:
                v = getattr(r, c)
                props[c] = None if pd.isna(v) else v
            feats.append((mvt.GEOM_POINT, mvt.point_geometry(px, py), props))
        return pd.DataFrame({"zoom": [z], "pos": [int(pdf["pos"].iat[0])], "x": [x], "y": [y],
                             "tile": [mvt.encode_layer(name, feats)], "part": [int(pdf["part"].iat[0])]})
    return encode


POSITION_MVT_SCHEMA = StructType([*HEATMAP_MVT_SCHEMA, StructField("part", IntegerType())])

# About the most positions of one vector tile; a denser tile is returned in several parts.
POINTS_PER_PART = 100_000


def position_mvt(levels: DataFrame, name: str, columns, spec: DatasetSpec,
                 part_points: int = POINTS_PER_PART) -> DataFrame:
    """Point vector tiles of raw positions, one layer named after the dataset.

    A tile with more than `part_points` positions is dealt at random to parts
    of about half as many, numbered by `part` from 0; each part is a vector
    tile of its own, and together they hold every position once.
    """
    df = levels.select("zoom", "pos", "htime", "lat", "lon", *columns)
    dense = df.groupBy("zoom", "pos").count().where(F.col("count") > part_points)
    dense = dense.select("zoom", "pos", F.ceil(2 * F.col("count") / part_points).alias("parts"))
    df = (df.withColumn("_row", F.monotonically_increasing_id()).join(F.broadcast(dense), ["zoom", "pos"], "left")
          .withColumn("part", F.coalesce(F.pmod(F.xxhash64("_row"), F.col("parts")), F.lit(0)).cast("int")).drop("_row", "parts"))
    df = df.withColumns({"x": F.pmod(F.col("pos"), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("zoom"))).cast("int"),
                         "y": F.floor(F.col("pos") / F.call_function("shiftleft", F.lit(1).cast("long"), F.col("zoom"))).cast("int")})
    return df.groupBy("zoom", "pos", "part").applyInPandas(_position_mvt_group(name, list(columns)), POSITION_MVT_SCHEMA)


def request_position_tiles(rows: DataFrame, part_points: int = POINTS_PER_PART) -> DataFrame:
    """One point vector tile for each request in `rows` (request_id, name, zoom, pos, htime, lat, lon, vessel_id), its layer called `name`.

    Requests with more than `part_points` positions get several tiles, numbered by `part`.
    """
    def encode(pdf: pd.DataFrame) -> pd.DataFrame:
        tiles = _position_mvt_group(pdf["name"].iat[0], ["vessel_id"])(pdf)
        return tiles.assign(request_id=pdf["request_id"].iat[0])[["request_id", "part", "tile"]]

    ship_package(rows.sparkSession)
    n = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("zoom"))
    parts = rows.groupBy("request_id").agg(F.ceil(2 * F.count("*") / part_points).alias("parts"))
    dealt = rows.join(parts, "request_id").withColumn("part", F.pmod(F.xxhash64("lat", "lon", "htime", F.monotonically_increasing_id()), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("part", F.when(F.col("parts") > 2, F.col("part")).otherwise(0))
    dealt = dealt.withColumn("x", F.pmod(F.col("pos"), n).cast("int")).withColumn("y", F.floor(F.col("pos") / n).cast("int"))
    return dealt.groupBy("request_id", "part").applyInPandas(encode, "request_id long, part int, tile binary")
