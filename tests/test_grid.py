"""Grid indexing: worked vectors, clamping, buckets and the pyramid's laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions import grid as G
from tessera.functions.timebucket import bucket_of
from tessera.operators.pyramid import index_points, usable_points, validate_positions
from tessera.spec import DatasetSpec

UTC = dt.timezone.utc

# lat, lon, zoom, x, y, pos, rows, cols, cell
VECTORS = [
    (40.4168, -3.7038, 0, 0, 0, 0, 60, 127, 5650),
    (40.4168, -3.7038, 2, 1, 1, 5, 53, 71, 2340),
    (40.4168, -3.7038, 12, 2005, 1544, 6326229, 67, 88, 3243),
    (-33.8688, 151.2093, 5, 29, 19, 637, 45, 57, 2020),
    (0.0, 0.0, 1, 1, 0, 1, 43, 90, 0),
    (90.0, -200.0, 3, 0, 0, 0, 6, 45, 225),
    (-90.0, 10.0, 3, 4, 7, 60, 6, 45, 10),
    (10.0, 180.0, 2, 3, 1, 7, 53, 71, 567),
]


@pytest.mark.parametrize("lat,lon,z,x,y,pos,rows,cols,cell", VECTORS)
def test_worked_grid_vectors(spark, lat, lon, z, x, y, pos, rows, cols, cell):
    df = spark.createDataFrame([(lat, lon, dt.datetime(2024, 1, 1, tzinfo=UTC))],
                               "lat double, lon double, timestamp timestamp")
    r = index_points(usable_points(df), DatasetSpec("t"), [z], keep_grid=True).first()
    assert (r.x, r.y, r.pos, r.rows, r.cols, r.cell) == (x, y, pos, rows, cols, cell)
    assert r.htime == 473352


def test_longitude_180_stays_in_last_tile_and_column(spark):
    df = spark.createDataFrame([(10.0, 180.0, dt.datetime(2024, 1, 1, tzinfo=UTC))],
                               "lat double, lon double, timestamp timestamp")
    rows = index_points(usable_points(df), DatasetSpec("t"), keep_grid=True).collect()
    for r in rows:
        assert r.x == 2 ** r.zoom - 1
        assert r.column == r.cols - 1


def test_buckets_truncate_toward_zero(spark):
    df = spark.createDataFrame([
        (dt.datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=UTC),),
        (dt.datetime(2024, 1, 1, tzinfo=UTC),),
        (None,),
    ], "timestamp timestamp")
    out = df.select(bucket_of("timestamp", 3600).alias("h"), bucket_of("timestamp", 86400).alias("d"),
                    bucket_of("timestamp", 864000).alias("t")).collect()
    assert (out[0].h, out[0].d, out[0].t) == (0, 0, 0)
    assert (out[1].h, out[1].d, out[1].t) == (473352, 19723, 1972)
    assert out[2].h is None


def test_validation_rejects_before_clamping(spark):
    nan = float("nan")
    # made-up positions covering every validation branch
    rows = [(1, None, 1.0, dt.datetime(2024, 1, 1, tzinfo=UTC)),
            (2, 1.0, nan, dt.datetime(2024, 1, 1, tzinfo=UTC)),
            (3, 1.0, 1.0, None),
            (4, 95.0, 200.0, dt.datetime(2024, 1, 1, tzinfo=UTC)),
            (5, 0.0, 10.0, dt.datetime(2024, 1, 1, tzinfo=UTC)),
            (6, 10.0, 10.0, dt.datetime(2024, 1, 1, tzinfo=UTC)),
            (7, nan, None, None)]
    df = spark.createDataFrame(rows, "point_id long, lat double, lon double, timestamp timestamp")
    got = {r.point_id: r for r in validate_positions(df).collect()}
    assert (got[1].status, got[1].reason, got[1].lat_out) == ("rejected", "lat_missing", None)
    assert (got[2].status, got[2].reason) == ("rejected", "lon_missing")
    assert (got[3].status, got[3].reason) == ("rejected", "timestamp_missing")
    assert (got[4].status, got[4].lat_out, got[4].lon_out) == ("clamped", 85.051128, 180.0)
    assert (got[5].status, got[5].lat_out) == ("clamped", 1e-8)
    assert (got[6].status, got[6].reason) == ("ok", None)
    assert got[7].reason == "lat_missing"


def test_points_lie_in_their_cells(spark, small):
    from tessera.plans.datasets import positions

    lv = index_points(usable_points(positions(spark, small)), DatasetSpec("t"), range(0, 13), keep_grid=True)
    lat0, lon0 = G.cell_origin("cell", "cols", "south", "west", "d_lat", "d_lon")
    eps = 1e-9
    bad = lv.where(~((F.col("lat") >= lat0 - eps) & (F.col("lat") <= lat0 + F.col("d_lat") + eps)
                     & (F.col("lon") >= lon0 - eps) & (F.col("lon") <= lon0 + F.col("d_lon") + eps)))
    assert bad.count() == 0


def test_pyramid_totals_agree_across_zooms(spark, odd):
    from tessera.plans.indexing import pyramid_consistency

    rows = pyramid_consistency(spark, odd).collect()
    assert len(rows) == 13
    assert all(r.consistent for r in rows)
    assert len({r.rows for r in rows}) == 1


def test_cols_depend_only_on_zoom(spark, small):
    from tessera.plans.indexing import occupied_grid_shapes

    per_zoom = occupied_grid_shapes(spark, small).groupBy("zoom").agg(F.count_distinct("cols").alias("k"))
    assert {r.k for r in per_zoom.collect()} == {1}
