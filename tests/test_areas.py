"""Totals inside areas against a test of every point and area."""

import pandas as pd
from pyspark.sql import functions as F

from tessera.operators.areas import area_totals

AREAS = {
    "square": [(0, 0), (4, 0), (4, 4), (0, 4)],  # its border runs along the squares of the grid
    "arrow": [(-10.5, 8), (2, -7.25), (-10.5, 0.5), (-23, -7.25)],
    "sliver": [(1.2, 1.3), (1.4, 1.3), (1.3, 1.45)],
}


def inside(corners, lon, lat):
    """Winding by crossings to the right; points on the border count."""
    odd = False
    for (x1, y1), (x2, y2) in zip(corners, corners[1:] + corners[:1]):
        if (x2 - x1) * (lat - y1) == (y2 - y1) * (lon - x1) and min(x1, x2) <= lon <= max(x1, x2) and min(y1, y2) <= lat <= max(y1, y2):
            return True
        if (y1 > lat) != (y2 > lat) and lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd


def test_totals_equal_a_test_of_every_point(spark):
    points = spark.range(6000).select((F.col("id") * 7 % 130 / 4 - 24).alias("lon"), (F.col("id") * 11 % 71 / 4 - 8).alias("lat"),
                                      F.timestamp_seconds(F.lit(1701000000) + F.col("id") * 3600).alias("timestamp"), F.when(F.col("id") % 5 > 0, F.col("id") % 3).cast("double").alias("hours"))
    points = points.unionByName(points.limit(1).withColumns({"lon": F.lit(1.3), "lat": F.lit(1.4)}))
    areas = spark.createDataFrame([(name, [(float(x), float(y)) for x, y in corners]) for name, corners in AREAS.items()], "area string, corners array<struct<lon: double, lat: double>>")
    want = {}
    for p in points.toPandas().itertuples():
        for name, corners in AREAS.items():
            if inside(corners, p.lon, p.lat):
                for grain, start in (("month", p.timestamp.strftime("%Y-%m")), ("year", p.timestamp.strftime("%Y"))):
                    want[name, grain, start] = want.get((name, grain, start), 0) + (0 if pd.isna(p.hours) else p.hours)
    got = {(r.area, r.grain, r.start): r.total or 0 for r in area_totals(points, areas).withColumn("start", F.when(F.col("grain") == "month", F.date_format("period_start", "yyyy-MM")).otherwise(F.date_format("period_start", "yyyy"))).collect()}
    assert got == want and {name for name, *_ in got} == set(AREAS)
    assert area_totals(points, areas.limit(0)).count() == area_totals(points.limit(0), areas).count() == 0
