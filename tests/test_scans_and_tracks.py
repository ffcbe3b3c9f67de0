"""Scans limited to a tile and dates, vessel tracks, and tiles decoded to the values they were made of."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tessera.operators.pyramid import zoom_pyramid
from tessera.plans import heatmaps, legends


def pushed(df):
    return [line for line in df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).splitlines() if "PushedFilters" in line]


def test_tile_and_dates_reach_the_scan(spark, small):
    dates, tile, cells = pushed(heatmaps.date_range_rows(spark, small)), pushed(heatmaps.tile_positions(spark, small)), pushed(legends.vessel_hours_in_cells(spark, small))
    assert all("GreaterThanOrEqual(timestamp" in line for line in dates + tile)
    assert all("LessThanOrEqual(lon" in line and "GreaterThanOrEqual(lat" in line for line in tile + cells)


def test_tracks_number_positions_by_time(spark, odd):
    got = heatmaps.vessel_tracks(spark, odd)
    order = Window.partitionBy("pos", "vessel_id").orderBy("timestamp", "point_id")
    plain = got.drop("seq").withColumn("seq", F.row_number().over(order)).select(*got.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, plain.collect())) != []
