"""Versioned tables of a dataset: loads, streams, compaction, removal and reads of single tiles."""

import datetime as dt
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.numbering import number_rows, running_totals
from tessera.operators.rollup import cover_range
from tessera.sources.catalog import upsert_catalog
from tessera.spec import DatasetSpec

SPEC = DatasetSpec("points", max_zoom=2, search_columns=("vessel_id",))
FEBRUARY = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def points(spark, first, last):
    """Invented positions, one an hour from 2024-01-01, one in fifty without a latitude."""
    return spark.range(first, last).select(
        F.col("id").alias("point_id"), F.when(F.col("id") % 50 != 7, F.col("id") * 7 % 160 - 80 + F.lit(0.5)).alias("lat"), (F.col("id") * 13 % 358 - 179).cast("double").alias("lon"),
        F.timestamp_seconds(F.lit(1704067200) + F.col("id") * 3600).alias("timestamp"), F.concat(F.lit("v"), F.col("id") % 3).alias("vessel_id"), (F.col("id") % 4).cast("double").alias("hours"))


def test_ranges_are_covered_by_whole_buckets():
    for first, last in ((-2500, 3777), (0, 999), (-999, 999), (-1999, -1000), (100, 100), (5, 2), (1000, 1999), (-7, 12345)):
        times = range(first, last + 1)
        got = []
        for length, low, high in cover_range(first, last, [1000, 100]):
            got += [t for t in range(-9999, 19999) if low <= (int(t / length) if length else t) <= high]
        assert got == list(times)
        assert sum(1 for length, low, high in cover_range(first, last, [1000, 100]) if not length) <= 2


def test_rows_are_numbered_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(5000).select((F.col("id") % 11 > 0).cast("int").alias("g"), (F.col("id") * 7919 % 5000).alias("t"))
        rows = rows.withColumn("g", F.when(F.col("g") > 0, F.col("g")))  # most rows in one group, the rest without a key
        got = number_rows(rows, ["g"], [F.col("t")], "place", "size")
        want = Window.partitionBy("g")
        plain = rows.withColumn("place", F.row_number().over(want.orderBy("t")).cast("long")).withColumn("size", F.count("*").over(want))
        assert sorted(map(repr, got.collect())) == sorted(map(repr, plain.collect()))
        sums = running_totals(got.where("g = 1").withColumn("at", F.col("place") - 1), ["g"], "at", ["t"], stretch=100)
        assert sums.where(F.col("place") == F.col("size")).first().t_so_far == rows.where("g = 1").agg(F.sum("t")).first()[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
