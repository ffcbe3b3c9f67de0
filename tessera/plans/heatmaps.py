"""Heatmap, filter and layer jobs over the level rows of the gridded datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timebucket import rebucket
from tessera.operators import filters as FL
from tessera.operators import heatmap as H
from tessera.operators import legend as L
from tessera.operators import rollup as R
from tessera.operators.numbering import number_rows
from tessera.operators.pyramid import spread_by_time
from tessera.plans.datasets import AIS, TEMPERATURE, VMS, dataset_levels, dataset_spec, dataset_specs, read_table
from tessera.spec import Measure, check_same_grid

LEVEL_COLUMNS = ["zoom", "pos", "cell", "htime", "lat", "lon", "timestamp",
                 "vessel_id", "flag", "gear", "hours", "point_id"]


def hourly_heatmap(spark: SparkSession, root: str, dataset=AIS, zoom=2) -> DataFrame:
    """The dataset's `count` measure per cell and hour for every tile of a zoom."""
    spec = dataset_spec(spark, root, dataset)
    lv = dataset_levels(spark, root, dataset, [zoom], spec)
    return H.heatmap(lv, spec.measure(), ("pos", "cell", "htime")).select("pos", "cell", "htime", "count")


def total_heatmap(spark: SparkSession, root: str, dataset=AIS, zoom=4,
                  start="2024-01-01T00:00:00Z", end="2024-12-31T23:59:59.999Z") -> DataFrame:
    """The `count` measure per cell over an inclusive date range, without time axis."""
    spec = dataset_spec(spark, root, dataset)
    lv = dataset_levels(spark, root, dataset, [zoom], spec, near=FL.points_near(None, _ts(start), _ts(end)))
    lv = FL.filter_date_range(lv, _ts(start), _ts(end))
    return H.heatmap(lv, spec.measure(), ("pos", "cell")).select("pos", "cell", "count")


def all_measures_heatmap(spark: SparkSession, root: str, dataset=VMS, zoom=3) -> DataFrame:
    """Every configured measure of a dataset per cell and hour."""
    spec = dataset_spec(spark, root, dataset)
    lv = dataset_levels(spark, root, dataset, [zoom], spec)
    out = H.heatmap(lv, spec.measures, ("pos", "cell", "htime"))
    return out.select("pos", "cell", "htime", *[m.alias for m in spec.measures])


def interval_heatmap(spark: SparkSession, root: str, dataset=AIS, zoom=2, interval="10days") -> DataFrame:
    """The `count` measure per cell and bucket of a requested interval."""
    spec = dataset_spec(spark, root, dataset)
    lv = dataset_levels(spark, root, dataset, [zoom], spec)
    return H.heatmap_interval(lv, spec, interval).select("pos", "cell", "bucket", "count")


def hourly_temperature_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Hourly buckets on the daily temperature grid: rejected, as hours are finer than its step."""
    return interval_heatmap(spark, root, TEMPERATURE, 2, "hour")


def hours_spread(spark: SparkSession, root: str, dataset=AIS, zoom=3) -> DataFrame:
    """Caller-chosen aggregates as measures: sample stddev and variance of hours per cell."""
    spec = dataset_spec(spark, root, dataset)
    lv = dataset_levels(spark, root, dataset, [zoom], spec)
    measures = [Measure("hours", "count", "n"), Measure("hours", "stddev_samp", "hours_stddev"),
                Measure("hours", "var_samp", "hours_variance")]
    return H.heatmap(lv, measures, ("pos", "cell")).select("pos", "cell", "n", "hours_stddev", "hours_variance")


def _day(spec):
    return rebucket("htime", spec.step_seconds, 86400)


def dominant_flag(spark: SparkSession, root: str, dataset=AIS, zoom=2) -> DataFrame:
    """Most frequent flag code per cell and day."""
    spec = dataset_spec(spark, root, dataset)
    lv = dataset_levels(spark, root, dataset, [zoom], spec).withColumn("day", _day(spec))
    return H.dominant_value(lv, ("pos", "cell", "day"), "flag").select("pos", "cell", "day", "flag")


def dominant_flag_codes(spark: SparkSession, root: str) -> DataFrame:
    """Dominant flag per cell and day with its numeric code (0 when null or unknown)."""
    dom = dominant_flag(spark, root)
    flags = read_table(spark, root, "flag_states")
    return H.category_codes(dom, flags, "flag", "flag_code", "numeric_code", "flag_numeric").select(
        "pos", "cell", "day", "flag", "flag_numeric")


def _tagged_levels(spark, root, datasets, zooms, tag="dataset_id", extra=(), near=None):
    specs = dataset_specs(spark, root, datasets)
    check_same_grid([specs[d] for d in datasets if d in specs])
    frames = []
    for d in datasets:
        lv = dataset_levels(spark, root, d, zooms, specs.get(d), extra=extra, near=near)
        if lv is not None:
            frames.append((d, lv))
    return H.tag_frames(frames, tag), specs


def dataset_cell_values(spark: SparkSession, root: str, datasets, zooms, alias="value") -> tuple[DataFrame, dict]:
    """Sum of hours of each dataset's cell groups (dataset_id, zoom, pos, cell, htime), and the datasets' configurations.

    Points move once, before they are indexed; level rows are added up where they are made.
    """
    specs = dataset_specs(spark, root, datasets)
    check_same_grid([specs[d] for d in datasets if d in specs])
    frames = []
    for d in datasets:
        lv = dataset_levels(spark, root, d, zooms, specs.get(d), spread=lambda points: spread_by_time(points, specs[d].step_seconds))
        if lv is not None:
            frames.append((d, L.cell_groups(lv, ("zoom",), "sum", "hours", alias=alias)))
    return H.tag_frames(frames, "dataset_id"), specs


def layer_cell_values(spark: SparkSession, root: str, datasets=(AIS, VMS), zooms=range(0, 13)) -> DataFrame:
    """Every cell group's value at every zoom, per dataset, side by side (all groups, unsampled)."""
    values, _ = dataset_cell_values(spark, root, datasets, list(zooms))
    return values.select("dataset_id", "zoom", "pos", "cell", "htime", "value")


def stacked_layer_rows(spark: SparkSession, root: str, datasets=(AIS, VMS), zoom=2) -> DataFrame:
    """Level rows of a layer's datasets stacked, tagged with the dataset id, duplicates kept."""
    tagged, _ = _tagged_levels(spark, root, datasets, [zoom])
    return tagged.select(*LEVEL_COLUMNS, "dataset_id")


def aligned_daily_layers(spark: SparkSession, root: str, layers=((AIS,), (VMS,)), zoom=2) -> DataFrame:
    """Daily sum of hours per cell, one slot per layer, 0 where a layer has no value."""
    datasets = sorted({d for layer in layers for d in layer})
    tagged, specs = _tagged_levels(spark, root, datasets, [zoom])
    step = specs[datasets[0]].step_seconds
    tagged = tagged.withColumn("day", rebucket("htime", step, 86400))
    out = H.layer_values(tagged, ("pos", "cell", "day"), [list(l) for l in layers], "sum", "hours",
                         tag="dataset_id", missing=0.0)
    return out.select("pos", "cell", "day", "values")


def merged_layer(spark: SparkSession, root: str, datasets=(AIS, VMS), zoom=2) -> DataFrame:
    """Per-dataset sum, max and count per cell and hour, added across the layer."""
    tagged, _ = _tagged_levels(spark, root, datasets, [zoom])
    return H.merge_layer(tagged, list(datasets), tag="dataset_id").select(
        "pos", "cell", "htime", "value_sum", "value_max", "value_count")


def ten_day_temperature(spark: SparkSession, root: str, zoom=3) -> DataFrame:
    """Mean temperature per cell and ten-day bucket, from daily partial sums and counts."""
    spec = dataset_spec(spark, root, TEMPERATURE)
    lv = dataset_levels(spark, root, TEMPERATURE, [zoom], spec)
    daily = R.rollup_partials(lv, ("pos", "cell"), spec.step_seconds, R.DAY, "day", "temperature")
    ten = R.merge_partials(daily, ("pos", "cell"), R.DAY, R.TEN_DAYS, "day", "bucket", "temperature")
    return ten.select("pos", "cell", "bucket",
                      R.measure_from_partials(ten, "avg", "temperature").alias("avg_temperature"),
                      F.col("temperature_count").alias("n"))


def _ts(text):
    from tessera.functions.timebucket import parse_instant

    return parse_instant(text)


def attribute_filtered_rows(spark: SparkSession, root: str, zoom=2, pos=5,
                            start="2024-01-01T00:00:00Z", end="2024-03-31T23:59:59.999Z",
                            predicate="gear = 'trawlers' OR lat > 30") -> DataFrame:
    """Level rows of a tile and date range that satisfy a checked layer predicate."""
    spec = dataset_spec(spark, root, AIS)
    lv = FL.filter_tile(dataset_levels(spark, root, AIS, [zoom], spec), zoom, pos)
    lv = FL.filter_date_range(lv, _ts(start), _ts(end))
    return FL.filter_attributes(lv, predicate, spec.filter_columns).select(*LEVEL_COLUMNS)


def date_range_rows(spark: SparkSession, root: str, zoom=0,
                    start="2024-01-01T00:00:00.000Z", end="2024-02-01T00:00:00.000Z") -> DataFrame:
    """Level rows whose time lies in an inclusive range."""
    lv = dataset_levels(spark, root, AIS, [zoom], near=FL.points_near(None, _ts(start), _ts(end)))
    return FL.filter_date_range(lv, _ts(start), _ts(end)).select(*LEVEL_COLUMNS)


def bucket_range_temperature(spark: SparkSession, root: str, zoom=2,
                             start="2024-01-01T12:00:00Z", end="2024-01-10T06:00:00Z") -> DataFrame:
    """Temperature level rows whose whole day bucket overlaps a time range."""
    spec = dataset_spec(spark, root, TEMPERATURE)
    lv = dataset_levels(spark, root, TEMPERATURE, [zoom], spec)
    out = FL.filter_bucket_range(lv, _ts(start), _ts(end), spec.step_seconds)
    return out.select("reading_id", "zoom", "pos", "cell", "htime", "timestamp", "temperature", "quality")


def tile_positions(spark: SparkSession, root: str, zoom=1, x=0, y=0,
                   start="2024-01-01T00:00:00Z", end="2024-06-30T23:59:59.999Z") -> DataFrame:
    """Raw positions of one dataset in one tile and date range, with its position attributes."""
    spec = dataset_spec(spark, root, AIS)
    near = FL.points_near((zoom, x, y), _ts(start), _ts(end))
    lv = FL.filter_tile(dataset_levels(spark, root, AIS, [zoom], spec, near=near), zoom, x + y * 2 ** zoom)
    lv = FL.filter_date_range(lv, _ts(start), _ts(end))
    return lv.select("htime", "lat", "lon", *spec.position_columns)


def vessel_tracks(spark: SparkSession, root: str, zoom=2, start="2024-01-01T00:00:00Z", end="2024-12-31T23:59:59.999Z") -> DataFrame:
    """Positions of each vessel in each tile, numbered in the order of time."""
    lv = dataset_levels(spark, root, AIS, [zoom], near=FL.points_near(None, _ts(start), _ts(end)))
    lv = FL.filter_date_range(lv, _ts(start), _ts(end)).select("pos", "vessel_id", "point_id", "htime", "timestamp", "lat", "lon")
    tracks = number_rows(lv, ["pos", "vessel_id"], [F.col("timestamp"), F.col("point_id")], "seq")
    return tracks.select("pos", "vessel_id", F.col("seq").cast("int").alias("seq"), "point_id", "htime", "timestamp", "lat", "lon")


def hours_change(spark: SparkSession, root: str, earlier=("2023-03-05T06:30:00Z", "2023-09-17T17:59:59.999Z"),
                 later=("2024-03-05T06:30:00Z", "2024-09-17T17:59:59.999Z")) -> DataFrame:
    """Hours of each cell of every zoom in two time ranges, ends included, and the exact difference.

    Cells without a row in either range are left out; missing hours count 0.
    """
    ranges = [(_ts(start), _ts(end)) for start, end in (earlier, later)]
    near = FL.points_near(None, *ranges[0]) | FL.points_near(None, *ranges[1])
    inside = [F.col("timestamp").between(F.lit(start), F.lit(end)) for start, end in ranges]
    lv = dataset_levels(spark, root, AIS, near=near).where(inside[0] | inside[1])
    hours = [F.coalesce(F.sum(F.when(rows, F.col("hours").try_cast("decimal(18,6)"))), F.lit(0)) for rows in inside]
    sums = lv.groupBy("zoom", "pos", "cell").agg(hours[0].alias("earlier"), hours[1].alias("later"))
    return sums.select("zoom", "pos", "cell", F.col("earlier").cast("double").alias("earlier_hours"), F.col("later").cast("double").alias("later_hours"),
                       (F.col("later") - F.col("earlier")).cast("double").alias("change"))
