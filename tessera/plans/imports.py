"""Import jobs: raw points to the zoom-indexed level table, rollups and catalog.

An import validates raw rows (rejects go to a quarantine table with a
reason), indexes the rest at every zoom, replaces the load's period in the
level table, rebuilds every daily and ten-day rollup bucket the period
touches from the level table (never by adding to old partials), and finally
upserts the catalog row.  Every step is repeatable, so rerunning an import
gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Observation

from tessera.functions.timebucket import bucket_of, bucket_start, rebucket
from tessera.operators import rollup as R
from tessera.operators.pyramid import POINTS_PER_TASK, index_points, spread_by_place, spread_points, usable_points, validate_positions
from tessera.session import TABLE_CODEC
from tessera.sources import catalog as C
from tessera.sources import levels as LV
from tessera.spec import DatasetSpec


@dataclass(frozen=True)
class Store:
    """Folders of one deployment: per-dataset tables and the shared catalog."""

    root: str

    def levels(self, dataset: str) -> str:
        return f"{self.root}/{dataset}/points"

    def daily(self, dataset: str) -> str:
        return f"{self.root}/{dataset}/day"

    def ten_days(self, dataset: str) -> str:
        return f"{self.root}/{dataset}/10days"

    def rejects(self, dataset: str) -> str:
        return f"{self.root}/{dataset}/rejects"

    @property
    def catalog(self) -> str:
        return f"{self.root}/catalog"


def observe_ingest(raw: DataFrame, name: str):
    """Attach read, rejected and clamped counts, filled when the rows are written."""
    obs = Observation(name)
    v = validate_positions(raw)
    v = v.observe(obs, F.count(F.lit(1)).alias("rows_read"),
                  F.count(F.when(F.col("status") == "rejected", 1)).alias("rows_rejected"),
                  F.count(F.when(F.col("status") == "clamped", 1)).alias("rows_clamped"))
    return v, obs


def rollup_keys(spec: DatasetSpec):
    return ["zoom", "pos", "cell", *spec.search_columns]


def daily_rollup(levels: DataFrame, spec: DatasetSpec, column: str) -> DataFrame:
    return R.rollup_partials(levels, rollup_keys(spec), spec.step_seconds, R.DAY, "day", column)


def spread_rollup(rows: DataFrame, spec: DatasetSpec, column: str, seconds: int, bucket: str, also=(), points=False) -> DataFrame:
    """Partials per rollup group, columns `also` and bucket of `seconds`, from level rows or from usable `points`.

    The rows of a group share its bucket and attributes at every zoom.  They are
    dealt to tasks by these, and no later step moves them: level rows move
    once, and points once for all zooms.
    """
    rows = rows.withColumn(bucket, rebucket(bucket_of("timestamp", spec.step_seconds), spec.step_seconds, seconds))
    rows = spread_points(rows, *also, bucket, *spec.search_columns, per_task=POINTS_PER_TASK if points else POINTS_PER_TASK * len(spec.zooms))
    return R.rollup_partials(index_points(rows, spec) if points else rows, [*rollup_keys(spec), *also], spec.step_seconds, seconds, bucket, column, bucketed=True)


def ten_day_rollup(daily: DataFrame, spec: DatasetSpec, column: str) -> DataFrame:
    return R.merge_partials(daily, rollup_keys(spec), R.DAY, R.TEN_DAYS, "day", "bucket", column)


def level_points(levels: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The usable points behind stored level rows.

    Every zoom holds each point once, with its place and time, so the rows of
    one zoom are read and `index_points` gives those of all others.
    """
    return levels.where(F.col("zoom") == spec.zooms[0]).drop("zoom", "pos", "cell", "htime", "period", "batch")


EPOCH_MONTH = dt.date(1970, 1, 1)


def _previous_month(m: dt.date) -> dt.date:
    return dt.date(m.year - (m.month == 1), (m.month - 2) % 12 + 1, 1)


def rollup_month(spec: DatasetSpec):
    """Month of the start of a level row's day bucket: the daily rollup partition it feeds."""
    return F.to_date(F.date_trunc("month", bucket_start(rebucket("htime", spec.step_seconds, R.DAY), R.DAY)))


def level_periods(months, grain="monthly"):
    """Partitions of a monthly or yearly level table that hold the rows of some bucket-start months.

    Buckets truncate toward zero, so times just before a bucket start at or
    before the epoch fold into it; those months also read the month before.
    """
    out = set(months)
    out.update(_previous_month(m) for m in months if m <= EPOCH_MONTH)
    return sorted({m.replace(month=1) for m in out} if LV.GRAINS[grain] == "year" else out)


def rows_for_daily_months(levels: DataFrame, spec: DatasetSpec, months, grain="monthly") -> DataFrame:
    """Level rows whose day bucket starts in one of `months` (prunes level partitions)."""
    return (levels.where(F.col("period").isin(level_periods(months, grain)))
            .where(rollup_month(spec).isin(sorted(months))))


def rows_for_ten_day_buckets(levels: DataFrame, spec: DatasetSpec, buckets, grain="monthly") -> DataFrame:
    """Level rows of some ten-day buckets (prunes level partitions)."""
    periods = set()
    for b in buckets:
        lo = dt.datetime.fromtimestamp((b - (1 if b <= 0 else 0)) * R.TEN_DAYS, dt.timezone.utc)
        hi = dt.datetime.fromtimestamp((b + 1) * R.TEN_DAYS, dt.timezone.utc)
        periods.update(LV.partitions_in(lo, hi, grain))
    return (levels.where(F.col("period").isin(sorted(periods)))
            .where(rebucket("htime", spec.step_seconds, R.TEN_DAYS).isin(sorted(set(buckets)))))


def rebuild_daily_months(spark: SparkSession, store: Store, dataset: str, spec: DatasetSpec, column: str,
                         level_schema, months, grain="monthly") -> None:
    """Recompute whole daily-rollup months from every stored level row that feeds them."""
    levels = LV.read_levels(spark, store.levels(dataset), level_schema)
    rows = rows_for_daily_months(levels, spec, months, grain)
    present = {r[0] for r in rows.where(F.col("zoom") == spec.zooms[0]).select(rollup_month(spec)).distinct().collect()}
    day = spread_rollup(level_points(rows, spec), spec, column, R.DAY, "day", points=True)
    write_daily(spark, day, store.daily(dataset), sorted(months), present, spread=True)


def rebuild_ten_day_buckets(spark: SparkSession, store: Store, dataset: str, spec: DatasetSpec, column: str,
                            level_schema, buckets, mark: str | None = None, grain="monthly") -> None:
    """Recompute whole ten-day buckets from every stored level row in them."""
    levels = LV.read_levels(spark, store.levels(dataset), level_schema)
    rows = rows_for_ten_day_buckets(levels, spec, buckets, grain)
    present = {r[0] for r in rows.where(F.col("zoom") == spec.zooms[0]).select(rebucket("htime", spec.step_seconds, R.TEN_DAYS)).distinct().collect()}
    ten = spread_rollup(level_points(rows, spec), spec, column, R.TEN_DAYS, "bucket", points=True)
    if mark is not None:
        ten = ten.withColumns({"mark": F.lit(mark), "group_date": F.col("first_timestamp")})
    write_ten_days(spark, ten, store.ten_days(dataset), sorted(set(buckets)), present, spread=True)


def rebuild_rollups(spark: SparkSession, store: Store, dataset: str, spec: DatasetSpec, column: str,
                    level_schema, start: dt.datetime, end: dt.datetime, grain="monthly") -> None:
    """Recompute the daily months and ten-day buckets that rows of [start, end) feed."""
    _rebuild_rollups(spark, store, dataset, spec, column, level_schema, [(start, end)], grain)


def _rebuild_rollups(spark: SparkSession, store: Store, dataset: str, spec: DatasetSpec, column: str, level_schema, ranges, grain="monthly") -> None:
    """Recompute, once each, the daily months and ten-day buckets that rows of any of the half-open `ranges` feed."""
    levels = LV.read_levels(spark, store.levels(dataset), level_schema).where(F.col("zoom") == spec.zooms[0])
    parts = sorted({p for start, end in ranges for p in LV.partitions_in(start, end, grain)})
    inside = reduce(Column.__or__, ((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)) for start, end in ranges))
    touched = {r[0] for r in levels.where(F.col("period").isin(parts)).where(inside).select(rollup_month(spec)).distinct().collect()}
    touched.update(m for start, end in ranges for m in LV.partitions_in(start, end, "monthly"))
    rebuild_daily_months(spark, store, dataset, spec, column, level_schema, sorted(touched), grain)
    buckets = sorted({b for start, end in ranges for b in ten_day_buckets(start, end)})
    rebuild_ten_day_buckets(spark, store, dataset, spec, column, level_schema, buckets, grain=grain)


def ten_day_buckets(start: dt.datetime, end: dt.datetime):
    """Ten-day bucket numbers (epoch aligned) overlapping [start, end)."""
    s = int(start.timestamp() * 1000)
    e = int(end.timestamp() * 1000) - 1
    step = R.TEN_DAYS * 1000

    def trunc(v):
        return int(v / step) if v >= 0 else -((-v) // step)

    return list(range(trunc(s), trunc(e) + 1))


def write_daily(spark, day: DataFrame, path: str, months=None, present=None, spread=False) -> None:
    """Daily rollup partitioned by month and zoom; listed months are replaced whole.

    `present` and `spread` are those of `tessera.sources.levels.overwrite_partitions`.
    """
    df = day.withColumn("period", F.to_date(F.date_trunc("month", F.col("timestamp"))))
    if months is None:
        LV.cluster_layout(df, ("period", "zoom", "pos", "cell"), ("day",), spread=spread).write.mode("append") \
            .partitionBy("period", "zoom").parquet(path, compression=TABLE_CODEC)
        return
    LV.overwrite_partitions(spark, path, df, ("period", "zoom"), months, sort_tail=("day",), present=present, spread=spread)


def write_ten_days(spark, ten: DataFrame, path: str, buckets=None, present=None, spread=False) -> None:
    """Ten-day rollup partitioned by bucket and zoom; listed buckets are replaced whole.

    `present` and `spread` are those of `tessera.sources.levels.overwrite_partitions`.
    """
    if buckets is None:
        LV.cluster_layout(ten, ("bucket", "zoom", "pos", "cell"), (), spread=spread).write.mode("append") \
            .partitionBy("bucket", "zoom").parquet(path, compression=TABLE_CODEC)
        return
    LV.overwrite_partitions(spark, path, ten, ("bucket", "zoom"), buckets, sort_tail=(), present=present, spread=spread)


def import_points(spark: SparkSession, raw: DataFrame, spec: DatasetSpec, store: Store, dataset: str,
                  start: dt.datetime | None = None, end: dt.datetime | None = None,
                  grain="monthly", clear_partition=False, rollup_column: str | None = "hours",
                  id_column="point_id", build_rollups=True) -> dict:
    """Index raw points into the store; returns the load's ingest counts.

    With `start`/`end`, rows outside [start, end) are ignored and that period
    of the level table is replaced; without, the rows are appended.
    """
    if start is not None:
        raw = raw.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    checked, obs = observe_ingest(raw, f"ingest-{dataset}-{id(raw)}")
    rejects = checked.where(F.col("status") == "rejected").select(id_column, "reason", F.current_timestamp().alias("rejected_at"))
    rejects.write.mode("append").parquet(store.rejects(dataset))
    good = checked.where(F.col("status") != "rejected").drop("status", "reason", "lat_out", "lon_out")
    usable, period = usable_points(good), LV.period_column(grain)
    levels = index_points(spread_by_place(usable, period), spec)
    schema = LV.stored_schema(levels)
    if start is not None:
        present = {r[0] for r in usable.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))).select(period).distinct().collect()}
        LV.replace_period(spark, store.levels(dataset), levels, start, end, grain, clear_partition, spread=True, present=present)
    else:
        LV.write_levels(levels, store.levels(dataset), grain, spread=True)
    metrics = dict(obs.get)
    stored = LV.read_levels(spark, store.levels(dataset), schema)
    if build_rollups and rollup_column is not None:
        if start is None:
            ext = stored.agg(F.min(F.unix_micros("timestamp")).alias("s"),
                             F.max(F.unix_micros("timestamp")).alias("e")).first()
            if ext["s"] is not None:
                rebuild_rollups(spark, store, dataset, spec, rollup_column, schema,
                                _from_micros(ext["s"]), _from_micros(ext["e"]) + dt.timedelta(milliseconds=1), grain)
        else:
            rebuild_rollups(spark, store, dataset, spec, rollup_column, schema, start, end, grain)
    loads = stored.where(F.col("zoom") == 0).agg(
        F.min("timestamp").alias("start_date"), F.max("timestamp").alias("end_date")).select(
        F.lit(dataset).alias("dataset_id"), F.lit(_config_json(spec)).alias("config"), "start_date", "end_date")
    C.upsert_catalog(spark, store.catalog, loads)
    return metrics


def _from_micros(v: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(v))


def _config_json(spec: DatasetSpec) -> str:
    import json

    return json.dumps(spec.to_config(), sort_keys=True)


def reload_months(spark: SparkSession, raw: DataFrame, spec: DatasetSpec, store: Store, dataset: str,
                  months, rollup_column: str | None = "hours", id_column="point_id") -> None:
    """Replace whole month partitions of the level table from `raw` and rebuild their rollups.

    Months are replaced in one write; a month without input rows is emptied.
    """
    months = sorted(set(months))
    if not months:
        return
    in_months = raw.where(F.to_date(F.date_trunc("month", F.col("timestamp"))).isin(months))
    checked = validate_positions(in_months)
    checked.where(F.col("status") == "rejected").select(id_column, "reason").write.mode("append").parquet(
        store.rejects(dataset))
    good = checked.where(F.col("status") != "rejected").drop("status", "reason", "lat_out", "lon_out")
    usable, period = usable_points(good), LV.period_column("monthly")
    levels = index_points(spread_by_place(usable, period), spec)
    present = {r[0] for r in usable.select(period).distinct().collect()}
    LV.overwrite_partitions(spark, store.levels(dataset), levels.withColumn("period", period), ("period", "zoom"), months, present=present, spread=True)
    schema = LV.stored_schema(levels)
    if rollup_column is not None:
        _rebuild_rollups(spark, store, dataset, spec, rollup_column, schema, [LV.period_bounds(m, "monthly") for m in months])
    stored = LV.read_levels(spark, store.levels(dataset), schema)
    loads = stored.where(F.col("zoom") == 0).agg(
        F.min("timestamp").alias("start_date"), F.max("timestamp").alias("end_date")).select(
        F.lit(dataset).alias("dataset_id"), F.lit(_config_json(spec)).alias("config"), "start_date", "end_date")
    C.upsert_catalog(spark, store.catalog, loads)


def touched_months(rows: DataFrame) -> list:
    """Calendar months (first days) of the valid rows' timestamps; one small collect."""
    valid = usable_points(rows)
    return sorted(r["m"] for r in valid.select(F.to_date(F.date_trunc("month", "timestamp")).alias("m"))
                  .distinct().collect())


def refresh_ten_days_marked(spark: SparkSession, store: Store, dataset: str, spec: DatasetSpec, column: str,
                            level_schema, start: dt.datetime, end: dt.datetime, mark: str) -> None:
    """Rebuild every ten-day bucket overlapping [start, end) from the whole level table.

    Rebuilt rows carry `mark` (the run date) and `group_date`, the earliest
    time of the group's level rows.  Other buckets are not rewritten.
    """
    rebuild_ten_day_buckets(spark, store, dataset, spec, column, level_schema, ten_day_buckets(start, end), mark)
