"""Stored tables: period replacement, clear-before-insert, rollups, CSV export, catalog."""

import csv
import datetime as dt
import io
import json

from pyspark.sql import functions as F

from tessera.plans import imports as IM
from tessera.session import work_path
from tessera.sources import levels as LV
from tessera.spec import DatasetSpec

UTC = dt.timezone.utc
SPEC = DatasetSpec("t", extra_columns=("vessel_id", "flag", "gear", "hours"),
                   search_columns=("vessel_id", "flag", "gear"))
SCHEMA = ("lat double, lon double, timestamp timestamp, vessel_id string, flag string, gear string, "
          "hours double, point_id long")


def _points(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _row(i, day, hours=1.0, month=1):
    return (10.0 + i / 100, 20.0, dt.datetime(2024, month, day, 12, tzinfo=UTC), f"v{i % 3}", "ABC", "trawlers",
            hours, i)


def _stored(spark, store):
    return spark.read.parquet(store.levels("t"))


def _multiset(df):
    return sorted(tuple(r) for r in df.select("point_id", "zoom", "pos", "cell", "htime", "hours").collect())


def test_month_reload_is_idempotent_and_leaves_other_months(spark):
    store = IM.Store(work_path(spark, "test-reload"))
    old = _points(spark, [_row(1, 5), _row(2, 31), _row(3, 2, month=2), _row(4, 31, month=1)])
    IM.import_points(spark, old, SPEC, store, "t")
    feb_before = _multiset(_stored(spark, store).where(F.month("timestamp") == 2))
    new = _points(spark, [_row(1, 5, hours=2.0), _row(5, 20), _row(6, 1, month=2)])
    s, e = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 2, 1, tzinfo=UTC)
    IM.import_points(spark, new, SPEC, store, "t", s, e)
    once = _multiset(_stored(spark, store))
    IM.import_points(spark, new, SPEC, store, "t", s, e)
    assert _multiset(_stored(spark, store)) == once
    assert _multiset(_stored(spark, store).where(F.month("timestamp") == 2)) == feb_before
    jan = _stored(spark, store).where(F.month("timestamp") == 1)
    assert sorted({r.point_id for r in jan.collect()}) == [1, 5]
    assert jan.where("point_id = 1").select(F.max("hours")).first()[0] == 2.0
    empty = _points(spark, [])
    IM.import_points(spark, empty, SPEC, store, "t", s, e)
    assert _stored(spark, store).where(F.month("timestamp") == 1).count() == 0


def test_daily_load_keeps_rest_of_month_unless_clearing(spark):
    store = IM.Store(work_path(spark, "test-daily"))
    IM.import_points(spark, _points(spark, [_row(1, 5), _row(2, 15), _row(3, 20)]), SPEC, store, "t")
    s, e = LV.period_bounds(dt.date(2024, 1, 15), "daily")
    IM.import_points(spark, _points(spark, [_row(7, 15)]), SPEC, store, "t", s, e)
    assert sorted({r.point_id for r in _stored(spark, store).collect()}) == [1, 3, 7]
    IM.import_points(spark, _points(spark, [_row(8, 15)]), SPEC, store, "t", s, e, clear_partition=True)
    assert sorted({r.point_id for r in _stored(spark, store).collect()}) == [8]


def test_yearly_level_tables_feed_their_rollups(spark):
    store = IM.Store(work_path(spark, "test-yearly"))
    rows = [_row(1, 5), _row(2, 31), _row(3, 2, month=3)]
    IM.import_points(spark, _points(spark, rows), SPEC, store, "t", grain="yearly")
    assert {r.period for r in _stored(spark, store).select("period").distinct().collect()} == {dt.date(2024, 1, 1)}
    for path in (store.daily("t"), store.ten_days("t")):
        assert spark.read.parquet(path).where("zoom = 0").agg(F.sum("row_count")).first()[0] == len(rows)


def test_rollups_equal_direct_aggregation(spark, small):
    from tessera.plans.datasets import AIS, dataset_levels, dataset_spec

    spec = dataset_spec(spark, small, AIS)
    lv = dataset_levels(spark, small, AIS, spec=spec)
    day = IM.daily_rollup(lv, spec, "hours")
    ten = IM.ten_day_rollup(day, spec, "hours")
    direct = lv.withColumn("bucket", F.expr("htime * 3600 div 864000")).groupBy(
        "zoom", "pos", "cell", "vessel_id", "flag", "gear", "bucket").agg(
        F.sum("hours").alias("s"), F.count("hours").alias("c"), F.min("hours").alias("mn"),
        F.max("hours").alias("mx"), F.count(F.lit(1)).alias("n"))
    keys = ["zoom", "pos", "cell", "vessel_id", "flag", "gear", "bucket"]
    d = direct.select(*[F.col(k).alias(f"d_{k}") for k in keys], "s", "c", "mn", "mx", "n")
    cond = None
    for k in keys:
        c = ten[k].eqNullSafe(d[f"d_{k}"])
        cond = c if cond is None else cond & c
    j = ten.join(d, cond, "full_outer")
    j = j.where(~(F.col("hours_count").eqNullSafe(F.col("c")) & F.col("row_count").eqNullSafe(F.col("n"))
                  & F.col("hours_min").eqNullSafe(F.col("mn")) & F.col("hours_max").eqNullSafe(F.col("mx"))
                  & (F.abs(F.coalesce(F.col("hours_sum"), F.lit(0.0)) - F.coalesce(F.col("s"), F.lit(0.0))) < 1e-6)))
    assert j.count() == 0


def test_results_do_not_depend_on_partitioning(spark, small):
    from tessera.plans.heatmaps import merged_layer

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in merged_layer(spark, small).select("pos", "cell", "htime", "value_count").collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in merged_layer(spark, small).select("pos", "cell", "htime", "value_count").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_interval_heatmap_from_rollup_equals_direct_aggregation(spark, small):
    from tessera.operators import heatmap as H
    from tessera.operators import rollup as R
    from tessera.plans.datasets import AIS, dataset_levels, dataset_spec

    spec = dataset_spec(spark, small, AIS)
    lv = dataset_levels(spark, small, AIS, [2], spec)
    day = IM.daily_rollup(lv, spec, "hours")
    for func in ("sum", "count", "min", "max", "avg"):
        from tessera.spec import Measure

        direct = H.heatmap_interval(lv, spec, "10days", Measure("hours", func, "count"))
        stored = R.heatmap_from_rollup(day.groupBy("zoom", "pos", "cell", "day").agg(
            *[F.sum(c).alias(c) for c in ("hours_sum", "hours_count", "row_count")],
            F.min("hours_min").alias("hours_min"), F.max("hours_max").alias("hours_max"),
            F.min("first_timestamp").alias("first_timestamp")), func, R.TEN_DAYS)
        a = {(r.pos, r.cell, r.bucket): r["count"] for r in direct.collect()}
        b = {(r.pos, r.cell, r.bucket): r["count"] for r in stored.collect()}
        assert a.keys() == b.keys()
        for k in a:
            assert (a[k] is None and b[k] is None) or abs(float(a[k]) - float(b[k])) < 1e-9, (func, k)


def _exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Generate")
    return above.count("Exchange"), below.count("Exchange")


def test_points_move_once_for_all_zooms(spark):
    from tessera.operators.pyramid import index_points, spread_by_place, usable_points
    from tessera.operators.rollup import DAY

    nameless = (10.0, 20.0, dt.datetime(2024, 1, 5, 13, tzinfo=UTC), None, None, None, None, None)
    points = usable_points(_points(spark, [_row(i % 4, 1 + i % 9, month=1 + i % 2) for i in range(60)] + [nameless] * 2))
    rollup = IM.spread_rollup(points, SPEC, "hours", DAY, "day", points=True)
    levels = index_points(spread_by_place(points, LV.period_column("monthly")), SPEC)
    assert _exchanges(rollup) == _exchanges(levels) == (0, 1)

    def rows(df):
        return sorted(map(str, df.select(*IM.rollup_keys(SPEC), "day", "timestamp", "first_timestamp", "hours_sum", "hours_count", "hours_min", "row_count").collect()))

    direct = index_points(points, SPEC)
    assert rows(rollup) == rows(IM.daily_rollup(direct, SPEC, "hours")) == rows(IM.spread_rollup(direct, SPEC, "hours", DAY, "day"))
    assert sorted(map(str, levels.collect())) == sorted(map(str, direct.collect()))


def test_reloads_move_points_and_not_their_level_rows(spark, moved):
    from tessera.operators.pyramid import index_points, usable_points

    store, january, march = IM.Store(work_path(spark, "test-moved")), dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    old = [_row(i, 1 + i, month=1 + i % 3) for i in range(12)]
    IM.import_points(spark, _points(spark, old), SPEC, store, "t", *LV.period_bounds(january, "yearly"))
    new = old + [_row(20 + i, 5, month=1 + i) for i in range(3)]
    IM.reload_months(spark, _points(spark, new), SPEC, store, "t", [january, march])
    assert moved and not any("cell" in columns for columns in moved)
    direct = index_points(usable_points(_points(spark, [r for r in new if r[-1] != 21])), SPEC)  # February isn't loaded again
    assert _multiset(_stored(spark, store).select(*direct.columns)) == _multiset(direct)
    columns = [*IM.rollup_keys(SPEC), "day", "hours_sum", "row_count"]
    assert sorted(map(str, spark.read.parquet(store.daily("t")).select(*columns).collect())) == sorted(map(str, IM.daily_rollup(direct, SPEC, "hours").select(*columns).collect()))


def test_exported_lines_are_stored_compressed(spark):
    path = work_path(spark, "test-lines")
    lines = spark.createDataFrame([(0, "1,a"), (1, "2,b")], "zoom int, line string")
    LV.write_csv_lines(lines, path)
    assert all(name.endswith(".txt.gz") for name in (r[0] for r in spark.read.text(path).select("_metadata.file_name").collect()))
    assert sorted(map(tuple, spark.read.text(path).select("zoom", "value").collect())) == [(0, "1,a"), (1, "2,b")]


def test_level_and_rollup_tables_are_stored_compactly(spark):
    store = IM.Store(work_path(spark, "test-codec"))
    IM.import_points(spark, _points(spark, [_row(i, 1 + i) for i in range(5)]), SPEC, store, "t", *LV.period_bounds(dt.date(2024, 1, 1), "monthly"))
    for table in (store.levels("t"), store.daily("t"), store.ten_days("t")):
        names = [r[0] for r in spark.read.parquet(table).select("_metadata.file_name").distinct().collect()]
        assert names and all(name.endswith(".zstd.parquet") for name in names)
