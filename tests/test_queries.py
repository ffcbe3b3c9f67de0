"""Query semantics: filters, layers, intervals, rankings, legends and totals."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from tessera.operators import heatmap as H
from tessera.spec import DatasetSpec, check_interval, check_same_grid

UTC = dt.timezone.utc


def _levels(spark):
    # made-up level rows for predicate checks
    rows = [(2, 5, 1, 10, "trawlers", 0.5, "A", dt.datetime(2024, 1, 2, tzinfo=UTC)),
            (2, 5, 2, 10, "seiners", 2.0, "B", dt.datetime(2024, 1, 3, tzinfo=UTC)),
            (2, 6, 3, 10, "trawlers", 5.0, "C", dt.datetime(2024, 1, 3, tzinfo=UTC)),
            (2, 5, 4, 10, "trawlers", 5.0, "D", dt.datetime(2025, 1, 3, tzinfo=UTC)),
            (2, 5, 5, 10, None, None, None, dt.datetime(2024, 1, 3, tzinfo=UTC))]
    return spark.createDataFrame(rows, "zoom int, pos long, cell int, htime long, gear string, hours double, "
                                       "vessel_id string, timestamp timestamp")


ALLOWED = ("vessel_id", "gear", "hours", "timestamp", "htime")


def test_interval_finer_than_step_is_rejected():
    daily = DatasetSpec("d", step_seconds=86400)
    with pytest.raises(ValueError):
        check_interval(daily, "hour")
    assert check_interval(daily, "10days") == 864000


def test_layers_on_different_grids_fail():
    with pytest.raises(ValueError):
        check_same_grid([DatasetSpec("a"), DatasetSpec("b", step_seconds=86400)])


def test_merge_adds_per_dataset_results_whatever_the_function(spark):
    rows = [("a", 1, 1, 1, 2.0), ("a", 1, 1, 1, 3.0), ("b", 1, 1, 1, 10.0), ("b", 1, 1, 2, None)]
    df = spark.createDataFrame(rows, "tag string, pos long, cell int, htime long, hours double")
    got = {r.htime: r for r in H.merge_layer(df, ["a", "b"]).collect()}
    assert (got[1].value_sum, got[1].value_max, got[1].value_count) == (15.0, 13.0, 3)
    assert (got[2].value_sum, got[2].value_max, got[2].value_count) == (None, None, 1)


def test_aligned_layers_fill_absent_layers_with_zero(spark):
    rows = [("a", 1, 1, 1, 2.0), ("b", 1, 1, 1, None), ("b", 1, 1, 2, 4.0)]
    df = spark.createDataFrame(rows, "tag string, pos long, cell int, day long, hours double")
    got = {r.day: r["values"] for r in H.layer_values(df, ("pos", "cell", "day"), [["a"], ["b"]], missing=0.0).collect()}
    assert got == {1: [2.0, 0.0], 2: [0.0, 4.0]}


def test_dominant_value_ties_go_to_lowest(spark):
    rows = [(1, "B"), (1, "A"), (1, " A"), (1, "B"), (1, "A"), (2, None)]
    df = spark.createDataFrame(rows, "k int, flag string")
    got = {r.k: r.flag for r in H.dominant_value(df, ["k"], "flag").collect()}
    assert got == {1: "A", 2: None}


def test_approx_quantiles_stay_within_rank_error(spark, small):
    from tessera.plans.legends import approx_cell_quantiles, _zoom_groups

    groups = _zoom_groups(spark, small).where(F.col("count").isNotNull()).collect()
    by_zoom = {}
    for g in groups:
        by_zoom.setdefault(g.zoom, []).append(g["count"])
    for r in approx_cell_quantiles(spark, small, accuracy=100).collect():
        vals = sorted(by_zoom[r.zoom])
        n = len(vals)
        assert r.groups == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= n * 0.01 + 1


def test_totals_series_keep_time_order(spark):
    from tessera.operators.totals import totals_by_period, totals_series

    rows = [(dt.datetime(2024, 2, 1, tzinfo=UTC), 1.0), (dt.datetime(2024, 1, 1, tzinfo=UTC), None),
            (dt.datetime(2024, 1, 15, tzinfo=UTC), 2.0), (dt.datetime(2023, 12, 1, tzinfo=UTC), 4.0)]
    df = spark.createDataFrame(rows, "timestamp timestamp, value double")
    got = {r.grain: (list(r.totals), r.periods) for r in totals_series(totals_by_period(df)).collect()}
    assert got["timestamp"] == ([4.0, None, 2.0, 1.0], 4)
    assert got["month"] == ([4.0, 2.0, 1.0], 3)
    assert got["year"] == ([4.0, 3.0], 2)


def test_legend_layers_add_dataset_statistics(spark, small):
    from tessera.plans.legends import layer_legend_zoom4, dataset_legend

    layers = {r.layer: r for r in layer_legend_zoom4(spark, small).collect()}
    ais = dataset_legend(spark, small).first()
    from tessera.plans.legends import dataset_legend as one

    vms = one(spark, small, dataset="fishing_vms_v1").first()
    assert math.isclose(layers[0].max, ais.max + vms.max)
    assert math.isclose(layers[1].avg, vms.avg)
    assert layers[0].area == 2e9
