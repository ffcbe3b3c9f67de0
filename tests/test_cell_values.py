"""Values of cell groups at many zooms, which move the points and never their level rows."""

from tessera.plans import heatmaps, legends
from tessera.plans.datasets import AIS, VMS


def moves(frame) -> list[str]:
    """What a plan deals out again between tasks."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange " in line]


def test_level_rows_are_added_up_where_they_are_made(spark, small):
    exchanges = moves(heatmaps.layer_cell_values(spark, small))
    assert len(exchanges) == 2 and all("rangepartitioning((unix_millis(timestamp" in line for line in exchanges)


def test_cell_values_keep_all_rows_of_a_group_together(spark, small):
    values = heatmaps.layer_cell_values(spark, small, (AIS, VMS), (0, 5))
    assert values.count() == values.select("dataset_id", "zoom", "pos", "cell", "htime").distinct().count() > 0


def test_layer_legends_move_points_only(spark, small):
    exchanges = moves(legends.layer_legend_all_zooms(spark, small))
    assert not any("cell" in line for line in exchanges)


def test_medians_move_points_only(spark, small):
    exchanges = moves(legends._zoom_groups(spark, small))
    assert len(exchanges) == 1 and "unix_millis(timestamp" in exchanges[0]


def test_approximate_quantiles_move_points_only(spark, small):
    exchanges = moves(legends.approx_cell_quantiles(spark, small))
    assert not any("cell" in line for line in exchanges)
