"""Legend, drill-down and period-total jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import grid as G
from tessera.operators import filters as FL
from tessera.operators import interaction as I
from tessera.operators import legend as L
from tessera.operators import totals as T
from tessera.operators.pyramid import cell_area
from tessera.plans.datasets import AIS, VMS, catalog, dataset_levels, dataset_spec, read_table
from tessera.plans.heatmaps import _tagged_levels, dataset_cell_values
from tessera.spec import DatasetSpec


def dataset_legend(spark: SparkSession, root: str, dataset=AIS, zoom=4) -> DataFrame:
    """Max, min and mean cell value worldwide at a zoom, with cell area and stored extent."""
    spec = dataset_spec(spark, root, dataset)
    m = spec.measure()
    lv = dataset_levels(spark, root, dataset, [zoom], spec).withColumn("dataset_id", F.lit(dataset))
    stats = L.legend_stats(L.cell_groups(lv, ("dataset_id",), m.func, m.column), ("dataset_id",))
    ext = catalog(spark, root).select("dataset_id", "start_date", "end_date")
    return (stats.join(F.broadcast(ext), "dataset_id", "left")
            .select("max", "min", "avg", F.lit(float(spec.cell_areas[zoom])).alias("area"),
                    "start_date", "end_date"))


def _membership(spark, layers):
    rows = [(i, d) for i, layer in enumerate(layers) for d in layer]
    return spark.createDataFrame(rows, "layer int, dataset_id string")


DEFAULT_LAYERS = ((AIS, VMS), (VMS,))


def layer_legends(spark: SparkSession, root: str, layers=DEFAULT_LAYERS, zooms=(4,)) -> DataFrame:
    """Per layer and zoom, the sum of its datasets' max, min and mean cell values."""
    datasets = sorted({d for layer in layers for d in layer})
    groups, specs = dataset_cell_values(spark, root, datasets, list(zooms), "count")
    stats = L.legend_stats(groups, ("dataset_id", "zoom"))
    out = L.layer_legend(stats, _membership(spark, layers), ("zoom",))
    spec = specs[datasets[0]]
    return out.withColumn("area", cell_area(F.col("zoom"), spec))


def layer_legend_zoom4(spark: SparkSession, root: str) -> DataFrame:
    return layer_legends(spark, root, DEFAULT_LAYERS, (4,)).select("layer", "max", "min", "avg", "area")


def layer_legend_all_zooms(spark: SparkSession, root: str) -> DataFrame:
    return layer_legends(spark, root, DEFAULT_LAYERS, range(0, 13)).select(
        "layer", "zoom", "max", "min", "avg", "area")


def _zoom_groups(spark, root, dataset=AIS, zooms=range(0, 13)):
    return dataset_cell_values(spark, root, [dataset], list(zooms), "count")[0]


def median_cell_values(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of cell values per zoom, computed without gathering a zoom in one task."""
    return L.exact_median(_zoom_groups(spark, root), ["zoom"], "count").select("zoom", "median", "groups")


def approx_cell_quantiles(spark: SparkSession, root: str, accuracy=10000) -> DataFrame:
    """Approximate median and 90th percentile of cell values per zoom (rank error N/accuracy)."""
    q = L.approx_quantiles(_zoom_groups(spark, root), ["zoom"], "count", (0.5, 0.9), accuracy)
    return q.select("zoom", F.col("q0").alias("p50"), F.col("q1").alias("p90"), "groups")


def chosen_cells(zoom: int, columns=range(20, 61), rows=range(10, 41)):
    spec = DatasetSpec("grid")
    return FL.cells_in_ranges(G.cols_at_zoom(zoom, spec.side(zoom)), columns, rows)


def vessel_hours_in_cells(spark: SparkSession, root: str, datasets=(AIS, VMS), zoom=1, x=0, y=0,
                          columns=range(20, 61), rows=range(10, 41)) -> DataFrame:
    """Per dataset, each vessel's hours inside a block of cells of one tile."""
    tagged, _ = _tagged_levels(spark, root, datasets, [zoom], near=FL.points_near((zoom, x, y)))
    inside = FL.filter_cells(tagged, zoom, x + y * 2 ** zoom, chosen_cells(zoom, columns, rows))
    return I.vessel_totals(inside).select("dataset_id", "vessel_id", "hours")


def top_vessels_in_cells(spark: SparkSession, root: str, limit=10) -> DataFrame:
    """The top vessels by hours per dataset in the chosen cells, ranked."""
    return I.top_k(vessel_hours_in_cells(spark, root), ["dataset_id"], limit=limit).select(
        "dataset_id", "rank", "vessel_id", "hours")


def effort_totals(spark: SparkSession, root: str) -> DataFrame:
    """Effort value per stored timestamp, calendar month and year."""
    df = read_table(spark, root, "monthly_effort")
    return T.totals_by_period(df).select("grain", "period_start", "total")


def effort_series(spark: SparkSession, root: str) -> DataFrame:
    """Effort totals as time-ordered arrays, one per grain."""
    return T.totals_series(effort_totals(spark, root)).select("grain", "totals", "periods")
