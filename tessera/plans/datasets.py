"""Which table holds each dataset's points, and each dataset's configuration.

The deployment keeps raw inputs as Parquet tables in one folder.  AIS and
VMS datasets are the two `source` values of the positions table; the
environmental and effort datasets have tables of their own.  A dataset id
the folder has no points for yields an empty frame, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.pyramid import index_points, usable_points
from tessera.session import ensure_utc
from tessera.spec import DatasetSpec

AIS = "fishing_ais_v3"
VMS = "fishing_vms_v1"
TEMPERATURE = "sea_temperature_daily_v2"
EFFORT = "fishing_effort_monthly_v1"

# dataset id -> (table, (column, value) that selects its rows, id column, level payload columns)
DATASET_TABLES = {
    AIS: ("fishing_positions", ("source", "ais"), "point_id", ["vessel_id", "flag", "gear", "hours"]),
    VMS: ("fishing_positions", ("source", "vms"), "point_id", ["vessel_id", "flag", "gear", "hours"]),
    TEMPERATURE: ("sea_temperature", None, "reading_id", ["temperature", "quality"]),
    EFFORT: ("monthly_effort", None, "effort_id", ["flag", "gear", "value"]),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dataset_catalog")


def dataset_spec(spark: SparkSession, root: str, dataset_id: str) -> DatasetSpec:
    """Configuration of one dataset from the catalog (one small row)."""
    rows = catalog(spark, root).where(F.col("dataset_id") == dataset_id).select("config").limit(1).collect()
    if not rows:
        raise KeyError(f"dataset {dataset_id!r} is not in the catalog")
    return DatasetSpec.from_config(rows[0]["config"])


def dataset_specs(spark: SparkSession, root: str, dataset_ids) -> dict:
    """Configurations of several datasets with one catalog read."""
    ids = sorted(set(dataset_ids))
    rows = catalog(spark, root).where(F.col("dataset_id").isin(ids)).select("dataset_id", "config").collect()
    return {r["dataset_id"]: DatasetSpec.from_config(r["config"]) for r in rows}


def raw_points(spark: SparkSession, root: str, dataset_id: str, extra=()) -> DataFrame | None:
    """Raw point rows of a dataset, or None when no table backs it."""
    if dataset_id not in DATASET_TABLES:
        return None
    table, pred, id_col, payload = DATASET_TABLES[dataset_id]
    df = read_table(spark, root, table)
    if pred is not None:
        df = df.where(F.col(pred[0]) == F.lit(pred[1]))
    cols = ["lat", "lon", "timestamp"] + payload + [id_col] + [c for c in extra if c not in payload]
    return df.select(*cols)


def dataset_levels(spark: SparkSession, root: str, dataset_id: str, zooms=None,
                   spec: DatasetSpec | None = None, extra=(), keep_grid=False, near=None, spread=None) -> DataFrame | None:
    """Level rows of a dataset at some zooms, computed from its points.

    `near`, a condition on the raw points such as `points_near`, limits what is read.
    `spread`, a function such as `spread_by_place`, deals usable points to tasks before they are indexed.

    Usable points always have a tile and cell.  Both are marked as never null:
    a join on them would otherwise test each row for nulls first, which repeats
    the whole arithmetic of the grid many times over.
    """
    pts = raw_points(spark, root, dataset_id, extra)
    if pts is None:
        return None
    if near is not None:
        pts = pts.where(near)
    spec = spec or dataset_spec(spark, root, dataset_id)
    pts = usable_points(pts)
    levels = index_points(pts if spread is None else spread(pts), spec, zooms, keep_grid)
    return levels.withColumns({c: F.coalesce(c, F.lit(-1)) for c in ("pos", "cell")})


def positions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fishing_positions")
