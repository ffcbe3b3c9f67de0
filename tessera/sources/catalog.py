"""The dataset catalog: configuration and time extent per dataset id."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tessera.session import ship_package, work_path
from tessera.spec import CREDENTIAL_KEYS

CATALOG_COLUMNS = ["dataset_id", "config", "start_date", "end_date", "created_at"]
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _strip(value, keys):
    if isinstance(value, dict):
        return {k: _strip(v, keys) for k, v in value.items() if k not in keys}
    if isinstance(value, list):
        return [_strip(v, keys) for v in value]
    return value


def strip_credentials_text(text: str | None, keys=CREDENTIAL_KEYS) -> str | None:
    """Configuration JSON without credential keys at any depth."""
    if text is None:
        return None
    return json.dumps(_strip(json.loads(text), set(keys)), sort_keys=True)


@pandas_udf(StringType())
def strip_credentials(config: pd.Series) -> pd.Series:
    """Vectorised `strip_credentials_text` over a column of JSON text."""
    return config.map(strip_credentials_text)


def catalog_lookup(catalog: DataFrame, dataset_id: str | None = None) -> DataFrame:
    """Datasets with ISO start and end dates, time step, max zoom and search columns."""
    df = catalog if dataset_id is None else catalog.where(F.col("dataset_id") == dataset_id)
    return df.select(
        "dataset_id",
        F.date_format("start_date", ISO_MILLIS).alias("start_iso"),
        F.date_format("end_date", ISO_MILLIS).alias("end_iso"),
        F.get_json_object("config", "$.heatmap.time").cast("long").alias("step_seconds"),
        F.get_json_object("config", "$.maxZoom").cast("int").alias("max_zoom"),
        F.from_json(F.get_json_object("config", "$.searchColumns"), "array<string>").alias("search_columns"),
    )


def extents(levels_by_id: DataFrame, ts="timestamp") -> DataFrame:
    """Earliest and latest time per dataset_id of freshly loaded rows."""
    return levels_by_id.groupBy("dataset_id").agg(F.min(ts).alias("start_date"), F.max(ts).alias("end_date"))


def upsert(existing: DataFrame, loads: DataFrame, now=None) -> DataFrame:
    """New catalog: loaded ids get the loads' extent (and config when given), keep created_at.

    `loads` has dataset_id, start_date, end_date and optionally config.  Ids
    not loaded keep their row.  Every stored config loses its credentials.
    """
    if "config" not in loads.columns:
        loads = loads.withColumn("config", F.lit(None).cast("string"))
    ld = loads.select("dataset_id", F.col("config").alias("_cfg"), F.col("start_date").alias("_s"),
                      F.col("end_date").alias("_e"))
    j = existing.join(ld, "dataset_id", "full_outer")
    created = F.coalesce(F.col("created_at"), F.lit(now).cast("timestamp") if now is not None else F.current_timestamp())
    out = j.select(
        "dataset_id",
        F.coalesce(F.col("_cfg"), F.col("config")).alias("config"),
        F.when(F.col("_s").isNotNull(), F.col("_s")).otherwise(F.col("start_date")).alias("start_date"),
        F.when(F.col("_e").isNotNull(), F.col("_e")).otherwise(F.col("end_date")).alias("end_date"),
        created.alias("created_at"),
    )
    ship_package(existing.sparkSession)
    return out.withColumn("config", strip_credentials(F.col("config"))).select(*CATALOG_COLUMNS)


def write_catalog(spark: SparkSession, catalog: DataFrame, path: str) -> DataFrame:
    """Replace the stored catalog with `catalog`, after staging it in a fresh folder.

    The new rows are fully computed (and may read the old catalog) before
    the stored table is replaced, so a failure leaves the old catalog.
    """
    stage = work_path(spark, "catalog-stage")
    catalog.coalesce(1).write.mode("overwrite").parquet(stage)
    spark.read.parquet(stage).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalog stored at `path`, empty if there is none yet; any other failure to read it is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "dataset_id string, config string, start_date timestamp, end_date timestamp, created_at timestamp")


def upsert_catalog(spark: SparkSession, path: str, loads: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert loads into the catalog stored at `path` (or into `existing`) and store it."""
    if existing is None:
        existing = stored_catalog(spark, path)
    return write_catalog(spark, upsert(existing, loads), path)
