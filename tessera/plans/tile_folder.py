"""All pre-generated tiles as files in both formats, and what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timebucket import rebucket
from tessera.plans.datasets import AIS, dataset_levels, dataset_spec
from tessera.plans.publishing import both_formats
from tessera.plans.tiles import DAY, TEN_DAYS, tile_years
from tessera.session import stored, work_path
from tessera.sources.tile_format import register_tile_format
from tessera.spec import DatasetSpec


def period_values(levels: DataFrame, spec: DatasetSpec, column: str = "hours", extra_days: int = 100) -> DataFrame:
    """Exact total of each cell and bucket, in ten days for the period `all` and in days for each year's tiles."""
    bucket = lambda seconds: rebucket("htime", spec.step_seconds, seconds)
    whole = F.array(F.struct(F.lit("all").alias("period"), bucket(TEN_DAYS).alias("bucket")))
    years = F.transform(tile_years(extra_days), lambda y: F.struct(y.cast("string").alias("period"), bucket(DAY).alias("bucket")))
    rows = levels.select("zoom", "pos", "cell", F.col(column).try_cast("decimal(18,6)").alias("exact"), F.inline(F.concat(whole, years)))
    return rows.groupBy("period", "zoom", "pos", "cell", "bucket").agg(F.sum("exact").alias("value"))


def stored_tile_values(spark: SparkSession, root: str, zooms: tuple[int, ...] = (0, 1, 2)) -> DataFrame:
    """Write the tiles of the whole time span and of each year as files, and read the folder as a table of cell values."""
    spec, folder = dataset_spec(spark, root, AIS), work_path(spark, "tile-folder")
    values = stored(period_values(dataset_levels(spark, root, AIS, list(zooms), spec), spec), "tile-values")
    prefix = F.when(F.col("period") == "all", "tiles/all/").otherwise(F.concat(F.lit("tiles/yearly/"), "period", F.lit("/")))
    register_tile_format(spark)
    both_formats(values, spec, prefix, ("period",)).write.format("map_tiles").mode("append").save(folder)
    return spark.read.format("map_tiles").load(folder)
