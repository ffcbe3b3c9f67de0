"""Coarser time tables holding mergeable partial aggregates.

A rollup row keeps sum, count, min and max of the measure column and the row
count, so any of sum, count, avg, min and max can be answered exactly from
it at the rollup's grain or coarser, and buckets of unequal size average
correctly (total / count, never a mean of means).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.timebucket import bucket_start, rebucket

DAY = 86400
TEN_DAYS = 864000


def partial_columns(column: str):
    return [f"{column}_sum", f"{column}_count", f"{column}_min", f"{column}_max", "row_count"]


def rollup_partials(levels: DataFrame, keys, step_seconds: int, to_seconds: int, bucket="day",
                    column="hours", bucketed=False) -> DataFrame:
    """Partials per key and bucket of `to_seconds`, from level rows with htime of `step_seconds`.

    `bucketed` rows have their bucket already.
    """
    if to_seconds % step_seconds:
        raise ValueError(f"a {to_seconds} s rollup cannot be built from {step_seconds} s buckets")
    df = levels if bucketed else levels.withColumn(bucket, rebucket("htime", step_seconds, to_seconds))
    c = F.col(column)
    return (df.groupBy(*keys, bucket).agg(
        F.sum(c).alias(f"{column}_sum"), F.count(c).alias(f"{column}_count"),
        F.min(c).alias(f"{column}_min"), F.max(c).alias(f"{column}_max"),
        F.count(F.lit(1)).alias("row_count"), F.min("timestamp").alias("first_timestamp"))
        .withColumn("timestamp", bucket_start(bucket, to_seconds)))


def merge_partials(rollup: DataFrame, keys, from_seconds: int, to_seconds: int, from_bucket="day",
                   bucket="bucket", column="hours") -> DataFrame:
    """Re-aggregate partials into a coarser bucket (e.g. days into epoch-aligned ten days)."""
    if to_seconds % from_seconds:
        raise ValueError(f"{to_seconds} s buckets are not unions of {from_seconds} s buckets")
    df = rollup.withColumn(bucket, rebucket(from_bucket, from_seconds, to_seconds))
    return (df.groupBy(*keys, bucket).agg(
        F.sum(f"{column}_sum").alias(f"{column}_sum"), F.sum(f"{column}_count").alias(f"{column}_count"),
        F.min(f"{column}_min").alias(f"{column}_min"), F.max(f"{column}_max").alias(f"{column}_max"),
        F.sum("row_count").alias("row_count"), F.min("first_timestamp").alias("first_timestamp"))
        .withColumn("timestamp", bucket_start(bucket, to_seconds)))


def measure_from_partials(df: DataFrame, func: str, column="hours"):
    """A measure's value from merged partials."""
    if func == "sum":
        return F.col(f"{column}_sum")
    if func == "count":
        return F.col(f"{column}_count")
    if func == "min":
        return F.col(f"{column}_min")
    if func == "max":
        return F.col(f"{column}_max")
    if func == "avg":
        return F.col(f"{column}_sum") / F.col(f"{column}_count")
    raise ValueError(f"{func} cannot be answered from a rollup; read the level table")


def buckets_overlapping(start, end, seconds: int):
    """Bucket numbers of `seconds` overlapping the half-open range [start, end)."""
    import math

    s = int(start.timestamp())
    e = int(end.timestamp())
    first = math.floor(s / seconds) if s >= 0 else -((-s) // seconds)
    last = (e - 1) // seconds if e - 1 >= 0 else -((-(e - 1)) // seconds)
    return list(range(int(first), int(last) + 1))


def cover_range(first: int, last: int, lengths: list[int]) -> list[tuple[int, int, int]]:
    """Buckets that make up the milliseconds from `first` to `last`, as (length, first bucket, last bucket).

    Whole buckets of the first of `lengths` come first, those of the next fill
    what is left on both sides, and so on; what no bucket fits has length 0 and
    counts milliseconds.  Buckets truncate toward zero, so bucket 0 reaches
    from one length before the epoch to one behind it.
    """
    if first > last:
        return []
    if not lengths:
        return [(0, first, last)]
    length, *shorter = lengths

    def lowest(bucket: int) -> int:
        return bucket * length if bucket > 0 else (bucket - 1) * length + 1

    def highest(bucket: int) -> int:
        return (bucket + 1) * length - 1 if bucket >= 0 else bucket * length

    start, end = (t // length if t >= 0 else -(-t // length) for t in (first, last))
    start += lowest(start) < first
    end -= highest(end) > last
    if start > end:
        return cover_range(first, last, shorter)
    return [*cover_range(first, lowest(start) - 1, shorter), (length, start, end), *cover_range(highest(end) + 1, last, shorter)]


def heatmap_from_rollup(rollup: DataFrame, func: str, interval_seconds: int, from_seconds: int = DAY,
                        from_bucket: str = "day", keys=("pos", "cell"), column="hours", alias="count") -> DataFrame:
    """A measure per cell and interval bucket answered from stored partials.

    Partials of finer buckets are merged into the interval's buckets first,
    so sum, count, min, max and avg equal direct aggregation of level rows.
    """
    merged = merge_partials(rollup, keys, from_seconds, interval_seconds, from_bucket, "bucket", column)
    return merged.select(*keys, "bucket", measure_from_partials(merged, func, column).alias(alias))
