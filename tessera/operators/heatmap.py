"""Heatmap aggregation: measures per cell and time bucket, layers and merges.

Several datasets or layers are combined in ONE aggregation: rows are tagged,
and each (layer, dataset) gets its own conditional aggregate
`func(CASE WHEN tag = k THEN column END)`.  Every null-ignoring aggregate
keeps its meaning under that rewrite, so a layer's value is computed per
dataset and then added, with one shuffle and map-side partial aggregation,
however skewed the cells are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.timebucket import rebucket
from tessera.spec import DatasetSpec, Measure, check_interval

HEATMAP_KEYS = ("pos", "cell", "htime")


def measure_column(m: Measure) -> Column:
    """`func(column) AS alias` for any one-argument Spark aggregate."""
    return aggregate(m.func, F.col(m.column)).alias(m.alias)


def aggregate(func: str, col: Column) -> Column:
    """A one-argument aggregate by name (sum, count, avg, min, max, stddev, ...)."""
    return F.call_function(func, col)


def aggregate_where(func: str, column: str | None, cond: Column) -> Column:
    """Aggregate over the rows where `cond` holds; `column=None` counts rows."""
    if column is None:
        return F.count(F.when(cond, F.lit(1)))
    return aggregate(func, F.when(cond, F.col(column)))


def add_skipping_nulls(cols) -> Column:
    """Sum of columns, ignoring nulls; null when all are null."""
    cols = list(cols)
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cols])
    any_set = reduce(lambda a, b: a | b, [c.isNotNull() for c in cols])
    return F.when(any_set, total)


def heatmap(levels: DataFrame, measures, keys=HEATMAP_KEYS) -> DataFrame:
    """Measures per key, e.g. per (pos, cell, htime) or per (pos, cell) without time."""
    measures = [measures] if isinstance(measures, Measure) else list(measures)
    return levels.groupBy(*keys).agg(*[measure_column(m) for m in measures])


def heatmap_interval(levels: DataFrame, spec: DatasetSpec, interval: str | None,
                     measure: Measure | None = None, keys=("pos", "cell")) -> DataFrame:
    """Measure per cell and bucket of a requested interval (hour, day, 10days).

    An interval finer than the dataset's step raises.  Summable measures
    (sum, count, min, max) give the same result whether computed here from
    level rows or merged from a rollup's partials (see `rollup.merge_partials`).
    """
    seconds = check_interval(spec, interval)
    m = measure or spec.measure()
    df = levels.withColumn("bucket", rebucket("htime", spec.step_seconds, seconds))
    return df.groupBy(*keys, "bucket").agg(measure_column(m))


def tag_frames(frames, tag="tag") -> DataFrame:
    """Union of (tag value, DataFrame) pairs, duplicates kept."""
    tagged = [df.withColumn(tag, F.lit(t)) for t, df in frames]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def layer_values(tagged: DataFrame, keys, layers, func="sum", column="hours", tag="tag",
                 missing=None) -> DataFrame:
    """One value per layer per key: each dataset aggregated alone, then added.

    `layers` is a list of lists of tag values.  The result has the keys and
    `values`, an array with one element per layer; `missing` replaces a
    layer without rows (null by default).
    """
    per_tag = sorted({t for layer in layers for t in layer})
    idx = {t: i for i, t in enumerate(per_tag)}
    aggs = [aggregate_where(func, column, F.col(tag) == F.lit(t)).alias(f"_v{idx[t]}") for t in per_tag]
    grouped = tagged.groupBy(*keys).agg(*aggs)
    layer_cols = []
    for layer in layers:
        v = add_skipping_nulls([F.col(f"_v{idx[t]}").cast("double") for t in layer])
        layer_cols.append(F.coalesce(v, F.lit(missing).cast("double")) if missing is not None else v)
    return grouped.select(*keys, F.array(*layer_cols).alias("values"))


def merge_layer(tagged: DataFrame, datasets, keys=HEATMAP_KEYS, column="hours", tag="tag") -> DataFrame:
    """Sum, max and row count per dataset, added across the layer's datasets.

    value_max is thus a sum of per-dataset maxima: results are added whatever
    the aggregate.
    """
    aggs = []
    for i, t in enumerate(datasets):
        cond = F.col(tag) == F.lit(t)
        aggs += [aggregate_where("sum", column, cond).alias(f"_s{i}"),
                 aggregate_where("max", column, cond).alias(f"_m{i}"),
                 aggregate_where("count", None, cond).alias(f"_c{i}")]
    g = tagged.groupBy(*keys).agg(*aggs)
    n = len(datasets)
    return g.select(
        *keys,
        add_skipping_nulls([F.col(f"_s{i}") for i in range(n)]).alias("value_sum"),
        add_skipping_nulls([F.col(f"_m{i}") for i in range(n)]).alias("value_max"),
        reduce(lambda a, b: a + b, [F.col(f"_c{i}") for i in range(n)]).cast("long").alias("value_count"),
    )


def dominant_value(levels: DataFrame, keys, column: str, alias: str | None = None) -> DataFrame:
    """Most frequent non-null value per key; ties go to the lowest value.

    `mode` keeps a per-group map of value counts with partial aggregation
    before the shuffle, so a hot cell does not land whole in one task.
    """
    return levels.groupBy(*keys).agg(F.mode(F.col(column), deterministic=True).alias(alias or column))


def category_codes(df: DataFrame, lookup: DataFrame, column: str, code_key: str, code_value: str,
                   alias: str, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Attach a numeric code for a category, 0 when null or unknown.

    The lookup is broadcast only when it is proven small.
    """
    lk = lookup.select(F.col(code_key).alias("_k"), F.col(code_value).alias("_code"))
    from tessera.operators.sizing import broadcast_if_small

    lk = broadcast_if_small(lk, max_broadcast_rows)
    joined = df.join(lk, df[column] == lk["_k"], "left")
    return joined.withColumn(alias, F.coalesce(F.col("_code"), F.lit(0)).cast("int")).drop("_k", "_code")
