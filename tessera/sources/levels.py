"""The stored level table: Parquet partitioned by time period and zoom.

Layout: `<table>/period=<first day of month or year>/zoom=<z>/part-*.parquet`.
Period first means one period of every zoom lives under one folder, so a
reload replaces exactly that folder; zoom is the second partition level, so
a query on one zoom prunes every other zoom's files.  Each file holds few
tiles and is sorted by (pos, cell, htime), so Parquet min/max statistics skip
files and row groups of other tiles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from tessera.session import TABLE_CODEC, work_path

GRAINS = {"monthly": "month", "month": "month", "yearly": "year", "year": "year"}


def period_column(grain: str, ts="timestamp"):
    """First day of the row's month or year, as a date."""
    return F.to_date(F.date_trunc(GRAINS[grain], F.col(ts)))


def cluster_layout(df: DataFrame, keys=("period", "zoom", "pos", "cell"), sort_tail=("htime",),
                   partitions: int | None = None, spread=False) -> DataFrame:
    """Range-partition on the keys and sort each file by them (then by `sort_tail`).

    Rows that are `spread` over tasks already, because their points were before
    they were indexed, are only sorted.

    Range partitioning splits a heavy period and zoom (zoom 0 is one tile)
    over many tasks instead of hashing it into one.
    """
    tail = [c for c in sort_tail if c in df.columns]
    if spread:
        return df.sortWithinPartitions(*keys, *tail)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys, *tail)


def stored_schema(levels: DataFrame) -> StructType:
    """Schema of the stored table: data columns plus the period and zoom partitions."""
    fields = [f for f in levels.schema.fields if f.name not in ("period", "zoom")]
    return StructType(fields + [StructField("period", DateType()), StructField("zoom", IntegerType())])


def write_levels(levels: DataFrame, path: str, grain="monthly", mode="append", cluster=True, spread=False) -> None:
    """Append (or overwrite) level rows under period and zoom partitions; see `cluster_layout` for `spread`."""
    df = levels.withColumn("period", period_column(grain))
    if cluster:
        df = cluster_layout(df, spread=spread)
    df.write.mode(mode).partitionBy("period", "zoom").parquet(path, compression=TABLE_CODEC)


def read_levels(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def scan_level(spark: SparkSession, path: str, schema: StructType, zoom: int, pos: int | None = None,
               start=None, end=None, grain="monthly") -> DataFrame:
    """Rows of one zoom, optionally one tile and time range; prunes zoom and period folders."""
    df = read_levels(spark, path, schema).where(F.col("zoom") == F.lit(zoom))
    if pos is not None:
        df = df.where(F.col("pos") == F.lit(pos).cast("long"))
    if start is not None:
        df = df.where((F.col("timestamp") >= F.lit(start)) & (F.col("period") >= F.to_date(F.date_trunc(GRAINS[grain], F.lit(start)))))
    if end is not None:
        df = df.where((F.col("timestamp") <= F.lit(end)) & (F.col("period") <= F.to_date(F.lit(end))))
    return df


def period_bounds(run_date: dt.date, period: str):
    """Half-open [start, end) of the day, month or year holding run_date, in UTC."""
    d = dt.datetime(run_date.year, run_date.month, run_date.day, tzinfo=dt.timezone.utc)
    if period in ("daily", "day"):
        return d, d + dt.timedelta(days=1)
    if period in ("monthly", "month"):
        s = d.replace(day=1)
        e = s.replace(year=s.year + 1, month=1) if s.month == 12 else s.replace(month=s.month + 1)
        return s, e
    if period in ("yearly", "year"):
        s = d.replace(month=1, day=1)
        return s, s.replace(year=s.year + 1)
    raise ValueError(f"unknown period {period!r}")


def partitions_in(start: dt.datetime, end: dt.datetime, grain="monthly"):
    """First days of the month or year partitions that [start, end) touches."""
    g = GRAINS[grain]
    cur = dt.date(start.year, start.month if g == "month" else 1, 1)
    last = (end - dt.timedelta(microseconds=1)).date()
    out = []
    while cur <= last:
        out.append(cur)
        if g == "month":
            cur = dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
        else:
            cur = dt.date(cur.year + 1, 1, 1)
    return out


def _covers_whole_partitions(start, end, grain) -> bool:
    parts = partitions_in(start, end, grain)
    first = dt.datetime(parts[0].year, parts[0].month, 1, tzinfo=dt.timezone.utc)
    nxt = partitions_in(end, end + dt.timedelta(days=400), grain)[0]
    last_end = dt.datetime(nxt.year, nxt.month, 1, tzinfo=dt.timezone.utc)
    return first == start and last_end == end


def replace_period(spark: SparkSession, path: str, new_levels: DataFrame, start: dt.datetime,
                   end: dt.datetime, grain="monthly", clear_partition=False, spread=False, present=None) -> None:
    """Replace the rows of [start, end) with `new_levels`; other rows stay byte for byte.

    * A range made of whole partitions overwrites exactly those partition
      folders, emptying those that get no new rows.
    * A range inside a partition (a daily load of a monthly table) stages the
      kept rows of the touched partitions plus the new rows in a fresh
      folder under the checkpoint root, then overwrites those partitions.
    * `clear_partition` empties the whole touched partitions first, then
      loads only the new rows.
    Rerunning with the same input leaves the same table.

    New rows that are `spread` over tasks already stay there.  `present`, if
    known, says which partitions the new rows of the range belong to.
    """
    new = new_levels.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    parts = partitions_in(start, end, grain)
    schema = stored_schema(new_levels)
    if clear_partition or _covers_whole_partitions(start, end, grain):
        staged = new
    else:
        present = None
        old = read_levels(spark, path, schema).where(F.col("period").isin(parts)).where(
            (F.col("timestamp") < F.lit(start)) | (F.col("timestamp") >= F.lit(end))).drop("period")
        stage = work_path(spark, "reload-stage")
        write_levels(old.select(*new.columns).unionByName(new), stage, grain, mode="overwrite", spread=spread)
        staged = read_levels(spark, stage, schema).drop("period")
    _overwrite_partitions(spark, path, staged, parts, grain, spread, present)


def _overwrite_partitions(spark, path, rows: DataFrame, parts, grain, spread=False, present=None):
    df = rows.withColumn("period", period_column(grain))
    overwrite_partitions(spark, path, df, ("period", "zoom"), parts, present=present, spread=spread)


def _dir_value(v) -> str:
    return v.isoformat() if hasattr(v, "isoformat") else str(v)


def existing_partitions(path: str, column: str) -> set:
    """Values of the `column=value` folders directly under `path` (empty if none)."""
    import pyarrow.fs as pafs

    fs, base = pafs.FileSystem.from_uri(path)
    try:
        infos = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    except (FileNotFoundError, OSError):
        return set()
    prefix = f"{column}="
    return {i.base_name[len(prefix):] for i in infos
            if i.type == pafs.FileType.Directory and i.base_name.startswith(prefix)}


def overwrite_partitions(spark: SparkSession, path: str, df: DataFrame, partition_cols, touched,
                         cluster_keys=None, sort_tail=("htime",), present=None, spread=False) -> None:
    """Replace the partitions whose first partition value is in `touched`.

    Partitions with new rows are overwritten dynamically; touched partitions
    without new rows are emptied by overwriting their folder with no rows.
    Rows whose first partition value is not in `touched` are refused.
    `present`, if known, says which values `df` has; otherwise it is computed
    once more to find them.
    """
    first, rest = partition_cols[0], list(partition_cols[1:])
    touched = list(touched)
    if present is None:
        present = {r[first] for r in df.select(first).distinct().collect()}
    extra = present - set(touched)
    if extra:
        raise ValueError(f"rows outside the replaced partitions: {sorted(extra)}")
    keys = cluster_keys or [*partition_cols, *[c for c in ("pos", "cell") if c in df.columns]]
    (cluster_layout(df, keys, sort_tail, spread=spread).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path, compression=TABLE_CODEC))
    existing = existing_partitions(path, first)
    for p in touched:
        if p not in present and _dir_value(p) in existing:
            # Overwriting a partition folder with no rows empties it.
            empty = spark.createDataFrame([], df.drop(first).schema)
            w = empty.write.mode("overwrite")
            if rest:
                w = w.partitionBy(*rest)
            w.parquet(f"{path}/{first}={_dir_value(p)}")


def level_csv_lines(levels: DataFrame, columns) -> DataFrame:
    """Headerless CSV text per level row: NULL for nulls, standard quoting for text.

    A field holding a comma, double quote, CR or LF is wrapped in double
    quotes with inner quotes doubled; timestamps are ISO-8601 UTC with
    milliseconds; numbers use a form that reads back as the same value.
    """
    fields = []
    for name, kind in columns:
        c = F.col(name)
        if kind == "timestamp":
            text = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
        else:
            text = c.cast("string")
        if kind == "string":
            needs = text.rlike('[,"\r\n]')
            text = F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)
        fields.append(F.coalesce(text, F.lit("NULL")))
    return levels.select("zoom", F.concat_ws(",", *fields).alias("line"))


def write_csv_lines(lines: DataFrame, path: str) -> None:
    """One folder of gzipped CSV files per zoom."""
    lines.write.mode("overwrite").partitionBy("zoom").option("compression", "gzip").text(path)
