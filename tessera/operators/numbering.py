"""Places and running totals inside groups of any size.

A window function sorts each group in one task.  Here rows are sorted across
range partitions instead, and each partition's piece of a group continues from
the counts of the pieces before it, so one group can spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored

#: `monotonically_increasing_id` keeps the row's place in its partition in the lower bits.
_PARTITION_SHIFT = 33


def number_rows(df: DataFrame, group: list[str], order: list[Column], number: str = "number", total: str | None = None) -> DataFrame:
    """`df` with each row's place in its group, from 1, and the group's size if `total` names a column.

    Null keys form a group like any other.  Rows that are equal in `order` are
    numbered in no particular order, so `order` should tell different rows
    apart.  Without a `group`, all rows are numbered as one.
    """
    keys = [F.col(c) for c in group] + order
    ranged = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    ranged = ranged.withColumn("_part", F.shiftright("_at", _PARTITION_SHIFT))
    names = [f"_group{k}" for k in range(len(group))]
    pieces = ranged.groupBy(*(F.col(c).alias(n) for c, n in zip(group, names)), F.col("_part").alias("_piece")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(*(names or [F.lit(0)]))  # a row for each piece, not for each row of a group
    before = F.sum("_rows").over(whole.orderBy("_piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_rows")
    pieces = pieces.select(*names, "_piece", (before + 1 - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("_total"))
    if not group:
        pieces = F.broadcast(pieces)  # a row for each partition
    same = F.col("_part") == F.col("_piece")
    for c, n in zip(group, names):
        same &= F.col(c).eqNullSafe(F.col(n))
    found = ranged.join(pieces, same).withColumn(number, F.col("_at") + F.col("_shift"))
    if total:
        found = found.withColumn(total, F.col("_total"))
    return found.select(*dict.fromkeys([*df.columns, number, *([total] if total else [])]))


def running_totals(df: DataFrame, group: list[str], place: str, values: list[str], stretch: int = 4_096) -> DataFrame:
    """`df` with the sum of each of `values` over the rows of the group up to this one, as `<value>_so_far`.

    `place` counts the rows of a group from 0.  Sums run inside stretches of
    `stretch` places and continue from the totals of the stretches before.
    """
    cut = df.withColumn("_stretch", F.floor(F.col(place) / stretch))
    inside = Window.partitionBy(*group, "_stretch").orderBy(place).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = [f"_group{k}" for k in range(len(group))]
    before = Window.partitionBy(*names).orderBy("_next").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = (cut.groupBy(*(F.col(c).alias(n) for c, n in zip(group, names)), (F.col("_stretch") + 1).alias("_next")).agg(*(F.sum(v).alias(f"_{v}") for v in values))
               .select(*names, "_next", *(F.sum(f"_{v}").over(before).alias(f"_{v}") for v in values)))
    longer = earlier.join(cut.where("_stretch > 0").select(*(F.col(c).alias(n) for c, n in zip(group, names)), F.col("_stretch").alias("_next")).distinct(), [*names, "_next"], "left_semi")
    same = F.col("_stretch") == F.col("_next")
    for c, n in zip(group, names):
        same &= F.col(c) == F.col(n)
    return (cut.select("*", *(F.sum(v).over(inside).alias(f"_{v}_inside") for v in values)).join(longer, same, "left")
            .select(*df.columns, *((F.col(f"_{v}_inside") + F.coalesce(f"_{v}", F.lit(0))).alias(f"{v}_so_far") for v in values)))
