"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.numbering import number_rows


def interleave_shards(rows: DataFrame, source_column: str = "source", shards: int = 8, seed: int = 17) -> DataFrame:
    """`rows` with `shard` (0 to `shards` - 1) and `slot`, the row's place in its shard, from 0.

    Rows are shuffled by `seed` inside each source and ranked there; a row's
    rank as a fraction of its source's size gives its place among all rows.
    Equal runs of that order are the shards, so their sizes are at most one
    apart, and any stretch of a shard mixes the sources in proportion.

    All columns are carried along, so pass ids and sizes rather than texts
    where those are enough; columns named shard or slot are replaced.  Rows
    without a source form a source of their own.  Repeated rows each get a
    slot.  An empty table gives an empty one.  The order depends on the rows
    and the seed alone, not on how they are partitioned.
    """
    kept = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"), F.col(source_column).alias("source"), F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in rows.columns)).alias("mix"))
    ranked = number_rows(kept, ["source"], [F.col("mix")], "rank", "size")
    fraction = (2 * F.col("rank") - 1) / (2 * F.col("size"))
    placed = number_rows(ranked.select("row", "mix", fraction.alias("fraction")), [], [F.col("fraction"), F.col("mix")], "place", "total")
    shard = F.expr(f"(place - 1) * {shards} DIV total")
    first = F.expr(f"(shard * total + {shards - 1}) DIV {shards}")
    found = placed.withColumn("shard", shard).withColumn("slot", F.col("place") - 1 - first)
    return found.select(*(F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")), F.col("shard").cast("int").alias("shard"), "slot")
