"""Connected components of large graphs as Spark joins."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import work_path

_FEW_LINKS = 10_000


def saved(df: DataFrame) -> DataFrame:
    """`df` computed once and written to the shared checkpoint folder, so that a lost executor doesn't bring back its lineage."""
    path = work_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Smallest node of each component, for a bounded number of links in one task."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for links in batches:
        for a, b in zip(links["a"].tolist(), links["b"].tolist()):
            low, high = sorted((top(a), top(b)))
            above[high] = low
    yield pd.DataFrame({"node": list(above), "to": [top(n) for n in list(above)]}, dtype="int64")


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of `links` (a, b: long, not null).

    A component is named by one of its nodes, not always the smallest.  In
    each round every node moves to the neighbour (or itself) that comes first
    in that round's random order, and links between merged nodes vanish; the
    number of nodes left falls by a constant factor, whatever the graph's
    shape.  The last 10,000 links are merged in one task.
    """
    links = saved(links.select("a", "b").where("a != b").distinct())
    names, turn, left = None, 0, links.count()
    while left or names is None:
        if left <= _FEW_LINKS:
            moves = links.repartition(1).mapInPandas(_merge, "node long, to long")
        else:
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            first = both.groupBy("a").agg(F.min(F.struct(F.xxhash64(F.lit(turn), "b").alias("order"), F.col("b").alias("node"))).alias("first"))
            stays = F.xxhash64(F.lit(turn), "a") < F.col("first.order")
            moves = first.select(F.col("a").alias("node"), F.when(stays, F.col("a")).otherwise(F.col("first.node")).alias("to"))
        moves = saved(moves)
        if names is None:
            names = moves.withColumnRenamed("to", "component")
        else:
            names = saved(names.join(moves.withColumnRenamed("node", "component"), "component", "left")
                          .select("node", F.coalesce("to", "component").alias("component")))
        if left <= _FEW_LINKS:
            break
        for end in ("a", "b"):
            links = links.join(moves.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        links = saved(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        turn, left = turn + 1, links.count()
    return names
