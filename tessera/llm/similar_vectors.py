"""Near-duplicate embeddings by search in a flat proximity graph.

Vectors are dealt to overlapping cluster shards.  Each shard links every
vector to a few neighbours, pruned so that they lie in different directions,
and to the nearest of ever smaller random draws, which lead out of tight
groups; the lists that a vector gets in several shards are united.  Then every
vector is searched for: a greedy walk from itself and the shard's medoid,
widened over all neighbours within range.  Found pairs are verified in double precision, and a
sample of vectors compared with all rows audits the recall.  Where the search
stays below the wanted recall, all vectors are compared in blocks.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, saved

DEGREE = 24
_BEAM = 12
_SHARD_ROWS = 1_000
_SAMPLE_ROWS = 20_000
_AUDITED = 200
_BLOCK_ROWS = 4_000


def unit_vectors(vectors: pd.Series) -> list[bytes | None]:
    """Each vector scaled to length one, as packed doubles; None if it is null, zero or holds a null or non-finite number."""
    out: list[bytes | None] = []
    for v in vectors:
        try:
            x = np.array(v, np.float64) if v is not None else np.zeros(0)
        except TypeError:
            x = np.zeros(0)
        top = np.abs(x).max() if x.size and np.isfinite(x).all() else 0
        out.append((x / top / np.linalg.norm(x / top)).tobytes() if top else None)
    return out


def _matrix(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


def cluster_centres(sample: np.ndarray, count: int, steps: int = 8) -> np.ndarray:
    """Spherical k-means."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:count]]
    for _ in range(steps):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def pruned_neighbours(x: np.ndarray, degree: int = DEGREE, widening: float = 1.2) -> np.ndarray:
    """Neighbours of each row, -1 where there are fewer.

    A candidate is dropped if a nearer neighbour is much closer to it than
    the row is (robust pruning), but the lists are filled up with the nearest.
    Behind them stand the two nearest of random draws of a quarter of the rows,
    a sixteenth and so on: the nearest of all may belong to one tight group.
    The last place leads back to a row that is in nobody's list of the nearest.
    """
    n, pool = len(x), min(len(x) - 1, 2 * degree)
    draws = [size for k in range(1, 16) if (size := n >> 2 * k) >= 2]
    out, rng = np.full((n, degree + 2 * len(draws) + 1), -1), np.random.default_rng(0)
    if pool < 1:
        return out
    for start in range(0, n, 512):
        rows = np.arange(start, min(start + 512, n))
        near = x[rows] @ x.T
        near[np.arange(len(rows)), rows] = -2
        candidates = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        similar = np.take_along_axis(near, candidates, axis=1)
        order = np.argsort(-similar, axis=1)
        candidates, away = np.take_along_axis(candidates, order, axis=1), 1 - np.take_along_axis(similar, order, axis=1)
        between = 1 - np.einsum("rid,rjd->rij", x[candidates], x[candidates])
        kept = np.ones(candidates.shape, bool)
        for j in range(pool):  # nearest first; what it covers goes behind
            covered = (widening * between[:, j] <= away) & (np.arange(pool) > j)
            kept &= ~(covered & kept[:, j : j + 1])
        ranked = np.argsort(~kept, axis=1, kind="stable")[:, :degree]
        out[rows, : ranked.shape[1]] = np.take_along_axis(candidates, ranked, axis=1)
        for k, size in enumerate(draws):
            drawn = rng.integers(n, size=(len(rows), size))
            best = np.argpartition(-np.take_along_axis(near, drawn, axis=1), 1, axis=1)[:, :2]
            out[rows, degree + 2 * k : degree + 2 * k + 2] = np.take_along_axis(drawn, best, axis=1)
    nearest = out[:, :degree]
    for row in np.nonzero(np.bincount(nearest[nearest >= 0], minlength=n) == 0)[0]:
        hosts = nearest[row][nearest[row] >= 0]
        free = hosts[out[hosts, -1] < 0]
        out[free[:2], -1] = row
    return out


def range_search(x: np.ndarray, neighbours: np.ndarray, least: float, slack: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) with a cosine of at least `least`, every row being a query once."""
    n, medoid = len(x), int((x @ x.mean(axis=0)).argmax())
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for start in range(0, n, 512):
        queries = np.arange(start, min(start + 512, n))
        lines = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), n + 1), bool)
        seen[:, [medoid, n]] = True
        seen[lines[:, 0], queries] = True
        beam = np.full((len(queries), _BEAM), n)
        score = np.full(beam.shape, -2.0)
        opened = np.ones(beam.shape, bool)
        beam[:, 0], score[:, 0], opened[:, 0] = medoid, x[queries] @ x[medoid], False
        beam[:, 1], score[:, 1], opened[:, 1] = queries, 1, False
        while not opened.all():  # open the best row of each beam that isn't open yet
            pick = np.where(opened, -3, score).argmax(axis=1)
            live = ~opened[lines[:, 0], pick]
            opened[lines[:, 0], pick] = True
            near = np.where(live[:, None], neighbours[np.minimum(beam[lines[:, 0], pick], n - 1)], -1)
            near = np.where(near < 0, n, near)
            near = np.where(seen[lines, near], n, near)
            seen[lines, near] = True
            close = np.einsum("qd,qrd->qr", x[queries], x[np.minimum(near, n - 1)])
            close[near == n] = -2
            beam, score, opened = np.hstack([beam, near]), np.hstack([score, close]), np.hstack([opened, near == n])
            best = np.argpartition(-score, _BEAM - 1, axis=1)[:, :_BEAM]
            beam, score, opened = (np.take_along_axis(a, best, axis=1) for a in (beam, score, opened))
        query, place = np.nonzero(score >= least - slack)
        row = beam[query, place]
        reached = np.zeros((len(queries), n + 1), bool)
        reached[:, n] = True
        reached[query, row] = True
        while len(query):  # widen over all neighbours in range
            near = neighbours[row].ravel()
            query = np.repeat(query, neighbours.shape[1])
            near = np.where(near < 0, n, near)
            new = ~reached[query, near]
            query, near = np.divmod(np.unique(query[new] * (n + 1) + near[new]), n + 1)
            close = np.concatenate([np.einsum("pd,pd->p", x[queries[query[k : k + 50_000]]], x[near[k : k + 50_000]])
                                    for k in range(0, len(query), 50_000)] or [np.empty(0)])
            query, row = query[close >= least - slack], near[close >= least - slack]
            reached[query, row] = True
        query, row = np.nonzero(reached[:, :n])
        exact = np.concatenate([np.einsum("pd,pd->p", x[queries[query[k : k + 50_000]]], x[row[k : k + 50_000]])
                                for k in range(0, len(query), 50_000)] or [np.empty(0)])
        found.append((queries[query[exact >= least]], row[exact >= least]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _recall(classes: DataFrame, links: DataFrame, least: float, total: int) -> float:
    """Share of its links that were found for the average of some vectors, compared with all rows.

    Vectors with about as many links (1, 2 to 3, 4 to 7, ...) are averaged
    apart and the lowest average counts, so that large groups can't hide the
    loss of small ones.
    """
    asked = classes.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000)) < int(1e6 * min(1, _AUDITED / total)) + 1).limit(5 * _AUDITED).toPandas()
    if not len(asked):
        return 1.0
    queries, ids = _matrix(asked["vector"]), asked["id"].to_numpy()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                row, query = np.nonzero(_matrix(rows["vector"]) @ queries.T >= least)
                yield pd.DataFrame({"a": rows["id"].to_numpy()[row], "b": ids[query]})

    true = classes.mapInPandas(compare, "a long, b long").where("a != b").select(F.col("b").alias("asked"), F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    each = true.join(links.withColumn("hit", F.lit(1)), ["a", "b"], "left").groupBy("asked").agg((F.count("hit") / F.count("*")).alias("share"), F.floor(F.log2(F.count("*"))).alias("size"))
    lowest = each.groupBy("size").agg(F.avg("share").alias("share")).agg(F.min("share")).first()[0]
    return 1.0 if lowest is None else lowest


def compare_all(classes: DataFrame, least: float, total: int) -> DataFrame:
    """All pairs a < b of `classes` (id, vector: unit length, packed) with a cosine of at least `least`, by comparing every block of vectors with every other."""
    count = -(-total // _BLOCK_ROWS)
    placed = classes.withColumn("own", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(count)))
    met = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
           .select("id", "vector", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows[rows["own"] == rows["low"]], rows[rows["own"] == rows["high"]]
        x, y, a, b = _matrix(low["vector"]), _matrix(high["vector"]), low["id"].to_numpy(), high["id"].to_numpy()
        found = [np.empty((2, 0), np.int64)]
        for start in range(0, len(x) if len(y) else 0, 512):
            i, j = np.nonzero(x[start : start + 512] @ y.T >= least)
            found.append(np.stack([a[start + i], b[j]]))
        pairs = np.sort(np.hstack(found), axis=0)
        return pd.DataFrame({"a": pairs[0], "b": pairs[1]})[pairs[0] != pairs[1]].drop_duplicates()

    return met.groupBy("low", "high").applyInPandas(compare, "a long, b long")


def find_links(classes: DataFrame, least: float, overlap: int, total: int) -> DataFrame:
    """Pairs a < b of `classes` (id, vector: unit length, packed) found through shards of about a thousand vectors, each in `overlap` of them."""
    share = min(1.0, _SAMPLE_ROWS / max(1, total))
    sample = classes.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1e6 * share) + 1).select("vector").toPandas()
    centres = cluster_centres(_matrix(sample["vector"]), max(1, min(len(sample) // 8, total // _SHARD_ROWS))) if len(sample) else np.zeros((1, 1))
    overlap = min(overlap, len(centres))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                nearest = np.argpartition(-(_matrix(rows["vector"]) @ centres.T), overlap - 1, axis=1)[:, :overlap]
                yield pd.DataFrame({"shard": nearest.ravel(), "id": np.repeat(rows["id"].to_numpy(), overlap), "vector": np.repeat(rows["vector"].to_numpy(), overlap)})

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "near": [ids[near[near >= 0]] for near in pruned_neighbours(_matrix(rows["vector"]))]})

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        order = np.argsort(ids)
        lists = [np.asarray(near) for near in rows["near"]]
        line, wanted = np.repeat(np.arange(len(ids)), [len(near) for near in lists]), np.concatenate(lists).astype(np.int64)
        at = order[np.minimum(np.searchsorted(ids[order], wanted), len(ids) - 1)]
        line, at = line[ids[at] == wanted], at[ids[at] == wanted]  # neighbours in other shards are met there
        place = np.arange(len(line)) - np.searchsorted(line, line)
        neighbours = np.full((len(ids), max(1, place.max(initial=0) + 1)), -1)
        neighbours[line, place] = at
        a, b = range_search(_matrix(rows["vector"]), neighbours, least)
        return pd.DataFrame({"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b])})[a != b].drop_duplicates()

    shards = saved(classes.mapInPandas(deal, "shard long, id long, vector binary"))
    graph = shards.groupBy("shard").applyInPandas(build, "id long, near array<long>").groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    return shards.join(graph, "id").groupBy("shard").applyInPandas(search, "a long, b long").distinct()


def _audited_links(classes: DataFrame, least: float, overlap: int, least_recall: float) -> DataFrame:
    """Pairs a < b of `classes`, all of one length, searched for until an audit finds enough of them."""
    total = classes.count()
    while True:
        links = saved(find_links(classes, least, overlap, total))
        recall = _recall(classes, links, least, total)
        logging.getLogger(__name__).info("recall %.4f with an overlap of %d shards", recall, overlap)
        if recall >= least_recall:
            return links
        if overlap * _SHARD_ROWS >= total:
            return saved(compare_all(classes, least, total))
        overlap *= 2


def link_similar_vectors(vectors: DataFrame, least: float = 0.9, overlap: int = 4, least_recall: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per row of `vectors`: its id, `n_links`, `component_id` and `kept`.

    Two vectors are linked if their cosine is at least `least`; `n_links`
    counts the other vectors linked directly, `component_id` is the smallest
    id reachable by links, and `kept` marks the row that bears it.  Vectors
    that are null, zero or hold null or non-finite numbers have no links, and
    vectors of different lengths none with each other.  An empty table gives an empty one.
    Equal vectors are compared as one.  Links are found, not guessed: none is
    below `least`.  If an audit finds less than `least_recall` of them, for
    vectors with many links or with few, the search is repeated with twice the
    overlap, and once that reaches all shards, all vectors are compared.  The
    clusters are fitted on about 20,000 vectors.  Rows repeated under one id count as one vector;
    other columns are left out.
    """

    @F.pandas_udf("binary")
    def unit(column: pd.Series) -> pd.Series:
        return pd.Series(unit_vectors(column), dtype=object)

    rows = saved(vectors.select(F.col(id_column).alias("id"), unit(F.col(vector_column)).alias("vector")))
    classes = saved(rows.where("vector IS NOT NULL AND id IS NOT NULL").distinct().groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    lengths = [row.length for row in classes.select(F.octet_length("vector").alias("length")).distinct().collect()]  # one, unless models were mixed
    links = vectors.sparkSession.createDataFrame([], "a long, b long")
    for length in lengths:
        links = links.unionByName(_audited_links(classes.where(F.octet_length("vector") == length).select("id", "vector"), least, overlap, least_recall))
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sizes = both.join(classes.select(F.col("id").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("others")).withColumnRenamed("a", "id")
    named = connected_components(links).withColumnRenamed("node", "id")
    smallest = named.groupBy("component").agg(F.min("id").alias("first"))
    found = saved(classes.join(sizes, "id", "left").join(named.join(smallest, "component").select("id", "first"), "id", "left")
                  .select("vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("first", "id").alias("component_id")))
    return (rows.join(found, "vector", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").cast("long").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))
