"""Shared beginnings of conversations as a trie.

A node stands for a sequence of turns with which at least one conversation
begins.  Conversations are grouped by digests of whole blocks of turns first;
single turns are compared only where the conversations of one block path go on
with different blocks, and only once for each different block.  All sums over
subtrees follow the paths of conversations, so no step walks the trie level by
level, and a conversation of any length spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import saved
from tessera.operators.numbering import number_rows, running_totals

BLOCK_TURNS = 8
_PATH = ["block", "before1", "before2", "after1", "after2"]
_NONE = hashlib.sha256(b"").hexdigest()


def _pair(*parts: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes."""
    return F.xxhash64(F.lit(1), *parts), F.xxhash64(F.lit(2), *parts)


def _exact(column: str) -> Column:
    """A type in which sums of hashes can't overflow."""
    return F.col(column).cast("decimal(38,0)")


def _hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids; rows come sorted by node and id."""
    node, digest = None, None
    for rows in batches:
        found = []
        for key, ids in rows.groupby(["conv_id", "depth"], sort=False)["member"]:
            if key != node:
                if node is not None:
                    found.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids.tolist())).encode())
        yield pd.DataFrame(found, columns=["conv_id", "depth", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])


def _block_paths(turns: DataFrame, block_turns: int) -> DataFrame:
    """One row per conversation and block: its turns and the digests of all turns before it and up to its end."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    one, two = _pair(role, text)
    light = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), one.alias("one"), two.alias("two"), F.octet_length(text).cast("long").alias("bytes"))
    placed = number_rows(light, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("one"), F.col("two")], "place", "turns")
    t = (F.col("place") - 1) % block_turns + 1
    blocks = placed.groupBy("conv_id", F.floor((F.col("place") - 1) / block_turns).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct(t.alias("t"), "one", "two", "bytes"))).alias("turns"),
        (F.max("place") == F.max("turns")).alias("last"))
    one, two = _pair(F.col("block"), F.transform("turns", lambda x: F.struct(x["one"], x["two"])))
    blocks = saved(blocks.select("*", one.alias("one"), two.alias("two"))).withColumn("one", _exact("one")).withColumn("two", _exact("two"))
    summed = running_totals(blocks, ["conv_id"], "block", ["one", "two"])
    after = {f"after{k}": F.col(f"{c}_so_far").cast("decimal(38,0)") for k, c in ((1, "one"), (2, "two"))}
    before = {f"before{k}": (F.col(f"{c}_so_far") - F.col(c)).cast("decimal(38,0)") for k, c in ((1, "one"), (2, "two"))}
    return saved(summed.select("conv_id", "block", "turns", "last", *(v.alias(k) for k, v in {**before, **after}.items())))


def build_prefix_trie(turns: DataFrame, conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per node of the trie over `turns` (conv_id, turn, role, text) of all `conversations` (conv_id).

    A node is named by `conv_id`, the smallest conversation that begins with
    it, and `depth`, its number of turns; the root has depth 0.
    `parent_conv_id` names its parent at the depth before (null for the root),
    `n_convs` counts the conversations that begin with it, `n_children` and
    `n_leaves` its children and the childless nodes in its subtree.
    `saved_tokens` is what storing each shared turn once saves in its subtree:
    (n_convs - 1) times the UTF-8 bytes of a node's last text.  `ends_sha256`
    is the SHA-256 of the ids, ascending and joined by commas, of the
    conversations that end there.

    Turns are ordered by `turn`, null first, then role and a hash of the text.
    Null roles and texts are empty; repeated rows are turns of their own.
    Conversations without turns end at the root, conversations missing from
    `conversations` are taken from `turns`, rows without a conversation are left
    out, and without conversations there is no node.  Other columns are ignored.
    """
    paths = _block_paths(turns, block_turns)
    groups = saved(paths.groupBy(*_PATH).agg(F.min("conv_id").alias("owner"), F.count("*").alias("members"), F.sum(F.col("last").cast("long")).alias("ended"), F.any_value("turns").alias("turns")))
    siblings = ["block", "before1", "before2"]
    alone = groups.groupBy(*siblings).agg(F.count("*").alias("n"), F.min("after1").alias("after1"), F.min("after2").alias("after2")).where("n = 1").select(*_PATH, F.lit(True).alias("alone"))

    # turns of each different block, with the digest of the block's turns so far
    begun = F.transform("turns", lambda x: F.struct(x["t"], x["bytes"], F.transform(F.slice("turns", F.lit(1), x["t"].cast("int")), lambda y: F.struct(y["one"], y["two"])).alias("so_far")))
    one, two = _pair(F.col("x.so_far"))
    steps = (groups.join(alone, _PATH, "left").select(*_PATH, "owner", "members", "alone", F.size("turns").alias("length"), "ended", F.explode(begun).alias("x"))
             .select(*_PATH, "owner", "members", "alone", F.col("x.t").alias("t"), F.col("x.bytes").alias("bytes"), one.alias("one"), two.alias("two"),
                     F.when(F.col("x.t") == F.col("length"), F.col("ended")).otherwise(0).alias("ended")))
    steps = saved(steps)
    key = [*siblings, "t", "one", "two"]
    split = steps.where("alone IS NULL")
    merged = split.groupBy(*key).agg(F.min("owner").alias("node"), F.sum("members").alias("n_convs"), F.sum("ended").alias("n_ends"))
    columns = [*_PATH, "owner", "t", "bytes", "node", "n_convs", "n_ends"]
    steps = (split.join(merged, key).select(*columns)
             .unionByName(steps.where("alone").select(*_PATH, "owner", "t", "bytes", F.col("owner").alias("node"), F.col("members").alias("n_convs"), F.col("ended").alias("n_ends"))))
    # a node's own weight and leaf count stand with the block of the conversation that names it
    own = F.col("node") == F.col("owner")
    steps = steps.select(*columns, F.when(own, (F.col("n_convs") - 1) * F.col("bytes")).otherwise(0).alias("saves"), F.when(own & (F.col("n_ends") == F.col("n_convs")), 1).otherwise(0).alias("leaves"))
    inside = saved(steps.groupBy(*_PATH, "owner").agg(F.array_sort(F.collect_list(F.struct("t", "node", "n_convs", "saves", "leaves"))).alias("steps")))

    # what a conversation's later blocks hold counts for every block on its path
    def total(name: str) -> Column:
        return F.aggregate("steps", F.lit(0).cast("long"), lambda n, x: n + x[name])

    owned = inside.select(F.col("owner").alias("conv_id"), "block", total("saves").alias("saves"), total("leaves").alias("leaves")).where("saves > 0 OR leaves > 0")
    final = paths.where("last").select("conv_id", F.col("block").alias("end"))
    walked = (paths.select("conv_id", *_PATH).join(owned.select("conv_id").distinct(), "conv_id", "left_semi").join(final, "conv_id").join(owned, ["conv_id", "block"], "left")
              .na.fill(0, ["saves", "leaves"]).withColumn("back", F.col("end") - F.col("block")))
    later = running_totals(saved(walked), ["conv_id"], "back", ["saves", "leaves"])
    below = later.groupBy(*_PATH).agg(F.sum(F.col("saves_so_far") - F.col("saves")).alias("saves_below"), F.sum(F.col("leaves_so_far") - F.col("leaves")).alias("leaves_below"))

    def from_here(name: str) -> Column:
        return F.transform("steps", lambda x: F.aggregate(F.filter("steps", lambda y: y["t"] >= x["t"]), F.coalesce(f"{name}_below", F.lit(0)).cast("long"), lambda n, y: n + y[name]))

    everyone = saved(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").unionByName(paths.select("conv_id")).distinct())
    before = groups.select((F.col("block") + 1).alias("block"), F.col("after1").alias("before1"), F.col("after2").alias("before2"), F.col("owner").alias("above"))
    summed = inside.join(below, _PATH, "left").join(before, siblings, "left").select(
        "block", "above", F.explode(F.arrays_zip("steps", from_here("saves").alias("saves"), from_here("leaves").alias("leaves"))).alias("x"),
        F.transform("steps", lambda x: x["node"]).alias("nodes"))
    first = everyone.agg(F.min("conv_id").alias("first"), F.count("*").alias("everyone"))  # one row
    nodes = (summed.crossJoin(F.broadcast(first))
             .select(F.col("x.steps.node").alias("conv_id"), (F.col("block") * block_turns + F.col("x.steps.t")).alias("depth"),
                     F.when(F.col("x.steps.t") > 1, F.try_element_at("nodes", (F.col("x.steps.t") - 1).cast("int"))).otherwise(F.coalesce("above", "first")).alias("parent_conv_id"),
                     F.col("x.steps.n_convs").alias("n_convs"), F.col("x.saves").alias("saves"), F.col("x.leaves").alias("leaves"))
             .groupBy("conv_id", "depth").agg(F.min("parent_conv_id").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"), F.sum("leaves").alias("n_leaves"), F.sum("saves").alias("saved_tokens")))
    nodes = saved(nodes)
    top = nodes.where("depth = 1").agg(F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"))
    root = first.where("everyone > 0").crossJoin(top).select(F.col("first").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), F.col("everyone").alias("n_convs"), "n_leaves", "saved_tokens")
    nodes = nodes.unionByName(root)
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))

    at_end = inside.select(*_PATH, F.element_at("steps", -1)["node"].alias("node"), (F.col("block") * block_turns + F.size("steps")).alias("depth"))
    ends = paths.where("last").join(at_end, _PATH).select(F.col("node").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    idle = everyone.join(final, "conv_id", "left_anti").crossJoin(F.broadcast(first)).select(F.col("first").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.col("conv_id").alias("member"))
    hashed = (ends.unionByName(idle).repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
              .mapInPandas(_hash_ids, "conv_id long, depth long, ends_sha256 string"))
    return (nodes.join(children, ["conv_id", "depth"], "left").join(hashed, ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(_NONE)).alias("ends_sha256")))
