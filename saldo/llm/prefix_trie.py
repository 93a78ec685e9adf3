"""The tree of openings that conversations share, with totals over each subtree.

A node stands for the first d turns of one or more conversations; the root,
at d = 0, for all of them.  Its turns are known by a sum of hashes, one for each
turn and its place.  Such sums come from running totals, so no task ever has
to read a whole conversation, and a node's parent is known from the node alone.

Totals over subtrees go by bands of fixed height.  Within a band each node
hands its value to every ancestor, at most ``BAND`` of them.  The tops of the
bands form a tree of their own, a ``BAND``-th as deep, whose totals are found in
the same way; these then go to the band above each top.  The rounds grow with
the logarithm of the depth, and the rows by a fixed factor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAND = 8
#: Turns of a conversation that are summed together before the running totals are.
STRETCH = 1024
#: Four sums of 32-bit hashes make a key of 128 bits, which two billion turns can't overflow.
SUMS = ["_a", "_b", "_c", "_d"]
NODE = ["depth", *SUMS]
#: Ends of a node are listed by ranges of this many ids.
ID_RANGE = 256


def _running(turns: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add the sum of each value over a turn and all earlier ones of its conversation.

    Turns lie in stretches of their numbers, which are summed first.
    """
    order = ["turn", "_content"]
    valued = turns.withColumns(values).withColumn("_stretch", F.floor(F.col("turn") / STRETCH))
    earlier = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("conv_id", "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = valued.groupBy("conv_id", "_stretch").agg(*[F.sum(v).alias(f"_sum{v}") for v in values])
    before = sums.select(
        F.col("conv_id").alias("_conv"),
        F.col("_stretch").alias("_of"),
        *[F.coalesce(F.sum(f"_sum{v}").over(earlier), F.lit(0)).alias(f"_before{v}") for v in values],
    )
    same = (F.col("conv_id") == F.col("_conv")) & F.col("_stretch").eqNullSafe(F.col("_of"))
    return (
        valued.join(before, same)
        .withColumns({v: F.col(f"_before{v}") + F.sum(v).over(inside) for v in values})
        .drop("_stretch", "_conv", "_of", *[f"_before{v}" for v in values])
    )


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and node on its way: conv_id, the node, its parent's sums and its last text's bytes."""
    text = F.coalesce("text", F.lit(""))
    content = F.md5(F.concat(F.sha2(F.coalesce("role", F.lit("")), 256), text))
    known = turns.filter("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), content.alias("_content"), F.octet_length(text).cast("long").alias("bytes")
    )
    placed = _running(known, {"depth": F.lit(1).cast("long")}).drop("turn").withColumnRenamed("depth", "turn")
    placed = placed.withColumn("_hash", F.md5(F.concat_ws(":", F.col("turn").cast("string"), "_content")))
    own = {s: F.conv(F.substring("_hash", 8 * i + 1, 8), 16, 10).cast("long") for i, s in enumerate(SUMS)}
    summed = _running(placed, own)
    steps = summed.select(
        "conv_id", F.col("turn").alias("depth"), *SUMS, *[(F.col(s) - own[s]).alias(f"_up{s}") for s in SUMS], "bytes"
    )
    zero = F.lit(0).cast("long")
    start = conversations.select("conv_id").union(turns.select("conv_id")).filter("conv_id is not null").distinct()
    return steps.unionByName(
        start.select(
            "conv_id", zero.alias("depth"), *[zero.alias(s) for s in SUMS], *[F.lit(None).cast("long").alias(f"_up{s}") for s in SUMS], zero.alias("bytes")
        )
    )


def _ancestors(paths: DataFrame, nodes: DataFrame, step: int) -> DataFrame:
    """The nodes at depths divisible by ``step``, each with those above it in its band, itself last.

    A band's lower edge is the next band's top, so such nodes also come at the
    end of the band above (``edge``).  Each node is traced along its smallest member alone.
    """
    height = step * BAND
    levels = paths.filter(F.col("depth") % step == 0).select("conv_id", F.struct(*NODE).alias("node"))
    depth = F.col("node.depth")
    band = F.floor(depth / height)
    edge = (depth % height == 0) & (depth > 0)
    banded = levels.withColumn("band", F.explode(F.when(edge, F.array(band - 1, band)).otherwise(F.array(band))))
    way = Window.partitionBy("conv_id", "band").orderBy(depth)
    return (
        banded.withColumn("above", F.collect_list("node").over(way))
        .join(nodes.select(F.col("conv_id").alias("_conv"), F.col("depth").alias("_depth")), (depth == F.col("_depth")) & (F.col("conv_id") == F.col("_conv")))
        .select("node", "above", (F.col("band") < band).alias("edge"))
    )


def subtree_totals(paths: DataFrame, nodes: DataFrame, own: DataFrame, values: list[str], deepest: int, step: int = 1) -> DataFrame:
    """Sum ``values`` of ``own`` (one row a node, as a struct ``node``) over the subtree of each node at a depth divisible by ``step``."""
    traced = _ancestors(paths, nodes, step)
    within = traced.filter("not edge").drop("edge").join(own, "node")
    handed = within.select(F.explode("above").alias("node"), *values)
    if deepest >= step * BAND:
        tops = within.groupBy(F.col("above")[0].alias("node")).agg(*[F.sum(v).alias(v) for v in values])
        whole = subtree_totals(paths, nodes, tops, values, deepest, step * BAND)
        below = traced.filter("edge").join(whole, "node")
        handed = handed.union(below.select(F.explode(F.slice("above", 1, F.size("above") - 1)).alias("node"), *values))
    return handed.groupBy("node").agg(*[F.sum(v).alias(v) for v in values]).checkpoint(eager=True)


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ids in ascending order, joined by commas.

    Ids are first joined by ranges, so that a node in which very many
    conversations end is read piece by piece.
    """
    ranges = ends.groupBy(*SUMS, "depth", F.floor(F.col("conv_id") / ID_RANGE).alias("_range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, None
        for batch in batches:
            done = []
            for *node, ids in batch[[*NODE, "ids"]].itertuples(index=False, name=None):
                if node == now:
                    digest.update(b"," + ids.encode())
                else:
                    if now:
                        done.append((*now, digest.hexdigest()))
                    now, digest = node, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if now:
            yield pd.DataFrame([(*now, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    kinds = ", ".join(f"{c} long" for c in NODE)
    return (
        ranges.repartition(*NODE)
        .sortWithinPartitions(*NODE, "_range")
        .select(*NODE, "ids")
        .mapInPandas(hashed, f"{kinds}, ends_sha256 string")
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id.  Parents of more than a thousandth of all nodes are fewer than a thousand, and are broadcast."""
    parents = nodes.select(
        (F.col("depth") + 1).alias("_below"), *[F.col(s).alias(f"_p{s}") for s in SUMS], F.col("conv_id").alias("parent_conv_id"), "n_children"
    ).filter("n_children > 0")
    many = max(1000, nodes.count() // 1000)
    busy = F.broadcast(parents.filter(F.col("n_children") > many).drop("n_children"))
    others = parents.filter(F.col("n_children") <= many).drop("n_children")
    same = F.col("depth") == F.col("_below")
    for s in SUMS:
        same = same & (F.col(f"_up{s}") == F.col(f"_p{s}"))
    extra = ["_below", *[f"_p{s}" for s in SUMS]]
    of_busy = nodes.join(busy, same).drop(*extra)
    return of_busy.unionByName(nodes.join(busy, same, "left_anti").join(others, same, "left").drop(*extra))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    Columns: conv_id (smallest member), depth, parent_conv_id (smallest member
    of the parent; null for the root), n_convs (members), n_children, n_leaves
    (nodes of the subtree without children), saved_tokens (over the subtree,
    the bytes of each node's last text times its members but one: what need
    not be computed again when openings are shared) and ends_sha256 (SHA-256
    of the ids of the members that end here, ascending, joined by commas).

    Turns are ordered by ``turn``, null first, then by content.  A null role or text
    counts as empty.  ``conversations`` may name further ids, whose
    conversations have no turns.  Rows without conv_id take no part; without
    any conversation there is no node.
    """
    paths = _paths(turns, turns.select("conv_id") if conversations is None else conversations).checkpoint(eager=True)
    up = [f"_up{s}" for s in SUMS]
    found = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"), *[F.min(u).alias(u) for u in up]
    )
    children = found.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *[F.col(u).alias(s) for u, s in zip(up, SUMS, strict=True)]).agg(
        F.count("*").alias("n_children")
    )
    nodes = found.join(children, NODE, "left").fillna(0, ["n_children"]).checkpoint(eager=True)
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    own = nodes.select(
        F.struct(*NODE).alias("node"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
    )
    totals = subtree_totals(paths, nodes, own, ["n_leaves", "saved_tokens"], deepest).select("node.*", "n_leaves", "saved_tokens")
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("node")).select("conv_id", "node.*")
    return (
        _with_parents(nodes)
        .join(totals, NODE)
        .join(_digests(last), NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )
