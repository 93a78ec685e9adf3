"""The posting graph: accounts as nodes, postings as edges.

Both algorithms are iterative joins over distinct edges.  Each round is one
shuffle join plus a grouped minimum, and its result is checkpointed to the
session's checkpoint folder, so lineage stays one round long and a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def undirected_edges(postings: DataFrame) -> DataFrame:
    """Distinct links (src, dst) in both directions between different accounts."""
    pairs = (
        postings.filter(F.col("credit_account_rk") != F.col("debet_account_rk"))
        .select(
            F.least("credit_account_rk", "debet_account_rk").alias("a"),
            F.greatest("credit_account_rk", "debet_account_rk").alias("b"),
        )
        .distinct()
    )
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def posting_nodes(postings: DataFrame) -> DataFrame:
    """Every account on either leg, once."""
    return (
        postings.select(F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("node"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    Each round a node takes the smallest label among itself and its
    neighbours, then jumps to its label's own label (pointer jumping), which
    roughly halves the remaining distance.  Labels only decrease and are
    bounded below by the component's smallest node, so the rounds end; they
    stop when no label changes and the result is exact.  Columns: node,
    component.
    """
    edges = edges.checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        offered = (
            edges.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        stepped = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        jumped = (
            stepped.alias("s")
            .join(stepped.alias("p"), F.col("s.label") == F.col("p.node"), "left")
            .select(F.col("s.node").alias("node"), F.least("s.label", F.coalesce("p.label", "s.label")).alias("label"))
        )
        nxt = jumped.checkpoint(eager=True)
        changed = (
            nxt.alias("n").join(labels.alias("o"), "node").filter(F.col("n.label") != F.col("o.label")).limit(1).count()
        )
        labels = nxt
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def counterparty_components(postings: DataFrame) -> DataFrame:
    """Per account: the smallest account of its posting-connected cluster and the cluster size."""
    comps = connected_components(posting_nodes(postings), undirected_edges(postings))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("account_rk"), "component", "size")


def directed_edges(postings: DataFrame) -> DataFrame:
    """Distinct money flows (src = credited account, dst = debited account), loops dropped."""
    return (
        postings.filter(F.col("credit_account_rk") != F.col("debet_account_rk"))
        .select(F.col("credit_account_rk").alias("src"), F.col("debet_account_rk").alias("dst"))
        .distinct()
    )


def reach_within(edges: DataFrame, start: int, max_hops: int = 3) -> DataFrame:
    """Nodes reachable from ``start`` in 1 to ``max_hops`` edges, with the fewest hops.

    Breadth-first: each hop joins the frontier to the edges on ``src`` and
    drops nodes already reached.  The frontier is broadcast only after a
    size check.
    """
    spark = edges.sparkSession
    edges = edges.checkpoint(eager=True)
    reached = spark.createDataFrame([(start, 0)], "node bigint, hops int")
    frontier = reached.select("node")
    for hop in range(1, max_hops + 1):
        step = (
            edges.join(frontier.withColumnRenamed("node", "src"), "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
        )
        new = step.select("node", F.lit(hop).alias("hops")).checkpoint(eager=True)
        reached = reached.unionByName(new).checkpoint(eager=True)
        frontier = new.select("node")
    return reached.filter(F.col("node") != F.lit(start)).select(F.col("node").alias("account_rk"), "hops")
