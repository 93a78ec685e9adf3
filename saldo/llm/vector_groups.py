"""Near-duplicate vectors by cosine, as an exact range join over Voronoi cells.

Vectors of length 1 with a cosine of at least c are at most sqrt(2 - 2c) apart.
Each vector belongs to the cell of its nearest pivot.  Two neighbours lie in the
same cell, or in two cells and both within that distance of the border between
them.  So two cells meet in a block of their own that holds only the vectors near
their border, and every pair of vectors is compared once at most.  A crowded
cell is dealt into parts that meet in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.blocks import members_of, smallest_reached
from saldo.llm.geometry import is_finite, matrix, pivots
from saldo.operators.graph import connected_components

ROWS_PER_CELL = 20_000
MOST_CELLS = 1024
#: Vectors of a part of a cell, about; labels with fewer are not dealt into cells.
PART_ROWS = 2048
#: More than the rounding error of a cosine.
ROUNDING = 1e-14


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _smallest_across(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id of ``left`` and of ``right`` the smallest id that it reaches over links between both."""
    top = np.iinfo(np.int64).max
    while True:
        then = np.minimum(right, np.where(linked, left[:, None], top).min(0))
        left, before = np.minimum(left, np.where(linked, then[None, :], top).min(1)), left
        if (then == right).all() and (left == before).all():
            return left, right
        right = then


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.98, per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``; one row a vector.

    Columns: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reached over links) and kept (vec_id = component_id).
    Equal vectors count as one until the end, so their pairs are never built.
    Vectors without label, null or zero vectors and those with null or
    non-finite components link with nothing; so do vectors of different length.
    """
    rows = embeddings.select("vec_id", "label", "embedding")
    usable = is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    distinct = (
        rows.filter(usable & F.col("vec_id").isNotNull())
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("width", F.size("embedding"))
        .checkpoint(eager=True)
    )
    count, width = distinct.agg(F.count("*"), F.max("width")).first()
    alone = rows.select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
    if not count:
        return alone
    centres = _unit(pivots(distinct, "id", "embedding", min(MOST_CELLS, -(-count // per_cell)), width))
    # From the differences themselves, since a cosine near 1 says nothing about pivots that are almost equal.
    apart = np.stack([np.sqrt(((centres - c) ** 2).sum(1)) for c in centres])
    radius = np.sqrt(2 - 2 * cosine) + 1e-9

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = _unit(matrix(batch["embedding"], width)) @ centres.T
            home = near.argmax(1)
            # Distance to the plane halfway between both pivots, times their distance.
            meets = near.max(1)[:, None] - near <= radius * apart[home] + ROUNDING
            small = ~batch["many"].to_numpy(dtype=bool)
            home[small], meets[small] = 0, np.arange(len(centres)) == 0
            yield batch.drop(columns="many").assign(home=home, meets=[np.flatnonzero(m).astype(np.int32) for m in meets])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, members in members_of(batch):
                ids, copies, part = (members[c].to_numpy() for c in ("id", "copies", "part"))
                x = _unit(members["embedding"].flatten().to_numpy().astype(float).reshape(len(ids), -1))
                a, b = np.flatnonzero(part == left), np.flatnonzero(part == right)
                linked = x[a] @ x[b].T >= cosine
                if left == right:
                    np.fill_diagonal(linked, False)
                rows, columns = linked.any(1), linked.any(0)
                a, b, linked = a[rows], b[columns], linked[np.ix_(rows, columns)]
                if not len(a):
                    continue
                if left == right:
                    found = [(a, linked @ copies[b], smallest_reached(ids[a], linked))]
                else:
                    labels = _smallest_across(ids[a], ids[b], linked)
                    found = [(a, linked @ copies[b], labels[0]), (b, copies[a] @ linked, labels[1])]
                for some, links, label in found:
                    yield pa.RecordBatch.from_pydict({"id": ids[some], "links": links, "label": label})

    group = ["label", "width"]
    parts = F.ceil(F.count("*") / PART_ROWS).cast("int")
    # Both tables list only groups of many vectors, so they are small.
    many = distinct.groupBy(*group).agg((F.count("*") > min(per_cell, PART_ROWS)).alias("many")).filter("many")
    cells = (
        distinct.join(F.broadcast(many), group, "left")
        .withColumn("many", F.coalesce("many", F.lit(False)))
        .mapInPandas(dealt, "label int, embedding array<float>, id long, copies long, width int, home int, meets array<int>")
        .checkpoint(eager=True)
    )
    crowded = cells.groupBy(*group, "home").agg(parts.alias("parts")).filter("parts > 1")
    crowded = crowded.groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("home", "parts"))).alias("parts"))

    def count_of(cell: Column) -> Column:
        return F.coalesce(F.try_element_at("parts", cell), F.lit(1))

    def numbered(cell: Column, part: Column) -> Column:
        return F.shiftleft(cell.cast("long"), 32) + part

    others = F.flatten(F.transform("meets", lambda c: F.transform(F.sequence(F.lit(0), count_of(c) - 1), lambda p: numbered(c, p))))
    own = numbered(F.col("home"), F.pmod(F.xxhash64(F.lit(11), "id"), count_of(F.col("home"))))
    found = (
        cells.join(F.broadcast(crowded), group, "left")
        .select(*group, "id", "copies", "embedding", own.alias("part"), F.explode(others).alias("other"))
        .groupBy(*group, F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"))
        .agg(F.collect_list(F.struct("id", "copies", "embedding", "part")).alias("members"))
        .filter(F.size("members") > 1)
        .select("left", "right", "members")
        .mapInArrow(compared, "id long, links long, label long")
        .checkpoint(eager=True)
    )
    return grouped(rows, distinct, found)


def grouped(rows: DataFrame, distinct: DataFrame, found: DataFrame) -> DataFrame:
    """Give every vector the links and the component of its distinct vector."""
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    edges = found.filter("id != label").select(F.col("id").alias("a"), F.col("label").alias("b")).distinct()
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(edges.select("b", "a"))
    groups = connected_components(links.select(F.col("id").alias("node")), both)
    named = (
        distinct.join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    same = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    return rows.join(named, same, "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
