"""Exact search for the highest inner products, as a k-nearest-neighbour join over Voronoi cells.

One more component makes all candidates equally long; then the highest inner
product is the smallest distance, and distances obey the triangle inequality.
Queries are grouped by their nearest pivot.  From a summary of the candidates'
distances follows, for each group, a distance within which all its answers must
lie.  A candidate goes only to the groups that it may concern, and each group
is solved where its queries and candidates meet.  Both are dealt into parts of
bounded size, so a cell full of equal queries needs no more memory than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.geometry import is_finite, matrix, pivots

QUERIES_PER_CELL = 256
MOST_CELLS = 1024
CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_CHUNK = 4096


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Candidates with the component that brings them all to length sqrt(``longest``)."""
    return np.hstack([x, np.sqrt(np.maximum(0, longest - (x * x).sum(1)))[:, None]])


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(1)[:, None] + (centres * centres).sum(1)[None, :] - 2 * x @ centres.T
    return np.sqrt(np.maximum(0, squares))


def in_chunks(queries: DataFrame, per_chunk: int) -> DataFrame:
    """``queries`` (id, cell and others) with chunks, how many their cell has, and chunk, dealt by hash of id.

    A chunk has about ``per_chunk`` rows at most.  ``queries`` is read twice, so pass a checkpointed frame.
    """
    sizes = queries.groupBy("cell").agg(F.expr(f"cast(ceil(count(*) / {per_chunk}) as int)").alias("chunks"))
    return queries.join(F.broadcast(sizes), "cell").withColumn(
        "chunk", F.pmod(F.xxhash64(F.lit(17), "id"), F.col("chunks")).cast("int")
    )


def highest_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, per_cell: int = QUERIES_PER_CELL, per_chunk: int = QUERIES_PER_CHUNK
) -> DataFrame:
    """Each query's ``k`` candidates with the highest inner product, ties to the smaller id.

    Both frames have id and vector (array<double>).  Columns: query_id, rank
    (from 1), id, score.  A candidate with the query's own id is left out.
    Null vectors and those with null or non-finite components take no part;
    shorter vectors count as filled up with zeros.  Scores are exact while they
    stay below 2**53.  A repeated row is a candidate as often as it comes.
    """
    usable = F.col("id").isNotNull() & is_finite(F.col("vector"))
    queries, candidates = (
        x.select("id", "vector").filter(usable).checkpoint(eager=True) for x in (queries, candidates)
    )
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    longest, width, rows = candidates.agg(F.max(square), F.max(F.size("vector")), F.count("*")).first()
    asked, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not rows or not asked:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    width = max(width, query_width)
    centres = pivots(queries, "id", "vector", min(MOST_CELLS, -(-asked // per_cell)), width)
    centres = np.hstack([centres, np.zeros((len(centres), 1))])

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = matrix(batch["vector"], width)
            away = _distances(np.hstack([x, np.zeros((len(x), 1))]), centres)
            yield batch.assign(cell=away.argmin(1), away=away.min(1))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = _distances(_lifted(matrix(batch["vector"], width), longest), centres)
            yield pd.DataFrame({"cell": away.argmin(1), "away": away.min(1)})

    asked_cells = queries.mapInPandas(placed, "id long, vector array<double>, cell int, away double").checkpoint()
    cells = asked_cells.groupBy("cell").agg(F.max("away").alias("reach"), F.count("*").alias("asked")).collect()
    reach = {r.cell: r.reach for r in cells}
    chunks = np.ones(len(centres), np.int32)
    for r in cells:
        chunks[r.cell] = -(-r.asked // per_chunk)
    # The k + 1 candidates nearest to each pivot: one of them may be the query itself.
    nearest = Window.partitionBy("cell").orderBy("away")
    summary = (
        candidates.mapInPandas(measured, "cell int, away double")
        .withColumn("n", F.row_number().over(nearest))
        .filter(F.col("n") <= k + 1)
        .collect()
    )
    between = _distances(centres, centres)
    limit = np.full(len(centres), -1.0)
    for cell, own in reach.items():
        bounds = sorted(own + between[cell, r.cell] + r.away for r in summary)
        # A candidate's distance to the pivot is at most the answers' distance to a query and the query's to the pivot.
        limit[cell] = (bounds[k] + own) * (1 + 1e-9) + 1e-6 if len(bounds) > k else np.inf

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = _distances(_lifted(matrix(batch["vector"], width), longest), centres)
            row, cell = np.nonzero(away <= limit[None, :])
            yield batch.iloc[row].assign(cell=cell, chunks=chunks[cell])

    blocks = -(-rows // CANDIDATES_PER_BLOCK)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    left = in_chunks(asked_cells.drop("away"), per_chunk).drop("chunks").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = (
        candidates.mapInPandas(sent, "id long, vector array<double>, cell int, chunks int")
        .withColumn("chunk", F.explode(F.expr("sequence(0, chunks - 1)")))
        .drop("chunks")
        .withColumn("block", block)
    )

    def solved(asking: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(offered):
            offered = offered.sort_values("id")
            ids, x = offered["id"].to_numpy(), matrix(offered["vector"], width).T
            for at in range(0, len(asking), 256):
                some = asking.iloc[at : at + 256]
                for query, scores in zip(some["id"], matrix(some["vector"], width) @ x, strict=True):
                    scores = np.where(ids == query, -np.inf, scores)
                    least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                    best = np.flatnonzero((scores >= least) & (scores > -np.inf))
                    best = best[np.argsort(-scores[best], kind="stable")][:k]
                    out.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    found = (
        left.groupBy("cell", "chunk", "block")
        .cogroup(right.groupBy("cell", "chunk", "block"))
        .applyInPandas(solved, "query_id long, id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def whole_number_neighbours(embeddings: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The nearest vectors by inner product of components brought to whole numbers, for every 100th vector.

    Columns: query_id, rank, vec_id, score (long).
    """
    vectors = embeddings.filter(is_finite(F.col("embedding"))).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )
    return highest_products(vectors.filter("id % 100 = 0"), vectors, k).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score")
    )
