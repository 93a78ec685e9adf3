"""Compare all members of a group without one task holding the group.

A group larger than a block is dealt into chunks, and every two chunks meet in
a block of their own.  A block holds at most two chunks, so its size has a
bound, and no pair is met twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_blocks(rows: DataFrame, group: list[str], member: str, chunk_rows: int) -> DataFrame:
    """One row a block: ``group``, left and right (chunk numbers), and members, an array of structs.

    Each struct has all other columns of ``rows`` and chunk.  Groups of one
    row give no block.  ``rows`` is read twice, so pass a checkpointed frame.
    """
    others = [c for c in rows.columns if c not in group]
    sizes = rows.groupBy(*group).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    chunks = F.expr(f"cast(ceil(_rows / {chunk_rows}) as int)")
    return (
        rows.join(sizes, group)
        .withColumn("_chunks", chunks)
        .withColumn("chunk", F.pmod(F.xxhash64(F.lit(11), member), F.col("_chunks")).cast("int"))
        .withColumn("_other", F.explode(F.expr("sequence(0, _chunks - 1)")))
        .groupBy(*group, F.least("chunk", "_other").alias("left"), F.greatest("chunk", "_other").alias("right"))
        .agg(F.collect_list(F.struct(*others, "chunk")).alias("members"))
        .filter(F.size("members") > 1)
    )


def members_of(batch: pa.RecordBatch) -> Iterator[tuple[int, int, dict[str, pa.Array]]]:
    """left, right and the members' columns of each block in a batch with left, right and members."""
    blocks = batch.column("members")
    names = [blocks.type.value_type.field(i).name for i in range(blocks.type.value_type.num_fields)]
    for left, right, block in zip(batch.column("left"), batch.column("right"), blocks, strict=True):
        yield left.as_py(), right.as_py(), dict(zip(names, block.values.flatten(), strict=True))


def crossing(linked: np.ndarray, chunk: np.ndarray, left: int, right: int) -> np.ndarray:
    """``linked`` without the diagonal, and without pairs inside a chunk where two chunks meet."""
    linked = linked.copy()
    np.fill_diagonal(linked, False)
    if left != right:
        linked &= chunk[:, None] != chunk[None, :]
    return linked


def smallest_reached(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each member, the smallest id that it reaches over links inside the block."""
    label = ids.copy()
    some = np.flatnonzero(linked.any(1))
    if len(some):
        near, now = linked[np.ix_(some, some)], ids[some]
        top = np.iinfo(np.int64).max
        while True:
            then = np.minimum(now, np.where(near, now[None, :], top).min(1))
            if (then == now).all():
                break
            now = then
        label[some] = now
    return label
