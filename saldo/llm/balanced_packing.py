"""Pack documents into full sequences whose attention costs are close to each other.

A piece of n tokens costs a part in proportion to n and, since its tokens
attend to each other, a part that grows with n squared.  Sequences of equal
length can therefore differ widely in cost, and the dearest one holds up a
whole training step.  So pieces are placed by descending length, each in the
sequence that has cost least so far and still has room for it.  A piece that
fits nowhere any more is cut to fill the largest room left.

The sequences are set out beforehand: as many full ones as the tokens fill,
and shorter ones for what is left over, each as long as a power of two, since
batches of such lengths need no padding.  Their room is exactly that of all
tokens, so every sequence ends up full.

Only lengths matter for the plan, and there are at most ``capacity``
different ones.  So it is made on the count of pieces of each length, however
many pieces there are.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.ordering import running_totals, stretches_for
from saldo.llm.tokens import default_tokenizer, token_ids
from saldo.session import working_root

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: A layer of width w multiplies about 6w times as much for a token's own weights as for each token it attends to.
LINEAR_COST = 6 * 1024

Place = tuple[int, int, int, int, int, int, int]


class _Sequences:
    """Runs of equally filled sequences, found by room and cost."""

    def __init__(self, linear: int, capacity: int):
        self.linear = linear
        self.cheapest = np.full(capacity + 1, np.inf)
        self.by_room: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)

    def cost(self, length: int) -> int:
        return length * (self.linear + length)

    def add(self, room: int, cost: int, first: int, count: int, used: int) -> None:
        if room and count:
            heapq.heappush(self.by_room[room], (cost, first, count, used))
            self.cheapest[room] = self.by_room[room][0][0]

    def take(self, length: int) -> tuple[int, int, int, int, int]:
        """room, cost, first, count and used of the cheapest run with room for ``length``, or else of the roomiest."""
        room = length + int(self.cheapest[length:].argmin())
        if self.cheapest[room] == np.inf:
            room = int(np.flatnonzero(self.cheapest < np.inf)[-1])
        run = heapq.heappop(self.by_room[room])
        self.cheapest[room] = self.by_room[room][0][0] if self.by_room[room] else np.inf
        return room, *run


def balanced_plan(counts: dict[int, int], capacity: int = CAPACITY, linear: int = LINEAR_COST) -> list[Place]:
    """Places for ``counts`` pieces of each length.

    Each place is (length, from_rank, to_rank, start, part, first sequence,
    offset): the tokens from ``start`` to ``start + part`` of the piece with
    rank r lie at ``offset`` in sequence first + r - from_rank.  The parts of
    a piece cover it without overlap, and the places fill every sequence.
    """
    tokens = sum(length * count for length, count in counts.items())
    sequences = _Sequences(linear, capacity)
    full, rest = divmod(tokens, capacity)
    sequences.add(capacity, 0, 0, full, 0)
    number = full
    for size in (1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1):
        sequences.add(size, 0, number, 1, 0)
        number += 1
    # Longest first: (length still to place, piece's length, first rank, pieces, start of what is left).
    waiting = [(-length, length, 0, count, 0) for length, count in counts.items() if count]
    heapq.heapify(waiting)
    places: list[Place] = []
    while waiting:
        left, length, rank, pieces, start = heapq.heappop(waiting)
        room, cost, first, count, used = sequences.take(-left)
        part, some = min(-left, room), min(pieces, count)
        places.append((length, rank, rank + some, start, part, first, used))
        sequences.add(room - part, cost + sequences.cost(part), first, some, used + part)
        sequences.add(room, cost, first + some, count - some, used)
        if pieces > some:
            heapq.heappush(waiting, (left, length, rank + some, pieces - some, start))
        if part < -left:
            heapq.heappush(waiting, (left + part, length, rank, some, start + part))
    return places


def _cuts(n_tokens: Column, capacity: int) -> Column:
    """Where a document's pieces start: full ones first, then the rest."""
    return F.sequence(F.lit(0).cast("long"), F.floor((n_tokens - 1) / capacity) * capacity, F.lit(capacity).cast("long"))


def _bytes(ids: Column, start: Column, length: Column) -> Column:
    return F.substring(ids, (start * 4 + 1).cast("int"), (length * 4).cast("int"))


def balanced_sequences(
    documents: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    linear: int = LINEAR_COST,
) -> DataFrame:
    """Every document's token ids, cut into pieces and dealt to sequences of at most ``capacity`` tokens.

    Columns: doc_id, start (the document's ids before the piece), length, ids
    (little-endian unsigned 32-bit integers), doc_tokens (ids of the whole
    document), sequence_id and offset.  A document longer than a sequence
    fills whole ones and leaves a shorter piece.  A null or empty text has the
    end id alone.  Rows that share an id are packed each on its own.

    Ids are written once to the shared working folder, so that encoding isn't
    repeated, and shuffled once; only the counts by length, at most
    ``capacity`` rows, reach the driver.  ``linear`` weighs the linear part of a piece's cost against the square.
    """
    spark = documents.sparkSession
    folder = working_root(spark, "pieces")
    ids = documents.select("doc_id", token_ids(F.col("text"), tokenizer or default_tokenizer(TOKENIZER_FILE), end_id).alias("ids"))
    (
        ids.withColumn("doc_tokens", (F.length("ids") / 4).cast("long"))
        .select("doc_id", "ids", "doc_tokens", F.explode(_cuts(F.col("doc_tokens"), capacity)).alias("start"))
        .withColumn("length", F.least(F.lit(capacity), F.col("doc_tokens") - F.col("start")).cast("long"))
        .withColumn("ids", _bytes(F.col("ids"), F.col("start"), F.col("length")))
        .withColumn("piece", F.monotonically_increasing_id())
        .write.option("compression", "zstd").parquet(folder)
    )
    pieces = spark.read.parquet(folder)
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        balanced_plan(counts, capacity, linear),
        "_length long, _from long, _to long, _start long, _part long, _first long, offset long",
    )
    stretch = F.pmod(F.xxhash64("piece"), F.lit(stretches_for(sum(counts.values()))))
    ranked = running_totals(pieces.select("piece", "length"), ["length"], stretch, ["piece"], F.lit(1), "_rank")
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    places = ranked.join(F.broadcast(plan), here).select(
        "piece", "_start", "_part", (F.col("_first") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset"
    )
    return pieces.join(places, "piece").select(
        "doc_id",
        (F.col("start") + F.col("_start")).alias("start"),
        F.col("_part").alias("length"),
        _bytes(F.col("ids"), F.col("_start"), F.col("_part")).alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def balanced_pieces(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies, with its ids' checksum in place of the ids."""
    return balanced_sequences(documents, tokenizer, capacity).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
