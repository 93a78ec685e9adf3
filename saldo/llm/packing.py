"""Pack token pieces into as few sequences of fixed capacity as possible.

Only lengths decide how pieces fit, and there are at most ``capacity``
different ones.  So the plan is made on the count of pieces of each length,
however many pieces there are: pieces above a third of the capacity go two to
a sequence by greedy matching, each with the longest partner that fits, and
shorter ones fill the tightest gap that takes them, longest first.  The pieces
of one length are then numbered and take the places that the plan has for them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.ordering import running_totals, stretches_for
from saldo.llm.tokens import with_token_ids

CAPACITY = 2048


class _Plan:
    """Places for all pieces: runs of equal pieces in runs of equally filled sequences."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.next_rank: dict[int, int] = defaultdict(int)
        self.sequences = 0
        self.gaps: list[int] = []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.places: list[tuple[int, int, int, int, int, int]] = []

    def put(self, length: int, each: int, first: int, sequences: int, offset: int) -> None:
        """``each`` pieces of ``length`` at ``offset`` in every one of ``sequences`` sequences."""
        pieces = each * sequences
        rank = self.next_rank[length]
        self.places.append((length, rank, rank + pieces, first, each, offset))
        self.next_rank[length] += pieces
        self.left[length] -= pieces

    def leave(self, first: int, sequences: int, used: int) -> None:
        """Remember the gap behind ``used`` tokens."""
        gap = self.capacity - used
        if gap and sequences:
            if not self.open[gap]:
                insort(self.gaps, gap)
            self.open[gap].append((first, sequences))

    def new(self, sequences: int) -> int:
        self.sequences += sequences
        return self.sequences - sequences

    def match_large(self, large: list[int]) -> None:
        for length in large:
            while self.left[length]:
                partner = next(
                    (p for p in large if p <= self.capacity - length and self.left[p] > (p == length)), None
                )
                if partner is None:
                    sequences = self.left[length]
                    first = self.new(sequences)
                    self.put(length, 1, first, sequences, 0)
                    self.leave(first, sequences, length)
                elif partner == length:
                    sequences = self.left[length] // 2
                    first = self.new(sequences)
                    self.put(length, 2, first, sequences, 0)
                    self.leave(first, sequences, 2 * length)
                else:
                    sequences = min(self.left[length], self.left[partner])
                    first = self.new(sequences)
                    self.put(length, 1, first, sequences, 0)
                    self.put(partner, 1, first, sequences, length)
                    self.leave(first, sequences, length + partner)

    def fill(self, length: int) -> None:
        while self.left[length]:
            at = bisect_left(self.gaps, length)
            if at == len(self.gaps):
                each = self.capacity // length
                self.leave(self.new(-(-self.left[length] // each)), -(-self.left[length] // each), 0)
                continue
            gap = self.gaps[at]
            first, sequences = self.open[gap].pop()
            if not self.open[gap]:
                self.gaps.pop(at)
            each = gap // length
            whole = min(sequences, self.left[length] // each)
            used = self.capacity - gap
            if whole:
                self.put(length, each, first, whole, used)
                self.leave(first, whole, used + each * length)
            else:
                whole, some = 1, self.left[length]
                self.put(length, some, first, 1, used)
                self.leave(first, 1, used + some * length)
            self.leave(first + whole, sequences - whole, used)


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length: (length, from_rank, to_rank, first sequence, each, offset).

    The piece with rank r takes sequence first + (r - from_rank) // each, as
    number (r - from_rank) % each of the pieces placed there from ``offset``.
    """
    plan = _Plan(counts, capacity)
    lengths = sorted(counts, reverse=True)
    plan.match_large([n for n in lengths if 3 * n > capacity])
    for length in lengths:
        if 3 * length <= capacity:
            plan.fill(length)
    return plan.places


def pack(pieces: DataFrame, key: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have ``key`` columns and length (1 to ``capacity``).

    Only the counts by length, at most ``capacity`` rows, reach the driver.
    Repeated rows each get a place of their own.  Keep ``pieces`` narrow: they
    are shuffled.
    """
    spark = pieces.sparkSession
    pieces = pieces.checkpoint(eager=True)
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(
        packing_plan(counts, capacity),
        "_length long, _from long, _to long, _first long, _each long, _offset long",
    )
    parts = stretches_for(sum(counts.values()))
    ranked = running_totals(
        pieces, ["length"], F.pmod(F.xxhash64(*key), F.lit(parts)), pieces.columns, F.lit(1), "_rank"
    )
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return ranked.join(F.broadcast(places), here).select(
        *pieces.columns,
        F.expr("_first + (_rank - _from) div _each").alias("sequence_id"),
        F.expr("_offset + (_rank - _from) % _each * length").alias("offset"),
    )


def cut_pieces(n_tokens: Column, capacity: int = CAPACITY) -> Column:
    """Pieces of a document as structs (piece, start, length); all but the first are full."""
    last = F.floor((n_tokens - 1) / capacity)
    first = n_tokens - last * capacity
    return F.transform(
        F.sequence(F.lit(0).cast("long"), last),
        lambda i: F.struct(
            i.cast("int").alias("piece"),
            F.when(i == 0, F.lit(0)).otherwise(first + (i - 1) * capacity).cast("long").alias("start"),
            F.when(i == 0, first).otherwise(F.lit(capacity)).cast("long").alias("length"),
        ),
    )


def packed_pieces(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces with their token ids' checksum and their place in a sequence.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.  A
    null or empty text is one piece that holds the end id alone.
    """
    pieces = (
        with_token_ids(documents, tokenizer)
        .select("doc_id", "ids", F.explode(cut_pieces(F.col("n_tokens"), capacity)).alias("cut"))
        .select(
            "doc_id",
            "cut.*",
            F.crc32(F.expr("substring(ids, cast(cut.start * 4 + 1 as int), cast(cut.length * 4 as int))")).alias("ids_crc32"),
        )
    )
    return pack(pieces, ["doc_id", "piece"], capacity)


