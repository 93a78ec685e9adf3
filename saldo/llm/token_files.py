"""Token files: one long array of token ids, and where each document ends in it.

A file set is a folder of Parquet files that Spark writes and reads, so it can
lie in any store and a lost task leaves nothing half written.  Each row is one
block of the array: the ids of whole documents in ascending order of id, and
their boundaries in Elias-Fano code.  That takes about 2 + log2(ids / documents)
bits a document, instead of 64, and still finds any boundary directly.

Columns of a block: part and block (its place in the array), first_id, doc_ids,
ids (unsigned 32-bit, little-endian), low, high, samples and low_bits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.ordering import running_in_order
from saldo.llm.tokens import END_ID, default_tokenizer, encoder

BLOCK_BYTES = 4 << 20
SAMPLE_EVERY = 64
FILE_COLUMNS = (
    "part int, block int, n_tokens long, doc_ids array<long>, ids binary, "
    "low binary, high binary, samples binary, low_bits int"
)


@dataclass
class Boundaries:
    """Rising integers in Elias-Fano code.

    The lowest ``low_bits`` bits of each value stand in ``low``.  The rest is
    in ``high``: value i sets bit (value >> low_bits) + i.  ``samples`` has the
    position of every 64th set bit, from which `select` looks on.
    """

    low: bytes
    high: bytes
    samples: bytes
    low_bits: int
    count: int

    @classmethod
    def encode(cls, values: np.ndarray) -> Boundaries:
        values = np.asarray(values, dtype=np.int64)
        count = len(values)
        top = int(values[-1]) if count else 0
        low_bits = max(0, (top // max(1, count)).bit_length() - 1)
        lows = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, dtype=np.uint8)
        high[ones] = 1
        return cls(
            np.packbits(lows.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            ones[::SAMPLE_EVERY].astype("<u4").tobytes(),
            low_bits,
            count,
        )

    def _lows(self, first: int, last: int) -> np.ndarray:
        """The low bits of values first to last - 1."""
        if not self.low_bits:
            return np.zeros(last - first, dtype=np.int64)
        begin, end = first * self.low_bits, last * self.low_bits
        raw = np.frombuffer(self.low, np.uint8)[begin // 8 : -(-end // 8)]
        bits = np.unpackbits(raw, bitorder="little")[begin % 8 :][: end - begin]
        return bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))

    def select(self, i: int) -> int:
        """Value i, read from the stretch of bits that its sample points to."""
        samples = np.frombuffer(self.samples, "<u4")
        at = i // SAMPLE_EVERY
        begin = int(samples[at])
        end = int(samples[at + 1]) if at + 1 < len(samples) else 8 * len(self.high)
        raw = np.frombuffer(self.high, np.uint8)[begin // 8 : end // 8 + 1]
        ones = np.flatnonzero(np.unpackbits(raw, bitorder="little")[begin % 8 :])
        position = begin + int(ones[i % SAMPLE_EVERY])
        return ((position - i) << self.low_bits) + int(self._lows(i, i + 1)[0])

    def all(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return ((ones - np.arange(self.count)) << self.low_bits) + self._lows(0, self.count)


def _block(part: int, block: int, doc_ids: list, ids: list[bytes]) -> dict:
    ends = np.cumsum([len(x) // 4 for x in ids])
    code = Boundaries.encode(ends)
    return {
        "part": part, "block": block, "n_tokens": int(ends[-1]), "doc_ids": doc_ids, "ids": b"".join(ids),
        "low": code.low, "high": code.high, "samples": code.samples, "low_bits": code.low_bits,
    }


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write all documents' token ids, each text followed by the end id, in ascending order of doc_id.

    A null text counts as empty; rows without an id come first; rows that share
    an id are all written, in order of their texts.  An empty table gives an
    empty file set.  ``path`` must not exist yet.
    """
    file = tokenizer or default_tokenizer()
    end = np.array([END_ID], dtype="<u4").tobytes()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, number, size, doc_ids, ids, part = encoder(file), 0, 0, [], [], 0
        for batch in batches:
            for part, doc_id, text in zip(batch["part"], batch["doc_id"], batch["text"], strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ids.append(own.encode(text) + end)
                size += len(ids[-1])
                if size >= BLOCK_BYTES:
                    yield pd.DataFrame([_block(part, number, doc_ids, ids)])
                    number, size, doc_ids, ids = number + 1, 0, [], []
        if ids:
            yield pd.DataFrame([_block(part, number, doc_ids, ids)])

    (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInPandas(blocks, FILE_COLUMNS)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a file set: doc_id, start (ids before it in the whole array), n_tokens and ids_crc32."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                ends = Boundaries(r.low, r.high, r.samples, r.low_bits, len(r.doc_ids)).all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = memoryview(r.ids)
                yield pd.DataFrame({
                    "part": r.part, "block": r.block, "doc_id": pd.array(r.doc_ids, dtype="Int64"),
                    "inside": starts, "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)],
                })

    files = spark.read.schema(FILE_COLUMNS).parquet(path)
    starts = running_in_order(
        files.select("part", "block", "n_tokens"), [F.col("part"), F.col("block")], F.col("n_tokens"), "before"
    ).drop("n_tokens")
    found = files.mapInPandas(
        documents, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long"
    )
    return found.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )
