"""Toxicity of texts by a factorization machine over hashed terms.

Each term has a weight of its own and a short vector; the product of two terms'
vectors is the weight of their coming together.  So the model learns that an
insult beside the name of a group weighs more than both do alone, also for
pairs that are rare in the training rows.  Terms are words and their first
letters, which brings the inflected forms of a word together.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.training import sample_rows, sigmoid

BUCKETS = 1 << 18
FACTORS = 4
#: Labelled documents to learn from, at most.
TRAINING_ROWS = 16_000
LEAST_DOCUMENTS = 5
#: Standard errors by which a term's share of toxic documents must differ from that of others.
LEAST_DIFFERENCE = 4.0
STEM = 5
THRESHOLD = 0.3
REMEMBERED = 300_000
WORD = re.compile(r"[^\W\d_]{2,}")


def term_buckets(word: str) -> tuple[int, ...]:
    """Buckets of a lower-case word and of its stem."""
    whole = zlib.crc32(word.encode()) % BUCKETS
    return (whole, zlib.crc32(b"^" + word[:STEM].encode()) % BUCKETS) if len(word) >= STEM else (whole,)


@dataclass
class FactorizationMachine:
    """``bucket`` maps hashed terms to rows of ``weights`` and ``factors``; unknown terms map to the last row, all zero."""

    bucket: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> float:
        """Likelihood of label 1 for a text with these distinct rows."""
        chosen = self.factors[rows]
        together = ((chosen.sum(0) ** 2) - (chosen**2).sum(0)).sum() / 2
        return float(sigmoid(self.bias + self.weights[rows].sum() + together))


def telling_terms(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Buckets whose terms come clearly more or less often with one label than with the other."""
    ones = max(1, int(labels.sum()))
    zeros = max(1, len(labels) - ones)
    counts = [
        np.bincount(np.concatenate([np.zeros(0, np.int64), *[t for t, y in zip(texts, labels, strict=True) if y == label]]), minlength=BUCKETS)
        for label in (0, 1)
    ]
    share = (counts[0] + counts[1]) / (ones + zeros)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / ones + 1 / zeros))
    apart = np.abs(counts[1] / ones - counts[0] / zeros) / error
    return np.flatnonzero((counts[0] + counts[1] >= LEAST_DOCUMENTS) & (apart >= LEAST_DIFFERENCE))


def fit(texts: list[np.ndarray], labels: np.ndarray, rounds: int = 12, rate: float = 0.1, penalty: float = 1e-4) -> FactorizationMachine:
    """Learn from the distinct buckets of each text, by gradient steps scaled per parameter."""
    known = telling_terms(texts, labels)
    bucket = np.full(BUCKETS, len(known), np.int32)
    bucket[known] = np.arange(len(known))
    random = np.random.default_rng(1)
    rate_of_ones = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    bias = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    weights, factors = np.zeros(len(known) + 1), random.normal(0, 0.01, (len(known) + 1, FACTORS))
    factors[-1] = 0
    weight_sum, factor_sum = np.full(len(weights), 1e-2), np.full(factors.shape, 1e-2)
    rows = [np.setdiff1d(bucket[t], [len(known)]) for t in texts]
    for _ in range(rounds):
        order = random.permutation(len(rows))
        for at in range(0, len(order), 64):
            batch = order[at : at + 64]
            terms = np.concatenate([rows[i] for i in batch]).astype(np.int64)
            if not len(terms):
                continue
            text = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            own = factors[terms]
            sums = np.stack([np.bincount(text, own[:, f], len(batch)) for f in range(FACTORS)], 1)
            squares = np.bincount(text, (own**2).sum(1), len(batch))
            linear = np.bincount(text, weights[terms], len(batch))
            error = sigmoid(bias + linear + ((sums**2).sum(1) - squares) / 2) - labels[batch]
            touched, place = np.unique(terms, return_inverse=True)
            slope = np.bincount(place, error[text]) + penalty * weights[touched]
            weight_sum[touched] += slope**2
            weights[touched] -= rate * slope / np.sqrt(weight_sum[touched])
            pulls = error[text][:, None] * (sums[text] - own)
            slope = np.stack([np.bincount(place, pulls[:, f]) for f in range(FACTORS)], 1) + penalty * factors[touched]
            factor_sum[touched] += slope**2
            factors[touched] -= 0.2 * rate * slope / np.sqrt(factor_sum[touched])
    return FactorizationMachine(bucket, weights, factors, bias)


class Reader:
    """Turns texts into rows of a model, remembering words."""

    def __init__(self, bucket: np.ndarray | None = None):
        self.bucket, self.known = bucket, {}
        self.unknown = None if bucket is None else int(bucket.max())

    def rows(self, text: str | None) -> np.ndarray:
        words = set(WORD.findall(text.lower())) if text else set()
        known, found = self.known, set()
        if len(known) > REMEMBERED:
            known.clear()
        for word in words:
            own = known.get(word)
            if own is None:
                own = term_buckets(word)
                if self.bucket is not None:
                    own = tuple(int(i) for i in self.bucket[list(own)] if i != self.unknown)
                known[word] = own
            if own:
                found.update(own)
        return np.fromiter(found, np.int64, len(found))


def train_toxicity(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> FactorizationMachine:
    """Learn from ``documents`` and their ``labels`` (doc_id, toxic); null labels are left out.

    At most ``most`` labels are used, chosen by hash of doc_id.
    """

    @F.pandas_udf("array<int>")
    def terms(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader()
        for batch in texts:
            yield pd.Series([reader.rows(t).astype(np.int32) for t in batch], dtype=object)

    chosen = sample_rows(labels.filter(F.col("toxic").isNotNull()).select("doc_id", "toxic"), "doc_id", most)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = rows.select("toxic", terms("text").alias("terms")).toPandas()
    # Texts without words give empty lists, which numpy would take for doubles.
    return fit([np.asarray(t, np.int64) for t in found["terms"]], found["toxic"].to_numpy(dtype=float))


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Score from 0 to 1 of a whole text; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(model.bucket)
        for batch in texts:
            yield pd.Series([model.score(reader.rows(t)) for t in batch], dtype=float)

    return score(text)


def scored_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's toxicity by a model that never saw the held-out quarter of the labels.

    Columns: doc_id, held_out, score and predicted (1 from a score of 0.3).
    Documents are held out by checksum of their id, whether labelled or not.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train_toxicity(documents, labels.filter(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
