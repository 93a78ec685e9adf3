"""Document quality by co-training two views.

One classifier sees only what the text looks like, the other only what is known
about the document: source, language and length.  In each round both learn, then
each labels the unlabelled documents it is surest of for the other.  A last
model, fitted on rows that neither has seen, brings both views to one scale.

The features and the final score are column expressions, so scoring a corpus
runs inside Spark and needs no Python workers.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.training import fit_logistic, sample_rows, sigmoid

#: Documents to learn from, at most, of the labelled and of the unlabelled ones.
TRAINING_ROWS = 12_000
ROUNDS = 4
#: Documents that a view labels for the other in a round, at most, and how sure it must be.
EXCHANGED = 500
SURE = 0.97
SOURCE_CELLS = 32
LANGUAGE_CELLS = 8
LEAST_QUALITY = 0.5

#: Before the names of the columns that features take for a while.
OWN = "_feature_"
#: Share of words or characters with each trait.
TRAITS = {
    "marks": r"[#$%&*|!<>{}=~^@]",
    "capitals": r"\p{Lu}{2,}",
    "repeats": r"(?<!\S)(\S+)(?=\s+\1(?!\S))",
    "digits": r"[0-9]+",
    "stops": r"[.?]",
    "breaks": r"\n",
}


def text_counts(text: Column) -> Column:
    """Length, words and traits of a text, each counted once; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    counts = {"length": F.length(text), "words": F.regexp_count(text, F.lit(r"\S+"))}
    counts |= {name: F.regexp_count(text, F.lit(pattern)) for name, pattern in TRAITS.items()}
    return F.struct(*[c.alias(OWN + "n_" + n) for n, c in counts.items()])


def text_features() -> dict[str, Column]:
    """What the text looks like, as numbers near 0 to 1, from the columns of `text_counts`."""
    count = {n: F.col(f"{OWN}n_{n}") for n in ("length", "words", *TRAITS)}
    own = {name: F.log1p(10 * count[name] / (count["words"] + 1)) for name in TRAITS}
    return own | {
        "word_length": count["length"] / (count["words"] + 1) / 10,
        "empty": (count["words"] == 0).cast("double"),
    }


def metadata_features(source: Column, lang: Column, n_chars: Column) -> dict[str, Column]:
    """What is known beside the text; names are hashed to a fixed number of cells."""
    length = F.log1p(F.greatest(F.coalesce(n_chars, F.lit(0)), F.lit(0)).cast("double")) / 10

    def cell(name: Column, cells: int) -> Column:
        return F.pmod(F.xxhash64(F.coalesce(name, F.lit(""))), F.lit(cells))

    return (
        {"length": length, "length_squared": length * length}
        | {f"source_{i}": (cell(source, SOURCE_CELLS) == i).cast("double") for i in range(SOURCE_CELLS)}
        | {f"lang_{i}": (cell(lang, LANGUAGE_CELLS) == i).cast("double") for i in range(LANGUAGE_CELLS)}
    )


@dataclass
class QualityModel:
    """Weights of both views, intercept last, and of the model that joins their results."""

    text: np.ndarray
    metadata: np.ndarray
    joint: np.ndarray
    exchanged: list[tuple[int, int]] = field(default_factory=list)


def _logit(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def _surest(p: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Places of the free rows that a view is surest of, in the proportion in which it sees both labels."""
    sure = np.flatnonzero(free & ((p >= SURE) | (p <= 1 - SURE)))
    return sure[np.argsort(-np.abs(p[sure] - 0.5), kind="stable")][:EXCHANGED]


def co_train(
    text: np.ndarray, metadata: np.ndarray, labels: np.ndarray, free_text: np.ndarray, free_metadata: np.ndarray
) -> QualityModel:
    """Fit both views on labelled rows and on what they label for each other among the free ones.

    Every fourth labelled row is kept for the joint model.
    """
    if len(np.unique(labels)) < 2:
        return QualityModel(np.zeros(text.shape[1] + 1), np.zeros(metadata.shape[1] + 1), np.array([0.0, 0.0, 1.0]))
    kept = np.arange(len(labels)) % 4 == 3
    views, free = [text, metadata], [free_text, free_metadata]
    given = [(np.zeros(0, int), np.zeros(0)), (np.zeros(0, int), np.zeros(0))]
    exchanged = []
    for turn in range(ROUNDS + 1):
        weights = [
            fit_logistic(np.vstack([v[~kept], f[rows]]), np.concatenate([labels[~kept], own]))
            for v, f, (rows, own) in zip(views, free, given, strict=True)
        ]
        if turn == ROUNDS:
            break
        news = []
        for i in (0, 1):
            p = sigmoid(_logit(free[i], weights[i]))
            untold = np.ones(len(p), bool)
            untold[given[1 - i][0]] = False
            rows = _surest(p, untold)
            news.append((rows, (p[rows] >= 0.5).astype(float)))
        for i in (0, 1):
            given[1 - i] = tuple(np.concatenate(x) for x in zip(given[1 - i], news[i], strict=True))
        exchanged.append((len(news[0][0]), len(news[1][0])))
    both = np.stack([_logit(v[kept], w) for v, w in zip(views, weights, strict=True)], 1)
    joint = fit_logistic(np.clip(both, -10, 10), labels[kept], penalty=0.1)
    return QualityModel(weights[0], weights[1], joint, exchanged)


def _with_features(documents: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """``documents`` with all features, and the names of each view's columns.

    The counts come through a generator, which keeps the optimizer from
    repeating them in each expression and filter that uses them.
    """
    documents = documents.select("*", F.inline(F.array(text_counts(F.col("text")))))
    text = {OWN + n: c for n, c in text_features().items()}
    metadata = {OWN + n: c for n, c in metadata_features(F.col("source"), F.col("lang"), F.col("n_chars")).items()}
    return documents.withColumns(text | metadata), [*text], [*metadata]


def train_quality(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and unlabelled documents, at most ``most`` of each."""
    known = labels.filter(F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("_label"))
    free = documents.select("doc_id").join(known, "doc_id", "left_anti").withColumn("_label", F.lit(None).cast("int"))
    chosen = sample_rows(known, "doc_id", most).unionByName(sample_rows(free, "doc_id", most))
    rows = documents.select("doc_id", "text", "source", "lang", "n_chars").join(F.broadcast(chosen), "doc_id")
    features, text, metadata = _with_features(rows)
    found = features.select("doc_id", "_label", *text, *metadata).toPandas()
    found = found.sort_values("doc_id")
    known, unknown = found[found["_label"].notna()], found[found["_label"].isna()]
    return co_train(
        known[text].to_numpy(float), known[metadata].to_numpy(float), known["_label"].to_numpy(float),
        unknown[text].to_numpy(float), unknown[metadata].to_numpy(float),
    )


def _linear(names: list[str], weights: np.ndarray) -> Column:
    terms = [F.col(n) * float(w) for n, w in zip(names, weights[:-1], strict=True)]
    return reduce(lambda a, b: a + b, terms, F.lit(float(weights[-1])))


def _likely(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with _text and _metadata (each view's likelihood of label 1) and _quality (both together)."""
    features, text, metadata = _with_features(documents)
    views = features.withColumns({"_text": _linear(text, model.text), "_metadata": _linear(metadata, model.metadata)})
    a, b, c = map(float, model.joint)
    joint = F.lit(c)
    for view, weight in (("_text", a), ("_metadata", b)):
        joint = joint + F.greatest(F.least(F.col(view), F.lit(10.0)), F.lit(-10.0)) * weight
    return views.withColumn("_quality", _likely(joint)).select(
        *documents.columns, _likely(F.col("_text")).alias("_text"), _likely(F.col("_metadata")).alias("_metadata"), "_quality"
    )


def scored_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's quality: doc_id, text_score, metadata_score, score (0 to 1) and kept.

    A null text counts as empty, and unknown metadata as a value of its own.
    Without labels of both kinds nothing can be learned, and all is kept.
    """
    scored = with_quality(documents, train_quality(documents, labels))
    return scored.select(
        "doc_id", F.col("_text").alias("text_score"), F.col("_metadata").alias("metadata_score"),
        F.col("_quality").alias("score"), (F.col("_quality") >= LEAST_QUALITY).alias("kept"),
    )


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality is at least one half; columns unchanged."""
    scored = with_quality(documents, train_quality(documents, labels))
    return scored.filter(F.col("_quality") >= LEAST_QUALITY).select(*documents.columns)
