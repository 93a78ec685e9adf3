"""Similarity join of texts on word shingles, by chosen paths.

Every distinct set of shingles is split again and again on sampled shared
elements: at each step a set goes where its smallest element under the step's
own hash leads, so two sets stay together with the probability of their
Jaccard similarity.  A branch ends once it is small.  Several runs with other
hashes catch what one run separates; their number follows from the recall
wanted.  Sets that end together and look alike by their sketches form candidate
groups, and within these every pair is compared exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.blocks import crossing, meeting_blocks, members_of, smallest_reached
from saldo.operators.graph import connected_components

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995
DEPTH = 4
SMALL = 64
CHUNK_ROWS = 256
COLUMNS_AT_ONCE = 1 << 14


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``words`` lower-case words; a shorter text is one run."""
    found = text.lower().split() if text else []
    if not found:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    width = min(words, len(hashes))
    runs = len(hashes) - width + 1
    out = np.zeros(runs, np.uint64)
    for i in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + runs]
    out ^= out >> np.uint64(31)
    return np.unique(out * np.uint64(0xBF58476D1CE4E5B9))


def runs_for(similarity: float, recall: float, depth: int) -> int:
    """Runs after which a pair at the threshold was together at full depth with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


def _signatures(documents: DataFrame, words: int, size: int) -> DataFrame:
    """doc_id, digest (of the set of shingles) and signature (the smallest element under each hash); null for no words."""
    factors = np.random.default_rng(3).integers(1, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests, signatures = [], []
            for text in batch["text"]:
                own = shingles(text, words)
                if not len(own):
                    digests.append(None)
                    signatures.append(None)
                    continue
                least = np.full(size, 2**64 - 1, np.uint64)
                for at in range(0, len(own), 4096):
                    np.minimum(least, (own[None, at : at + 4096] * factors[:, None]).min(1), out=least)
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                signatures.append((least >> np.uint64(33)).astype(np.int32))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": digests, "signature": signatures})

    return documents.filter(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInPandas(
        sign, "doc_id long, digest binary, signature array<int>"
    )


def _leaves(sets: DataFrame, runs: int, depth: int, small: int) -> DataFrame:
    """id and node of all sets that end in a branch with others.

    A branch ends when it holds at most ``small`` sets or after ``depth`` splits.
    """
    paths = sets.select(
        "id",
        F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(runs - 1)),
            lambda r: F.struct(r.alias("run"), F.slice("signature", r * depth + 1, depth).alias("steps")),
        )).alias("path"),
    ).select("id", F.xxhash64("path.run", F.element_at("path.steps", 1)).alias("node"), "path.steps")
    ended = None
    for step in range(1, depth + 1):
        paths = paths.checkpoint(eager=True)
        sizes = paths.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
        held = paths.join(sizes, "node")
        done = held.filter((F.col("size") <= small) | F.lit(step == depth)).select("id", "node")
        ended = done if ended is None else ended.unionByName(done)
        if step < depth:
            paths = held.filter(F.col("size") > small).select(
                "id", F.xxhash64("node", F.element_at("steps", step + 1)).alias("node"), "steps"
            )
    return ended


def _alike(runs: int, depth: int, similarity: float):
    """Groups of sets whose signatures agree as often as those of similar sets do, less 4.5 standard errors."""
    size = runs * depth
    least = similarity - 4.5 * math.sqrt(similarity * (1 - similarity) / size)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out_ids, out_labels = [], []
            for left, right, members in members_of(batch):
                ids = members["id"].to_numpy()
                signature = members["signature"].flatten().to_numpy().reshape(len(ids), size)
                if len(ids) <= SMALL:
                    same = (signature[:, None, :] == signature[None, :, :]).sum(2)
                else:
                    same = np.zeros((len(ids), len(ids)), np.int16)
                    for column in signature.T:
                        same += column[:, None] == column[None, :]
                linked = crossing(same >= least * size, members["chunk"].to_numpy(), left, right)
                some = linked.any(1)
                out_ids.append(ids[some])
                out_labels.append(smallest_reached(ids, linked)[some])
            if out_ids:
                yield pa.RecordBatch.from_pydict({"id": np.concatenate(out_ids), "label": np.concatenate(out_labels)})

    return compare


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two sets share."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [first, first + COLUMNS_AT_ONCE])
        part = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(column[b - 1]) - first + 1)), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        common += part @ part.T
    return common


def _exact(similarity: float):
    """Links and reached ids of all pairs in a block whose sets are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for left, right, members in members_of(batch):
                ids, copies = members["id"].to_numpy(), members["copies"].to_numpy()
                sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in members["shingles"]]
                common, sizes = _common(sets).astype(float), np.array([len(s) for s in sets])
                linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9
                linked = crossing(linked, members["chunk"].to_numpy(), left, right)
                some = linked.any(1)
                out.append((ids[some], (linked @ copies)[some], smallest_reached(ids, linked)[some]))
            if out:
                columns = map(np.concatenate, zip(*out, strict=True))
                yield pa.RecordBatch.from_pydict(dict(zip(("id", "links", "label"), columns, strict=True)))

    return compare


def _groups(edges: DataFrame) -> DataFrame:
    """node and component of all nodes of ``edges`` (id, label)."""
    other = edges.filter("id != label").select(F.col("id").alias("src"), F.col("label").alias("dst")).distinct()
    both = other.union(other.select("dst", "src"))
    return connected_components(edges.select(F.explode(F.array("id", "label")).alias("node")).distinct(), both)


def similar_texts(
    documents: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, recall: float = RECALL, depth: int = DEPTH
) -> DataFrame:
    """Link documents whose sets of word shingles have a Jaccard similarity of at least ``similarity``.

    Columns: doc_id, n_links (other documents linked directly) and class_id
    (smallest doc_id reached over links).  One row for each row of
    ``documents``.  Texts with equal sets count as one until the end, so a
    group of copies costs as much as one text.  Null, empty and blank texts
    and rows without an id link with nothing.
    """
    runs = runs_for(similarity, recall, depth)
    signed = _signatures(documents, words, runs * depth).checkpoint(eager=True)
    sets = signed.filter(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("signature").alias("signature")
    ).checkpoint(eager=True)
    ended = _leaves(sets, runs, depth, SMALL).join(sets.select("id", "signature"), "id").checkpoint(eager=True)
    blocks = meeting_blocks(ended, ["node"], "id", CHUNK_ROWS).withColumn(
        "_ids", F.array_sort(F.transform("members", lambda m: m["id"]))
    )
    # Copies of a block from other runs say nothing new.
    alike = (
        blocks.groupBy("left", "right", F.xxhash64("_ids")).agg(F.first("members").alias("members"))
        .select("left", "right", "members")
        .mapInArrow(_alike(runs, depth, similarity), "id long, label long")
        .distinct()
        .checkpoint(eager=True)
    )
    candidates = _groups(alike).join(sets.select(F.col("id").alias("node"), "copies"), "node")

    @F.pandas_udf("binary")
    def shingle_bytes(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, words).tobytes() for t in texts], dtype=object)

    first_rows = documents.select("doc_id", "text").join(
        candidates.select(F.col("node").alias("doc_id"), F.col("component").alias("group"), "copies"), "doc_id"
    )
    compared = first_rows.select("group", F.col("doc_id").alias("id"), "copies", shingle_bytes("text").alias("shingles"))
    compared = compared.dropDuplicates(["id"]).checkpoint(eager=True)
    found = (
        meeting_blocks(compared, ["group"], "id", CHUNK_ROWS)
        .select("left", "right", "members")
        .mapInArrow(_exact(similarity), "id long, links long, label long")
        .checkpoint(eager=True)
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = _groups(found.select("id", "label"))
    per_set = (
        sets.select("digest", "id", "copies")
        .join(links, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("class_id"),
        )
    )
    no_id = documents.filter(F.col("doc_id").isNull()).select("doc_id", F.lit(None).cast("binary").alias("digest"))
    return signed.select("doc_id", "digest").unionByName(no_id).join(per_set, "digest", "left").select(
        "doc_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("class_id", "doc_id").alias("class_id")
    )


def one_of_each_class(documents: DataFrame) -> DataFrame:
    """The documents without those that are linked, directly or over others, to one with a smaller id."""
    classes = similar_texts(documents).filter("class_id < doc_id").select("doc_id").distinct()
    return documents.join(classes, "doc_id", "left_anti").select(*documents.columns)
