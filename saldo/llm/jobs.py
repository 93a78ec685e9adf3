"""The named jobs: each applies one operator to whole tables in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.llm import balanced_packing, mixing, nearest, packing, quality, secret_scan, shingle_join, token_files, toxicity, vector_groups
from saldo.session import working_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture by source weights takes."""
    return mixing.words_taken(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.packed_pieces(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every 100th vector among all vectors."""
    return nearest.whole_number_neighbours(_table(spark, folder, "embeddings"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity."""
    return toxicity.scored_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, and whether it is kept."""
    return quality.scored_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal vectors with the same label."""
    return vector_groups.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return shingle_join.similar_texts(_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and return each document's place, as read back from them."""
    path = working_root(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path)
    return token_files.read_token_files(spark, path)


def balanced_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in full sequences of similar attention cost."""
    return balanced_packing.balanced_pieces(_table(spark, folder, "documents"))
