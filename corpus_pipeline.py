"""From raw documents to packed training sequences, in five stages.

Each stage reads the documents that the one before it kept.  Run it with
``run(spark, folder)``, where ``folder`` holds documents.parquet and
labels.parquet; the result says where every piece of text lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.llm.mixing import mixed_documents
from saldo.llm.packing import packed_pieces
from saldo.llm.quality import good_documents
from saldo.llm.secret_scan import without_secrets
from saldo.llm.shingle_join import one_of_each_class
from saldo.session import working_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return one_of_each_class(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords and keys by a mark."""
    return without_secrets(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; documents may repeat or go."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into token pieces and pack these into sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing each stage's result to the shared working folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = working_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
