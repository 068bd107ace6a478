"""From raw documents to packed training sequences.

Each stage takes all that the one before it kept. All but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.llm import line_copies, near_documents, packing, repetition
from bizlens.llm.vocabulary import vocabulary_path
from bizlens.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short or repeat themselves."""
    return repetition.drop_poor(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier line of any document."""
    return line_copies.drop_similar_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal ones."""
    return near_documents.drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token ids of all documents in sequences of 4,096."""
    return packing.pack(packing.token_pieces(docs, vocabulary_path("word_bpe_49k.json")))


STAGES = [
    ("quality rules", keep_good),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result to the shared folder for the next."""
    docs, folder = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), run_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
