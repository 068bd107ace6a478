"""Jobs over a folder of tables, ``<table>.parquet`` each, that prepare training text.

Vocabulary files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import byte_pieces, chat, collocations, line_copies, near_documents, near_vectors, packing, repetition, shards, token_counts, token_files, whitening
from bizlens.llm.vocabulary import vocabulary_path
from bizlens.session import run_dir

SHARDS = 40


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def byte_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents by byte pairs and decode them again: token counts, and digests of ids and text."""
    ranks = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    decoded = byte_pieces.decode_ids(byte_pieces.encode_texts(_table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than 512 tokens."""
    counted = token_counts.with_token_counts(_table(spark, root, "documents").select("doc_id", "text"), vocabulary_path("byte_bpe_50k.json"))
    return counted.drop("text")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    documents = _table(spark, root, "documents")
    pieces = packing.token_pieces(documents, vocabulary_path("word_bpe_49k.json"))
    packed = packing.pack(pieces.drop("ids_crc32"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal the documents into 40 contiguous shards of nearly equal bytes."""
    dealt = shards.shard_by_bytes(_table(spark, root, "documents"), SHARDS, shards.text_bytes())
    text_crc32 = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    return dealt.select(
        "doc_id", "size", text_crc32, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to bit-packed files, and list what the files hold."""
    folder = f"{run_dir(spark, 'token-files')}"
    token_files.write_token_files(_table(spark, root, "documents"), folder, vocabulary_path("word_bpe_49k.json"))
    held = token_files.read_token_files(spark, folder)
    return held.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Size and repetition of each document, and whether the quality rules keep it."""
    return repetition.quality(_table(spark, root, "documents").select("doc_id", "text")).drop("text")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without the lines that nearly repeat an earlier line."""
    return line_copies.drop_similar_lines(_table(spark, root, "documents"))


def frequent_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases per language whose words stand together most above chance."""
    return collocations.collocations(_table(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All usable embeddings on their four principal components, scaled to unit variance."""
    return whitening.whiten(_table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """How many vectors of the same label each vector nearly equals, and the group that these links make."""
    return near_vectors.link_vectors(_table(spark, root, "embeddings"))


def near_documents_grouped(spark: SparkSession, root: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to, and whether it stays."""
    found = near_documents.near_groups(_table(spark, root, "documents"))
    return found.select(F.col("doc").alias("doc_id"), F.col("group").alias("group_id"), "kept")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training, and read turns and loss text back from the result as digests."""
    formatted = chat.format_conversations(turns, vocabulary_path("byte_bpe_50k.json"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            whole = batch.column("formatted").to_pylist()
            turns = [chat.read_turns(f) for f in whole]
            loss = [
                chat.loss_text(f, np.array(m.as_py(), bool), np.array(e.as_py(), np.int64))
                for f, m, e in zip(whole, batch.column("loss"), batch.column("token_ends"))
            ]
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), pa.array(map(len, turns), pa.int64()),
                pa.array([digest("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns]),
                pa.array(map(len, loss), pa.int64()), pa.array(map(digest, loss)), pa.array(map(len, whole), pa.int64()),
            ], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss", "token_ends").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
