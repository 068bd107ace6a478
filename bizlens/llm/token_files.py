"""Token ids in binary files, each id in as few bits as the vocabulary needs.

A file holds the ids of many texts in a row, in blocks of ``BLOCK`` ids:

    8 bytes   b"TOKBITS1"
    blocks    ids packed from the lowest bit of the first byte on
    int64     key of each text (the smallest one stands for null)
    int64     first id of each text in this file, and the number of ids
    int64     byte at which each block begins, and the end of the last
    4 int64   bits per id, texts, ids, byte at which the keys begin

Since all ids have one width, any run of ids can be read alone: its blocks are found by
the offsets and unpacked with numpy. Files are in ascending order of keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.arrow import slices, texts
from bizlens.llm.vocabulary import ship, vocabulary_size, word_ids

MAGIC = b"TOKBITS1"
BLOCK = 8192
NULL_KEY = -(2**63)
TEXTS = 1024  # in a batch that the reader returns


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids of ``bits`` bits each; the last byte is filled up with zeros."""
    whole = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    whole.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(whole), bits), np.uint8)  # eight ids take as many bytes as one takes bits
    for i in range(8):
        at, shift = divmod(i * bits, 8)
        value = whole[:, i] << np.uint64(shift)
        for byte in range(-(-(shift + bits) // 8)):
            out[:, at + byte] |= (value >> np.uint64(8 * byte)).astype(np.uint8)
    return out.tobytes()[: -(-len(ids) * bits // 8)]


def unpack_bits(data: bytes, n: int, bits: int) -> np.ndarray:
    """The first ``n`` ids of ``data``, as packed by :func:`pack_bits`."""
    groups = -(-n // 8)
    held = np.frombuffer(data.ljust(groups * bits, b"\0"), np.uint8, groups * bits).reshape(groups, bits)
    out = np.zeros((groups, 8), np.uint64)
    for i in range(8):
        at, shift = divmod(i * bits, 8)
        for byte in range(-(-(shift + bits) // 8)):
            out[:, i] |= held[:, at + byte].astype(np.uint64) << np.uint64(8 * byte)
        out[:, i] = (out[:, i] >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:n].astype("<u4")


class TokenFile:
    """Random access to one file. ``read`` gives any run of ids."""

    def __init__(self, path: str):
        store, at = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(at)
        end = self.file.size()
        self.bits, self.n_texts, self.n_ids, index = np.frombuffer(self.file.read_at(32, end - 32), "<i8").tolist()
        numbers = np.frombuffer(self.file.read_at(end - 32 - index, index), "<i8")
        self.keys, self.first, self.blocks = np.split(numbers, [self.n_texts, 2 * self.n_texts + 1])

    def read(self, start: int, end: int) -> np.ndarray:
        low, high = start // BLOCK, -(-end // BLOCK)
        if start >= end:
            return np.zeros(0, "<u4")
        begin, stop = int(self.blocks[low]), int(self.blocks[high])
        ids = unpack_bits(self.file.read_at(stop - begin, begin), min(self.n_ids, high * BLOCK) - low * BLOCK, self.bits)
        return ids[start - low * BLOCK : end - low * BLOCK]


def write_file(path: str, texts: Iterator[tuple[int, np.ndarray]], bits: int) -> tuple[int, int]:
    """Write (key, ids) pairs to ``path``; return how many texts and ids. The file appears only once it is whole."""
    store, at = fs.FileSystem.from_uri(path)
    part = f"{at}.{uuid.uuid4().hex}"
    keys, first, held, waiting = [], [0], [], 0
    with store.open_output_stream(part) as out:
        out.write(MAGIC)
        for key, ids in texts:
            keys.append(key)
            first.append(first[-1] + len(ids))
            held.append(ids)
            waiting += len(ids)
            if waiting >= 64 * BLOCK:
                ids = np.concatenate(held)
                waiting %= BLOCK
                out.write(pack_bits(ids[: len(ids) - waiting], bits))
                held = [ids[len(ids) - waiting :]]
        out.write(pack_bits(np.concatenate(held), bits))
        n_ids = first[-1]
        blocks = len(MAGIC) - -np.minimum(np.arange(0, n_ids + BLOCK, BLOCK), n_ids) * bits // 8
        index = out.tell()
        for numbers in (keys, first, blocks):
            out.write(np.array(numbers, "<i8").tobytes())
        out.write(np.array([bits, len(keys), n_ids, index], "<i8").tobytes())
    store.move(part, at)
    return len(keys), n_ids


def as_uri(spark: SparkSession, folder: str) -> str:
    """The full address of ``folder`` in the file system that Spark takes it to be in, as pyarrow spells it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    scheme = {"s3a": "s3", "s3n": "s3"}.get(uri.getScheme(), uri.getScheme())
    return f"{scheme}://{uri.getRawAuthority() or ''}{uri.getRawPath()}"


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int = 2, key: str = "doc_id", text: str = "text",
) -> None:
    """Encode each text, append ``end_id`` and write all ids below ``folder``, in ascending order of the key.

    There is a file for each partition of ``docs``, cut at quantiles of the key. An empty or
    null text has the end id alone; a null key comes first; repeated keys are ordered by
    their ids. ``folder`` must be a new place that all executors share;
    ``folder/manifest`` lists its files. A table without rows gives no files.
    """
    spark = docs.sparkSession
    target = as_uri(spark, folder)
    shared = ship(spark, vocabulary)
    bits = max(vocabulary_size(shared.value) - 1, end_id, 1).bit_length()
    docs = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NULL_KEY)).alias("key"), F.col(text).alias("text"))
    files = max(1, docs.rdd.getNumPartitions())
    shares = [i / files for i in range(1, files)]
    cuts = np.array(docs.approxQuantile("key", shares, 0.1 / files) if shares else [])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [np.append(i, end_id).astype("<u4").tobytes() for i in word_ids(shared.value, texts(part, "text"))]
            file = np.searchsorted(cuts, part.column("key").to_numpy().astype(float), side="right")
            columns = [part.column("key"), pa.array(file, pa.int32()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "file", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        for head in batches:  # one file: the loop below takes the other batches
            name = f"{head.column('file')[0].as_py():06d}.tok"
            pairs = (
                (key, np.frombuffer(ids, "<u4"))
                for b in chain([head], batches)
                for key, ids in zip(b.column("key").to_pylist(), b.column("ids").to_pylist())
            )
            n_texts, n_ids = write_file(f"{target}/{name}", pairs, bits)
            yield pa.RecordBatch.from_pydict({"file": [name], "n_texts": [n_texts], "n_ids": [n_ids]})

    encoded = docs.mapInArrow(encode, "key long, file int, ids binary")
    ordered = encoded.repartitionById(files, "file").sortWithinPartitions("key", "ids")
    ordered.mapInArrow(write, "file string, n_texts long, n_ids long").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """The texts in files below ``folder``: the key, ``start`` (ids of all texts before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Each file is read by one task, some
    thousand texts at a time.
    """
    target = as_uri(spark, folder)
    listed = spark.read.parquet(f"{folder}/manifest").orderBy("file").collect()  # one row per file
    starts = np.cumsum([0, *[r["n_ids"] for r in listed]]).tolist()
    files = spark.createDataFrame([(f"{target}/{r['file']}", s) for r, s in zip(listed, starts)], "path string, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((r["path"], r["start"]) for b in batches for r in b.to_pylist()):
            file = TokenFile(path)
            for at in range(0, file.n_texts, TEXTS):
                first = file.first[at : at + TEXTS + 1]
                ids = file.read(int(first[0]), int(first[-1]))
                found = [i.tobytes() for i in np.split(ids, first[1:-1] - first[0])]
                keys = file.keys[at : at + TEXTS]
                columns = [
                    pa.array(keys, mask=keys == NULL_KEY), pa.array(first[:-1] + start), pa.array(np.diff(first)), pa.array(found, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [key, "start", "n_tokens", "ids"])

    spread = files.repartition(max(1, len(listed)))
    return spread.mapInArrow(read, f"`{key}` long, start long, n_tokens long, ids binary")
