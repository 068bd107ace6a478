"""Byte-level byte-pair encoding and decoding with the sentencepiece library.

A rank file lists tokens as bytes, the earliest merge first. It becomes a sentencepiece
model without any training: each byte is written as a letter, a piece's score is its
negative rank, and the text is not normalised. Merging the best-scored pair first is then
the same as merging the pair of lowest rank.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bizlens.llm.arrow import slices, texts
from bizlens.llm.pretokens import distinct, pretokens
from bizlens.llm.token_counts import byte_letters
from bizlens.llm.vocabulary import Remembered, in_a_row, ship


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece model of ``ranks``. Piece 0 stands for unknown input; the others follow by rank."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    letters = {b: letter for letter, b in byte_letters().items()}
    model = proto.ModelProto()
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        model.pieces.add(piece="".join(map(letters.__getitem__, token)), score=-rank)
    return model.SerializeToString()


class ByteEncoding:
    """Encodes and decodes by the tokens of a rank file."""

    def __init__(self, file: bytes):
        from sentencepiece import SentencePieceProcessor

        self.ranks = read_ranks(file)
        self.processor = SentencePieceProcessor(model_proto=piece_model(self.ranks))
        self.id_of_piece = np.array([0, *sorted(self.ranks.values())], "<u4")
        letters = byte_letters()
        self.to_letters = {b: letter for letter, b in letters.items()}
        pieces = map(self.processor.id_to_piece, range(1, self.processor.get_piece_size()))
        self.tokens = {int(i): bytes(map(letters.__getitem__, p)) for i, p in zip(self.id_of_piece[1:], pieces)}
        self.memory = Remembered(self._encode)

    def _encode(self, found: list[str]) -> list[bytes]:
        """The ids of pre-tokens; one that is itself a token has its id, even if no merges lead to it."""
        mapped = [p.encode().decode("latin-1").translate(self.to_letters) for p in found]
        ids = self.processor.encode(mapped, num_threads=1)
        whole = (self.ranks.get(p.encode()) for p in found)
        return [self.id_of_piece[i].tobytes() if w is None else w.to_bytes(4, "little") for i, w in zip(ids, whole)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, each pre-token encoded separately, special strings as ordinary text."""
        pieces, joined = pretokens(texts)
        each, place = distinct(pieces, joined)
        return in_a_row(pieces, place, self.memory.values(each))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def byte_encoding(file: bytes) -> ByteEncoding:
    return ByteEncoding(file)


def encode_texts(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of each text, by the rank file ``ranks``.

    An empty or null text has no ids; repeated rows are encoded alike; a table without rows gives none.
    """
    shared = ship(docs.sparkSession, ranks)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            ids = byte_encoding(shared.value).encode(texts(part, text))
            columns = [part.column(key), pa.array(map(len, ids), pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [key, "n_tokens", "ids"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; other columns stay. Null ids give no bytes."""
    shared = ship(encoded.sparkSession, ranks)
    rest = encoded.drop("decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, ids):
            encoding = byte_encoding(shared.value)
            found = [encoding.decode(np.frombuffer(i or b"", "<u4")) for i in part.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], [*part.schema.names, "decoded"])

    return rest.mapInArrow(run, f"{schema}, decoded binary")
