r"""Chats as training text, with a loss mask over what the assistant says.

A conversation is one text: ``<|turn|>role<|text|>text<|end|>`` for each turn. In roles and
texts, ``<|`` is written ``<\|``, and ``<\|`` is written ``<\\|``, so neither can hold a
control string and both can be read back. The whole conversation is encoded once; its
control strings are tokens of their own, so no token reaches from one turn into another.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.arrow import slices, texts
from bizlens.llm.vocabulary import ship

TURN, TEXT, END = CONTROLS = ("<|turn|>", "<|text|>", "<|end|>")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: Column) -> Column:
    """``text`` without control strings; null gives an empty one."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made of."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def loss_text(formatted: str, loss: np.ndarray, token_ends: np.ndarray) -> str:
    """All that stands under the loss mask, unescaped."""
    begins = np.r_[0, token_ends[:-1]]
    edges = np.diff(np.r_[False, loss, False].astype(np.int8))
    runs = zip(begins[edges[:-1] == 1].tolist(), token_ends[edges[1:] == -1].tolist())
    return "".join(unescape(formatted[a:b]) for a, b in runs)


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: bytes):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    tokenizer.add_special_tokens(list(CONTROLS))
    return tokenizer


def loss_mask(formatted: str, offsets: np.ndarray, role: str = "assistant") -> np.ndarray:
    """Which tokens lie in a text of ``role``: a binary search for the span that each token may begin in."""
    spans = np.array([m.span(2) for m in _TURN.finditer(formatted) if unescape(m[1]) == role], np.int64).reshape(-1, 2)
    at = np.searchsorted(spans[:, 0], offsets[:, 0], side="right") - 1
    return (at >= 0) & (offsets[:, 1] <= np.r_[spans[:, 1], 0][at]) & (offsets[:, 1] > offsets[:, 0])


def format_conversations(turns: DataFrame, vocabulary: str, role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``n_turns``, ``formatted``, ``ids``, ``loss`` and ``token_ends``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not used.
    Rows are ordered by turn (null first), then role and text, and each is a turn, repeated
    ones too. A null role or text is empty. Rows without a conversation id form one
    conversation. ``vocabulary`` is a byte-level JSON file of the tokenizers library; the
    control strings get the ids after its own. ``loss`` holds a flag per token, and
    ``token_ends`` the character after it.
    """
    shared = ship(turns.sparkSession, vocabulary)
    kind = turns.schema["conv_id"].dataType.simpleString()
    rendered = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT), escape(F.col("text")), F.lit(END))
    whole = turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("turn", "role", "text", rendered.alias("rendered")))).alias("turns"),
    )
    whole = whole.select("conv_id", "n_turns", F.array_join("turns.rendered", "").alias("formatted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "formatted", 1 << 20):
            found = texts(part, "formatted")
            encoded = _tokenizer(shared.value).encode_batch(found, add_special_tokens=False)
            offsets = [np.array(e.offsets, np.int32).reshape(-1, 2) for e in encoded]
            columns = [
                *part.columns,
                pa.array([e.ids for e in encoded], pa.list_(pa.int32())),
                pa.array([loss_mask(f, o, role) for f, o in zip(found, offsets)], pa.list_(pa.bool_())),
                pa.array([o[:, 1] for o in offsets], pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "ids", "loss", "token_ends"])

    schema = f"conv_id {kind}, n_turns long, formatted string, ids array<int>, loss array<boolean>, token_ends array<int>"
    return whole.mapInArrow(run, schema)
