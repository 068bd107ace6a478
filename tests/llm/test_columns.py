"""Columns of the user that are named like helper columns, odd folders, balanced shards, and the pipeline. All rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bizlens.llm import line_copies, near_documents, packing, repetition, shards, token_files
from bizlens.llm.vocabulary import vocabulary_path

HELPERS = ("_part", "_row", "_doc", "_rank", "_lines", "n_words", "kept", "base_failed", "row", "part")


def _documents(spark, n=60):
    random.seed(8)
    text = lambda size: "\n".join(" ".join("".join(random.choices("abcdefghij", k=5)) for _ in range(12)) for _ in range(size))
    rows = [(i, text(random.randint(6, 60)), *[f"{c} {i}" for c in HELPERS]) for i in range(n)]
    rows += [(n, rows[0][1], *HELPERS), (n + 1, None, *HELPERS), (n + 2, "too short", *HELPERS), (n + 3, rows[1][1] + " end", *HELPERS)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in HELPERS)).repartition(4)


@pytest.mark.parametrize("job", [
    lambda d: shards.shard_by_bytes(d, 5, shards.text_bytes()), lambda d: packing.pack(d.withColumn("length", F.lit(7).cast("long"))),
    near_documents.drop_near_copies, line_copies.drop_similar_lines, repetition.drop_poor,
], ids=["shards", "packing", "near copies", "similar lines", "quality"])
def test_columns_stay_as_they_were(spark, job):
    docs = _documents(spark)
    before = {r.doc_id: tuple(r)[2:] for r in docs.collect()}
    after = job(docs).select(*docs.columns).collect()
    assert len(after) >= 60 and all(before[r.doc_id] == tuple(r)[2:] for r in after)


def test_shards_are_balanced(spark):
    docs = _documents(spark)
    rows = shards.shard_by_bytes(docs, 5, shards.text_bytes()).collect()
    assert len(rows) == 64 and all(r.size == len((r.text or "").encode()) + 16 for r in rows)
    held = [[r for r in rows if r.shard == s] for s in range(5)]
    assert all(sorted(r.slot for r in h) == list(range(len(h))) for h in held)
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    assert all(abs(sum(r.size for r in h) - total / 5) < largest for h in held)
    assert shards.shard_by_bytes(docs.limit(0), 5, shards.text_bytes()).count() == 0


def test_token_files_in_a_folder_with_a_space(spark, tmp_path):
    for i, folder in enumerate((f"{tmp_path}/with space", f"file://{tmp_path}/plain")):
        token_files.write_token_files(_documents(spark), folder, vocabulary_path("word_bpe_49k.json"))
        assert token_files.read_token_files(spark, folder).count() == 64
        assert (tmp_path / ("with space", "plain")[i] / "manifest").exists()


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    _documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # The text without words and the short one go. The copy and the near copy lose all their lines, and one empty text stays.
    assert {r.doc_id for r in packed} == set(range(61)) and next(r.length for r in packed if r.doc_id == 60) == 1
    assert all(sum(r.length for r in packed if r.sequence_id == s) <= packing.CAPACITY for s in {r.sequence_id for r in packed})
