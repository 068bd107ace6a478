"""Closed syncmers against a direct version over the same word hashes, and the laws of fingerprints."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from bizlens.llm.fingerprints import anchors, fingerprint, likeness


def _expected(hashes: list[int]) -> list[tuple]:
    runs = [tuple(hashes[i : i + 5]) for i in range(len(hashes) - 4)]
    return list(dict.fromkeys(r for r in runs if min(r) in (r[0], r[-1])))


def test_anchors_are_runs_with_the_least_word_at_an_edge(spark):
    random.seed(6)
    texts = [" ".join(random.choices("one two three four five six seven eight nine Ten".split(), k=k)) for k in (5, 9, 40, 300)]
    words = spark.createDataFrame([(w,) for w in sorted({w.lower() for t in texts for w in t.split()})], "w string")
    known = {r.w: r.h for r in words.select("w", F.xxhash64("w").alias("h")).collect()}
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", anchors(F.col("text")).alias("a")).collect()
    for row in found:
        expected = _expected([known[w.lower()] for w in row.text.split()])
        runs = spark.createDataFrame(expected or [tuple([0] * 5)], "a long, b long, c long, d long, e long")
        hashes = [r[0] for r in runs.select(F.shiftright(F.xxhash64("a", "b", "c", "d", "e"), 32).cast("int")).collect()]
        assert row.a == hashes if expected else len(row.a) == 1


def test_shared_passages_share_anchors(spark):
    random.seed(7)
    text = lambda n: " ".join("".join(random.choices("abcdefgh", k=6)) for _ in range(n))
    passage, a, b = text(60), text(30), text(90)
    rows = [(f"{a} {passage}", f"{passage}, {b}"), (a, b), (a, a.upper() + "!"), ("", None), ("", "word"), ("#$%", "#$%"), ("two words", "Two  words."), ("東京都に住んでいます", "私は東京都に住んでいます")]
    got = spark.createDataFrame(rows, "x string, y string").withColumns({"a": anchors(F.col("x")), "b": anchors(F.col("y"))}).select(
        likeness(F.col("a"), F.col("b")).alias("near"), fingerprint(F.col("a")).alias("f"), fingerprint(F.col("b")).alias("g"), F.size("a").alias("n")
    ).collect()
    near = [r.near for r in got]
    assert 0.35 < near[0] < 0.7 and near[1] == 0 and near[2:4] == [1, 1] and near[4] == 0 and near[5:7] == [1, 1] and near[7] > 0.3
    assert got[2].f == got[2].g and got[3].f == "" and all(re.fullmatch("([0-9A-F]{8})*", r.f) and len(r.f) == 8 * r.n for r in got)


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(anchors(F.col("text"))).count() == 0
