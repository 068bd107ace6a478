"""Similarity operators, shards and files against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import jobs, line_copies, near_documents, near_vectors, packing, shards, token_files
from bizlens.llm.vocabulary import vocabulary_path

WORDS = [f"w{i}" for i in range(60)]


def groups(nodes, links):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def changed(words, n):
    words = list(words)
    for _ in range(n):
        words[random.randrange(len(words))] = random.choice(WORDS)
    return words


def test_repeated_lines(spark):
    random.seed(3)
    base = [[random.choice(WORDS) for _ in range(random.randint(3, 25))] for _ in range(30)]
    line = lambda: " ".join(changed(random.choice(base), random.choice([0, 0, 1, 1, 2, 3])))
    long = [[f"v{n}" for n in random.sample(range(400), size)] for size in (62, 66, 130, 200)]
    long_lines = [" ".join(changed(words, len(words) * share // 100)) for words in long for share in (0, 5, 9, 11, 13, 20)]
    rows = [(i if i % 17 else None, "\n".join(line() for _ in range(random.randint(0, 6))), "x") for i in range(100)]
    rows += [(7, None, "x"), (8, "", "x"), rows[20]]
    rows += [(200 + i, text, "x") for i, text in enumerate(long_lines)]
    rows += [(300 + i, "Home\n\nw1 w2 w3 w4" + " w5" * (i % 2) + "\nha ha ha ha ha ha\n今日はとても良い天気です", "x") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    seen, expected = [], set()
    keyed = docs.select("doc_id", F.xxhash64("text"), "text").distinct().collect()
    for doc, row, text in sorted(keyed, key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        for i, found in enumerate((text or "").split("\n")):
            words = set(found.split())
            if words:
                if any(len(words & s) >= 0.8 * len(words | s) - 1e-9 for s in seen):
                    expected.add((doc, row, i))
                seen.append(words)
    assert {tuple(r) for r in line_copies.similar_lines(docs).collect()} == expected
    left = line_copies.drop_similar_lines(docs)
    assert left.columns == docs.columns and left.count() == len(rows)


def test_repeated_lines_are_taken_out_of_the_texts(spark, tmp_path):
    rows = [(1, "Home\none two three\n", 19), (2, "Home\nfour\nthree two one", 24), (3, "Home", 4), (4, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    found = {tuple(r) for r in jobs.repeated_lines(spark, str(tmp_path)).collect()}
    assert found == {rows[0], (2, "four", 4), (3, "", 0), (4, None, None)}


def test_near_documents(spark):
    random.seed(4)
    base = [[random.choice(WORDS) for _ in range(120)] for _ in range(12)]
    texts = [" ".join(changed(random.choice(base), random.choice([0, 1, 2, 9]))) for _ in range(80)] + ["", None, "one", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = [Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter() for w in ((t or "").split() for t in texts)]
    same = lambda a, b: (texts[a] or "") == (texts[b] or "") or (runs[a] & runs[b]).total() >= 0.8 * max(1, (runs[a] | runs[b]).total())
    n = range(len(texts))
    expected = groups(n, [(a, b) for a in n for b in n if a < b and same(a, b)])
    found = near_documents.near_groups(docs).collect()
    # Weights may move a pair that is just at the threshold; none of these is.
    assert {r.doc: r.group for r in found} == expected
    assert near_documents.drop_near_copies(docs).count() == len(set(expected.values()))


@pytest.mark.parametrize("size, entry", [(16, "double"), (80, "float")])
def test_linked_vectors(spark, size, entry):
    rng = np.random.default_rng(6)
    v = rng.normal(size=(12, size))[rng.integers(0, 12, 150)] + rng.normal(size=(150, size)) * 0.14
    v = v.astype(np.float32).astype(float)
    rows = [(i, x.tolist(), int(i % 2)) for i, x in enumerate(v)]
    rows += [(200, None, 1), (201, [0.0] * size, 1), (202, [float("nan")] * size, 1), (203, [None] * size, 1), (204, v[0].tolist(), None)]
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = [(a, b) for a in range(150) for b in range(150) if a < b and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.98]
    number, least = Counter(x for pair in links for x in pair), groups([r[0] for r in rows], links)
    found = near_vectors.link_vectors(spark.createDataFrame(rows, f"vec_id long, embedding array<{entry}>, label int"))
    assert 50 < len(links) < 900 and {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found.collect()} == {(i, number[i], least[i], least[i] == i) for i in least}


def test_shards_files_and_packing(spark, tmp_path):
    texts = ["", None, "word " * 300, *["some text"] * 50, *[f"text {i}" for i in range(100)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = shards.shard_by_bytes(docs, 4, shards.text_bytes()).collect()
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len(rows) == len(texts)

    vocabulary = vocabulary_path("word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), vocabulary)
    held, at = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect()), 0
    pieces = {r.doc_id: r for r in packing.token_pieces(docs, vocabulary, capacity=4096, end_id=2).collect()}
    assert len(held) == len(texts)
    for r in held:
        assert r.start == at and r.ids == pieces[r.doc_id].ids
        at += r.n_tokens

    ends = Counter()
    packed = packing.pack(packing.token_pieces(docs, vocabulary, capacity=64), capacity=64).orderBy("sequence_id", "offset").collect()
    for r in packed:
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(packed) >= len(texts)


def test_shard_checksums_are_of_the_texts_in_the_shards(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    deal = shards.shard_by_bytes
    monkeypatch.setattr(shards, "shard_by_bytes", lambda *given: deal(*given).withColumn("text", F.concat("text", F.lit("!"))))
    found = {r.doc_id: r.text_crc32 for r in jobs.document_shards(spark, str(tmp_path)).collect()}
    assert found == {1: zlib.crc32(b"a!"), 2: 0}


def test_packed_checksums_are_of_the_packed_ids(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    pack = packing.pack
    monkeypatch.setattr(packing, "pack", lambda pieces: pack(pieces).withColumn("ids", F.lit(b"other")))
    assert {r.ids_crc32 for r in jobs.packed_documents(spark, str(tmp_path)).collect()} == {zlib.crc32(b"other")}


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_copies.drop_similar_lines(docs).count() == near_documents.drop_near_copies(docs).count() == 0
    assert packing.pack(packing.token_pieces(docs, vocabulary_path("word_bpe_49k.json"))).count() == 0
