"""Text operators against the tokenizer libraries and against plain loops. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from bizlens.llm import byte_pieces, chat, packing, pretokens, repetition, token_counts, token_files
from bizlens.llm.vocabulary import vocabulary_path, word_ids
from bizlens.llm.words import scan

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
random.seed(5)
ODD = ["", " ", "a" * 3000, "x<|endoftext|>y <|endoftext|>", "A<|ENDOFTEXT|>.", "Σίσυφος ΟΔΟΣ", "é ́a", "a\x1cb\x85c", "don't 'S A''s.", "foo».", "日本語 123 ١٢"]
TEXTS = ODD + ["".join(random.choice(" \n\t  ''strevdmlE1٣.!é日\x1c\xa0abc") for _ in range(random.randint(0, 40))) for _ in range(3000)]


def file(name):
    with open(vocabulary_path(name), "rb") as f:
        return f.read()


def test_pretokens_cut_like_the_pattern():
    pieces, joined = pretokens.pretokens(TEXTS)
    each, place = pretokens.distinct(pieces, joined)
    found = [[] for _ in TEXTS]
    for text, at in zip(pieces.text.tolist(), place.tolist()):
        found[text].append(each[at])
    assert found == [regex.findall(PATTERN, t) for t in TEXTS]


def test_token_counts_are_those_of_the_library():
    plain = Tokenizer.from_str(file("byte_bpe_50k.json").decode())
    assert token_counts.count_tokens(file("byte_bpe_50k.json"), TEXTS).tolist() == [len(e.ids) for e in plain.encode_batch(TEXTS)]


def test_word_ids_are_those_of_the_library():
    plain = Tokenizer.from_str(file("word_bpe_49k.json").decode())
    expected = [e.ids for e in plain.encode_batch(TEXTS, add_special_tokens=False)]
    assert [i.tolist() for i in word_ids(file("word_bpe_49k.json"), TEXTS)] == expected


def test_byte_pieces_encode_like_tiktoken_and_decode_back():
    ranks = file("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_pieces.read_ranks(ranks), special_tokens={})
    encoding = byte_pieces.ByteEncoding(ranks)
    found = encoding.encode(TEXTS)
    assert [i.tolist() for i in found] == [plain.encode_ordinary(t) for t in TEXTS]
    assert [encoding.decode(i) for i in found] == [t.encode() for t in TEXTS]


def test_repeats_match_a_plain_search():
    texts = [" ".join(random.choice("abcd") for _ in range(random.randint(0, 40))).encode() for _ in range(60)] + [b"", b"x " * 50]

    def longest(words, i):
        runs = [0]
        for j in range(len(words)):
            n = 0
            while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            runs.append(n)
        return max(runs)

    assert repetition.repeats(scan(texts)).tolist() == [longest(t.split(), i) for t in texts for i in range(len(t.split()))]


def test_texts_that_repeat_whole_passages_are_not_kept(spark):
    fresh = (f"w{n}" for n in range(10**6))
    new = lambda n: [next(fresh) for _ in range(n)]
    long, short, phrase = new(140), new(60), new(10)
    cases = [
        (long + new(300) + long + new(280) + long, False), (short + new(500) + short + new(380), False),
        (phrase + new(200) + phrase + new(180), True), (new(1000), True), (new(50), True),
    ]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, (words, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: (r.base_failed, r.kept) for r in repetition.quality(docs).collect()}
    assert found == {i: (False, kept) for i, (_, kept) in enumerate(cases)}


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_bits_round_trip(bits):
    for n in (0, 1, 7, 8, 9, 1000):
        ids = np.random.default_rng(n).integers(0, 1 << bits, n)
        packed = token_files.pack_bits(ids, bits)
        assert len(packed) == -(-n * bits // 8) and (token_files.unpack_bits(packed, n, bits) == ids).all()


@pytest.mark.parametrize("n", [0, 1, 50, 2000])
def test_plan_places_every_piece_in_nearly_the_fewest_sequences(n):
    lengths = np.clip(np.random.default_rng(n).lognormal(4, 1, n).astype(int), 1, 512)
    counts, placed = np.bincount(lengths, minlength=513), np.zeros(513, int)
    groups = packing.plan(counts)
    for times, held in groups:
        assert sum(length * k for length, k in held.items()) <= 512
        for length, k in held.items():
            placed[length] += times * k
    assert (placed == counts).all()
    assert sum(times for times, _ in groups) <= -(-lengths.sum() // 512) * 1.03 + 1


def test_full_configurations_take_most_pieces():
    lengths = np.clip(np.random.default_rng(3).lognormal(4, 1, 5000).astype(int), 1, 512)
    counts = np.bincount(lengths, minlength=513)
    groups, left = packing.configurations(counts)
    taken = np.zeros(513, int)
    for times, held in groups:
        assert times > 0 and sum(length * k for length, k in held.items()) == 512
        for length, k in held.items():
            taken[length] += times * k
    assert (taken + left == counts).all() and left.sum() < 0.05 * len(lengths)
    assert sum(times for times, _ in packing.plan(counts)) == -(-lengths.sum() // 512)


def test_lengths_that_fill_no_sequence():
    counts = np.zeros(11, int)
    counts[[3, 7]] = 5, 1  # 7 + 3 is full, and no other three lengths are
    groups, left = packing.configurations(counts)
    assert [(times, dict(held)) for times, held in groups] == [(1, {7: 1, 3: 1})] and left[3] == 4
    assert sum(times for times, _ in packing.plan(counts)) == 3


def test_chat_round_trip(spark):
    said = ["<|end|>", r"<\|turn|>", "", None, "<", "|x", "日本 <|endoftext|>", "</s>[INST]"]
    rows = [(i % 3, i, ("user", "assistant", None)[i % 3 if i < 6 else 1], t) for i, t in enumerate(said * 3)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.format_conversations(turns, vocabulary_path("byte_bpe_50k.json")).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert chat.read_turns(r.formatted) == own
        assert chat.loss_text(r.formatted, np.array(r.loss), np.array(r.token_ends)) == "".join(t for role, t in own if role == "assistant")
