"""Encoding, token files, packing and flat files against plain loops over the tokenizer."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus
from marketlens.llm import flat_tokens, packing, token_files, tokens

NAMES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def plain_tokenizer(name):
    """The tokenizers library's own object, with no setting changed."""
    return Tokenizer.from_str(tokens.tokenizer_json(name))


def plain_ids(name, text):
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("literal", [False, True])
@pytest.mark.parametrize("name", NAMES)
def test_ids_equal_those_of_whole_texts(name, literal, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 200)  # so that the encoder also forgets
    rnd = random.Random(5)
    bits = [" ", "  ", "\n", "\t", "a", "The", "é", "'s", "12", ".", "!!", " ", " ", "\x1c", "<|endoftext|>", "<|startoftext|>", "́", "Σ", "漢", "\r\n"]
    texts = ["".join(rnd.choices(bits, k=rnd.randint(0, 12))) for _ in range(900)]
    encoder, plain = tokens.Encoder(tokens.tokenizer_json(name), literal), plain_tokenizer(name)
    plain.encode_special_tokens = literal
    for i in range(0, len(texts), 3):
        ids, ends = encoder.encode(pa.array(texts[i:i + 3]))
        for text, a, b in zip(texts[i:i + 3], [0, *ends], ends):
            assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_plain_words_are_encoded_without_looking_up_where_each_id_stands():
    class NoOffsets:
        """The tokenizer without its slower call, which also gives offsets."""

        def __init__(self, tokenizer):
            self.encode_batch_fast = tokenizer.encode_batch_fast

    encoder, text = tokens.Encoder(tokens.tokenizer_json(NAMES[1])), "Unheard words, one\nafter another. "
    encoder.tokenizer = NoOffsets(encoder.tokenizer)
    ids, ends = encoder.encode(pa.array([text]))
    assert ids.tolist() == plain_ids(NAMES[1], text) and ends.tolist() == [len(ids)]


def test_token_files_return_what_was_encoded(spark, scratch):
    data, name = corpus.in_order(corpus.rows()), NAMES[0]
    token_files.write_token_files(corpus.frame(spark), scratch + "/t", tokens.tokenizer_json(name), end_id=2)
    found = sorted(token_files.token_index(spark, scratch + "/t").collect(), key=lambda r: r.start)
    start = 0
    assert [r.doc_id for r in found] == [r[0] for r in data]
    by_id = defaultdict(Counter)
    for r, row in zip(found, data):
        assert r.start == start
        start += r.n_tokens
        by_id[row[0]][tokens.crc32(np.array(plain_ids(name, row[1]) + [2]))] += 1
    for r in found:
        by_id[r.doc_id][r.ids_crc32] -= 1
    assert not any(any(c.values()) for c in by_id.values())
    assert [x.tolist() for x in token_files.read_document(spark, scratch + "/t", 9)] == [plain_ids(name, corpus.rows()[3][1]) + [2]]


def test_token_files_of_an_empty_table(spark, scratch):
    token_files.write_token_files(corpus.frame(spark, []), scratch + "/t", tokens.tokenizer_json(NAMES[0]), end_id=2)
    assert token_files.token_index(spark, scratch + "/t").count() == 0


def test_plan_equals_placing_pieces_one_by_one():
    rnd = random.Random(2)
    for _ in range(60):
        capacity = rnd.randint(1, 40)
        lengths = sorted((rnd.randint(1, capacity) for _ in range(rnd.randint(0, 120))), reverse=True)
        free = []
        for n in lengths:
            fits = [i for i, room in enumerate(free) if room >= n]
            if fits:
                free[min(fits, key=lambda i: free[i])] -= n
            else:
                free.append(capacity - n)
        room = Counter()
        for run in packing.best_fit_plan(Counter(lengths), capacity):
            for k in range(run.count):
                room[run.sequence + k // run.each] += run.length
        assert sorted(capacity - used for used in room.values()) == sorted(free)


def test_packed_documents_fill_sequences_without_gaps(spark):
    name, capacity = NAMES[1], 64
    placed = packing.pack_documents(corpus.frame(spark), tokens.tokenizer_json(name), end_id=0, capacity=capacity).collect()
    assert sum(r.length for r in placed) == sum(len(plain_ids(name, r[1])) + 1 for r in corpus.rows())
    at = defaultdict(int)
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at[r.sequence_id] and (r.piece == 0 or r.length == capacity)
        at[r.sequence_id] += r.length
    assert max(at.values()) <= capacity
    ids = plain_ids(name, corpus.rows()[3][1]) + [0]
    own = sorted((r for r in placed if r.doc_id == 9), key=lambda r: r.piece)
    assert [r.ids_crc32 for r in own] == [tokens.crc32(np.array(ids[r.start:r.start + r.length])) for r in own]
    assert packing.pack_documents(corpus.frame(spark, []), tokens.tokenizer_json(name), end_id=0).count() == 0


def test_flat_files_are_counted_across_blocks(spark, scratch):
    rnd, expected = np.random.default_rng(4), {}
    for name, n in (("a.bin", 500), ("b.bin", 0), ("c.bin", 7)):
        ids = np.where(rnd.random(n) < 0.1, 9, rnd.integers(10, 99, n)).astype("<u2")
        ids.tofile(f"{scratch}/{name}")
        ends = np.flatnonzero(ids == 9) + 1
        expected |= {(name, i): size for i, size in enumerate(np.diff(ends, prepend=0).tolist())}
    found = flat_tokens.count_tokens(spark, scratch, 9, block_tokens=8).collect()
    assert {(r.file, r.ordinal): r.n_tokens for r in found} == expected and len(found) == len(expected)
