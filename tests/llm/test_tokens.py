"""Token counts, token files and packing against the tokenizers library."""

from __future__ import annotations

import io
import os
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rewardlens.llm.chunks import Encoder
from rewardlens.llm.packing import pack, plan
from rewardlens.llm.token_counts import token_counts
from rewardlens.llm.token_files import pack_numbers, read_blocks, read_token_files, unpack_numbers, write_block, write_token_files

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def encoded(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return {doc_id: tokenizer.encode(text, add_special_tokens=False).ids for doc_id, text in texts.items()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts(docs, texts):
    expected = encoded(BYTES, texts)
    got = {row["doc_id"]: tuple(row)[1:] for row in token_counts(docs, BYTES, 300).collect()}
    assert got == {i: (len(texts[i].encode()), len(ids), len(ids) > 300) for i, ids in expected.items()}


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_words_of_any_length(path):
    """Very long words are joined by themselves; made-up letters, so that joins compete."""
    letters = random.Random(5)
    long = ["".join(letters.choices(kind, k=size)) for kind in ("ab", "etaoin", string.ascii_lowercase) for size in (1999, 2000, 2001, 9000)]
    texts = [*long, "a" * 30_001, f"to {long[3]} and {long[7]} the end", "é" * 2500 + "x", "the" * 2000, "", "short", " " * 5000 + "x", "=-" * 3000]
    expected = encoded(path, dict(enumerate(texts)))
    assert [ids.tolist() for ids in Encoder(path).ids(pa.array(texts))] == list(expected.values())


def test_token_files(docs, texts):
    start, expected = 0, {}
    for doc_id, ids in sorted(encoded(WORDS, texts).items()):
        expected[doc_id] = (start, len(ids) + 1, crc([*ids, 1]))
        start += len(ids) + 1
    assert {row["doc_id"]: tuple(row)[1:] for row in read_token_files(write_token_files(docs, WORDS, 1)).collect()} == expected


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_numbers_survive_the_code(numbers):
    control, data = pack_numbers(np.array(numbers, np.uint32))
    assert unpack_numbers(control, data, len(numbers)).tolist() == numbers


def test_block_keeps_documents_without_id():
    file = io.BytesIO()
    write_block(file, [5, None], [np.array([3, 3, 70_000], np.uint32), np.array([1], np.uint32)])
    file.seek(0)
    assert [(doc_id, ids.tolist()) for doc_id, ids in read_blocks(file)] == [(5, [3, 3, 70_000]), (None, [1])]


def test_packing(docs, texts):
    room, sequences, pieces = 256, defaultdict(list), defaultdict(dict)
    for row in pack(docs, BYTES, 2, room).collect():
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        pieces[row["doc_id"]][row["piece"]] = (row["start"], row["length"], row["ids_crc32"])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= room
    total = 0
    for doc_id, ids in encoded(BYTES, texts).items():
        ids = [*ids, 2]
        total += len(ids)
        cuts = [0, *range((len(ids) - 1) % room + 1, len(ids) + 1, room)]
        assert pieces[doc_id] == {n: (a, b - a, crc(ids[a:b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))}
    assert len(sequences) <= 1.03 * total / room + 1


@settings(deadline=None)
@given(st.lists(st.integers(1, 64), max_size=200))
def test_plan_places_every_piece(lengths):
    placed = Counter()
    for times, some in plan(Counter(lengths), 64):
        assert sum(some) <= 64
        placed.update({length: times * n for length, n in Counter(some).items()})
    assert placed == Counter(lengths)


@pytest.mark.parametrize("job", [lambda docs: token_counts(docs, BYTES), lambda docs: read_token_files(write_token_files(docs, WORDS, 1)), lambda docs: pack(docs, BYTES, 2)])
def test_no_documents(job, empty):
    assert job(empty).collect() == []
