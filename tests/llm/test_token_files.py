"""Token files: exact round trips of boundaries, ids and order."""

from __future__ import annotations

import os
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_rows import SCHEMA, odd_documents
from tokenizers import Tokenizer

from cabindex.llm import words
from cabindex.llm.curve_packing import hilbert_keys, packed_sequences
from cabindex.llm.elias_fano import EliasFano
from cabindex.llm.token_files import read_token_files, write_token_files
from cabindex.llm.token_ids import TextEncoder
from cabindex.llm.words import hash_words, split_words

# Texts that a word-by-word encoding could get wrong.
TEXTS = [
    "ΟΔΟΣ ΟΔΟΣ. Σ İstanbul",
    "don't rock'n'roll 's it's, 'twas ' '",
    "a<|endoftext|>b <|endoftext|>. c <|x|>",
    "é é ́x — “hi”... x—,",
    "$$$***a$$$ 123abc 4,5 中文。字 ﬁne \x00 \x1c \xa0",
    "b c b\x00 \x00b c\x00 b\x00\x00 ./ .\x00",
]


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def whole(path: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.integers(0, 2**40), max_size=300), st.integers(0, 299))
@settings(max_examples=60, deadline=None)
def test_elias_fano_returns_the_numbers(numbers, i):
    numbers = np.sort(np.array(numbers, np.int64))
    code = EliasFano.encode(numbers)
    assert np.array_equal(code.numbers(), numbers)
    if i < len(numbers):
        assert code[i] == numbers[i]


def test_word_by_word_ids_equal_those_of_whole_texts(tokenizer_path):
    encoder = TextEncoder(Path(tokenizer_path).read_text("utf-8"))
    for _ in range(2):
        ids, first = encoder.encode([t.encode() for t in TEXTS])
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:], strict=False)] == [whole(tokenizer_path, t) for t in TEXTS]


def test_files_hold_all_documents_in_order(spark, scratch, tokenizer_path):
    documents = odd_documents(spark, TEXTS)
    write_token_files(documents, f"{scratch}/ids", tokenizer_path, end_id=2)
    found = sorted(read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda x: (x is not None, x))
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    expected = [(r.doc_id, [*whole(tokenizer_path, r.text), 2]) for r in documents.collect()]
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found), key=repr) == sorted(expected, key=repr)


def test_every_id_is_in_one_piece(spark, tokenizer_path):
    documents = odd_documents(spark, TEXTS).where("doc_id is not null and doc_id != 3")
    pieces = packed_sequences(documents, tokenizer_path, end_id=1, size=64).collect()
    texts: dict[int, bytes] = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start * 4 == len(texts.setdefault(r.doc_id, b"")) and r.length * 4 == len(r.ids)
        texts[r.doc_id] += bytes(r.ids)
    assert {k: np.frombuffer(v, "<u4").tolist() for k, v in texts.items()} == {
        r.doc_id: [*whole(tokenizer_path, r.text), 1] for r in documents.collect()
    }
    at = None
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == (at[1] if at and at[0] == r.sequence_id else 0)
        at = (r.sequence_id, r.offset + r.length)
        assert at[1] <= 64


def test_empty_tables(spark, scratch, tokenizer_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert packed_sequences(empty, tokenizer_path, end_id=1).count() == 0
    write_token_files(empty, f"{scratch}/none", tokenizer_path, end_id=2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_neighbours_on_the_curve_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = np.argsort(hilbert_keys(grid, bits=3))
    assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()


def test_word_hashes_do_not_depend_on_slices(monkeypatch):
    texts = [b"one two \xc3\xa9\x00 three" * 9, b"", None, b"x" * 300 + b" y", b"one"]
    whole = hash_words(split_words(texts))
    for size in (1, 7, 64, 10_000):
        monkeypatch.setattr(words, "SLICE_BYTES", size)
        assert np.array_equal(hash_words(split_words(texts)), whole)
    assert whole[0] == whole[-1] and len(set(whole.tolist())) == len({w for t in texts for w in (t or b"").split()})


def test_word_hashes_of_a_long_text_take_little_memory():
    long = split_words([b"some words " * 1_400_000])
    tracemalloc.start()
    hash_words(long)
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()
