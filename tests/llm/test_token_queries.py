"""Token counts, packing and token shards against the tokenizers library itself."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from landfall.llm import queries
from landfall.llm.packing import first_fit_decreasing, packed_sequences
from landfall.llm.tokens import FastTokenizer, token_counts, whole_tokens
from landfall.llm.wavelet import WaveletMatrix, read_shards, wavelet_bytes, write_shards
from landfall.session import work_dir
from tests.llm.conftest import sorted_rows

ODD_TEXTS = [
    "", " ", "  a  b\n\n c", "it's 'tis don'T I'LL", "a\x1cb\x85c\xa0d", "x<|endoftext|>y", "日本 語 test", "Ärger ß ſ İx ŉ ²³½ 123 a1b2",
    "…—“hi” €5 --- !!", "a" * 3000, "\r\n\t x", "é combining", "end.\n Next \nline", "\x00 a",
]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def library_ids(spark, folder, name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return [(r.doc_id, r.text or "", tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in rows]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_library(name):
    fast = FastTokenizer(queries.tokenizer_file(name))
    want = [fast.library.encode(t, add_special_tokens=False).ids for t in ODD_TEXTS]
    assert [fast.encode(t).tolist() for t in ODD_TEXTS] == want


def test_document_token_counts(spark, text_tables):
    want = [(d, len(t.encode()), len(i), len(i) > 2048) for d, t, i in library_ids(spark, text_tables, "word_bpe_49k.json")]
    assert sorted_rows(queries.document_token_counts(spark, text_tables)) == sorted(want, key=repr)


def test_counts_of_odd_texts(spark):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*ODD_TEXTS, None])], "doc_id int, text string, n_tokens int")
    got = {r.doc_id: r.n_tokens for r in token_counts(docs, path).collect()}
    assert got == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate([*ODD_TEXTS, ""])}
    assert " the" in whole_tokens(path) and token_counts(docs.limit(0), path).count() == 0


def test_packed_documents(spark, text_tables):
    want = {}
    for d, _, ids in library_ids(spark, text_tables, "word_bpe_49k.json"):
        want.setdefault(d, []).append([*ids, 2])
    rows = queries.packed_documents(spark, text_tables).collect()
    sequences, found = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        found.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096
    expected = {d: sorted((s, len(i[s : s + 4096]), crc(i[s : s + 4096]), len(i)) for i in own for s in range(0, len(i), 4096)) for d, own in want.items()}
    assert {d: sorted(p) for d, p in found.items()} == expected
    used = sum(r.length for r in rows)
    assert len(sequences) <= used // 4096 + 2


def test_first_fit_decreasing_equals_a_plain_search():
    rnd = random.Random(3)
    for n in (0, 1, 2, 50, 400):
        lengths = np.array([rnd.choice([1, 5, 40, 99, 100]) for _ in range(n)], np.int64)
        bins, offsets = first_fit_decreasing(lengths, 100)
        room = []
        for i in np.argsort(-lengths, kind="stable"):
            at = next((b for b, free in enumerate(room) if free >= lengths[i]), len(room))
            room += [100] * (at == len(room))
            assert (bins[i], offsets[i]) == (at, 100 - room[at])
            room[at] -= lengths[i]


def test_packed_tokens_and_odd_rows(spark):
    path = queries.tokenizer_file("word_bpe_49k.json")
    docs = spark.createDataFrame([(1, None, 1), (None, "", 1), (2, "the", 1), (2, "the", 1), (3, "a " * 40, 1)], "doc_id int, text string, length int")
    rows = packed_sequences(docs, path, end_id=2, length=16).collect()
    assert sum(r.n_tokens for r in rows) == 1 + 1 + 2 + 2 + 41
    assert all(len(r.tokens) == 4 * (r.n_tokens if r.n_tokens.bit_count() == 1 else 16) for r in rows)
    assert packed_sequences(docs.limit(0), path, end_id=2).count() == 0


def test_tokenized_documents(spark, text_tables):
    rows = sorted(library_ids(spark, text_tables, "byte_bpe_50k.json"), key=lambda r: (r[0] is not None, r[0] or 0))
    got = queries.tokenized_documents(spark, text_tables).collect()
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in got), key=repr) == sorted(((d, len(i) + 1, crc([*i, 0])) for d, _, i in rows), key=repr)
    at = 0
    for r, (doc_id, _, _) in zip(sorted(got, key=lambda r: r.start), rows):
        assert (r.start, r.doc_id) == (at, doc_id)
        at += r.n_tokens


def test_wavelet_matrix():
    rnd = np.random.default_rng(5)
    for high, n in [(1, 1), (2, 600), (50_000, 3000), (1 << 20, 1024), (7, 513)]:
        ids = rnd.integers(0, high, n).astype(np.uint32)
        matrix = WaveletMatrix(wavelet_bytes(ids))
        assert matrix.ids().tolist() == ids.tolist()
        for i in {0, n // 2, n - 1}:
            value, places = int(ids[i]), np.flatnonzero(ids == ids[i])
            assert matrix[i] == value and matrix.rank(value) == len(places) and matrix.rank(value, i) == (places < i).sum()
            assert [matrix.select(value, k) for k in range(len(places))][:20] == places[:20].tolist()
            assert matrix.select(value, len(places)) == -1
        assert matrix.rank(1 << 25) == 0
    assert WaveletMatrix(wavelet_bytes(np.zeros(0, np.uint32))).ids().tolist() == []


def test_shards_of_an_empty_table(spark):
    path = work_dir(spark, "token-shards")
    write_shards(spark.createDataFrame([], "doc_id long, text string"), path, queries.tokenizer_file("byte_bpe_50k.json"), 0)
    assert read_shards(spark.read.parquet(path)).count() == 0
