"""Token steps against the tokenizer libraries and exact round trips. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from postlake.llm import byte_bpe, packing, token_counts, token_memo, wavelet

DOCS = "doc_id long, text string"
PARTS = ["a", "b", "the", "ing", " ", "  ", "\n", "\t", "'s", "'re", "1", "22", "é", "😀", "中文", "́", "<|endoftext|>", "!!", "\x1c", "\x85", "\xa0", " ", "Σ", "İ"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    odd = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(1500)]
    return [*odd, "a" * 3000, "ab" * 2000, " " * 2000, "the" * 1500 + " x", "word " * 1000]


def test_word_cuts_and_splices_count_as_the_library(folder, texts):
    path = f"{folder}/byte_bpe_50k.json"
    true = [len(e.ids) for e in token_memo.load(path).encode_batch(texts, add_special_tokens=False)]
    assert list(token_counts._word_count(path, texts)) == true
    assert [token_counts.spliced_count(path, t, chunk=300, overlap=80) for t in texts] == true


def test_pieces_have_the_library_s_ids(folder, texts):
    path = f"{folder}/word_bpe_49k.json"
    odd = ["A.b'S", "x'.'s", "<|EndOfText|>", "a<|endoftext|>b", "=\u0338 a=\u0338", "a\u0301,B\u0301", "Σας.ΣΑΣ", "İ.i", "ß,ẞ", "e\u2026.a", "it's,it'S", "1a2,3"]
    texts = [*odd, None, *texts[:600], *odd]
    found = list(token_memo.blank_free(path).tokens(pa.array(texts)))
    want = [e.ids for e in token_memo.load(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert np.concatenate([t.lengths for t in found]).tolist() == list(map(len, want))
    assert np.concatenate([t.ids for t in found]).tolist() == sum(want, [])
    plain = [t for t in texts if "<|" not in (t or "").lower()]  # none of these is encoded whole
    ids = [t.ids for t in token_memo.blank_free(path).tokens(pa.array(plain))]
    assert np.concatenate(ids).tolist() == sum((w for w, t in zip(want, texts, strict=True) if "<|" not in (t or "").lower()), [])


def test_remembered_words_take_little_memory(folder):
    path = f"{folder}/word_bpe_49k.json"
    # made-up words, all different
    texts = [" ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{i}" for i in range(k, k + 5000)) for k in range(0, 100_000, 5000)]
    known = token_memo.BlankFree(path)
    tracemalloc.start()
    try:
        for _ in known.tokens(pa.array(texts)):
            pass
        kept, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert kept < 100 * 100_000


def test_token_counts(spark, folder):
    rows = [(1, "é b" * 300), (2, None), (3, ""), (3, "twice"), (None, "no id")]
    got = {tuple(r) for r in token_counts.token_counts(spark.createDataFrame(rows, DOCS), f"{folder}/byte_bpe_50k.json", limit=2, chunk=200).collect()}
    count = lambda t: len(token_memo.load(f"{folder}/byte_bpe_50k.json").encode(t or "").ids)
    assert got == {(i, len((t or "").encode()), count(t), count(t) > 2) for i, t in rows}


def test_byte_bpe_gives_the_library_s_ids(folder, texts):
    bpe = byte_bpe.load_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})
    for text in texts:
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_byte_bpe_report(spark, folder):
    got = byte_bpe.round_trip_report(spark.createDataFrame([(1, "ab ab"), (2, None)], DOCS), f"{folder}/byte_bpe_50k.tiktoken").collect()
    assert {r["doc_id"]: r["decoded_sha256"] for r in got} == {1: hashlib.sha256(b"ab ab").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


@pytest.mark.parametrize("n", [0, 1, 511, 5000])
def test_wavelet_matrix_answers_as_the_sequence(n):
    ids = np.random.default_rng(0).integers(0, 50_000, n)
    ids[::7] = 3
    m = wavelet.WaveletMatrix.of(ids, 16)
    assert m.unpack().tolist() == ids.tolist()
    assert [m.access(i) for i in range(0, n, 17)] == ids[::17].tolist()
    places = np.flatnonzero(ids == 3)
    assert m.rank(3, n) == len(places) and m.rank(3, n // 2) == (ids[: n // 2] == 3).sum()
    assert [m.select(3, k) for k in range(0, len(places), 50)] == places[::50].tolist()
    with pytest.raises(IndexError):
        m.select(3, len(places))


def test_stored_ids_are_read_back_in_order(spark, folder, texts, tmp_path):
    rows = [(k * 7 % 1009, t) for k, t in enumerate(texts[:400])] + [(5000, None), (5001, "same"), (5001, "same"), (None, "no id")]
    path = f"{folder}/word_bpe_49k.json"
    wavelet.write_ids(spark.createDataFrame(rows, DOCS), path, str(tmp_path / "ids"), block=500)
    got = wavelet.stored_documents(spark, str(tmp_path / "ids")).orderBy("start").collect()
    start, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = np.array([*token_memo.load(path).encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert list(map(tuple, got)) == expected


def test_packing_places_every_token_once(spark):
    rng = random.Random(2)
    lengths = [(k, rng.choice([1, 5, 100, 511, 512, 513, 900, 5000, 20_000])) for k in range(800)] + [(900, 0), (901, None), (None, 40)]
    got = packing.packed(spark.createDataFrame(lengths, "doc_id long, n_tokens long"), group=200_000).collect()
    docs, bins = defaultdict(list), defaultdict(list)
    for r in got:
        docs[r["doc_id"]].append((r["piece_start"], r["piece_tokens"]))
        bins[r["bin_id"], r["bin_length"]].append((r["bin_start"], r["piece_tokens"]))
    ends = lambda spans: [a + n for a, n in sorted(spans)]
    for spans in [*docs.values(), *bins.values()]:
        assert [a for a, _ in sorted(spans)] == [0, *ends(spans)[:-1]]
    assert {d: ends(s)[-1] for d, s in docs.items()} == {d: n for d, n in lengths if n}
    assert len({b for b, _ in bins}) == len(bins)
    assert all(next(c for c in packing.CAPACITIES if c >= ends(s)[-1]) == length for (_, length), s in bins.items())


def test_bins_are_nearly_full():
    sizes = np.random.default_rng(0).integers(1, 3000, 5000)
    bins, length = packing.pack(sizes)
    assert (np.bincount(bins, sizes) <= length).all()
    assert sizes.sum() > 0.98 * length.sum()


def test_packing_nothing(spark):
    assert packing.packed(spark.createDataFrame([], "doc_id long, n_tokens long")).collect() == []
