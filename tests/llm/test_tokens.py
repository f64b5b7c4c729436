"""Token ids against the tokenizer's own, wavelet matrices against plain arrays, and files against both."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from headway.llm.token_files import read_tokens, write_tokens
from headway.llm.tokens import encoder
from headway.llm.wavelet import WaveletMatrix

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer files")


def plain(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids


@needs_tokenizer
@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from("ab'sdtmrevl 12.!\n\t é日😀\x1c")), st.text(max_size=30)), max_size=8))
def test_same_ids_as_the_tokenizer(texts):
    ids, lengths = encoder(PATH).encode(pa.array(texts, pa.string()))
    assert [p.tolist() for p in np.split(ids, np.cumsum(lengths)[:-1])][: len(texts)] == [plain(t) for t in texts]


@needs_tokenizer
def test_texts_with_special_tokens_and_other_tokenizers():
    texts = ["so <|endoftext|> it ends", None, "plain text"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        ids, lengths = encoder(path).encode(pa.array(texts))
        expected = [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids for t in texts]
        assert (ids.tolist(), lengths.tolist()) == (sum(expected, []), [len(e) for e in expected])


@pytest.mark.parametrize(("n", "bits"), [(0, 4), (1, 1), (511, 3), (512, 5), (1025, 16), (3000, 17)])
def test_wavelet_matrix(n, bits):
    numbers = np.random.default_rng(n).integers(0, min(1 << bits, 40), n)
    matrix = WaveletMatrix.build(numbers, bits)
    assert matrix.numbers().tolist() == numbers.tolist()
    for i in random.Random(n).sample(range(n), min(n, 40)):
        value = int(numbers[i])
        assert matrix[i] == value
        assert matrix.count(value, i) == int((numbers[:i] == value).sum())
        assert matrix.find(value, matrix.count(value, i)) == i
    with pytest.raises(IndexError):
        matrix.find(0, n)


@needs_tokenizer
def test_files_hold_the_corpus_in_order(spark, documents, odd_texts, tmp_path):
    rows = [(100 - i, t) for i, t in enumerate(odd_texts)] + [(100, "again")]
    write_tokens(documents(rows), f"{tmp_path}/tokens", PATH, end_id=2, files=3, shard_tokens=50)
    got = sorted(read_tokens(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(i for i, _ in rows)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:k]) for k in range(len(got))]
    assert sorted((r.doc_id, r.ids) for r in got) == sorted((i, [*plain(t), 2]) for i, t in rows)
    assert all(r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes()) for r in got)
    write_tokens(documents([]), f"{tmp_path}/none", PATH, end_id=2)
    assert read_tokens(spark, f"{tmp_path}/none").collect() == []
