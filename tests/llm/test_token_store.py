"""Token store round trips.  All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.token_store import read_token_store, token_checksums, token_positions, write_token_store
from tidemark.llm.tokenize import TextEncoder
from tidemark.llm.wavelet import WaveletMatrix

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 4096, 5000])
def test_wavelet_access_rank_and_select(size):
    ids = (np.random.default_rng(size).zipf(1.3, size) % 1000).astype(np.uint16)
    matrix = WaveletMatrix.build(ids, 10)
    assert (matrix.ids() == ids).all()
    assert [matrix.access(i) for i in range(0, size, 97)] == ids[::97].tolist()
    for token in (1, 2, 7, 999, 5000):
        places = np.flatnonzero(ids == token).tolist()
        assert matrix.rank(token) == len(places)
        assert matrix.rank(token, size // 2) == sum(p < size // 2 for p in places)
        assert [matrix.select(token, n) for n in range(len(places))] == places
        with pytest.raises(IndexError):
            matrix.select(token, len(places))


def test_word_by_word_ids_equal_those_of_whole_texts():
    with open(FILE, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    whole = Tokenizer.from_file(FILE)
    rng = random.Random(3)
    parts = ["the", "don't", " ", " ", " ", "\n", "\n\n", "\t", "\xa0", "\u2003", "\u2028", "\u3000", "\x1c", "\x85", "été", "12a", "!?", "日本", "<|endoftext|>", "x"]
    for n in range(3000):
        pieces = parts if n % 2 else ["the", "we'll", " ", " a", "\nb", "é1", "..."]
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))
        want = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == want, repr(text)


def test_words_are_encoded_once_whatever_their_ending():
    with open(FILE, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    whole, merge, merged = Tokenizer.from_file(FILE), encoder.model, []
    encoder.model = type("Model", (), {"tokenize": lambda _, piece: merged.append(piece) or merge.tokenize(piece)})()
    text = 'a lorem lorem, lorem. lorem!? lorem"), Été, naïveté. ъуж; don\'t. we\'ll, x1. 12, ... ,a .b\nlorem: ªº. ſs! it\'s!'
    assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == whole.encode(text, add_special_tokens=False).ids
    assert merged.count("\u0120lorem") == 1


def test_round_trip_and_search(spark, out_dir, monkeypatch):
    monkeypatch.setattr("tidemark.llm.token_store.SHARD_TOKENS", 50)
    rows = [(i * 7 % 100, "word %d again\nand a line" % i * (i % 5), "x") for i in range(100)] + [(200, None, "x"), (201, "lone " * 300, "x")]
    write_token_store(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5), path := f"{out_dir}/store", FILE)
    whole, start = Tokenizer.from_file(FILE), 0
    ids = {k: whole.encode(t or "", add_special_tokens=False).ids + [0] for k, t, _ in rows}
    got = {r.doc_id: r for r in read_token_store(spark, path).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_checksums(spark, path).collect()}
    for k in sorted(ids):
        raw = np.array(ids[k], "<u4").tobytes()
        assert (got[k].start, got[k].n_tokens, bytes(got[k].ids), sums[k]) == (start, len(ids[k]), raw, zlib.crc32(raw))
        start += len(ids[k])
    token = ids[1][0]
    want = sorted((k, p) for k, v in ids.items() for p, x in enumerate(v) if x == token)
    assert sorted(map(tuple, token_positions(spark, path, token).collect())) == want


def test_empty_table(spark, out_dir):
    write_token_store(spark.createDataFrame([], "doc_id long, text string"), path := f"{out_dir}/none", FILE)
    assert read_token_store(spark, path).count() == 0
