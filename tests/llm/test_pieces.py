"""Piece ids equal those of the sentencepiece library.  All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tidemark.llm import pieces
from tidemark.llm.merge_rounds import PieceModel
from tidemark.llm.pieces import PieceEncoder, piece_ids, piece_texts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = ["the", "ing", " ", "  ", "\n", "▁", "<s>", "<unk>", "<0x0A>", "日本", "𝄞", "é", "a", "aaa", "ab", "\x00", "\t", "12", "//", "----", "ö", "привет", "͸"]


@pytest.fixture(scope="module")
def encoder():
    with open(FILE, "rb") as f:
        return PieceEncoder(f.read())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=FILE)


def assert_equal_to(library, encoder, texts):
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<i4").tolist() == library.encode(text) + [2], repr(text[:100])


def test_random_texts(encoder, library):
    rng = random.Random(5)
    known = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    for choices in (ODD, known, "ab", "acgt", "aA1 "):
        assert_equal_to(library, encoder, ["".join(rng.choices(choices, k=rng.randrange(40))) for _ in range(2000)])


def test_long_words_and_runs_of_spaces(encoder, library):
    rng = random.Random(6)
    texts = ["a" * 20_000, " " * 20_001, "x" + " " * 47 + "͸", *(" " * n for n in range(50))]
    assert_equal_to(library, encoder, texts + ["".join(rng.choices("acgt", k=20_000)), "".join(rng.choices("日本語の", k=20_000))])


def test_forgotten_words_are_encoded_again(library, encoder, monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_WORDS", 10)
    for n in range(20):
        assert_equal_to(library, encoder, [f"made{n} up{n} words the", "the " * n])


def test_round_trip_of_odd_rows(spark, library):
    rows = [(1, "Some  words\n", "a"), (2, None, "b"), (2, "", "c"), (None, " ▁x", "d"), (4, "long " * 100_000, "e"), (4, "long " * 100_000, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = piece_ids(docs, FILE)
    assert encoded.columns == ["doc_id", "ids"]
    got = sorted(((r.doc_id or 0, r.ids, r.text) for r in piece_texts(encoded, FILE).collect()))
    want = sorted((i or 0, ids := library.encode(t or "") + [2], library.decode(ids)) for i, t, _ in rows)
    assert got == want
    assert piece_texts(piece_ids(docs.limit(0), FILE), FILE).count() == 0


def test_other_kinds_of_model_are_refused():
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(FILE, "rb") as f:
        proto.ParseFromString(f.read())
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="normalisation"):
        PieceModel(proto.SerializeToString())
