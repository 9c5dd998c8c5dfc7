"""Cutting, rearranging and rebuilding texts.  All texts are made up for the tests."""

import hashlib
import random

import pytest

from tidemark.llm import text_frames
from tidemark.llm.fill_in_middle import fill_in_middle, unpacked
from tidemark.llm.text_frames import FramedText, write_text_frames


def whole_text_output(doc_id, text):
    """The rule on whole strings: output, form, prefix and middle length."""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return text, "plain", None, None
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", a, b - a
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", a, b - a


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_any_stretch_of_a_framed_text(monkeypatch, size):
    monkeypatch.setattr(text_frames, "FRAME_CHARS", size)
    rng = random.Random(size)
    for _ in range(200):
        pieces = ["".join(rng.choices("ab<M>é𝄞", k=rng.randrange(9))) for _ in range(rng.randrange(5))]
        text, framed = "".join(pieces), FramedText.of(pieces)
        start, stop = sorted(rng.randrange(len(text) + 1) for _ in range(2))
        assert len(framed) == len(text) and "".join(framed.read()) == text
        assert "".join(framed.read(start, stop)) == text[start:stop]
        assert framed.find("<M>") == text.find("<M>")
        assert all(end % size == 0 for end in framed.ends[:-1])


def test_outputs_equal_those_of_whole_strings(spark, out_dir):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("abc é𝄞\n<>PSM", k=rng.randrange(60))), 0) for i in range(600)]
    rows += [(None, None, 1), (None, "no id", 1), (7, "same id", 2), (7, "same id", 2), (900, "<P", 3), (901, "", 3)]
    rows += [(1000 + i, "long é " * 30_000 + str(i), 4) for i in range(8)]  # each in several frames
    write_text_frames(spark.createDataFrame(rows, "doc_id long, text string, frames int"), path := f"{out_dir}/texts")
    got = unpacked(fill_in_middle(spark.read.parquet(path))).collect()

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = []
    for doc_id, text, _ in rows:
        output, form, prefix, middle = whole_text_output(doc_id, text or "")
        want.append((doc_id, len(text or ""), form, prefix, middle, digest(output), digest(text or ""), output))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark, out_dir):
    write_text_frames(spark.createDataFrame([], "doc_id long, text string"), path := f"{out_dir}/none")
    assert fill_in_middle(spark.read.parquet(path)).count() == 0
