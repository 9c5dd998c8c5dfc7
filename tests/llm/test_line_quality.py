"""Text statistics against direct counts, and line rules.  All texts are made up for the tests."""

import random
import re
from collections import Counter

from tidemark.llm.line_quality import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if counts[w] > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_statistics_equal_direct_counts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", "a a a a a a a a a a a a", "a b c d e a b c d e", "x\xa0y é 日本 😀 # | <b> %"]
    for n in range(200):
        pool = ["a", "b", "Ç#", "d.", "😀"][: rng.randrange(1, 6)] + ["w%d" % i for i in range(rng.choice([0, 5, 200]))]
        texts.append("".join(rng.choice(pool) + rng.choice([" ", " ", " ", "\n", "\r\n", "  ", "\t", "\x0b"]) for _ in range(rng.randrange(60))))
    got = {r[0]: tuple(r)[1:7] for r in clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_bad_lines_go_and_gutted_texts_are_rejected(spark):
    good = [
        "This is a sentence that has more than ten words in it.", "Another one follows here and takes up some more room.",
        "Nobody said that the third would be any shorter than these.", "What comes fourth may end with a question, may it not?",
    ]
    menu, shout, symbols, notice = "Home | News | About us", "BUY NOW AND SAVE!", "### win $$$ now &&& here.", "We value you. Read our privacy policy."
    texts = {
        1: "\n".join([good[0], menu, good[1], shout, good[2], "", symbols, notice, "Fine. contact 555", "no sentence end"]),
        2: "\n".join([good[3], menu * 9]),
        3: good[0],
    }
    frame = spark.createDataFrame([(k, t, 0.5) for k, t in texts.items()], "doc_id long, text string, lost double")
    got = {r.doc_id: r for r in clean_lines(frame, max_lost=0.5).collect()}
    assert got[1].text == "\n".join([good[0], good[1], good[2], "", "Fine. contact 555"]) and got[1].kept
    assert got[2].text == good[3] and not got[2].kept and got[2].lost > 0.5
    assert got[3].text == texts[3] and got[3].kept and got[3].lost == 0
    assert clean_lines(frame.limit(0)).collect() == []
