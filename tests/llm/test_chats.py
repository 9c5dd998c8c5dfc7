"""Chat rendering on conversations that are made up for the tests."""

import random

from tidemark.llm.chats import chat_texts

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows):
    logs = {}
    for conv, turn, role, text in sorted(set(r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1], r[2] or "unknown", r[3] or "")):
        logs.setdefault(conv, []).append((role or "unknown", text or ""))
    kept = {}
    for conv, log in logs.items():
        others = [(c, o) for c, o in logs.items() if c != conv and o[: len(log)] == log]
        if not any(len(o) > len(log) or c < conv for c, o in others):
            kept[conv] = "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in log)
    return kept


def test_only_maximal_conversations_stay(spark):
    rng = random.Random(4)
    rows = []
    for conv in range(80):
        rows += [(conv, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["hi", "yes"])) for turn in range(rng.randrange(1, 7))]
    rows += [(100, 0, None, None), (101, 0, "user", ""), (None, 0, "user", "lost"), (102, 0, "a", "x"), (102, 0, "b", "w"), *rows[:9]]
    rng.shuffle(rows)
    got = chat_texts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.conv_id: r.text for r in got} == expected(rows)
    assert all(r.part == 0 and r.n_turns == r.text.count("<|im_start|>") for r in got)


def test_long_conversations_come_in_parts(spark):
    rows = [(1, t, "user", str(t)) for t in range(2500)] + [(2, t, "user", str(t)) for t in range(1200)]
    got = sorted(chat_texts(spark.createDataFrame(rows, SCHEMA).repartition(8)).collect())
    assert [(r.conv_id, r.part, r.n_turns) for r in got] == [(1, 0, 1000), (1, 1, 1000), (1, 2, 500)]
    assert "".join(r.text for r in got) == expected(rows)[1]


def test_empty_table(spark):
    assert chat_texts(spark.createDataFrame([], SCHEMA)).collect() == []
