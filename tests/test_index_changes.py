"""Turnover and attribution between reports.  All reports and prices are made up for the tests."""

import datetime as dt
import random

from tidemark.operators.asof import as_of
from tidemark.plans.index_changes import attribution, compositions, turnover

D = dt.date


def test_as_of_equals_a_search_through_the_history(spark):
    rng = random.Random(4)
    day = lambda: dt.datetime(2021, 1, 1) + dt.timedelta(days=rng.randrange(500))
    values = [(rng.choice("abc"), day(), rng.choice([None, 1.0, 2.0, rng.random()])) for _ in range(120)]
    values = list({(k, t): (k, t, v) for k, t, v in values}.values())
    asked = [(rng.choice("abcd"), day().date()) for _ in range(200)]
    got = as_of(spark.createDataFrame(asked, "k string, day date"), spark.createDataFrame(values, "k string, day timestamp_ntz, v double"), "k", "day", "v")

    def latest(key, until):
        seen = [(t, v) for k, t, v in values if k == key and v is not None and t.date() <= until]
        return max(seen)[1] if seen else None

    assert sorted(map(tuple, got.collect()), key=repr) == sorted(((k, d, latest(k, d)) for k, d in set(asked)), key=repr)


ROWS = [
    ("X", D(2024, 1, 1), "A ", 60.0), ("X", D(2024, 1, 1), "B", 40.0), ("X", D(2024, 1, 1), "B", 35.0),
    ("X", D(2024, 3, 1), "A", 50.0), ("X", D(2024, 3, 1), " C", None), ("X", D(2024, 3, 1), "D", 50.0),
    ("X", D(2024, 3, 2), "A", 50.0), ("X", D(2024, 3, 2), "C", None), ("X", D(2024, 3, 2), "D", 50.0),
    ("Y", D(2024, 1, 1), "A", 100.0), ("X", None, "Z", 1.0),
]


def holdings(spark, times):
    return compositions(spark.createDataFrame(ROWS * times, "index_code string, Data date, Codigo string, Part double"))


def test_turnover_and_reports_landed_twice(spark):
    want = [("X", D(2024, 3, 1), D(2024, 1, 1), 3, 2, 1, 50.0), ("X", D(2024, 3, 2), D(2024, 3, 1), 3, 0, 0, 0.0)]
    for times in (1, 2):
        assert sorted(map(tuple, turnover(holdings(spark, times)).collect())) == want


def test_attribution(spark):
    closes = [("A", D(2023, 12, 28), 10.0), ("A", D(2024, 2, 5), 15.0), ("A", D(2024, 3, 2), 12.0), ("D", D(2024, 3, 1), 0.0), ("D", D(2024, 3, 2), 5.0)]
    got = attribution(holdings(spark, 2), spark.createDataFrame(closes, "code string, day date, close double")).collect()
    rows = {(r.to_date, r.code): (r.weight, r.price_from, r.price_to, r.ret, r.contribution) for r in got}
    assert len(rows) == len(got) == 5
    assert rows[D(2024, 3, 1), "A"] == (60.0, 10.0, 15.0, 0.5, 0.3)
    assert rows[D(2024, 3, 1), "B"] == (40.0, None, None, None, None)
    assert rows[D(2024, 3, 2), "C"] == (None, None, None, None, None)
    assert rows[D(2024, 3, 2), "D"] == (50.0, 0.0, 5.0, None, None)
    assert abs(rows[D(2024, 3, 2), "A"][4] + 0.1) < 1e-12
