"""Market shares and backtests against plain loops.  All prices are made up for the tests."""

import datetime as dt
import random

from tidemark.plans.market import backtest, dominance

START = dt.date(2024, 1, 1)


def test_shares_and_carried_days(spark):
    rng = random.Random(1)
    ticks = [(rng.choice("abc"), rng.randrange(20 * 86_400_000) + 1_704_067_200_000, rng.choice([None, float("nan"), 0.0, 5.0, rng.random()])) for _ in range(60)]
    ticks += [("none", 1_704_067_200_000, None)]
    known = {}
    for coin, ts, cap in ticks:
        if cap is not None and cap == cap:
            day = dt.datetime.fromtimestamp(ts / 1000, dt.UTC).date()
            known[coin, day] = max(known.get((coin, day), (0, 0)), (ts, cap))
    last, want = max(day for _, day in known), {}
    for coin in {c for c, _ in known}:
        day, cap = min(d for c, d in known if c == coin), None
        while day <= last:
            cap = known[coin, day][1] if (coin, day) in known else cap
            want[coin, day] = (cap, (coin, day) not in known)
            day += dt.timedelta(1)
    got = dominance(spark.createDataFrame(ticks * 2, "coin_id string, ts long, market_cap double")).collect()
    assert {(r.coin_id, r.day): (r.market_cap, r.carried) for r in got} == want and len(got) == len(want)
    for day in {r.day for r in got}:
        rows = sorted((r for r in got if r.day == day), key=lambda r: (-r.market_cap, r.coin_id))
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        total = sum(r.market_cap for r in rows)
        assert all(r.share is None for r in rows) if total == 0 else abs(sum(r.share for r in rows) - 1) < 1e-12


def by_loop(rows):
    quote, held, value, hold, top, fall, days = None, False, 1.0, 1.0, 1.0, 0.0, 0
    for price, cross in rows:
        g = price / quote if price and quote else 1.0
        quote = price or quote
        hold *= g
        days += held
        value *= g if held else 1.0
        top = max(top, value)
        fall = max(fall, 1 - value / top)
        held = {"up": True, "down": False}.get(cross, held)
    return [len(rows), days, sum(c == "up" for _, c in rows), value, hold, fall]


def test_backtest_equals_a_loop(spark):
    rng = random.Random(2)
    series = {c: [(rng.choice([0.0, 1 + rng.random(), 2.0]), rng.choice([None, None, None, "up", "down"])) for _ in range(rng.randrange(1, 80))] for c in "abcdef"}
    series["zero"] = [(0.0, "up"), (0.0, None)]
    rows = [(c, START + dt.timedelta(n), p, x) for c, s in series.items() for n, (p, x) in enumerate(s)]
    got = backtest(spark.createDataFrame(rows, "coin_id string, day date, price double, ma_cross string")).collect()
    assert len(got) == len(series)
    for r in got:
        assert all(abs(a - b) < 1e-9 for a, b in zip(r[1:], by_loop(series[r.coin_id]), strict=True)), r
