"""Trends, backtest, similar setups and portfolio history against plain Python versions."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickmart.operators import neighbours
from tickmart.operators.analysis import signal_history
from tickmart.operators.features import equity_features
from tickmart.operators.history import portfolio_value_history
from tickmart.operators.timeframes import multi_timeframe_trend
from tickmart.plans import jobs

DAILY = ("symbol string, trade_date date, daily_open double, daily_high double, daily_low double, "
         "daily_close double, daily_volume bigint, num_bars bigint, daily_return_pct double")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    base = os.environ["TEST_DATA_DIR"]
    path = os.path.join(base, request.param)
    return path if os.path.exists(path) else os.path.join(base, "..", request.param)


def by_symbol(rows):
    out = defaultdict(list)
    for r in rows:
        out[r.symbol].append(r)
    return out


def test_means_of_very_large_closes(spark):
    rng = random.Random(3)
    closes = [round(1e11 + rng.uniform(-1e9, 1e9), 4) for _ in range(250)]
    rows = [("BIG", dt.date(2023, 1, 1) + dt.timedelta(days=i), c, c + 1, c - 1, c, 10, 5, 0.0) for i, c in enumerate(closes)]
    for i, r in enumerate(equity_features(spark.createDataFrame(rows, DAILY)).orderBy("trade_date").collect()):
        def mean(n):
            frame = closes[max(0, i + 1 - n):i + 1]
            return math.fsum(frame) / len(frame)

        assert (r.ema_20, r.ema_50, r.ema_200) == pytest.approx((mean(20), mean(50), mean(200)), rel=1e-12)
        assert r.macd_line == pytest.approx(mean(12) - mean(26), abs=1e-3)
        if i:
            frame = closes[max(0, i - 19):i + 1]
            sd = math.sqrt(math.fsum((c - mean(20)) ** 2 for c in frame) / (len(frame) - 1))
            assert r.bb_upper == pytest.approx(mean(20) + 2 * sd, rel=1e-11)


def test_histogram_of_a_flat_series_is_bearish(spark):
    rows = [("FLAT", dt.date(2023, 1, 1) + dt.timedelta(days=i), 0.1, 0.1, 0.1, 0.1, 10, 5, 0.0) for i in range(40)]
    features = equity_features(spark.createDataFrame(rows, DAILY))
    assert {r.macd_signal for r in signal_history(features).collect()} == {"bearish"}


def expected_trends(bars):
    out = []
    for symbol, rows in by_symbol(bars).items():
        rows.sort(key=lambda r: r.trade_datetime)
        for day in sorted({r.trade_datetime.date() for r in rows}):
            known = [r for r in rows if r.trade_datetime.date() <= day]
            trends = []
            for period in (lambda t: (t.date(), t.hour), lambda t: t.date(), lambda t: t.date() - dt.timedelta(days=t.weekday()), lambda t: (t.year, t.month)):
                closes = list({period(r.trade_datetime): r.close_price for r in known}.values())[-20:]
                mean = math.fsum(closes) / len(closes)
                flat = abs(closes[-1] - mean) < 1e-9 * max(abs(closes[-1]), abs(mean)) or closes[-1] == mean
                trends.append("flat" if flat else "up" if closes[-1] > mean else "down")
            out.append((symbol, day, *trends, trends[0] if len(set(trends)) == 1 and trends[0] != "flat" else "mixed"))
    return out


def test_trends_use_only_what_was_known(spark):
    rng = random.Random(5)
    start = dt.datetime(2023, 11, 27, 9)
    rows = [(s, start + dt.timedelta(days=rng.randrange(200), minutes=5 * rng.randrange(90)), rng.choice([None, *[round(50 + rng.gauss(0, 5), 4)] * 9])) for s in ("A", "a", "B") for _ in range(500)]
    rows += [("FLAT", start + dt.timedelta(days=i), 0.1) for i in range(70)]
    stg = spark.createDataFrame(rows, "symbol string, trade_datetime timestamp_ntz, close_price double").dropDuplicates(["symbol", "trade_datetime"]).cache()
    got = multi_timeframe_trend(stg)
    bars = stg.where("close_price is not null").collect()
    assert_same_rows(got.collect(), expected_trends(bars))
    until = dt.date(2024, 2, 14)
    earlier = multi_timeframe_trend(stg.where(F.to_date("trade_datetime") <= F.lit(until)))
    assert sorted(earlier.collect()) == sorted(got.where(F.col("trade_date") <= F.lit(until)).collect())


def test_backtest_looks_ahead_row_by_row(spark, root):
    features = jobs.feature_rows(spark, root).select("symbol", "trade_date", "daily_close")
    signals = {(r.symbol, r.trade_date): r for r in jobs.signal_history(spark, root).collect()}
    returns = defaultdict(list)
    for rows in by_symbol(features.collect()).values():
        rows.sort(key=lambda r: r.trade_date)
        for i, h in ((i, h) for i in range(len(rows)) for h in (1, 5, 20) if i + h < len(rows)):
            now, then = rows[i].daily_close, rows[i + h].daily_close
            if now and then is not None:
                s = signals[rows[i].symbol, rows[i].trade_date]
                for name in {"any", s.rsi_signal, s.bb_signal, s.macd_signal} - {None}:
                    returns[name, h].append((then - now) / now * 100)
    names = ["overbought", "oversold", "above_upper", "below_lower", "bullish", "bearish", "any"]
    want = [(n, h, len(r), math.fsum(r) / len(r) if r else None, sum(x > 0 for x in r) / len(r) if r else None)
            for n in names for h in (1, 5, 20) for r in [returns[n, h]]]
    assert_same_rows(jobs.signal_backtest(spark, root).collect(), want)


def nearest(points, k):
    out = []
    complete = [p for p in points if None not in (p.x, p.y, p.z, p.w)]
    for q in (p for p in complete if not p.has_next):
        ranked = sorted(((round(math.dist((p.x, p.y, p.z, p.w), (q.x, q.y, q.z, q.w)) / 1e-9), -p.trade_date.toordinal(), p.symbol.encode(), p)
                         for p in complete if p.has_next), key=lambda t: t[:3])[:k]
        out += [(q.symbol, q.trade_date, i, p.symbol, p.trade_date, d * 1e-9, p.next_return_pct) for i, (d, _, _, p) in enumerate(ranked, 1)]
    return out


def close_enough(got, want):
    assert [tuple(r)[:5] for r in got] == [w[:5] for w in want]
    assert all(abs(g.distance - w[5]) < 2e-9 and g.next_return_pct == w[6] for g, w in zip(got, want))


def test_similar_setups_equal_comparing_all(spark, root):
    points = neighbours.market_points(jobs.feature_rows(spark, root)).collect()
    close_enough(sorted(jobs.similar_market_setups(spark, root).collect()), sorted(nearest(points, 10)))


def test_similar_setups_with_ties_and_a_hot_point(spark):
    rng = random.Random(9)
    day = dt.date(2024, 1, 1)
    rows = [(f"S{i % 40:02}", day + dt.timedelta(days=i // 40), *((1.0, 0.5, 1.0, 1.0) if rng.random() < 0.4 else
             (rng.randrange(5) / 4, rng.choice([-9.0, 0.25, 40.0, None]), rng.random(), rng.randrange(3) / 2)), i < 1960, float(i)) for i in range(2000)]
    points = spark.createDataFrame(rows, "symbol string, trade_date date, x double, y double, z double, w double, has_next boolean, next_return_pct double")
    close_enough(sorted(neighbours.similar_setups(points, 7).collect()), sorted(nearest(points.collect(), 7)))
    assert neighbours.similar_setups(points.limit(0)).count() == 0


def number(x):
    return None if x is None or math.isnan(x) else x


def replayed(stocks, edits, daily):
    """The history as the tracked table would show it, edit by edit and day by day."""
    table = {r.symbol: (number(r.quantity), number(r.avg_cost)) for r in stocks}
    edits = sorted({e.change_id: e for e in edits}.values(), key=lambda e: (e.changed_at, e.change_id))
    closes = defaultdict(list)
    for r in daily:
        closes[r.trade_date].append(r)
    prices, out = {}, []
    for day in sorted(closes):
        while edits and edits[0].changed_at.date() <= day:
            e = edits.pop(0)
            key, quantity, cost = e.symbol.strip().upper(), number(e.quantity) or 0.0, number(e.avg_cost)
            if e.action.startswith("remove"):
                table.pop(key, None)
            elif e.action == "add_to_watchlist":
                table[key] = (0.0, None)
            else:
                table[key] = (quantity, cost if e.action == "update_holding" else cost or None)
        prices.update({r.symbol: r.daily_close for r in closes[day] if r.daily_close is not None})
        held = [(q, c, prices.get(s)) for s, (q, c) in table.items() if q and q > 0]
        priced = [h for h in held if h[2] is not None]
        costed = [h for h in priced if h[1] is not None]
        out.append((day, len(held), len(priced), math.fsum(q * p for q, _, p in priced), math.fsum(q * c for q, c, _ in costed),
                    math.fsum(q * (p - c) for q, c, p in costed)))
    return out


def test_portfolio_history_equals_a_replay(spark, root):
    stocks, edits = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("user_stocks", "stock_changes"))
    want = replayed(stocks.collect(), edits.collect(), jobs.build_daily_prices(spark, root).collect())
    assert_same_rows(jobs.portfolio_value_history(spark, root).collect(), want)


def test_nothing_is_left_of_what_was_sold(spark):
    at = dt.datetime(2024, 1, 2, 12)
    stocks = spark.createDataFrame([("A", 0.1, 0.3, None, None, None)], "symbol string, quantity double, avg_cost double, tags string, note string, updated_at timestamp_ntz")
    edits = spark.createDataFrame([(1, at, "remove", "a", None, None, None, None), (2, at + dt.timedelta(days=3), "update_holding", " a", 2.0, 0.0, "", "")],
                                  "change_id long, changed_at timestamp_ntz, action string, symbol string, quantity double, avg_cost double, tags string, note string")
    closes = spark.createDataFrame([("A", dt.date(2024, 1, d), 0.7 + d / 7) for d in (1, 2, 4, 6)], "symbol string, trade_date date, daily_close double")
    got = portfolio_value_history(stocks, edits, closes).orderBy("trade_date").collect()
    assert [tuple(r)[1:3] for r in got] == [(1, 1), (0, 0), (0, 0), (1, 1)]
    assert [r.market_value for r in got[1:3]] == [0.0, 0.0] and got[3].unrealized_pnl == got[3].market_value > 0 and got[3].cost_basis == 0
