"""Hand-made series with values worked out by hand, and brute-force checks of the
recursive and per-row rules."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickmart.functions.numeric import round_half_away, round_half_even_scaled, to_bigint_half_even
from tickmart.functions.text import fixed_text, rounded_text
from tickmart.operators.analysis import technical_snapshot
from tickmart.operators.daily import daily_prices
from tickmart.operators.features import equity_features
from tickmart.operators.trend import supertrend

DAILY_SCHEMA = (
    "symbol string, trade_date date, daily_open double, daily_high double, daily_low double, "
    "daily_close double, daily_volume bigint, num_bars bigint, daily_return_pct double"
)


def _daily(spark, rows):
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def _day(i):
    return dt.date(2024, 1, 1) + dt.timedelta(days=i)


def test_rounding_and_text_rules(spark):
    vals = [1.005, 2.675, 0.125, -0.004, 504.75424999999996, 100.0, 12345678.91, None, 2.5, 1.5]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = df.select(
        round_half_away("x", 2).alias("r2"), round_half_away("x", 4).alias("r4"),
        rounded_text("x", 2).alias("t2"), fixed_text("x", 2).alias("f2"),
        round_half_even_scaled("x", 2).alias("p2"), to_bigint_half_even("x").alias("b"),
    ).collect()
    got = {v: r for v, r in zip(vals, rows)}
    assert got[1.005].r2 == 1.0 and got[1.005].f2 == "1.00"
    assert got[2.675].f2 == "2.67" and got[2.675].p2 == 2.68
    assert got[0.125].r2 == 0.13 and got[0.125].f2 == "0.12" and got[0.125].p2 == 0.12
    assert got[-0.004].t2 == "-0.0" and math.copysign(1, got[-0.004].r2) < 0
    assert got[504.75424999999996].r4 == 504.7542
    assert got[100.0].t2 == "100.0" and got[12345678.91].t2 == "12345678.91"
    assert got[None].t2 is None and got[None].f2 == "nan"
    assert got[2.5].b == 2 and got[1.5].b == 2
    for v in vals:
        if v is not None:
            assert got[v].f2 == "%.2f" % v


def test_single_bar_and_flat_series(spark):
    one = _daily(spark, [("A", _day(0), 10.0, 11.0, 9.0, 10.5, 100, 1, 5.0)])
    r = equity_features(one).collect()[0]
    assert r.ema_20 == r.ema_200 == 10.5 and r.macd_line == 0.0
    assert r.bb_upper is None and r.bb_position is None and r.context_string is None
    assert r.rsi_14 == 100.0
    flat = _daily(spark, [("F", _day(i), 5.0, 5.0, 5.0, 5.0, 1, 1, 0.0) for i in range(5)])
    rows = equity_features(flat).orderBy("trade_date").collect()
    assert all(x.rsi_14 == 100.0 for x in rows)
    assert all(x.stoch_k is None for x in rows)
    assert all(x.bb_position is None for x in rows)


def test_all_losses_and_null_returns(spark):
    rows = [("L", _day(i), 10.0, 10.0, 9.0, 9.0, 1, 1, -10.0) for i in range(3)]
    rows.append(("L", _day(3), None, 10.0, 9.0, 9.0, 1, 1, None))
    out = equity_features(_daily(spark, rows)).orderBy("trade_date").collect()
    assert [x.rsi_14 for x in out[:3]] == [0.0, 0.0, 0.0]
    assert out[3].rsi_14 == 0.0 and out[3].daily_return_pct is None


def test_first_and_last_non_null_of_day(spark):
    stg = spark.createDataFrame(
        [
            ("S", dt.datetime(2024, 1, 2, 10, 0), None, 2.0, 1.0, 1.5, 10),
            ("S", dt.datetime(2024, 1, 2, 10, 5), 1.2, 2.5, 1.1, None, None),
        ],
        "symbol string, trade_datetime timestamp_ntz, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint",
    )
    r = daily_prices(stg).collect()[0]
    assert r.daily_open == 1.2 and r.daily_close == 1.5 and r.num_bars == 2 and r.daily_volume == 10


def test_signal_boundaries(spark):
    base = [("Z", _day(0), 1.0, 1.0, 1.0, 1.0, 1, 1, 0.0)]
    feats = equity_features(_daily(spark, base))
    cases = [
        (70.0, None, 0.0, 1.0), (70.01, "overbought", 1.0, 1.01), (30.0, None, -1.0, -1.01),
        (29.99, "oversold", None, None),
    ]
    for rsi, expect, hist, bb in cases:
        f = feats.withColumn("rsi_14", F.lit(rsi)).withColumn("macd_histogram", F.lit(hist).cast("double")).withColumn(
            "bb_position", F.lit(bb).cast("double")
        )
        s = technical_snapshot(f).collect()[0]
        assert s.rsi_signal == expect
        assert s.macd_signal == (None if hist is None else ("bullish" if hist > 0 else "bearish"))
        if bb == 1.01:
            assert s.bb_signal == "above_upper"
        elif bb == -1.01:
            assert s.bb_signal == "below_lower"
        else:
            assert s.bb_signal is None
    none = feats.withColumn("rsi_14", F.lit(50.0)).withColumn("macd_histogram", F.lit(None).cast("double"))
    assert technical_snapshot(none).collect()[0].signals == ["none"]


def _supertrend_by_hand(pdf):
    pdf = pdf.sort_values("trade_date").reset_index(drop=True)
    prev = pdf["daily_close"].shift(1)
    tr = pd.concat([pdf.daily_high - pdf.daily_low, (pdf.daily_high - prev).abs(), (pdf.daily_low - prev).abs()], axis=1).max(axis=1)
    atr = tr.rolling(10, min_periods=1).mean()
    hl2 = (pdf.daily_high + pdf.daily_low) / 2
    bu, bl = hl2 + 3 * atr, hl2 - 3 * atr
    out, fu, fl, d = [], None, None, "down"
    for i in range(len(pdf)):
        if i == 0:
            fu, fl = bu[i], bl[i]
        else:
            c1 = pdf.daily_close[i - 1]
            fu = bu[i] if (bu[i] < fu or c1 > fu) else fu
            fl = bl[i] if (bl[i] > fl or c1 < fl) else fl
            c = pdf.daily_close[i]
            d = "up" if (d == "down" and c > fu) else ("down" if (d == "up" and c < fl) else d)
        out.append((fu, fl, d, fl if d == "up" else fu))
    return out


def test_supertrend_matches_direct_recursion(spark):
    import random

    rnd = random.Random(7)
    rows, price = [], 100.0
    for i in range(60):
        price *= 1 + rnd.uniform(-0.04, 0.04)
        hi, lo = price * (1 + rnd.uniform(0, 0.02)), price * (1 - rnd.uniform(0, 0.02))
        rows.append(("T", _day(i), price, hi, lo, price * (1 + rnd.uniform(-0.01, 0.01)), 1, 1, 0.0))
    rows.append(("T", _day(70), None, None, 1.0, 1.0, 1, 1, None))  # skipped: high is NULL
    df = _daily(spark, rows)
    got = supertrend(df).orderBy("trade_date").collect()
    pdf = pd.DataFrame([r for r in rows if r[3] is not None], columns=df.columns)
    want = _supertrend_by_hand(pdf)
    assert len(got) == len(want) == 60
    for g, (fu, fl, d, st) in zip(got, want):
        assert g.direction == d
        assert g.final_upper == pytest.approx(fu, rel=1e-9) and g.final_lower == pytest.approx(fl, rel=1e-9)
        assert g.supertrend == pytest.approx(st, rel=1e-9)


def test_absurd_closes_leave_other_symbols_alone(spark):
    good = [("A", _day(i), 10.0, 11.0, 9.0, 10.0 + i % 7, 100, 5, 0.5) for i in range(40)]
    bad = [("B", _day(i), 10.0, 11.0, 9.0, close, 100, 5, 0.5) for i, close in enumerate([10.0, 1e11, 1e15, 1e30, 12.0])]
    alone = equity_features(_daily(spark, good)).orderBy("trade_date").collect()
    together = equity_features(_daily(spark, good + bad))
    assert together.where("symbol = 'A'").orderBy("trade_date").collect() == alone
    assert together.where("symbol = 'B'").count() == 5


def test_text_of_numbers_beyond_decimal_range(spark):
    df = spark.createDataFrame([(1e40,), (-2.5e38,)], "x double")
    got = [r[0] for r in df.select(fixed_text("x", 2)).collect()]
    assert [float(t) for t in got] == [1e40, -2.5e38] and all(t.endswith(".00") and "E" not in t for t in got)
