"""Rounding and text helpers against exact decimal arithmetic on random doubles."""

import math
import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from tickmart.functions.numeric import round_half_away
from tickmart.functions.text import fixed_text, rounded_text


def _sample(n=4000, seed=11):
    rnd = random.Random(seed)
    vals = []
    for _ in range(n):
        kind = rnd.random()
        if kind < 0.4:  # values on or next to decimal ties
            base = rnd.randint(-10**7, 10**7) / 10**rnd.randint(0, 5) + 5 * 10.0 ** -rnd.randint(1, 6)
            vals.append(math.nextafter(base, rnd.choice([-math.inf, math.inf])) if rnd.random() < 0.5 else base)
        elif kind < 0.7:
            vals.append(rnd.uniform(-1e6, 1e6))
        else:
            vals.append(float(Decimal(rnd.randint(-10**9, 10**9)) / Decimal(10**rnd.randint(0, 6))))
    return vals


def test_round_half_away_matches_exact_decimal(spark):
    vals = _sample()
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for n in (1, 2, 4):
        got = [r[0] for r in df.select(round_half_away("x", n)).collect()]
        for v, g in zip(vals, got):
            want = float(Decimal(v).quantize(Decimal(1).scaleb(-n), rounding=ROUND_HALF_UP))
            assert g == want or (g == 0 and want == 0), (v, n, g, want)


def test_fixed_text_matches_printf(spark):
    vals = _sample(seed=5)
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for n in (1, 2):
        got = [r[0] for r in df.select(fixed_text("x", n)).collect()]
        for v, g in zip(vals, got):
            assert g == f"%.{n}f" % v, (v, n, g)


def test_rounded_text_is_shortest_repr_of_rounded_value(spark):
    vals = _sample(seed=3)
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = df.select(round_half_away("x", 2).alias("r"), rounded_text("x", 2).alias("t")).collect()
    for v, (r, t) in zip(vals, rows):
        want = repr(r) if "e" not in repr(r) else format(Decimal(repr(r)), "f")
        if "." not in want:
            want += ".0"
        assert t == want, (v, r, t)
        assert float(t) == r
    exact = Decimal(0.125).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    assert str(exact) == "0.12"
