"""Vector search against all pairs in numpy, and indicators of series that are cut into parts."""

import datetime as dt
import random

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tickmart.operators.indicators import in_parts, indicators, indicators_in_parts
from tickmart.operators.vectors import SAMPLE, best_of_product, similar_vectors

DAILY = ("symbol string, trade_date date, daily_open double, daily_high double, daily_low double, "
         "daily_close double, daily_volume bigint, num_bars bigint, daily_return_pct double")
VECTORS = "vec_id bigint, embedding array<double>, label int"


def all_pairs(rows, k):
    units = {i: np.array(v) / np.abs(v).max() for i, v in rows}
    units = {i: u / np.linalg.norm(u) for i, u in units.items()}
    out = []
    for i, u in units.items():
        others = [(round(float(u @ w) / 1e-9), -j, float(u @ w)) for j, w in units.items() if j != i and len(w) == len(u)]
        out += [(i, rank, -j, s) for rank, (_, j, s) in enumerate(sorted(others, reverse=True)[:k], 1)]
    return out


@pytest.mark.parametrize("block", [7, 40, 1000])
def test_search_equals_all_pairs(spark, block):
    rng = np.random.default_rng(5)
    good = [(i, rng.normal(size=3 + i % 2).tolist()) for i in range(60)]
    good += [(100 + i, [1.0, 2.0, 3.0]) for i in range(15)]  # copies: ties go to the smaller id
    good += [(200, [2e300, 4e300, 6e300]), (201, [-1e-300, 0.0, 1e-300]), (300, [1.0] * 9)]
    odd = [(400, None), (401, []), (402, [0.0, 0.0, 0.0]), (403, [1.0, None, 2.0]), (404, [1.0, float("nan"), 2.0]), (405, [float("inf"), 1.0, 2.0])]
    found = similar_vectors(spark.createDataFrame([(i, v, 0) for i, v in good + odd], VECTORS), k=4, block=block)
    assert_same_rows(found.collect(), all_pairs(good, 4))


@pytest.mark.parametrize("copies", [1, 3 * SAMPLE])
def test_best_matches_among_many(copies):
    """The best of a large block, also where most are copies of one vector and where an id comes twice."""
    rng = np.random.default_rng(6)
    units = rng.normal(size=(3 * SAMPLE + 100, 8))
    units[:copies] = units[0]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    ids = rng.permutation(len(units))
    ids[-50:] = ids[:50]
    found = best_of_product(ids[:200], units[:200], ids, units, k=5)
    want = []
    for i, u in zip(ids[:200], units[:200]):
        others = np.flatnonzero(ids != i)
        near = np.rint(units[others] @ u / 1e-9)
        want += [(int(i), int(ids[j])) for j in others[np.lexsort((ids[others], -near))[:5]]]
    assert sorted((int(i), int(j)) for part in found for i, j in zip(*part[:2])) == sorted(want)


def test_search_in_an_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def test_parts_give_the_indicators_of_whole_series(spark):
    rng = random.Random(8)
    rows = []
    for symbol, days in (("LONG", 900), ("EDGE", 400), ("ONE", 1)):
        day = dt.date(2020, 1, 1)
        for _ in range(days):
            day += dt.timedelta(days=rng.choice([1, 1, 1, 3, 40 if symbol == "EDGE" else 1]))
            close = None if rng.random() < 0.05 else round(rng.uniform(5, 50), 4)
            rows.append((symbol, day, close, 51.0, 4.0, close, 10, 5, round(rng.uniform(-3, 3), 4)))
    daily = spark.createDataFrame(rows, DAILY)
    assert_same_rows(indicators_in_parts(daily, rows=200).collect(), [tuple(r) for r in indicators(daily).collect()])
    assert max(r["count"] for r in in_parts(daily, 200).groupBy("symbol", "_part").count().collect()) <= 399
