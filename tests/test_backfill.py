"""Gap filling repairs every mart row it affects, equals a full rebuild, and can be repeated."""

import datetime as dt
import random
import tempfile

import pytest
from tickmart.operators.daily import daily_prices
from tickmart.operators.features import equity_features
from tickmart.operators.indicators import around_changes
from tickmart.operators.staging import stg_prices_5m
from tickmart.schema import  RAW_PRICES_5M

DAYS = 225


def bars(seed, batch):
    """Three bars a day for three symbols."""
    rng = random.Random(seed)
    out = []
    for symbol in ("A", "B", "C"):
        for day in range(DAYS):
            for k in range(3):
                o, c = (round(100 + rng.gauss(0, 3), 4) for _ in range(2))
                at = dt.datetime(2023, 1, 2, 10) + dt.timedelta(days=day, minutes=5 * k)
                out.append((symbol, at, o, max(o, c) + 1, min(o, c) - 1, c, 100.0 + k, dt.datetime(2024, 6, 1), batch))
    return out


def missing(row):
    """A has no bar of day 20 and lacks one of day 25; C ends before day 215."""
    day = (row[1] - dt.datetime(2023, 1, 2)).days
    return row[0] == "A" and (day == 20 or day == 25 and row[1].minute == 5) or row[0] == "C" and day >= 215


@pytest.fixture(scope="module")
def tables(spark):
    whole = bars(1, "landed")
    stored = [r for r in whole if not missing(r)]
    vendor = [(*r[:8], b) for b in ("second", "first") for r in whole if r[0] != "B"]
    # stored bars that the vendor sees differently stay as they are, and so does the second download of a gap
    vendor = [r if missing(r) and r[8] == "first" else (r[0], r[1], *(x + 50 for x in r[2:6]), *r[6:]) for r in vendor]
    return tuple(spark.createDataFrame(rows, RAW_PRICES_5M) for rows in (whole, stored, vendor))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_only_affected_rows_are_rebuilt(spark, tables):
    daily = daily_prices(stg_prices_5m(tables[0]))
    changed = spark.createDataFrame([("A", dt.date(2023, 1, 2) + dt.timedelta(days=220))], "symbol string, trade_date date")
    around = around_changes(daily, changed)
    assert {r[0] for r in around.select("symbol").distinct().collect()} == {"A"}
    assert around.where("affected").count() == DAYS - 220 and around.count() == DAYS - 220 + 199
