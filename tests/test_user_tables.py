"""Tracked-symbol edits and the legacy migration on small hand-made tables."""

import datetime as dt
import tempfile
from tickmart.plans.store import TableStore
from tickmart.plans.user_tables import init_user_tables

STOCKS = "symbol string, quantity double, avg_cost double, tags string, note string, updated_at timestamp_ntz"
T0 = dt.datetime(2024, 1, 1)


def _stocks(spark, rows):
    return spark.createDataFrame(rows, STOCKS)


def _by_symbol(df):
    return {r.symbol: r for r in df.collect()}


def test_init_user_tables_retires_legacy(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="users-"))
    store.replace("legacy_watchlist", spark.createDataFrame([("AAA", None, None)], "symbol string, tags string, note string"))
    store.replace("legacy_holdings", spark.createDataFrame([("AAA", 2.0, 3.0)], "symbol string, quantity double, avg_cost double"))
    first = _by_symbol(init_user_tables(store, dt.datetime(2024, 7, 1)))
    assert first["AAA"].quantity == 2.0
    second = _by_symbol(init_user_tables(store, dt.datetime(2024, 8, 1)))
    assert second["AAA"].updated_at == dt.datetime(2024, 7, 1)
    assert store.read("legacy_watchlist").count() == 0
