"""Tracked-symbol table jobs over a ``TableStore``: create, migrate legacy lists, retire.

``init_user_tables`` creates ``user_stocks`` with its fixed schema when absent and merges
the legacy watchlist and holdings lists into it; the legacy tables are then retired by
committing them empty, so a second run changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from tickmart.operators.portfolio import apply_changes, apply_edit, migrate_legacy
from tickmart.plans.store import TableStore
from tickmart.schema import USER_STOCKS

USER_STOCKS_TABLE = "user_stocks"
LEGACY_WATCHLIST = "legacy_watchlist"
LEGACY_HOLDINGS = "legacy_holdings"


def init_user_tables(store: TableStore, migrated_at: dt.datetime | None = None,
                     keep_unmatched: bool = False) -> DataFrame:
    store.create_if_absent(USER_STOCKS_TABLE, USER_STOCKS)
    stocks = store.read(USER_STOCKS_TABLE, USER_STOCKS)
    wl, hl = store.read(LEGACY_WATCHLIST), store.read(LEGACY_HOLDINGS)
    if wl is None and hl is None:
        return stocks
    spark = store.spark
    wl = wl if wl is not None else spark.createDataFrame([], "symbol string, tags string, note string")
    hl = hl if hl is not None else spark.createDataFrame([], "symbol string, quantity double, avg_cost double")
    if wl.isEmpty() and hl.isEmpty():
        return stocks
    when = migrated_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    store.replace(USER_STOCKS_TABLE, migrate_legacy(stocks, wl, hl, when, keep_unmatched))
    store.replace(LEGACY_WATCHLIST, wl.limit(0))
    store.replace(LEGACY_HOLDINGS, hl.limit(0))
    return store.read(USER_STOCKS_TABLE, USER_STOCKS)


def save_changes(store: TableStore, changes: DataFrame) -> DataFrame:
    """Apply an edit log to the stored ``user_stocks``; replaying the same edits gives the same table."""
    store.create_if_absent(USER_STOCKS_TABLE, USER_STOCKS)
    store.replace(USER_STOCKS_TABLE, apply_changes(store.read(USER_STOCKS_TABLE, USER_STOCKS), changes))
    return store.read(USER_STOCKS_TABLE, USER_STOCKS)


def save_edit(store: TableStore, action: str, symbol: str, **fields: object) -> DataFrame:
    """Apply one form edit to the stored ``user_stocks``; ``fields`` as in ``apply_edit``."""
    store.create_if_absent(USER_STOCKS_TABLE, USER_STOCKS)
    store.replace(USER_STOCKS_TABLE, apply_edit(store.read(USER_STOCKS_TABLE, USER_STOCKS), action, symbol, **fields))
    return store.read(USER_STOCKS_TABLE, USER_STOCKS)
