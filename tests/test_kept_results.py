"""What jobs keep in a table store: edits, metrics, check results, warm-up loads; and one run at a time."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickmart.operators import quality
from tickmart.plans import jobs, user_tables
from tickmart.plans.store import TableStore
from tickmart.schema import RAW_PRICES_5M
from tickmart.sources.vendor import land_vendor_downloads


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="kept-")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_edits_survive_a_restart(spark, root, folder):
    first = rows(jobs.apply_watchlist_changes(spark, root, folder))
    assert_same_rows(rows(jobs.apply_watchlist_changes(spark, root, folder)), first)
    user_tables.save_edit(TableStore(spark, folder), "add_or_update", " newsym", quantity=2.0, avg_cost=5.0)
    stored = TableStore(spark, folder).read("user_stocks")
    assert stored.count() == len(first) + 1
    assert rows(stored.where("symbol = 'NEWSYM'").select("quantity", "avg_cost")) == [(2.0, 5.0)]
    user_tables.save_edit(TableStore(spark, folder), "remove", "newsym")
    assert_same_rows(rows(TableStore(spark, folder).read("user_stocks")), first)


def test_metrics_and_checks_are_kept(spark, root, folder, caplog):
    for _ in range(2):
        metrics = rows(jobs.etl_run_metrics(spark, root, folder))
        checks = rows(jobs.data_quality_report(spark, root, folder))
    store = TableStore(spark, folder)
    assert_same_rows(rows(store.read("etl_run_metrics")), metrics)
    assert_same_rows(rows(store.read("data_quality")), checks)
    failed = [c for c in checks if c[-1] == "fail"]
    assert failed and all(f"{c[0]} {c[1]}" in caplog.text for c in failed)


def test_staged_checks_count_what_staging_gives(spark, monkeypatch):
    at = dt.datetime(2024, 1, 2)
    raw = spark.createDataFrame([("A", at, 1.0, 1.0, 1.0, c, 1.0, at, "b") for c in (1.0, None, None)] + [(None, at, 1.0, 1.0, 1.0, 1.0, 1.0, at, "b")], RAW_PRICES_5M)
    got = {r[:2]: r.failures for r in quality.staged_checks(raw).collect()}
    assert got["stg_prices", "close_price"] == got["stg_prices", "symbol"] == 0
    assert got["stg_prices_5m", "close_price"] == 2 and got["stg_prices_5m", "symbol"] == 1 and got["raw_prices_5m", "symbol+datetime"] == 1
    monkeypatch.setattr(quality, "stg_prices", quality.stg_prices_5m)  # a staging step that forgets to drop rows is found
    assert {r[:2]: r.failures for r in quality.staged_checks(raw).collect()}["stg_prices", "close_price"] == 2


def test_time_column_named_date_and_default_universe(spark, root, folder):
    wide = spark.createDataFrame([("d1", dt.datetime(2024, 1, 2), 1.5)], "download_id string, Date timestamp_ntz, aapl__close double")
    got = land_vendor_downloads(wide, ["AAPL"], dt.datetime(2024, 1, 3)).collect()
    assert [(r.symbol, r.datetime, r.close) for r in got] == [("AAPL", dt.datetime(2024, 1, 2), 1.5)]
    spark.read.parquet(f"{root}/user_stocks.parquet").where(F.lit(False)).write.parquet(f"{folder}/user_stocks.parquet")
    assert rows(jobs.symbol_universe(spark, folder)) == [("AAPL", True)]
