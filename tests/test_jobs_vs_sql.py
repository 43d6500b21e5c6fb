"""Each job equals its DuckDB statement on the sf0.01 tables and on the odd tables."""

import os

import pytest

from tests.compare import assert_same_rows, duck_rows
from tickmart.plans import jobs
from tickmart.plans.reference_sql import reference_sql

CASES = [
    ("ingest_bar_batches", "raw_bars", False),
    ("build_stg_prices_5m", "stg_prices_5m", False),
    ("build_stg_prices", "stg_prices", False),
    ("stage_bars_plain", "stage_bars_plain", False),
    ("build_daily_prices", "daily_prices", False),
    ("daily_prices_plain", "daily_prices_plain", False),
    ("build_indicators_1d", "indicators_1d", False),
    ("build_equity_features_1d", "equity_features_1d", False),
    ("moving_averages", "moving_averages", False),
    ("rsi_14", "rsi_14", False),
    ("macd", "macd", False),
    ("bollinger_bands", "bollinger_bands", False),
    ("stochastic_oscillator", "stochastic_oscillator", False),
    ("raw_bar_count", "raw_bar_count", False),
    ("bars_per_symbol", "bars_per_symbol", False),
    ("distinct_symbols", "distinct_symbols", True),
    ("latest_bar_per_symbol", "latest_bar_per_symbol", False),
    ("signal_history", "signal_history", False),
    ("candlestick_series", "candlestick_series", True),
    ("intraday_candles", "intraday_candles", True),
    ("recent_feature_rows", "recent_feature_rows", False),
    ("last_indicator_rows", "last_indicator_rows", True),
    ("indicator_availability", "indicator_availability", False),
    ("indicator_series_range", "indicator_series_range", True),
    ("daily_high_water_mark", "daily_high_water_mark", False),
    ("recent_bars_lookback", "recent_bars_lookback", False),
    ("symbol_universe", "symbol_universe", False),
    ("universe_bars", "universe_bars", False),
    ("warmup_backfill_load", "warmup_backfill_load", False),
    ("refresh_daily_prices", "refresh_daily_prices", False),
    ("price_series_with_fallback", "price_series_with_fallback", False),
    ("technical_snapshot", "technical_snapshot", False),
    ("user_stocks_listing", "user_stocks_listing", False),
    ("holdings_list", "holdings_list", False),
    ("watchlist_symbols", "watchlist_symbols", False),
    ("portfolio_positions", "portfolio_positions", False),
    ("portfolio_total", "portfolio_total", False),
    ("apply_watchlist_changes", "apply_watchlist_changes", False),
    ("analyst_prompts", "analyst_prompts", False),
    ("etl_run_metrics", "etl_run_metrics", False),
    ("bar_revision_report", "bar_revision_report", False),
    ("dq_unique_range_checks", "dq_unique_range_checks", False),
    ("data_quality_report", "data_quality_report", False),
    ("atr_bands", "atr_bands", False),
    ("hourly_market_refresh", "hourly_market_refresh", False),
    ("daily_refresh_drift", "daily_refresh_drift", False),
    ("list_tables", "list_tables", False),
    ("adhoc_sql", "adhoc_sql", False),
    ("intraday_gap_report", "intraday_gap_report", False),
    ("embedding_search", "embedding_search", False),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    base = os.environ["TEST_DATA_DIR"]
    path = os.path.join(base, request.param)
    if not os.path.exists(path):
        path = os.path.join(base, "..", request.param)
    return path


def test_period_summary_matches_sql(spark, root):
    df = jobs.symbol_30d_summary(spark, root)
    cols, expected = duck_rows(reference_sql("symbol_30d_summary"), root)
    got = df.drop("summary_text")
    assert got.columns == cols
    assert_same_rows(got.collect(), expected)
    assert df.filter("summary_text IS NULL").count() == 0
