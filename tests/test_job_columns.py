"""Every named job runs on the odd tables (NULLs, repeats, NaN) and returns its columns."""

import os

import pytest

from tickmart.plans import jobs

RAW = "symbol datetime open high low close volume source_load_ts load_batch_id".split()
DAILY = "symbol trade_date daily_open daily_high daily_low daily_close daily_volume num_bars daily_return_pct".split()
IND = ("ema_20 ema_50 ema_200 rsi_14 macd_line signal_line macd_histogram bb_middle bb_upper bb_lower "
       "bb_position stoch_k stoch_d").split()
STOCKS = "symbol quantity avg_cost tags note updated_at".split()

COLUMNS = {
    "hourly_market_refresh": DAILY + IND + ["context_string"],
    "daily_refresh_drift": "symbol trade_date kind full_num_bars incr_num_bars full_daily_close incr_daily_close".split(),
    "land_vendor_downloads": RAW,
    "export_raw_subset": RAW,
    "list_tables": ["table_name", "is_built"],
    "describe_table": ["ordinal", "column_name", "column_type"],
    "preview_rows": RAW + ["line_no"],
    "migrate_legacy_user_tables": STOCKS,
    "symbol_30d_summary": ("symbol first_date last_date trading_days period_open period_close period_return_pct "
                           "period_high period_low total_volume avg_rsi_14 last_rsi_14 last_bb_position "
                           "summary_text").split(),
    "supertrend": "symbol trade_date final_upper final_lower direction supertrend".split(),
    "next_day_return_model": "symbol trade_date label probability prediction".split(),
}


@pytest.fixture(scope="module")
def odd_root():
    base = os.environ["TEST_DATA_DIR"]
    path = os.path.join(base, "odd")
    return path if os.path.exists(path) else os.path.join(base, "..", "odd")


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_columns_on_odd_tables(spark, odd_root, name):
    df = getattr(jobs, name)(spark, odd_root)
    assert df.columns == COLUMNS[name]
    df.collect()


def test_describe_unknown_table_is_empty(spark, odd_root):
    assert jobs.describe_table(spark, odd_root, "no_such_table").count() == 0


def test_describe_keeps_stored_names(spark, odd_root):
    rows = jobs.describe_table(spark, odd_root, "vendor_wide").collect()
    names = [r.column_name for r in rows]
    assert rows[0].ordinal == 1 and "zedc_usd__close" in names
    assert dict((r.column_name, r.column_type) for r in rows)["datetime"] == "timestamp"


def test_preview_is_bounded_sample_of_table(spark, odd_root):
    prev = jobs.preview_rows(spark, odd_root, n=5).collect()
    assert len(prev) == 5
    full = set(map(tuple, jobs.landed(spark, odd_root).collect()))
    assert all(tuple(r) in full for r in prev)


def test_model_probabilities_are_bounded(spark, odd_root):
    df = jobs.next_day_return_model(spark, odd_root)
    assert df.filter("probability < 0 OR probability > 1").count() == 0
    assert df.filter("prediction != CAST(probability >= 0.5 AS INT)").count() == 0
