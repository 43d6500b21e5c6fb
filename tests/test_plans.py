"""Physical-plan properties the jobs are designed for: pushed filters, pruned columns,
one exchange per shuffle boundary, no pairing joins."""

import datetime as dt
import re

from tickmart.operators.daily import refresh_daily
from tickmart.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_single_window_exchange(spark, sf001):
    plan = _plan(jobs.build_equity_features_1d(spark, sf001))
    by_symbol = re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)
    assert len(by_symbol) == 1
    assert plan.count("FileScan parquet") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # the first-arrival dedupe is combined map-side (partial aggregate before its exchange)
    assert re.search(r"partial_min\(struct\(source_load_ts", plan)


def test_symbol_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.indicator_series_range(spark, sf001))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(symbol,NOVX\)", plan)


def test_refresh_cutoff_is_pushed(spark, sf001):
    plan = _plan(jobs.refresh_daily_prices(spark, sf001))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(datetime,", plan)


def test_refresh_reads_the_bars_once(spark, tmp_path):
    """Recomputed days replace stored ones, also repeated ones; rows without a symbol or date have no key."""
    def day(symbol, date, close):
        return symbol, date and dt.date(2024, 1, date), close, close, close, close, 1, 1, 0.0

    stored = [day("A", 3, 1.0), day("A", 9, 1.0), day("A", 10, 1.0), day("A", 10, 1.5), day(None, 10, 1.0), day("A", None, 1.0)]
    target = spark.createDataFrame(stored, "symbol string, trade_date date, daily_open double, daily_high double, daily_low double, "
                                           "daily_close double, daily_volume bigint, num_bars bigint, daily_return_pct double")
    staged = [(s, dt.datetime(2024, 1, d, 15), *[2.0] * 4, 1) for s, d in (("A", 3), ("A", 10), ("B", 10), (None, 10))]
    spark.createDataFrame(staged, "symbol string, trade_datetime timestamp_ntz, open_price double, high_price double, low_price double, "
                                  "close_price double, volume bigint").write.parquet(str(tmp_path / "staged"))
    found = refresh_daily(target, spark.read.parquet(str(tmp_path / "staged")), dt.date(2024, 1, 10))
    assert _plan(found).count("FileScan parquet") == 1
    want = [*stored[:2], *stored[4:], day("A", 10, 2.0), day("B", 10, 2.0), day(None, 10, 2.0)]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_counts_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.raw_bar_count(spark, sf001))
    schema = re.search(r"ReadSchema: (struct<\S*)", plan).group(1)
    assert "load_batch_id" not in schema and "line_no" not in schema


def test_latest_bar_is_a_partial_aggregate(spark, sf001):
    plan = _plan(jobs.latest_bar_per_symbol(spark, sf001))
    assert "partial_max_by" in plan
    assert "Window" not in plan
