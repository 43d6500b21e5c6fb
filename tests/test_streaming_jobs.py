"""Streaming jobs on small hand-made loads landed as files."""

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from tickmart.plans.store import TableStore
from tickmart.operators.analysis import signal_history
from tickmart.operators.indicators import indicator_table
from tickmart.streaming import bars, marts, rollup, watchlist
from tickmart.streaming.common import run_to_end

T = dt.datetime


def _load(batch, ts, rows):
    cols = list(zip(*rows))
    return pa.table(
        {
            "symbol": pa.array(cols[0], pa.string()),
            "datetime": pa.array(cols[1], pa.timestamp("us")),
            "open": pa.array(cols[2], pa.float64()),
            "high": pa.array(cols[2], pa.float64()),
            "low": pa.array(cols[2], pa.float64()),
            "close": pa.array(cols[3], pa.float64()),
            "volume": pa.array(cols[4], pa.float64()),
            "source_load_ts": pa.array([ts] * len(rows), pa.timestamp("us")),
            "load_batch_id": pa.array([batch] * len(rows), pa.string()),
            "line_no": pa.array(list(range(len(rows))), pa.int64()),
        }
    )


def _land(folder, i, table):
    path = os.path.join(folder, f"load-{i:04d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def test_bar_ingest_first_arrival_and_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-bars-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    nan = float("nan")
    # made-up loads: an unfinished bar later revised, an all-missing row, a repeated key in one load
    _land(landing, 0, _load("b1", T(2024, 1, 2), [("AAA", T(2024, 1, 2, 14, 30), 10.0, 10.5, 100.0),
                                                  ("AAA", T(2024, 1, 2, 14, 35), nan, None, None)]))
    store_root, ckpt = os.path.join(work, "store"), os.path.join(work, "ckpt")
    run_to_end(bars.latest_prices(spark, landing, store_root, ckpt))
    _land(landing, 1, _load("b2", T(2024, 1, 3), [("AAA", T(2024, 1, 2, 14, 30), 10.0, 10.9, 150.0),
                                                  ("AAA", T(2024, 1, 2, 14, 35), 11.0, 11.1, 5.0),
                                                  ("AAA", T(2024, 1, 2, 14, 35), 11.0, 11.2, 6.0)]))
    run_to_end(bars.latest_prices(spark, landing, store_root, ckpt))
    run_to_end(bars.latest_prices(spark, landing, store_root, ckpt))  # nothing new: no change
    store = TableStore(spark, store_root)
    raw = {(r.datetime, r.load_batch_id): r for r in store.read(bars.RAW).collect()}
    assert set(raw) == {(T(2024, 1, 2, 14, 30), "b1"), (T(2024, 1, 2, 14, 35), "b2")}
    assert raw[(T(2024, 1, 2, 14, 30), "b1")].close == 10.5  # the revised copy never replaces it
    assert raw[(T(2024, 1, 2, 14, 35), "b2")].close == 11.1  # lowest line_no within the load
    latest = bars.latest_table(store).collect()
    assert [(r.symbol, r.datetime, r.close) for r in latest] == [("AAA", T(2024, 1, 2, 14, 35), 11.1)]


def test_rollup_resumes_after_a_report(spark):
    work = tempfile.mkdtemp(prefix="stream-rollup-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    store_root, ckpt = os.path.join(work, "store"), os.path.join(work, "ckpt")

    def closes():
        run_to_end(rollup.daily_rollup(spark, landing, store_root, ckpt))
        days = rollup.finish(TableStore(spark, store_root)).collect()
        return sorted((r.symbol, r.trade_date.day, r.daily_close) for r in days)

    # made-up loads: the second adds a bar to a day already reported, the third closes that day
    _land(landing, 0, _load("b1", T(2024, 1, 2, 15), [("AAA", T(2024, 1, 2, 14, 30), 10.0, 10.5, 100.0)]))
    assert closes() == [("AAA", 2, 10.5)]
    _land(landing, 1, _load("b2", T(2024, 1, 3), [("AAA", T(2024, 1, 2, 14, 35), 10.0, 10.9, 150.0)]))
    _land(landing, 2, _load("b3", T(2024, 1, 10), [("AAA", T(2024, 1, 9, 14, 30), 12.0, 12.5, 5.0)]))
    assert closes() == [("AAA", 2, 10.9), ("AAA", 9, 12.5)]


def test_watchlist_edits_out_of_order(spark):
    work = tempfile.mkdtemp(prefix="stream-edits-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)

    def edits(rows):
        cols = list(zip(*rows))
        return pa.table({
            "change_id": pa.array(cols[0], pa.int64()), "changed_at": pa.array(cols[1], pa.timestamp("us")),
            "action": pa.array(cols[2], pa.string()), "symbol": pa.array(cols[3], pa.string()),
            "quantity": pa.array(cols[4], pa.float64()), "avg_cost": pa.array(cols[5], pa.float64()),
            "tags": pa.array(cols[6], pa.string()), "note": pa.array(cols[7], pa.string()),
        })

    _land(landing, 0, edits([(2, T(2024, 1, 2), "remove", "aaa", None, None, None, None)]))
    _land(landing, 1, edits([(1, T(2024, 1, 1), "add_or_update", "AAA", 5.0, 2.0, "t", "n"),
                             (3, T(2024, 1, 3), "add_to_watchlist", " bbb ", None, None, None, None)]))
    store_root = os.path.join(work, "store")
    run_to_end(watchlist.watchlist_changes(spark, landing, store_root, os.path.join(work, "ckpt")))
    initial = spark.createDataFrame(
        [("AAA", 1.0, 1.0, "", "", T(2023, 1, 1))],
        "symbol string, quantity double, avg_cost double, tags string, note string, updated_at timestamp_ntz",
    )
    out = {r.symbol: r for r in watchlist.current_user_stocks(TableStore(spark, store_root), initial).collect()}
    assert set(out) == {"BBB"}  # the older upsert of AAA arrived later but the delete stays
    assert out["BBB"].quantity == 0.0 and out["BBB"].tags == ""


def _days_with_late_bars(folder):
    """Made-up loads: three symbols over 48 days, with bars that come late, too late, again or a day ahead."""
    chance, start = random.Random(5), T(2024, 1, 1, 14, 30)
    for i in range(12):
        rows = []
        for symbol in ("AAA", "BBB", "CCC")[: 2 + i % 2]:
            late = [4 * i - chance.randint(1, 9) for _ in range(3)]
            for day in [*range(4 * i, 4 * i + 4), *late, 4 * i + 4]:
                if day >= 0 and chance.random() < 0.8:
                    price = round(50 + 10 * chance.random() + (40 if day % 16 == 0 else 0), 2)
                    rows.append((symbol, start + dt.timedelta(days=day, minutes=5 * chance.randint(0, 3)), price, price + chance.choice([-1, 1]), 10.0))
        _land(folder, i, _load(f"b{i:02d}", start + dt.timedelta(days=4 * i + 4), rows))


def test_landed_bars_are_read_twice(spark):
    """Once for what each load refreshes and once for the new bars, however many tables are kept."""
    work = tempfile.mkdtemp(prefix="stream-reads-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _days_with_late_bars(landing)
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    store = TableStore(spark, os.path.join(work, "store"))
    landed = spark.read.parquet(landing)
    for tag, ids in (("1", ["b00", "b01", "b02"]), ("2", ["b03", "b04"])):
        loads = landed.where(landed.load_batch_id.isin(ids))
        read.value = 0
        refreshes, high = marts.refresh_runs(store, loads.mapInArrow(counted, loads.schema), tag)
        marts.append_alerts(store, refreshes, high, tag)
        assert read.value == 2 * loads.count()
    assert store.read(marts.ALERTS).count() > 0


def test_a_backlog_takes_few_micro_batches(spark):
    work = tempfile.mkdtemp(prefix="stream-backlog-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for i in range(30):
        _land(landing, i, _load(f"b{i:02d}", T(2024, 1, 2), [("AAA", T(2024, 1, 2, 14, i), 10.0, 10.0 + i, 1.0)]))
    ckpt = os.path.join(work, "ckpt")
    run_to_end(bars.latest_prices(spark, landing, os.path.join(work, "store"), ckpt))
    assert [r.close for r in bars.latest_table(TableStore(spark, os.path.join(work, "store"))).collect()] == [39.0]
    assert len([n for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit()]) == 1
