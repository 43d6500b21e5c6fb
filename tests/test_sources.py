"""Wide vendor downloads to long bars, Parquet export, and the table store."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tickmart.plans.store import TableStore
from tickmart.sources.export import export_raw_subset
from tickmart.sources.vendor import column_prefix, land_vendor_downloads

NAN = float("nan")


def test_column_prefix():
    assert column_prefix("ZEDC-USD") == "zedc_usd"
    assert column_prefix("SARVO.NS") == "sarvo_ns"


def test_wide_to_long(spark):
    # made-up wide download: two symbols, one NaN cell, one all-missing slot, one unknown symbol column
    rows = [
        ("d1", dt.datetime(2024, 1, 2, 14, 30, tzinfo=dt.timezone.utc), 1.0, 2.0, 0.5, 1.5, 10.0, None, None, None, None, None, 7.0),
        ("d1", dt.datetime(2024, 1, 2, 14, 35, tzinfo=dt.timezone.utc), NAN, 2.1, 0.6, 1.6, 11.0, 5.0, 5.0, 5.0, 5.0, 1.0, 7.0),
        ("d2", dt.datetime(2024, 1, 2, 14, 35, tzinfo=dt.timezone.utc), NAN, NAN, NAN, NAN, NAN, None, None, None, None, None, 7.0),
    ]
    cols = ("download_id datetime zedc_usd__open zedc_usd__high zedc_usd__low zedc_usd__close zedc_usd__volume "
            "novx__open novx__high novx__low novx__close novx__volume other__close").split()
    wide = spark.createDataFrame(rows, cols)
    landed_at = dt.datetime(2024, 1, 3, 0, 0)
    out = land_vendor_downloads(wide, ["ZEDC-USD", "NOVX", "HALQ"], landed_at)
    got = sorted((r.load_batch_id, r.symbol, r.datetime, r.open, r.close) for r in out.collect())
    assert got == [
        ("d1", "NOVX", dt.datetime(2024, 1, 2, 14, 35), 5.0, 5.0),
        ("d1", "ZEDC-USD", dt.datetime(2024, 1, 2, 14, 30), 1.0, 1.5),
        ("d1", "ZEDC-USD", dt.datetime(2024, 1, 2, 14, 35), None, 1.6),
    ]
    assert {r.source_load_ts for r in out.collect()} == {landed_at}
    empty = land_vendor_downloads(wide.select("download_id", "datetime"), ["NOVX"], landed_at)
    assert empty.count() == 0 and len(empty.columns) == 9


def test_export_subset_round_trip(spark):
    raw = spark.createDataFrame(
        [
            ("A", dt.datetime(2024, 1, 1, 10), 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2024, 1, 2), "b1"),
            ("A", dt.datetime(2024, 1, 5, 10), 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2024, 1, 6), "b1"),
            ("B", dt.datetime(2024, 1, 1, 10), 2.0, 2.0, 2.0, 2.0, 2.0, dt.datetime(2024, 1, 2), "b1"),
        ],
        "symbol string, datetime timestamp_ntz, open double, high double, low double, close double, volume double, "
        "source_load_ts timestamp_ntz, load_batch_id string",
    )
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    back = export_raw_subset(raw, ["A"], dt.date(2024, 1, 1), dt.date(2024, 1, 4), path)
    assert [r.symbol for r in back.collect()] == ["A"]
    path2 = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    assert export_raw_subset(raw, ["Z"], dt.date(2024, 1, 1), dt.date(2024, 1, 4), path2).count() == 0


def test_store_commits(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.read("t") is None
    store.replace("t", spark.range(3), tag="000000000000001")
    store.append("t", spark.range(3, 5), tag="000000000000002")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
    assert sorted(r.id for r in store.read("t", before="000000000000002").collect()) == [0, 1, 2]
    store.replace("t", spark.range(10, 11), tag="000000000000003")
    assert [r.id for r in store.read("t").collect()] == [10]
    assert store.has_commit("t", "000000000000002") and store.names() == ["t"]
    assert store.read_commit("t", "000000000000002").agg(F.count("*")).first()[0] == 2
