"""Data checks: not-null, key uniqueness, value ranges and schema conformance.

Each table's checks are folded into one aggregate (one scan, partial aggregation);
uniqueness is a grouped count on the key. Results are rows
``(table, column, check, failures, status)`` so they can be stored and alerted on.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickmart.operators.staging import stg_prices, stg_prices_5m
from tickmart.schema import RAW_PRICES_5M

logger = logging.getLogger(__name__)


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def counted_checks(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """One aggregate counting the rows that break each named condition (NULL never fails)."""
    agg = df.agg(*[F.count(F.when(fails, 1)).alias(f"c{i}") for i, (_, fails) in enumerate(checks)])
    stack = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(checks))
    return agg.selectExpr(f"stack({len(checks)}, {stack}) AS (check, failures)").withColumn(
        "failures", F.col("failures").cast("bigint")
    )


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of key values that occur more than once (one row, column ``failures``)."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def not_null_checks(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    checks = [(c, F.col(c).isNull()) for c in columns]
    out = counted_checks(df, checks)
    return out.select(
        F.lit(table).alias("table_name"), F.col("check").alias("column_name"), F.lit("not_null").alias("check"),
        "failures",
    )


def unique_check(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    return duplicate_keys(df, keys).select(
        F.lit(table).alias("table_name"), F.lit("+".join(keys)).alias("column_name"), F.lit("unique").alias("check"),
        "failures",
    )


def schema_check(df: DataFrame, table: str, expected: T.StructType = RAW_PRICES_5M) -> DataFrame:
    """Count of expected columns that are missing or of another type (timestamps of
    either kind satisfy a timestamp column)."""
    actual = {f.name: f.dataType for f in df.schema.fields}

    def ok(field: T.StructField) -> bool:
        got = actual.get(field.name)
        if got is None:
            return False
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            return isinstance(got, (T.TimestampType, T.TimestampNTZType))
        return got == field.dataType

    bad = sum(0 if ok(f) else 1 for f in expected.fields)
    return df.sparkSession.createDataFrame(
        [(table, "*", "schema", bad)], "table_name string, column_name string, check string, failures bigint"
    )


def with_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", _status(F.col("failures")))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stacked(counts: DataFrame, rows: list[tuple[str, str, str]]) -> DataFrame:
    stack = ", ".join(f"'{m}', '{k}', coalesce(CAST({c} AS BIGINT), 0)" for m, k, c in rows)
    return counts.selectExpr(f"stack({len(rows)}, {stack}) AS (model, check, failures)")


def range_checks(raw: DataFrame, marts: DataFrame) -> DataFrame:
    """Key uniqueness of the marts and plausible ranges of prices, volume and indicators.

    ``marts`` is the daily table with its indicator columns (one row per symbol and day).
    Each input is grouped once on its key (reusing the distribution it already has) and
    one small aggregate yields all its counts; NULL values never fail a range check.
    """
    o, h, lo, c, v = (F.col(x) for x in ["open", "high", "low", "close", "volume"])
    raw_conditions = {
        "open_positive": o <= 0,
        "high_positive": h <= 0,
        "low_positive": lo <= 0,
        "close_positive": c <= 0,
        "volume_nonnegative": v < 0,
        "high_ge_low": h < lo,
        "high_ge_open_close": (h < o) | (h < c),
        "low_le_open_close": (lo > o) | (lo > c),
    }
    raw_keys = raw.groupBy("symbol", "datetime").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in raw_conditions.items()],
    )
    raw_counts = raw_keys.agg(
        F.count(F.when(F.col("n") > 1, 1)).alias("unique"), *[F.sum(name).alias(name) for name in raw_conditions]
    )
    r, k = F.col("rsi_14"), F.col("stoch_k")
    mart_keys = marts.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("num_bars") <= 0, 1)).alias("num_bars_positive"),
        F.count(F.when((r < 0) | (r > 100), 1)).alias("rsi_in_0_100"),
        F.count(F.when((k < 0) | (k > 100), 1)).alias("stoch_k_in_0_100"),
    )
    mart_counts = mart_keys.agg(
        F.count(F.when(F.col("n") > 1, 1)).alias("unique"),
        *[F.sum(x).alias(x) for x in ("num_bars_positive", "rsi_in_0_100", "stoch_k_in_0_100")],
    )
    raw_rows = [("raw_prices_5m", "unique", "unique")] + [("raw_prices_5m", n, n) for n in raw_conditions]
    mart_rows = [
        ("fct_daily_prices", "unique", "unique"),
        ("fct_indicators_1d", "unique", "unique"),
        ("fct_daily_prices", "num_bars_positive", "num_bars_positive"),
        ("fct_indicators_1d", "rsi_in_0_100", "rsi_in_0_100"),
        ("fct_indicators_1d", "stoch_k_in_0_100", "stoch_k_in_0_100"),
    ]
    out = _stacked(raw_counts, raw_rows).unionByName(_stacked(mart_counts, mart_rows))
    return with_status(out)


def staged_checks(raw: DataFrame) -> DataFrame:
    """Not-null checks of both staged tables as they come out of staging, and the key of the raw table.

    ``raw`` is read once for each table; give it a stored one.
    """
    columns = ["symbol", "trade_datetime", "close_price"]
    return union_all([not_null_checks(stg_prices(raw), "stg_prices", columns), not_null_checks(stg_prices_5m(raw), "stg_prices_5m", columns),
                      unique_check(raw, "raw_prices_5m", ["symbol", "datetime"])])


def alert(results: DataFrame) -> list[str]:
    """Log a warning for each failed check and return their names; there is a row for each check."""
    failed = results.where("status = 'fail'").collect()
    names = [" ".join(str(v) for v in r[:-2]) + f": {r['failures']} failures" for r in failed]
    for name in names:
        logger.warning("data check failed: %s", name)
    return names
