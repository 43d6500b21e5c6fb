"""Export of raw bars for chosen symbols and dates to Parquet files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickmart.schema import RAW_COLUMNS, RAW_PRICES_5M


def raw_subset(raw: DataFrame, symbols: list[str], start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose symbol is in the list and whose date lies in [start, end]."""
    day = F.to_date("datetime")
    return raw.filter(F.col("symbol").isin(*symbols) & (day >= F.lit(start)) & (day <= F.lit(end))).select(
        *RAW_COLUMNS
    )


def export_raw_subset(raw: DataFrame, symbols: list[str], start: dt.date, end: dt.date, path: str) -> DataFrame:
    """Write the subset to ``path`` (Parquet, partitioned by date) and read it back.

    The datetime filter is on the raw column, so a Parquet raw table prunes row groups;
    an empty selection still writes a schema-bearing file set.
    """
    subset = raw_subset(raw, symbols, start, end)
    out = subset.withColumn("trade_date", F.to_date("datetime"))
    out.repartition("trade_date").write.mode("errorifexists").partitionBy("trade_date").parquet(path)
    spark = raw.sparkSession
    schema = T.StructType(RAW_PRICES_5M.fields + [T.StructField("trade_date", T.DateType())])
    back = spark.read.schema(schema).parquet(path)
    return back.select(*RAW_COLUMNS)
