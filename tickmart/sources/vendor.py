"""Wide vendor downloads -> long bar rows.

A download has one row per timestamp and five columns per symbol named
``{prefix}__{field}``, where the prefix is the registry symbol in lower case with every
character other than a letter or digit replaced by ``_``. The reshape is one ``inline``
of an array of per-symbol structs: a narrow, per-row operation with no shuffle.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.numeric import nan_to_null
from tickmart.operators.bars import all_fields_missing
from tickmart.schema import BAR_FIELDS, RAW_COLUMNS, RAW_PRICES_5M


def column_prefix(symbol: str) -> str:
    """'ZEDC-USD' -> 'zedc_usd': lower case, non letters/digits replaced by '_'."""
    return re.sub(r"[^0-9a-z]", "_", symbol.lower())


def utc_wall_clock(col: str) -> F.Column:
    """A zone-aware instant as a zone-less UTC wall clock, independent of the session zone."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros(`{col}`), timestamp_ntz'1970-01-01 00:00:00')")


def land_vendor_downloads(wide: DataFrame, registry_symbols: list[str], landed_at: dt.datetime) -> DataFrame:
    """Long, stamped bar rows from wide downloads.

    ``registry_symbols`` are the configured symbols (a small dimension read once on the
    driver to resolve column names). Columns matching no registry symbol are ignored;
    rows with all five fields NULL or NaN are dropped; ``load_batch_id`` is the download
    id and ``source_load_ts`` one landing time for the run.
    """
    names = {c.lower(): c for c in wide.columns}
    structs = []
    for sym in sorted(set(registry_symbols)):
        prefix = column_prefix(sym)
        cols = [names.get(f"{prefix}__{f}") for f in BAR_FIELDS]
        if all(c is None for c in cols):
            continue
        fields = [
            (nan_to_null(F.col(f"`{c}`").cast("double")) if c else F.lit(None).cast("double")).alias(f)
            for c, f in zip(cols, BAR_FIELDS)
        ]
        structs.append(F.struct(F.lit(sym).alias("symbol"), *fields))
    spark = wide.sparkSession
    if not structs:
        return spark.createDataFrame([], RAW_PRICES_5M)
    stamp = F.lit(landed_at.isoformat(sep=" ")).cast("timestamp_ntz")
    time = names.get("datetime") or names["date"]  # daily downloads name it date
    when = utc_wall_clock(time) if dict(wide.dtypes)[time] == "timestamp" else F.col(time).cast("timestamp_ntz")
    long = wide.select(
        F.col("download_id").alias("load_batch_id"), when.alias("datetime"), F.inline(F.array(*structs))
    )
    long = long.filter(~all_fields_missing())
    return long.select(
        "symbol", "datetime", *BAR_FIELDS, stamp.alias("source_load_ts"), "load_batch_id"
    ).select(*RAW_COLUMNS)
