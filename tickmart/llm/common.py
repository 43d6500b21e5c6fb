"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.session import scratch_path

#: Most rows that a small side may have to be sent to every executor. The rows of such
#: sides are narrow (under 100 bytes), so this keeps a broadcast under 50 MB.
BROADCAST_ROWS = 500_000


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps start from the files, so losing an executor recomputes nothing before
    them, and the planner knows the true size of the table.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: The column that ``numbered`` adds; no table has one of this name.
ROW = "number_of_this_row"


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a different number in ``ROW`` for each row, saved so that the numbers stay."""
    return saved(df.sparkSession, df.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def small_side(df: DataFrame, size: Column | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``BROADCAST_ROWS`` rows, else unchanged.

    A row with arrays counts as ``size`` rows. Give it a saved table, so that the count costs
    next to nothing.
    """
    rows = df.count() if size is None else df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold, by the CRC-32 of its key as text; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))
