"""Catalog questions: list tables, describe a table, preview rows, free SQL.

Input tables are registered as temporary views under their own names; built tables live
in a ``TableStore``. Listing and describing read only metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart.schema import BUILT_TABLES, INPUT_TABLES


def list_tables(spark: SparkSession, inputs: list[str], built: list[str]) -> DataFrame:
    """One row per input table and per built table that exists, lower-case names."""
    rows = [(n.lower(), False) for n in inputs if n in INPUT_TABLES] + [
        (n.lower(), True) for n in built if n in BUILT_TABLES
    ]
    return spark.createDataFrame(rows, "table_name string, is_built boolean")


def describe(spark: SparkSession, df: DataFrame | None) -> DataFrame:
    """Columns of a table in stored order: ordinal from 1, stored name, Spark type name.
    An unknown table (``None``) gives no rows."""
    schema = "ordinal int, column_name string, column_type string"
    fields = df.schema.fields if df is not None else []
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, schema)


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Up to n rows of the table, values unchanged."""
    return df.limit(n)


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """A user's SQL over the registered views."""
    return spark.sql(text)

