"""Reading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickmart.schema import INPUT_TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of ``root`` (``{root}/{name}.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether ``root`` holds the table, on any file system that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def register_inputs(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register the input tables of ``root`` as temporary views under their own names."""
    registered = []
    for name in names or INPUT_TABLES:
        if table_exists(spark, root, name):
            read_table(spark, root, name).createOrReplaceTempView(name)
            registered.append(name)
    return registered
