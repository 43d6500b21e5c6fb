"""Optional mirror of the marts in an external relational database over JDBC.

Used only when a JDBC URL is configured (and the driver jar is on the classpath). Writes
go to a staging table name first, so readers never see a half-written table; the swap
is left to the database administrator's tooling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                num_partitions: int = 8) -> None:
    """Write a DataFrame to ``table`` (overwritten), with bounded write parallelism."""
    df.coalesce(num_partitions).write.jdbc(url, table, mode="overwrite", properties=properties or {})


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int = 8) -> DataFrame:
    """Read ``table``; with a numeric ``partition_column`` the read is split into ranges."""
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
