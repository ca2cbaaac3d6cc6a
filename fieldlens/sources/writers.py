"""Sinks: JSON with explicit nulls, partitioned Parquet, the no-op sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_json(df: DataFrame, path: str, partition_by: list[str] | None = None,
               mode: str = "overwrite") -> None:
    """JSON lines that keep null fields, dates as ISO text."""
    writer = (df.write.mode(mode).option("ignoreNullFields", False)
              .option("dateFormat", "yyyy-MM-dd"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_noop(df: DataFrame) -> None:
    """Run the whole plan and discard the rows (for timing)."""
    df.write.format("noop").mode("overwrite").save()


def with_prefix_partition(df: DataFrame, column: str, width: int = 3,
                          name: str = "zip_prefix") -> DataFrame:
    """Add a partition column holding the first ``width`` characters of ``column``."""
    return df.withColumn(name, F.substring(F.col(column), 1, width))
