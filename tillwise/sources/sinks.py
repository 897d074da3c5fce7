"""Writing sales lines partitioned by booking month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.tables import SALES_COLUMNS, SELL_OUT_LINES


def write_lines_by_month(lines: DataFrame, target: str) -> None:
    """Write lines into ``target`` partitioned by ``year`` and ``month``.

    Dynamic partition overwrite replaces exactly the partitions present in the
    input and keeps all others; NULL year or month form their own partition.
    Rows are rebalanced by the partition columns first, so each task writes few
    partition folders and adaptive execution splits a month that is too large.
    """
    (lines.hint("rebalance", "year", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(target))


def read_lines_by_month(spark: SparkSession, target: str) -> DataFrame:
    """The partitioned folder read back with the declared column order and types."""
    return spark.read.schema(SELL_OUT_LINES).parquet(target).select(*SALES_COLUMNS)
