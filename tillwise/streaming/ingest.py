"""Ingest arriving sell-out files into a stored lines table partitioned by load
day, exactly once across stops and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.quality import utc_date
from tillwise.sources.tables import SALES_COLUMNS, SELL_OUT_LINES
from tillwise.streaming.source import read_arriving_lines, run_until_caught_up


def start_ingest(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append arriving lines, every column unchanged plus ``load_date`` (the UTC
    day of ``loaded_at``), to ``target`` partitioned by ``load_date``.

    The file sink commits each micro-batch in its metadata log together with the
    checkpointed offsets, so a restarted query neither loses nor repeats a batch;
    late lines are ordinary rows.
    """
    lines = read_arriving_lines(spark, source_dir, max_files_per_trigger)
    writer = (lines.withColumn("load_date", utc_date("loaded_at"))
              .writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .partitionBy("load_date"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(target)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The stored lines table; only committed micro-batches are visible."""
    from pyspark.sql import types as T

    schema = T.StructType(list(SELL_OUT_LINES.fields) + [T.StructField("load_date", T.DateType())])
    return spark.read.schema(schema).parquet(target).select(*SALES_COLUMNS, "load_date")


def ingest(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest until it has caught up and return the stored table."""
    run_until_caught_up(start_ingest(spark, source_dir, target, checkpoint, max_files_per_trigger))
    return read_ingested(spark, target)
