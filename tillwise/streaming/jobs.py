"""Run the streaming jobs over a folder of arriving files until caught up.

Each runner takes the source folder and a root folder for its checkpoint, state
and output; calling it again with the same root after more files arrived
resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import CURRENT, Period
from tillwise.streaming import incremental, ingest
from tillwise.streaming.source import run_until_caught_up, start_batches


def sell_out_stream_ingest(spark: SparkSession, source_dir: str, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest arriving lines into ``root``/lines, partitioned by load day."""
    return ingest.ingest(spark, source_dir, f"{root}/lines", f"{root}/checkpoint", max_files_per_trigger)


def monthly_performance_stream(spark: SparkSession, source_dir: str, root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``root``/monthly_performance current; returns the stored table."""
    output = f"{root}/monthly_performance"
    handler = incremental.monthly_performance_handler(spark, f"{root}/state", output)
    run_until_caught_up(start_batches(spark, source_dir, f"{root}/checkpoint", handler, max_files_per_trigger,
                                      narrow=incremental.monthly_lines))
    return incremental.read_monthly_output(spark, output)


def daily_voucher_revenue_stream(spark: SparkSession, source_dir: str, root: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``root``/daily_voucher_revenue current; returns the stored table."""
    output = f"{root}/daily_voucher_revenue"
    handler = incremental.daily_voucher_revenue_handler(spark, f"{root}/state", output)
    run_until_caught_up(start_batches(spark, source_dir, f"{root}/checkpoint", handler, max_files_per_trigger,
                                      narrow=incremental.daily_voucher_lines))
    return incremental.read_daily_output(spark, output)


def voucher_abuse_stream(spark: SparkSession, source_dir: str, root: str, period: Period = CURRENT,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the audited month's verdicts current under ``root``/verdicts;
    revisions of earlier verdicts are kept under ``root``/state/revisions."""
    handler = incremental.voucher_abuse_handler(spark, f"{root}/state", f"{root}/verdicts", period)
    run_until_caught_up(start_batches(spark, source_dir, f"{root}/checkpoint", handler, max_files_per_trigger))
    return incremental.read_verdicts(spark, f"{root}/verdicts")
