"""Distinct customers of any period, from one small summary per sale day.

A summary is a HyperLogLog sketch. Merging sketches counts a customer once, however many
days they bought on, and merging one twice changes nothing. Any period is therefore
covered by two blocks of 1, 2, 4, 8, ... days that may overlap, and only those blocks
are built from the daily summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions import columns as C
from tillwise.sources.store import stored

#: 2^14 registers: a standard error of 0.8%.
PRECISION = 14
SUMMARIES = "order_date date, customers binary"


def add_sales(sales: DataFrame, folder: str) -> None:
    """Add sales lines to the summaries in ``folder``: new days, or late lines of known ones.

    Summaries of other days are not read. Adding the same lines again changes no result.
    """
    sales.where("order_date is not null").groupBy("order_date").agg(
        F.hll_sketch_agg(C.customer_key(), F.lit(PRECISION)).alias("customers")).write.mode("append").parquet(folder)


def customer_reach_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """(from_date, to_date, customers) for every two sale days, in order or equal, from the summaries alone."""
    days = stored(spark.read.schema(SUMMARIES).parquet(folder).groupBy("order_date").agg(F.hll_union_agg("customers").alias("customers")), "sale-days")
    place = F.row_number().over(Window.orderBy("order_date")).alias("at")
    dates = stored(days.select("order_date", place), "sale-dates")
    n, size = dates.count(), 1
    level = days.join(dates, "order_date").select("at", F.lit(1).alias("size"), "customers")
    blocks = stored(level, "day-blocks")
    level = blocks
    while 2 * size <= n:
        later = level.select((F.col("at") - size).alias("at"), F.col("customers").alias("later"))
        level = stored(level.join(later, "at").select("at", F.lit(2 * size).alias("size"), F.hll_union("customers", "later").alias("customers")), "day-blocks")
        blocks, size = blocks.union(level), 2 * size
    periods = dates.select(F.col("order_date").alias("from_date"), F.col("at").alias("first"), F.explode(F.sequence("at", F.lit(max(1, n)))).alias("last"))
    covered = periods.withColumn("size", F.expr("cast(shiftleft(1, cast(floor(log2(last - first + 1)) as int)) as int)"))
    head = blocks.select(F.col("at").alias("first"), "size", F.col("customers").alias("head"))
    tail = blocks.select(F.col("at").alias("tail_at"), "size", F.col("customers").alias("tail"))
    return covered.withColumn("tail_at", F.col("last") - F.col("size") + 1).join(head, ["first", "size"]).join(tail, ["tail_at", "size"]).join(
        dates.select(F.col("order_date").alias("to_date"), F.col("at").alias("last")), "last").select(
        "from_date", "to_date", F.hll_sketch_estimate(F.hll_union("head", "tail")).alias("customers"))
