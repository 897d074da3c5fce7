"""Approximate dashboard counts for very large line volumes.

Distinct counts use HyperLogLog++ sketches and percentiles use mergeable
quantile summaries: both are partial aggregates, so every task sends one small
sketch per group to the shuffle instead of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators import marts

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_segment(sales: DataFrame, registrations: DataFrame | None = None,
                                         rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per booking month and segment."""
    lines = marts.segmented_lines(sales, registrations)
    return (lines.groupBy("year", "month", "dynamic_customer_type")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers")))


def approx_invoice_value_percentiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Invoice count and estimated median, 90th and 99th percentile invoice value
    per booking month and region."""
    invoices = (sales.where(F.col("invoice_number").isNotNull() & F.col("revenue").isNotNull())
                .groupBy("year", "month", "region", "invoice_number")
                .agg(F.sum("revenue").cast("double").alias("value")))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    out = (invoices.groupBy("year", "month", "region")
           .agg(F.count(F.lit(1)).alias("invoices"), q.alias("q")))
    return out.select("year", "month", "region", "invoices",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_brand_heavy_hitters(sales: DataFrame, threshold_pct: float = 2.0) -> DataFrame:
    """Brands holding at least ``threshold_pct`` percent of a booking year's lines.

    Counting lines per (year, brand) is already a cheap combining aggregate, so
    the shares reported are exact, which meets any error allowance. Year totals
    are joined as a one-row-per-year relation rather than computed by a window,
    so no task gathers all brands of a year.
    """
    per_brand = sales.groupBy("year", "brand").agg(F.count(F.lit(1)).alias("lines"))
    per_year = (sales.groupBy("year").agg(F.count(F.lit(1)).alias("year_lines"))
                .withColumnRenamed("year", "total_year"))
    joined = per_brand.join(per_year, per_brand["year"].eqNullSafe(per_year["total_year"]), "inner")
    share = F.lit(100.0) * F.col("lines").cast("double") / F.col("year_lines").cast("double")
    return (joined.withColumn("est_share_pct", share)
            .where(F.col("est_share_pct") >= threshold_pct)
            .select("year", "brand", "est_share_pct"))
