"""Approximate counts against exact brute force within their stated error."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tillwise.operators import approx, marts
from tillwise.sources.tables import read_sales


@pytest.fixture(scope="module")
def sales(spark, sf001):
    return read_sales(spark, sf001)


def test_distinct_customers_within_five_percent(sales):
    est = {tuple(r[:3]): r[3] for r in approx.approx_distinct_customers_by_segment(sales).collect()}
    exact = {tuple(r[:3]): r[3] for r in marts.segmented_lines(sales)
             .groupBy("year", "month", "dynamic_customer_type")
             .agg(F.countDistinct("customer_id")).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= round(0.05 * v), (k, est[k], v)


def test_percentiles_within_rank_bounds(sales):
    values = (sales.where(F.col("invoice_number").isNotNull() & F.col("revenue").isNotNull())
              .groupBy("year", "month", "region", "invoice_number")
              .agg(F.sum("revenue").cast("double").alias("v")).toPandas())
    est = approx.approx_invoice_value_percentiles(sales).toPandas()
    for _, row in est.iterrows():
        sel = values[(values.year.fillna(-1) == (row.year if row.year == row.year else -1))
                     & (values.month.fillna(-1) == (row.month if row.month == row.month else -1))
                     & (values.region.fillna("<null>") == (row.region if row.region is not None else "<null>"))]
        v = sorted(sel.v)
        n = len(v)
        assert n == row.invoices
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v[lo - 1] <= row[col] <= v[hi - 1]


def test_heavy_hitters(sales):
    got = {(r[0], r[1]): r[2] for r in approx.approx_brand_heavy_hitters(sales, 2.0).collect()}
    counts = sales.groupBy("year", "brand").count().toPandas()
    totals = counts.groupby(counts.year.fillna(-1))["count"].transform("sum")
    counts["share"] = 100.0 * counts["count"] / totals
    for _, r in counts.iterrows():
        key = (None if r.year != r.year else int(r.year), r.brand)
        if r.share >= 2.0:
            assert key in got and abs(got[key] - r.share) <= 0.5
        if r.share < 1.5:
            assert key not in got
