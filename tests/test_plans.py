"""Physical plans: no Python in the core jobs, no Cartesian products, period
filters reaching the Parquet scan, and top-k limited before its shuffle."""

from __future__ import annotations

import pytest

from tests.sales_rows import sales_frame
from tillwise.operators import marts, quality
from tillwise.plans import jobs

CORE = ["customer_dimension", "monthly_performance", "voucher_transactions", "brand_performance",
        "voucher_abuse", "cohort_retention", "birthday_user_value", "revenue_bridge", "same_day_activation",
        "kpi_yoy", "segment_kpi_yoy", "top_brands_by_segment", "revenue_waterfall", "leakage_summary",
        "top_customers", "data_quality_profile"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_or_cartesian(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_period_filter_reaches_scan(spark, sf001):
    text = jobs.cohort_retention(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in text and "order_date" in text.split("PushedFilters: [", 1)[1]
    kpi = plan(jobs.kpi_yoy(spark, sf001))
    assert "EqualTo(year,2022)" in kpi or "Or(And(EqualTo(year,2022)" in kpi


def test_scans_are_pruned(spark, sf001):
    text = plan(jobs.revenue_bridge(spark, sf001))
    schema = text.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    for unused in ("loaded_at", "sku", "brand", "store_code"):
        assert unused not in schema


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    text = plan(jobs.top_customers(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_discount_check_sums_before_the_catalog_lookup(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.voucher_discount_check(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    below_lookup = text[text.index("SortMergeJoin [sku"):]
    first_agg = below_lookup[below_lookup.index("HashAggregate(keys=["):].split("]", 1)[0]
    assert "sku" in first_agg
    assert "FileScan parquet [year" in below_lookup and "quantity" in below_lookup
    scan = below_lookup[below_lookup.index("FileScan parquet [year"):].split("\n", 1)[0]
    assert "loaded_at" not in scan and "created_date" not in scan
    pushed = scan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "promotion_name" in pushed and "revenue" in pushed


def test_lines_without_copies_are_not_shuffled_whole(spark):
    rows = [dict(invoice_number=f"I{i}", order_date="2023-12-01", revenue=i) for i in range(50)]
    sales = sales_frame(spark, rows + [dict(rows[7], line_no=1)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        copies = quality.exact_duplicate_lines(sales)
        assert [(r["invoice_number"], r["copies"], r["loads"]) for r in copies.collect()] == [("I7", 2, 1)]
        # A sort-merge join would shuffle every line with all its columns, however few have copies.
        assert "SortMergeJoin" not in plan(copies)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_customers_without_a_date_stay_out_of_the_lookup(spark):
    sales = sales_frame(spark, [dict(invoice_number="I1", order_date="2023-12-01", revenue=1),
                                dict(invoice_number="I2", order_date="2023-12-01", customer_number="M1", created_date="1/2/2020", revenue=1)])
    facts = marts.monthly_performance(sales, registrations=marts.customer_dimension(sales))
    assert "isnotnull(registration_date" in plan(facts)
    assert {r["dynamic_customer_type"]: r["orders"] for r in facts.collect()} == {"Non-member": 1, "Old member": 1}
