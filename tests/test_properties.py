"""Properties over generated sales tables: keys are unique, revenue is
conserved, shares add up, the bridge closes and partitioning changes nothing."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.sales_rows import B, S, W, sales_frame
from tillwise.operators import abuse, cohorts, kpis, marts

DATES = [dt.date(2022, 11, 30), dt.date(2022, 12, 1), dt.date(2022, 12, 15), dt.date(2022, 12, 31),
         dt.date(2023, 11, 20), dt.date(2023, 12, 1), dt.date(2023, 12, 16), dt.date(2023, 12, 31)]
CREATED = [None, "n/a", "", "12/01/2023", "12/1/2023", " 11/20/2022 ", "2023-12-05", "01/05/2020", "12/15/2022"]

line = st.fixed_dictionaries({
    "invoice_number": st.sampled_from(["I1", "I2", "I3", "I4", "I5", None]),
    "order_date": st.sampled_from(DATES),
    "customer_number": st.sampled_from(["M1", "M2", "M2 ", None]),
    "created_date": st.sampled_from(CREATED),
    "region": st.sampled_from(["North", "South", "south", None]),
    "brand": st.sampled_from(["Alpha", "Beta", None]),
    "promotion_name": st.sampled_from([W, B, S, "", W.upper(), None]),
    "revenue": st.sampled_from([-10, 0, 5, 12.5, 100, None]),
})
tables = st.lists(line, min_size=0, max_size=25)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


@SETTINGS
@given(tables)
def test_dimension_keys_unique_and_revenue_conserved(spark, rows):
    s = sales_frame(spark, rows)
    dim = marts.customer_dimension(s)
    assert dim.count() == dim.select("customer_id").distinct().count()
    assert dim.where(F.col("customer_id").startswith("GUEST_") & F.col("is_member")).count() == 0
    assert _total(marts.monthly_performance(s), "revenue") == _total(s, "revenue")
    assert _total(marts.brand_performance(s), "total_revenue") == _total(s, "revenue")
    voucher_lines = s.where(F.col("promotion_name").isin(W, B)).count()
    assert marts.voucher_transactions(s).count() == voucher_lines


@SETTINGS
@given(tables)
def test_counts_and_shares_add_up(spark, rows):
    s = sales_frame(spark, rows)
    r = cohorts.cohort_retention(s).first()
    buyers = cohorts.two_period_buyers(s).where("in_base = 1 and bday_base = 1").count()
    assert (r["loyal_birthday_users"] or 0) + (r["non_reuse_birthday_users"] or 0) == buyers
    a = cohorts.same_day_activation(s, strict=False).first()
    assert (a["same_day_users"] or 0) + (a["not_used_same_day_users"] or 0) == a["total_new_members"]
    for share in (kpis.segment_revenue_share(marts.monthly_performance(s)),
                  kpis.promotion_mix(marts.monthly_performance(s))):
        for row in share.groupBy("year", "month").agg(F.sum("share_pct").alias("t")).collect():
            assert row["t"] is None or abs(row["t"] - 100.0) < 1e-6
    fraud = abuse.voucher_abuse(marts.voucher_transactions(s), marts.customer_dimension(s))
    assert fraud.where(F.col("fraud_reason").isNull()).count() == 0


@SETTINGS
@given(tables)
def test_waterfall_closes(spark, rows):
    w = kpis.revenue_waterfall(cohorts.customer_revenue_pairs(sales_frame(spark, rows))).first()
    if w["base_revenue"] is not None:
        assert (w["base_revenue"] - w["revenue_loss"] + w["revenue_gain_from_new_members"]
                + w["revenue_variance_retained_members"] + w["residual"]) == w["current_revenue"]


@SETTINGS
@given(tables)
def test_repartitioning_changes_nothing(spark, rows):
    s = sales_frame(spark, rows)
    for build in (marts.monthly_performance, marts.customer_dimension, cohorts.customer_revenue_pairs):
        a = sorted(map(tuple, build(s).collect()), key=repr)
        b = sorted(map(tuple, build(s.repartition(7)).collect()), key=repr)
        assert a == b
