"""Edge cases: empty input, NULL keys, date text, periods and rule boundaries."""

from __future__ import annotations

import pytest

from tests.sales_rows import B, W, sales_frame
from tillwise.functions import columns as C
from tillwise.operators import abuse, cohorts, enrich, kpis, marts


def test_empty_input(spark):
    empty = sales_frame(spark, [])
    for df in (marts.customer_dimension(empty), marts.monthly_performance(empty),
               marts.voucher_transactions(empty), marts.brand_performance(empty),
               abuse.voucher_abuse(marts.voucher_transactions(empty), marts.customer_dimension(empty)),
               cohorts.birthday_user_value(marts.voucher_transactions(empty))):
        assert df.count() == 0
    assert tuple(cohorts.cohort_retention(empty).first()) == (0, 0, None, None)
    assert tuple(cohorts.revenue_bridge(empty).first()) == (None, None, None, None)
    assert tuple(cohorts.same_day_activation(empty, strict=False).first()) == (0, None, None)


def test_null_keys_never_match_across_periods(spark):
    rows = [dict(order_date="2022-12-03", region="North", revenue=10),
            dict(order_date="2023-12-03", region="North", revenue=7)]
    bridge = cohorts.revenue_bridge(sales_frame(spark, rows)).first()
    assert [int(x) for x in bridge] == [10, 10, 7, 0]


def test_activation_matches_any_registration_day(spark):
    rows = [dict(invoice_number="A1", order_date="2023-12-05", customer_number="M1",
                 created_date="12/01/2023", promotion_name=W, revenue=5),
            dict(invoice_number="A2", order_date="2023-12-09", customer_number="M1",
                 created_date="12/05/2023", revenue=5)]
    assert tuple(cohorts.same_day_activation(sales_frame(spark, rows), strict=False).first()) == (1, 1, 0)


def test_birthday_policy_is_not_an_abuse_rule(spark):
    rows = [dict(invoice_number=f"B{i}", order_date=f"2023-12-0{i}", customer_number="M1",
                 created_date="01/01/2020", promotion_name=B, revenue=5) for i in (1, 2)]
    s = sales_frame(spark, rows)
    assert abuse.voucher_abuse(marts.voucher_transactions(s), marts.customer_dimension(s)).count() == 0


def test_usage_is_counted_within_the_audited_month(spark):
    rows = [dict(invoice_number="X1", order_date="2023-11-26", customer_number="M1",
                 created_date="11/25/2023", promotion_name=W, revenue=5),
            dict(invoice_number="X2", order_date="2023-12-02", customer_number="M1",
                 created_date="11/25/2023", promotion_name=W, revenue=5)]
    s = sales_frame(spark, rows)
    assert abuse.voucher_abuse(marts.voucher_transactions(s), marts.customer_dimension(s)).count() == 0


def test_period_columns_differ_by_query(spark):
    rows = [dict(invoice_number="N1", order_date="2022-11-30", year=2022, month=12, customer_number="M1",
                 created_date="01/01/2020", revenue=9)]
    s = sales_frame(spark, rows)
    assert int(cohorts.revenue_bridge(s).first()["base_revenue"]) == 9
    assert cohorts.cohort_retention(s).first()["base_customers"] == 0


@pytest.mark.parametrize("text", ["02/30/2023", "13/01/2023", "2023-12-05", "12/05/2023 10:00",
                                  "12/05/23", "", "n/a", "1/5/20223", "005/01/2023"])
def test_unreadable_registration_text(spark, text):
    df = spark.createDataFrame([(text,)], "created_date string")
    assert df.select(C.registration_date("created_date")).first()[0] is None


@pytest.mark.parametrize("text,expected", [("1/5/2022", "2022-01-05"), (" 01/05/2022 ", "2022-01-05"),
                                           ("12/31/2023", "2023-12-31"), ("2/29/2024", "2024-02-29")])
def test_readable_registration_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "created_date string")
    assert str(df.select(C.registration_date("created_date")).first()[0]) == expected


def test_empty_promotion_name_is_another_promotion(spark):
    s = sales_frame(spark, [dict(invoice_number="P1", order_date="2023-12-01", promotion_name="", revenue=1),
                            dict(invoice_number="P2", order_date="2023-12-01", promotion_name="10% New Member",
                                 revenue=1)])
    cats = {r[0] for r in enrich.categorize_promotions(s).select("promo_category").collect()}
    assert cats == {C.OTHER_PROMOTION}


def test_strict_parse_fails_on_bad_text(spark):
    s = sales_frame(spark, [dict(invoice_number="P1", order_date="2023-12-01", created_date="n/a", revenue=1)])
    with pytest.raises(Exception, match="unreadable registration date"):
        enrich.parse_registrations(s, strict=True).collect()
    assert enrich.parse_registrations(s).first()["registration_date"] is None


def test_yoy_is_null_on_zero_base(spark):
    df = spark.createDataFrame([(0.0, 5.0), (None, 5.0), (2.0, 3.0)], "b double, c double")
    got = [r[0] for r in df.select(C.yoy(df["c"], df["b"])).collect()]
    assert got == [None, None, 50.0]


def test_waterfall_closes_on_real_tables(spark, sf001):
    from tillwise.sources.tables import read_sales

    w = kpis.revenue_waterfall(cohorts.customer_revenue_pairs(read_sales(spark, sf001))).first()
    assert (w["base_revenue"] - w["revenue_loss"] + w["revenue_gain_from_new_members"]
            + w["revenue_variance_retained_members"] + w["residual"]) == w["current_revenue"]


def test_reports_on_an_empty_table(spark):
    from tillwise.operators import models, quality

    none = sales_frame(spark, [dict(order_date="2023-12-01")]).where("false")
    assert quality.data_quality_profile(none).where("rows = 0").count() == len(none.columns)
    assert models.brand_recommendations(none).count() == 0


def test_local_storage_is_refused_on_a_cluster():
    from types import SimpleNamespace

    from tillwise.session import shared_dir

    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError):
        shared_dir(SimpleNamespace(conf={}, sparkContext=context))
