"""A hand-worked table of 21 lines with results computed by hand from the rules.

The rows cover a loyal birthday user (C1) with an invoice spanning categories
and a refund, a churned birthday user (C2), an unpadded date and a return
without the voucher (C3), same-day activation (C4), days 15 and 16 after
registration (C5), a sale before registration (C6), a November sale and an old
member in no bridge term (C7), a member with an unreadable date (C8), a member
with two dates and a zero line (C9), guests, and a line with neither number.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.sales_rows import B, S, W, sales_frame
from tillwise.config import BASE, CURRENT
from tillwise.operators import abuse, cohorts, insights, kpis, marts

GOLDEN = [
    ("I01", "2022-12-05", "C1", "03/10/2021", "South", "Alpha", B, 100, 1),
    ("I01", "2022-12-05", "C1", "03/10/2021", "South", "Beta", None, 50, 2),
    ("I02", "2023-12-06", "C1", "03/10/2021", "South", "Alpha", B, 120, 1),
    ("I03", "2023-12-22", "C1", "03/10/2021", "South", "Alpha", B, -20, -1),
    ("I04", "2022-12-10", "C2", "12/10/2022", "North", "Alpha", B, 80, 1),
    ("I05", "2022-12-11", "C3", "1/5/2022", "North", "Beta", B, 60, 1),
    ("I06", "2023-12-12", "C3", "1/5/2022", "North", "Beta", W, 40, 1),
    ("I07", "2023-12-01", "C4", "12/01/2023", "South", "Alpha", W, 70, 1),
    ("I07", "2023-12-01", "C4", "12/01/2023", "South", "Beta", W, 30, 1),
    ("I08", "2023-12-16", "C5", "12/01/2023", "South", "Alpha", W, 45, 1),
    ("I09", "2023-12-17", "C5", "12/01/2023", "South", "Alpha", W, 55, 1),
    ("I10", "2023-12-03", "C6", "01/02/2024", "North", "Alpha", B, 90, 1),
    ("I11", "2022-11-20", "C7", "06/15/2020", "South", "Beta", S, 15, 1),
    ("I12", "2023-12-08", "C7", "06/15/2020", "South", "Beta", S, 200, 4),
    ("I13", "2023-12-09", "C8", "n/a", "North", "Beta", W, 20, 1),
    ("I14", "2022-12-15", "C9", "05/05/2022", "South", "Alpha", B, 0, 1),
    ("I15", "2023-12-15", "C9", "12/15/2023", "South", "Alpha", B, 65, 1),
    ("I16", "2022-12-20", None, None, "South", "Alpha", None, 30, 1),
    ("I17", "2023-12-20", None, None, "South", "Alpha", W, 25, 1),
    ("I18", "2023-12-31", None, None, "North", "Beta", B, 35, 1),
    (None, "2023-12-30", None, None, "North", "Alpha", None, 10, 1),
]


@pytest.fixture(scope="module")
def sales(spark):
    keys = ["invoice_number", "order_date", "customer_number", "created_date", "region", "brand",
            "promotion_name", "revenue", "quantity"]
    return sales_frame(spark, [dict(zip(keys, r)) for r in GOLDEN]).cache()


def d(x: str) -> dt.date:
    return dt.date.fromisoformat(x)


def test_customer_dimension(sales):
    rows = {r["customer_id"]: r for r in marts.customer_dimension(sales).collect()}
    assert len(rows) == 13
    assert rows["C8"]["registration_date"] is None and rows["C8"]["is_member"] is True
    assert rows["C9"]["registration_date"] == d("2022-05-05")
    assert rows["GUEST_I16"]["is_member"] is False
    assert None in rows


def test_monthly_performance(sales):
    got = {tuple(r[:5]): (int(r["revenue"]), r["orders"]) for r in marts.monthly_performance(sales).collect()}
    expected = {
        (2022, 11, "South", "Other Promotion", "Old member"): (15, 1),
        (2022, 12, "North", "Target Promotion", "New member"): (80, 1),
        (2022, 12, "North", "Target Promotion", "Old member"): (60, 1),
        (2022, 12, "South", "No Promotion", "Non-member"): (30, 1),
        (2022, 12, "South", "No Promotion", "Old member"): (50, 1),
        (2022, 12, "South", "Target Promotion", "Old member"): (100, 2),
        (2023, 12, "North", "No Promotion", "Non-member"): (10, 0),
        (2023, 12, "North", "Target Promotion", "Non-member"): (55, 2),
        (2023, 12, "North", "Target Promotion", "Old member"): (40, 1),
        (2023, 12, "North", "Target Promotion", "Other"): (90, 1),
        (2023, 12, "South", "Other Promotion", "Old member"): (200, 1),
        (2023, 12, "South", "Target Promotion", "New member"): (200, 3),
        (2023, 12, "South", "Target Promotion", "Non-member"): (25, 1),
        (2023, 12, "South", "Target Promotion", "Old member"): (165, 3),
    }
    assert got == expected


def test_voucher_transactions(sales):
    rows = marts.voucher_transactions(sales).collect()
    assert len(rows) == 16
    assert sum(r["revenue"] for r in rows) == Decimal("815.00")


def test_brand_performance(sales):
    got = {tuple(r[:3]): (int(r["total_revenue"]), r["total_orders"], r["total_units"])
           for r in marts.brand_performance(sales).collect()}
    expected = {
        (2022, "Alpha", "New member"): (80, 1, 1),
        (2022, "Alpha", "Non-member"): (30, 1, 1),
        (2022, "Alpha", "Old member"): (100, 2, 2),
        (2022, "Beta", "Old member"): (125, 3, 4),
        (2023, "Alpha", "New member"): (235, 4, 4),
        (2023, "Alpha", "Non-member"): (35, 1, 2),
        (2023, "Alpha", "Old member"): (100, 2, 0),
        (2023, "Alpha", "Other"): (90, 1, 1),
        (2023, "Beta", "New member"): (30, 1, 1),
        (2023, "Beta", "Non-member"): (55, 2, 2),
        (2023, "Beta", "Old member"): (240, 2, 5),
    }
    assert got == expected


def test_voucher_abuse(sales):
    rows = abuse.voucher_abuse(marts.voucher_transactions(sales), marts.customer_dimension(sales)).collect()
    got = {r["invoice_number"]: (int(r["revenue"]), r["days_since_registration"], r["fraud_reason"]) for r in rows}
    assert got == {
        "I06": (40, 706, abuse.LATE_WELCOME),
        "I08": (45, 15, abuse.MULTIPLE_USAGE),
        "I09": (55, 16, abuse.LATE_WELCOME),
        "I10": (90, -30, abuse.BEFORE_REGISTRATION),
        "I13": (20, None, abuse.NON_MEMBER_WELCOME),
        "I17": (25, None, abuse.NON_MEMBER_WELCOME),
        "I18": (35, None, abuse.NON_MEMBER_BIRTHDAY),
    }


def test_cohort_retention(sales):
    assert tuple(cohorts.cohort_retention(sales).first()) == (4, 2, 1, 2)


def test_birthday_user_value(sales):
    got = {r[0]: (r[1], int(r[2]), r[3]) for r in cohorts.birthday_user_value(marts.voucher_transactions(sales)).collect()}
    assert got == {"Repeat Birthday Users": (2, 185, 92.5), "First-time Birthday Users": (2, 125, 62.5)}


def test_revenue_bridge_and_waterfall(sales):
    assert [int(x) for x in cohorts.revenue_bridge(sales).first()] == [320, 110, 270, -5]
    w = kpis.revenue_waterfall(cohorts.customer_revenue_pairs(sales)).first()
    assert int(w["residual"]) == 310 and int(w["current_revenue"]) == 785


def figures(df) -> list[tuple]:
    """All rows, by their first column, with rounded numbers."""
    rows = [tuple(round(float(v), 2) if isinstance(v, (float, Decimal)) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: r[0])


def test_dashboard_totals(sales):
    total = kpis.kpi_yoy(sales, BASE, CURRENT)
    assert figures(total) == [(320, 785, 145.31, 5, 12, 140, 64, 65.42, 2.21)]
    assert figures(kpis.performance_index(total)) == [("aov", 64, 65.42, 102.21), ("orders", 5, 12, 240), ("revenue", 320, 785, 245.31)]
    segments = {r[0]: r[1:] for r in figures(kpis.segment_kpi_yoy(sales, BASE, CURRENT).select(
        "dynamic_customer_type", "base_customers", "current_customers", "base_orders", "current_orders", "base_revenue", "current_revenue"))}
    assert segments == {"Old member": (3, 4, 3, 5, 210, 405), "Non-member": (1, 3, 1, 3, 30, 90),
                        "New member": (1, 2, 1, 3, 80, 200), "Other": (0, 1, 0, 1, None, 90)}


def test_dashboard_regions_and_brands(sales):
    monthly, brands = marts.monthly_performance(sales), marts.brand_performance(sales)
    assert figures(kpis.region_revenue_yoy(monthly, BASE, CURRENT)) == [("North", 140, 195, 39.29), ("South", 180, 590, 227.78)]
    assert figures(kpis.voucher_revenue_by_region(monthly, CURRENT)) == [("North", 185, 32.17), ("South", 390, 67.83)]
    assert figures(kpis.brand_growth(brands, 2022, 2023)) == [("Alpha", 210, 460, 250, 119.05), ("Beta", 125, 325, 200, 160)]
    top = [r[:4] for r in figures(kpis.top_brands_by_segment(brands, 2023, 1))]
    assert sorted(top) == [("New member", 1, "Alpha", 235), ("Non-member", 1, "Beta", 55), ("Old member", 1, "Beta", 240), ("Other", 1, "Alpha", 90)]


def test_dashboard_vouchers(sales):
    txns = marts.voucher_transactions(sales)
    assert figures(kpis.voucher_performance(txns, CURRENT)) == [(W, 5, 6, 285, 47.5), (B, 4, 4, 310, 77.5)]
    assert figures(kpis.activation_rate(cohorts.same_day_activation(sales, strict=False))) == [(3, 1, 33.33, 66.67)]
    leaks = kpis.leakage_summary(abuse.voucher_abuse(txns, marts.customer_dimension(sales), CURRENT))
    assert {r[:2]: r[2:] for r in figures(leaks)} == {
        (abuse.NON_MEMBER_WELCOME, "Non-member"): (2, 2, 45), (abuse.NON_MEMBER_BIRTHDAY, "Non-member"): (1, 1, 35),
        (abuse.LATE_WELCOME, "New member"): (1, 1, 55), (abuse.LATE_WELCOME, "Old member"): (1, 1, 40),
        (abuse.BEFORE_REGISTRATION, "Other"): (1, 1, 90), (abuse.MULTIPLE_USAGE, "New member"): (1, 1, 45)}


def test_same_day_activation(spark, sales):
    assert tuple(cohorts.same_day_activation(sales, strict=False).first()) == (3, 1, 2)
    with pytest.raises(Exception, match="unreadable registration date"):
        cohorts.same_day_activation(sales, strict=True).collect()


def test_three_segment_rules_disagree(sales):
    """C8's unreadable date makes it a non-member by the dimension and by its
    own line, but 'Other' under the member-number rule; C9's second date makes
    its 2023 line new by its own date while its earliest date says old."""
    from tillwise.operators import enrich

    def seg(df):
        return {(r["invoice_number"], r["brand"]): r["dynamic_customer_type"] for r in df.collect()}

    by_dim = seg(enrich.segment_by_dimension(sales))
    by_line = seg(enrich.segment_by_line(sales))
    by_number = seg(enrich.segment_by_member_number(sales))
    assert by_dim[("I13", "Beta")] == "Non-member" and by_number[("I13", "Beta")] == "Other"
    assert by_dim[("I15", "Alpha")] == "Old member" and by_line[("I15", "Alpha")] == "New member"


def test_period_buyers(sales):
    """Positive December lines only; a customer is flagged if any of them used the birthday voucher."""
    rows = {r["customer_id"]: r["used_birthday"] for r in cohorts.period_buyers(sales, CURRENT).collect()}
    assert rows == {"C1": 1, "C3": 0, "C4": 0, "C5": 0, "C6": 1, "C7": 0, "C8": 0, "C9": 1, "GUEST_I17": 0, "GUEST_I18": 1, None: 0}


def test_new_member_cohort(sales):
    """Each date in December counts for its customer once; C6 registered later, C8's text is no date."""
    rows = {(r["customer_id"], r["registration_date"]) for r in cohorts.new_member_cohort(sales, CURRENT).collect()}
    assert rows == {("C4", d("2023-12-01")), ("C5", d("2023-12-01")), ("C9", d("2023-12-15"))}


def test_inactive_new_members(sales):
    """C4 used the welcome voucher on its first day; C5 did later, C9 never, and only C5 bought again."""
    rows = {tuple(r) for r in insights.inactive_new_member_list(sales, CURRENT).collect()}
    assert rows == {("C5", d("2023-12-01"), True, True), ("C9", d("2023-12-15"), False, False)}
