"""Dashboard measures: headline KPIs with year-over-year change, indices, shares,
growth, rankings, the closing revenue waterfall and voucher figures.

Measures that only need the stored monthly or brand tables read those small
pre-aggregated tables; the others read the lines of the two compared months,
filtered on ``year`` and ``month`` before anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.config import BASE, CURRENT, Period
from tillwise.functions import columns as C
from tillwise.operators import enrich, marts
from tillwise.operators.topk import top_k

MONEY = "decimal(28,2)"
WIDE_MONEY = "decimal(38,2)"


def _period_tag(base: Period, current: Period) -> Column:
    return (F.when(C.booked_in(base), F.lit("base"))
            .when(C.booked_in(current), F.lit("current")))


def kpi_yoy(sales: DataFrame, base: Period = BASE, current: Period = CURRENT) -> DataFrame:
    """Revenue, distinct orders and average order value of both months, with yoy.

    Invoices are first summed per (month, invoice), so each distinct count
    becomes a plain count of the invoice-level rows.
    """
    invoices = (sales.where(C.booked_in(base) | C.booked_in(current))
                .select(_period_tag(base, current).alias("tag"), "invoice_number", "revenue")
                .groupBy("tag", "invoice_number")
                .agg(F.sum("revenue").alias("revenue")))
    is_b = F.col("tag") == "base"
    is_c = F.col("tag") == "current"
    known = F.col("invoice_number").isNotNull()
    totals = invoices.agg(
        F.sum(F.when(is_b, F.col("revenue"))).cast(MONEY).alias("base_revenue"),
        F.sum(F.when(is_c, F.col("revenue"))).cast(MONEY).alias("current_revenue"),
        F.count(F.when(is_b & known, F.lit(1))).alias("base_orders"),
        F.count(F.when(is_c & known, F.lit(1))).alias("current_orders"))
    br, cr = F.col("base_revenue"), F.col("current_revenue")
    bo, co = F.col("base_orders"), F.col("current_orders")
    return (totals
            .withColumn("base_aov", C.safe_ratio(br, bo))
            .withColumn("current_aov", C.safe_ratio(cr, co))
            .select("base_revenue", "current_revenue", C.yoy(cr, br).alias("revenue_yoy"),
                    "base_orders", "current_orders", C.yoy(co, bo).alias("orders_yoy"),
                    "base_aov", "current_aov",
                    C.yoy(F.col("current_aov"), F.col("base_aov")).alias("aov_yoy")))


def performance_index(kpis: DataFrame) -> DataFrame:
    """Each headline KPI as ``100 * current / base``, one row per measure."""
    rows = kpis.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"),
                 F.col(f"base_{m}").cast("double").alias("base_value"),
                 F.col(f"current_{m}").cast("double").alias("current_value"))
        for m in ("revenue", "orders", "aov")])).alias("m")).select("m.*")
    return rows.withColumn("index", C.safe_ratio(F.col("current_value"), F.col("base_value"), 100.0))


def _share_of_month(monthly: DataFrame, dimension: str) -> DataFrame:
    grouped = (monthly.groupBy("year", "month", dimension)
               .agg(F.sum("revenue").cast(WIDE_MONEY).alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return grouped.withColumn("share_pct", C.safe_ratio(F.col("revenue"), month_total, 100.0))


def segment_revenue_share(monthly: DataFrame) -> DataFrame:
    """Each segment's revenue and share of its booking month, from the monthly table."""
    return _share_of_month(monthly, "dynamic_customer_type")


def promotion_mix(monthly: DataFrame) -> DataFrame:
    """Each promotion category's revenue and share of its booking month."""
    return _share_of_month(monthly, "promo_category")


def segment_kpi_yoy(sales: DataFrame, base: Period = BASE, current: Period = CURRENT,
                    registrations: DataFrame | None = None) -> DataFrame:
    """Customers, orders, revenue and AOV per membership segment in both months,
    with yoy. The new-member row counts the month's acquired members who bought."""
    two_months = sales.where(C.booked_in(base) | C.booked_in(current))
    if registrations is None:
        # The segment needs each customer's earliest date over all lines.
        registrations = enrich.earliest_registration(sales)
    lines = (marts.segmented_lines(two_months, registrations)
             .select("dynamic_customer_type", _period_tag(base, current).alias("tag"),
                     "customer_id", "invoice_number", "revenue")
             # Both distinct counts then see one row per invoice instead of its lines.
             .groupBy("dynamic_customer_type", "tag", "customer_id", "invoice_number").agg(F.sum("revenue").alias("revenue")))
    per_tag = (lines.groupBy("dynamic_customer_type", "tag")
               .agg(F.countDistinct("customer_id").alias("customers"),
                    F.countDistinct("invoice_number").alias("orders"),
                    F.sum("revenue").alias("revenue")))

    def pick(tag: str, c: str):
        return F.max(F.when(F.col("tag") == tag, F.col(c)))

    wide = per_tag.groupBy("dynamic_customer_type").agg(
        F.coalesce(pick("base", "customers"), F.lit(0)).alias("base_customers"),
        F.coalesce(pick("current", "customers"), F.lit(0)).alias("current_customers"),
        F.coalesce(pick("base", "orders"), F.lit(0)).alias("base_orders"),
        F.coalesce(pick("current", "orders"), F.lit(0)).alias("current_orders"),
        pick("base", "revenue").cast(MONEY).alias("base_revenue"),
        pick("current", "revenue").cast(MONEY).alias("current_revenue"))
    return (wide
            .withColumn("base_aov", C.safe_ratio(F.col("base_revenue"), F.col("base_orders")))
            .withColumn("current_aov", C.safe_ratio(F.col("current_revenue"), F.col("current_orders")))
            .select("dynamic_customer_type", "base_customers", "current_customers",
                    C.yoy(F.col("current_customers"), F.col("base_customers")).alias("customers_yoy"),
                    "base_orders", "current_orders",
                    C.yoy(F.col("current_orders"), F.col("base_orders")).alias("orders_yoy"),
                    "base_revenue", "current_revenue",
                    C.yoy(F.col("current_revenue"), F.col("base_revenue")).alias("revenue_yoy"),
                    "base_aov", "current_aov",
                    C.yoy(F.col("current_aov"), F.col("base_aov")).alias("aov_yoy")))


def region_revenue_yoy(monthly: DataFrame, base: Period = BASE, current: Period = CURRENT) -> DataFrame:
    """Revenue per region in both months with yoy, from the monthly table."""
    rows = monthly.where(C.booked_in(base) | C.booked_in(current))
    return (rows.groupBy("region")
            .agg(F.sum(F.when(C.booked_in(base), F.col("revenue"))).cast(MONEY).alias("base_revenue"),
                 F.sum(F.when(C.booked_in(current), F.col("revenue"))).cast(MONEY).alias("current_revenue"))
            .withColumn("revenue_yoy", C.yoy(F.col("current_revenue"), F.col("base_revenue"))))


def brand_growth(brands: DataFrame, base_year: int = BASE.year,
                 current_year: int = CURRENT.year) -> DataFrame:
    """Revenue per brand in both years, the change and yoy, from the brand table."""
    rows = brands.where(F.col("year").isin(base_year, current_year))
    return (rows.groupBy("brand")
            .agg(F.sum(F.when(F.col("year") == base_year, F.col("total_revenue")))
                 .cast(WIDE_MONEY).alias("base_revenue"),
                 F.sum(F.when(F.col("year") == current_year, F.col("total_revenue")))
                 .cast(WIDE_MONEY).alias("current_revenue"))
            .withColumn("change", (F.col("current_revenue") - F.col("base_revenue")).cast(WIDE_MONEY))
            .withColumn("revenue_yoy", C.yoy(F.col("current_revenue"), F.col("base_revenue"))))


def top_brands_by_segment(brands: DataFrame, year: int = CURRENT.year, k: int = 5) -> DataFrame:
    """The k brands with the most revenue in each segment for one year; ties by
    brand name, NULL revenue and NULL brand last."""
    rows = brands.where(F.col("year") == year)
    ranked = top_k(rows, ["dynamic_customer_type"],
                   [F.col("total_revenue").desc_nulls_last(), F.col("brand").asc_nulls_last()], k)
    return ranked.select("dynamic_customer_type", F.col("rank").cast("int").alias("rank"), "brand",
                         "total_revenue", "total_orders", "total_units")


def revenue_waterfall(pairs: DataFrame) -> DataFrame:
    """The revenue bridge made to close: base, churn loss, new-member gain,
    retained change, the residual of current-only customers that no term covers,
    and current revenue, with the recovery ratio gain / loss."""
    b, c = F.col("base_revenue"), F.col("current_revenue")
    zero = F.lit(0).cast(MONEY)
    terms = pairs.agg(
        F.sum(F.coalesce(b, zero)).cast(WIDE_MONEY).alias("base_revenue"),
        F.sum(F.when(b.isNotNull() & c.isNull(), b).otherwise(zero)).cast(WIDE_MONEY).alias("revenue_loss"),
        F.sum(F.when(b.isNull() & c.isNotNull() & (F.col("is_new_or_non") == 1), c).otherwise(zero))
        .cast(WIDE_MONEY).alias("revenue_gain_from_new_members"),
        F.sum(F.when(b.isNotNull() & c.isNotNull(), c - b).otherwise(zero))
        .cast(WIDE_MONEY).alias("revenue_variance_retained_members"),
        F.sum(F.coalesce(c, zero)).cast(WIDE_MONEY).alias("current_revenue"))
    residual = (F.col("current_revenue") - F.col("base_revenue") + F.col("revenue_loss")
                - F.col("revenue_gain_from_new_members") - F.col("revenue_variance_retained_members"))
    return terms.select(
        "base_revenue", "revenue_loss", "revenue_gain_from_new_members",
        "revenue_variance_retained_members", residual.cast(WIDE_MONEY).alias("residual"),
        "current_revenue",
        C.safe_ratio(F.col("revenue_gain_from_new_members"), F.col("revenue_loss")).alias("recovery_ratio"))


def voucher_performance(txns: DataFrame, period: Period = CURRENT) -> DataFrame:
    """Users, orders, revenue and AOV of each voucher over the period's positive lines."""
    rows = txns.where((F.col("revenue") > 0) & C.in_month("order_date", period))
    return (rows.groupBy("promotion_name")
            .agg(F.countDistinct("customer_id").alias("users"),
                 F.countDistinct("invoice_number").alias("orders"),
                 F.sum("revenue").alias("revenue"))
            .withColumn("aov", C.safe_ratio(F.col("revenue"), F.col("orders"))))


def activation_rate(activation: DataFrame) -> DataFrame:
    """Same-day and remaining shares of the new-member cohort."""
    total = F.col("total_new_members")
    return activation.select(
        "total_new_members", "same_day_users",
        C.safe_ratio(F.col("same_day_users"), total, 100.0).alias("same_day_pct"),
        C.safe_ratio(F.col("not_used_same_day_users"), total, 100.0).alias("not_used_pct"))


def voucher_revenue_by_region(monthly: DataFrame, period: Period = CURRENT) -> DataFrame:
    """Target-voucher revenue per region in one booking month, with its share."""
    rows = monthly.where((F.col("promo_category") == C.TARGET_PROMOTION) & C.booked_in(period))
    grouped = rows.groupBy("region").agg(F.sum("revenue").cast(WIDE_MONEY).alias("revenue"))
    # The grouped table has one row per region, so the unpartitioned window is tiny.
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    return grouped.withColumn("share_pct", C.safe_ratio(F.col("revenue"), total, 100.0))


def leakage_summary(abuse: DataFrame) -> DataFrame:
    """Cases, customers and revenue per abuse reason and segment."""
    return (abuse.groupBy("fraud_reason", "dynamic_customer_type")
            .agg(F.count(F.lit(1)).alias("cases"),
                 F.countDistinct("customer_id").alias("customers"),
                 F.sum("revenue").cast(WIDE_MONEY).alias("revenue")))
