"""Further analyses of members, vouchers, stores, products and promotions.

Per-customer questions that compare a line with the customer's own earliest
date are answered on a (customer, day) pre-aggregate: a customer has at most
one row per calendar day there, so even a shared card with a large share of the
lines forms a small group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.config import BASE, CURRENT, POLICY, Period, VoucherPolicy
from tillwise.functions import columns as C
from tillwise.operators import cohorts, enrich, marts
from tillwise.operators.topk import top_k
from tillwise.operators.joins import skew_safe_join

MONEY = "decimal(28,2)"


def _tag(base: Period, current: Period):
    return (F.when(C.booked_in(base), F.lit("base"))
            .when(C.booked_in(current), F.lit("current")))


def segment_transition_matrix(sales: DataFrame, base: Period = BASE, current: Period = CURRENT,
                              registrations: DataFrame | None = None) -> DataFrame:
    """How customers present in both months moved between segments, with their
    revenue in each month. The segment follows the customer's earliest
    registration date, so it is the same for all of a customer's lines in a month."""
    if registrations is None:
        registrations = enrich.earliest_registration(sales)
    two = sales.where(C.booked_in(base) | C.booked_in(current))
    lines = (marts.segmented_lines(two, registrations)
             .where(F.col("customer_id").isNotNull())
             .select("customer_id", "dynamic_customer_type", "revenue", _tag(base, current).alias("tag")))
    is_b, is_c = F.col("tag") == "base", F.col("tag") == "current"
    per_customer = (lines.groupBy("customer_id")
                    .agg(F.max(F.when(is_b, F.col("dynamic_customer_type"))).alias("base_type"),
                         F.max(F.when(is_c, F.col("dynamic_customer_type"))).alias("current_type"),
                         F.max(is_b).alias("in_base"), F.max(is_c).alias("in_current"),
                         F.sum(F.when(is_b, F.col("revenue"))).alias("base_revenue"),
                         F.sum(F.when(is_c, F.col("revenue"))).alias("current_revenue"))
                    .where(F.col("in_base") & F.col("in_current")))
    return (per_customer.groupBy("base_type", "current_type")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("base_revenue").cast(MONEY).alias("base_revenue"),
                 F.sum("current_revenue").cast(MONEY).alias("current_revenue")))


def member_days(sales: DataFrame) -> DataFrame:
    """One row per (member number, order date) with the day's earliest usable
    registration date."""
    return (sales.where(F.col("customer_number").isNotNull())
            .groupBy("customer_number", "order_date")
            .agg(F.min(C.registration_date("created_date")).alias("day_registration")))


def new_member_first_purchase_lag(sales: DataFrame) -> DataFrame:
    """Per member with a usable registration date: the first purchase on or after
    it, the lag in days, and whether the member bought before registering."""
    days = member_days(sales)
    reg = F.min("day_registration").over(Window.partitionBy("customer_number"))
    with_reg = days.withColumn("registration_date", reg).where(F.col("registration_date").isNotNull())
    out = (with_reg.groupBy("customer_number", "registration_date")
           .agg(F.min(F.when(F.col("order_date") >= F.col("registration_date"), F.col("order_date")))
                .alias("first_purchase_date"),
                F.max(F.col("order_date") < F.col("registration_date")).alias("bought_before")))
    return out.select(F.col("customer_number").alias("customer_id"), "registration_date",
                      "first_purchase_date",
                      F.datediff("first_purchase_date", "registration_date").alias("days_to_first_purchase"),
                      "bought_before")


def birthday_reactivation_list(sales: DataFrame, base: Period = BASE, current: Period = CURRENT,
                               policy: VoucherPolicy = POLICY) -> DataFrame:
    """Base-month birthday-voucher buyers who did not use it again in the current
    month, with their positive base revenue and whether they came back at all."""
    buyers = cohorts.two_period_buyers(sales, base, current, policy)
    return (buyers.where(F.col("customer_id").isNotNull() & (F.col("in_base") == 1)
                         & (F.col("bday_base") == 1) & (F.col("bday_current") != 1))
            .select("customer_id", F.col("base_revenue").cast(MONEY).alias("base_revenue"),
                    (F.col("in_current") == 1).alias("returned")))


def inactive_new_member_list(sales: DataFrame, period: Period = CURRENT,
                             policy: VoucherPolicy = POLICY) -> DataFrame:
    """New members of the period who did not use the welcome voucher on a
    registration day, with whether they bought later and used it later."""
    state = cohorts.activation_state(sales, period, policy, strict=False, with_activity=True)
    first = F.col("first_cohort_date")
    return (state.where(F.col("customer_id").isNotNull() & (F.col("used_same_day") == 0))
            .select("customer_id", first.alias("registration_date"),
                    F.coalesce(F.col("last_order_date") > first, F.lit(False)).alias("bought_after"),
                    F.coalesce(F.col("last_welcome_date") > first, F.lit(False)).alias("welcome_used_later")))


def welcome_multiple_use_all_time(sales: DataFrame, policy: VoucherPolicy = POLICY) -> DataFrame:
    """Members who redeemed the one-time welcome voucher on more than one invoice."""
    rows = sales.where(F.col("customer_number").isNotNull()
                       & (F.col("promotion_name") == F.lit(policy.welcome))
                       & (F.col("revenue") > 0))
    return (rows.groupBy("customer_number")
            .agg(F.countDistinct("invoice_number").alias("uses"),
                 F.min("order_date").alias("first_use"),
                 F.max("order_date").alias("last_use"),
                 F.sum("revenue").alias("revenue"))
            .where(F.col("uses") > policy.max_welcome_uses))


def welcome_redemption_lag_histogram(txns: DataFrame, dim: DataFrame,
                                     policy: VoucherPolicy = POLICY) -> DataFrame:
    """Welcome-voucher invoices, customers and revenue by days between
    registration and use; negative days are kept."""
    lookup = dim.where(F.col("registration_date").isNotNull()).select("customer_id", "registration_date")
    rows = (txns.where((F.col("promotion_name") == F.lit(policy.welcome)) & (F.col("revenue") > 0))
            .transform(lambda df: skew_safe_join(df, lookup, "customer_id", "inner"))
            .withColumn("days", F.datediff("order_date", "registration_date")))
    return (rows.groupBy("days")
            .agg(F.countDistinct("customer_id", "invoice_number").alias("invoices"),
                 F.countDistinct("customer_id").alias("customers"),
                 F.sum("revenue").alias("revenue")))


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k members with the highest net revenue in each booking month."""
    per_member = (sales.where(F.col("customer_number").isNotNull()
                              & F.col("year").isNotNull() & F.col("month").isNotNull())
                  .groupBy("year", "month", "customer_number")
                  .agg(F.sum("revenue").alias("revenue"),
                       F.countDistinct("invoice_number").alias("orders")))
    ranked = top_k(per_member, ["year", "month"],
                   [F.col("revenue").desc_nulls_last(), F.col("customer_number").asc()], k)
    return ranked.select("year", "month", F.col("rank").cast("int").alias("rank"),
                         "customer_number", "revenue", "orders")


def repeat_purchase_rate(sales: DataFrame, registrations: DataFrame | None = None) -> DataFrame:
    """Share of each month's customers, per segment, with two or more invoices."""
    lines = (marts.segmented_lines(sales, registrations)
             .where(F.col("year").isNotNull() & F.col("month").isNotNull()))
    per_customer = (lines.groupBy("year", "month", "dynamic_customer_type", "customer_id")
                    .agg(F.countDistinct("invoice_number").alias("invoices")))
    known = F.col("customer_id").isNotNull()
    return (per_customer.groupBy("year", "month", "dynamic_customer_type")
            .agg(F.count(F.when(known, F.lit(1))).alias("customers"),
                 F.count(F.when(known & (F.col("invoices") >= 2), F.lit(1))).alias("repeat_customers"))
            .withColumn("repeat_pct", C.safe_ratio(F.col("repeat_customers"), F.col("customers"), 100.0)))


def monthly_kpi_series(sales: DataFrame) -> DataFrame:
    """Revenue, orders, customers, AOV and guest revenue share per booking month."""
    lines = sales.select("year", "month", "revenue", "invoice_number",
                         C.customer_key().alias("customer_id"),
                         F.when(F.col("customer_number").isNull(), F.col("revenue")).alias("guest_revenue"))
    out = (lines.groupBy("year", "month")
           .agg(F.sum("revenue").alias("revenue"),
                F.countDistinct("invoice_number").alias("orders"),
                F.countDistinct("customer_id").alias("customers"),
                F.sum("guest_revenue").alias("guest_revenue")))
    return out.select("year", "month", "revenue", "orders", "customers",
                      C.safe_ratio(F.col("revenue"), F.col("orders")).alias("aov"),
                      C.safe_ratio(F.coalesce(F.col("guest_revenue"), F.lit(0)), F.col("revenue"), 100.0)
                      .alias("guest_revenue_pct"))


def daily_revenue_trend(sales: DataFrame) -> DataFrame:
    """Revenue, orders and units per sale day and region."""
    return (sales.groupBy("order_date", "region")
            .agg(F.sum("revenue").alias("revenue"),
                 F.countDistinct("invoice_number").alias("orders"),
                 F.sum("quantity").alias("units")))


def brand_segment_yoy(brands: DataFrame, base_year: int = BASE.year,
                      current_year: int = CURRENT.year) -> DataFrame:
    """Revenue and orders per brand and segment in both years, with yoy."""
    rows = brands.where(F.col("year").isin(base_year, current_year))
    b, c = F.col("year") == base_year, F.col("year") == current_year
    out = (rows.groupBy("brand", "dynamic_customer_type")
           .agg(F.max(F.when(b, F.col("total_revenue"))).alias("base_revenue"),
                F.max(F.when(c, F.col("total_revenue"))).alias("current_revenue"),
                F.coalesce(F.max(F.when(b, F.col("total_orders"))), F.lit(0)).alias("base_orders"),
                F.coalesce(F.max(F.when(c, F.col("total_orders"))), F.lit(0)).alias("current_orders")))
    return out.withColumn("revenue_yoy", C.yoy(F.col("current_revenue"), F.col("base_revenue")))


def store_revenue_yoy(sales: DataFrame, stores: DataFrame, base: Period = BASE,
                      current: Period = CURRENT) -> DataFrame:
    """Revenue and orders per store in both months with store attributes and yoy;
    lines with a NULL or unknown store code form one row with a NULL code.

    Lines are first summed per (code, month, invoice), so the store lookup joins
    that much smaller relation.
    """
    invoices = (sales.where(C.booked_in(base) | C.booked_in(current))
                .groupBy("store_code", _tag(base, current).alias("tag"), "invoice_number")
                .agg(F.sum("revenue").alias("revenue")))
    codes = stores.select(F.col("store_code").alias("known_code"))
    keyed = (invoices.join(codes, invoices["store_code"] == codes["known_code"], "left")
             .select("known_code", "tag", "invoice_number", "revenue"))
    is_b, is_c = F.col("tag") == "base", F.col("tag") == "current"
    known = F.col("invoice_number").isNotNull()
    per_store = (keyed.groupBy("known_code")
                 .agg(F.sum(F.when(is_b, F.col("revenue"))).cast(MONEY).alias("base_revenue"),
                      F.sum(F.when(is_c, F.col("revenue"))).cast(MONEY).alias("current_revenue"),
                      F.countDistinct(F.when(is_b & known, F.col("invoice_number"))).alias("base_orders"),
                      F.countDistinct(F.when(is_c & known, F.col("invoice_number"))).alias("current_orders")))
    attrs = stores.select(F.col("store_code").alias("attr_code"), "store_name", "region", "city")
    return (per_store.join(attrs, per_store["known_code"] == attrs["attr_code"], "left")
            .select(F.col("known_code").alias("store_code"), "store_name", "region", "city",
                    "base_revenue", "current_revenue", "base_orders", "current_orders",
                    C.yoy(F.col("current_revenue"), F.col("base_revenue")).alias("revenue_yoy")))


def category_revenue_mix(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per product category and booking year, with each
    category's share of the year. Lines are summed per (year, sku) before the
    product lookup; unknown products and NULL categories fall in category NULL."""
    per_sku = (sales.groupBy("year", "sku")
               .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")))
    cats = products.select(F.col("sku").alias("p_sku"), "category")
    per_cat = (per_sku.join(cats, per_sku["sku"] == cats["p_sku"], "left")
               .groupBy("year", "category")
               .agg(F.sum("revenue").cast(MONEY).alias("revenue"),
                    F.sum("units").cast("long").alias("units")))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return per_cat.withColumn("share_pct", C.safe_ratio(F.col("revenue"), year_total, 100.0))


def promotion_type_mix(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Revenue, lines and invoices per promotion type and booking month; names
    not in the promotion master (variants included) are 'unlisted'."""
    per_name = (sales.groupBy("year", "month", "promotion_name", "invoice_number")
                .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")))
    types = promotions.select(F.col("promotion_name").alias("p_name"), "promo_type")
    typed = (per_name.join(types, per_name["promotion_name"] == types["p_name"], "left")
             .withColumn("promo_type",
                         F.when(F.col("promotion_name").isNull(), F.lit("none"))
                         .otherwise(F.coalesce(F.col("promo_type"), F.lit("unlisted")))))
    return (typed.groupBy("year", "month", "promo_type")
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"),
                 F.sum("lines").cast("long").alias("lines"),
                 F.countDistinct("invoice_number").alias("invoices")))


def return_rate_by_brand(sales: DataFrame) -> DataFrame:
    """Returned lines, units and revenue per brand and booking year, with
    returned revenue as a share of gross sales."""
    r, q = F.col("revenue"), F.col("quantity")
    out = (sales.groupBy("year", "brand")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.count(F.when(r < 0, F.lit(1))).alias("return_lines"),
                F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("long").alias("returned_units"),
                F.sum(F.when(r > 0, r)).cast(MONEY).alias("gross_revenue"),
                (-F.sum(F.when(r < 0, r))).cast(MONEY).alias("returned_revenue")))
    return out.withColumn("return_pct", C.safe_ratio(F.col("returned_revenue"), F.col("gross_revenue"), 100.0))


def voucher_discount_check(sales: DataFrame, products: DataFrame, promotions: DataFrame,
                           policy: VoucherPolicy = POLICY) -> DataFrame:
    """Effective against nominal discount of each membership voucher per booking
    month.

    Over positive voucher lines (revenue and quantity above 0), the effective
    discount is ``100 * (1 - revenue / list value)`` where the list value is
    units times the catalog list price; lines whose product is not in the
    catalog count as ``unpriced_lines`` and stay out of the ratio. Lines are
    summed per (month, voucher, product) before the catalog lookup, so a
    product holding many lines reaches the join as one row per group.
    """
    per_sku = (sales.where(F.col("promotion_name").isin(*policy.names)
                           & (F.col("revenue") > 0) & (F.col("quantity") > 0))
               .groupBy("year", "month", "promotion_name", "sku")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                    F.sum("revenue").alias("revenue")))
    prices = products.select(F.col("sku").alias("p_sku"), "list_price")
    priced = F.col("list_price").isNotNull()
    per_voucher = (per_sku.join(prices, per_sku["sku"] == prices["p_sku"], "left")
                   .groupBy("year", "month", "promotion_name")
                   .agg(F.sum("lines").cast("long").alias("lines"),
                        F.coalesce(F.sum(F.when(~priced, F.col("lines"))), F.lit(0)).cast("long")
                        .alias("unpriced_lines"),
                        F.sum(F.when(priced, F.col("units"))).cast("long").alias("priced_units"),
                        F.sum(F.when(priced, F.col("revenue"))).cast(MONEY).alias("priced_revenue"),
                        F.sum(F.col("units") * F.col("list_price")).cast(MONEY).alias("list_value")))
    nominal = promotions.select(F.col("promotion_name").alias("m_name"),
                                F.col("discount_pct").alias("nominal_discount_pct"))
    effective = F.lit(100.0) - C.safe_ratio(F.col("priced_revenue"), F.col("list_value"), 100.0)
    return (per_voucher.join(nominal, per_voucher["promotion_name"] == nominal["m_name"], "left")
            .select("year", "month", "promotion_name", "lines", "unpriced_lines", "priced_units",
                    "priced_revenue", "list_value", effective.alias("effective_discount_pct"),
                    "nominal_discount_pct",
                    (effective - F.col("nominal_discount_pct")).alias("discount_gap_pct")))
