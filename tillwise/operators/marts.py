"""The four stored tables: customer dimension, monthly fact, voucher ledger and
brand fact.

All four are grouped aggregates over the sales lines. Sums and minimums use
partial (map-side) aggregation, so a key holding a large share of the lines is
collapsed before the shuffle; distinct invoice counts are planned by Spark as a
two-level aggregate on (group, invoice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.config import GUEST_PREFIX, POLICY, VoucherPolicy
from tillwise.functions import columns as C
from tillwise.operators import enrich


def customer_dimension(sales: DataFrame, guest_prefix: str = GUEST_PREFIX) -> DataFrame:
    """One row per customer key (a NULL key is one row of its own).

    ``registration_date`` is the earliest usable date over the key's lines,
    ``first_order_date`` its earliest order date and ``is_member`` whether any of
    its lines carried a member number.
    """
    return (sales
            .select(C.customer_key(guest_prefix=guest_prefix).alias("customer_id"),
                    C.registration_date("created_date").alias("registration_date"),
                    "order_date",
                    F.col("customer_number").isNotNull().alias("has_number"))
            .groupBy("customer_id")
            .agg(F.min("registration_date").alias("registration_date"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("has_number").alias("is_member")))


def segmented_lines(sales: DataFrame, registrations: DataFrame | None = None,
                    guest_prefix: str = GUEST_PREFIX) -> DataFrame:
    """Lines with ``customer_id``, the customer's earliest ``registration_date``
    and ``dynamic_customer_type`` (segment from the customer dimension).

    ``registrations`` may be a stored customer dimension; by default it is
    computed from the same lines.
    """
    if registrations is None:
        registrations = enrich.earliest_registration(sales, guest_prefix)
    else:
        registrations = registrations.select("customer_id", "registration_date")
    lines = enrich.resolve_customers(sales, guest_prefix)
    return (enrich.attach_customer_registration(lines, registrations)
            .withColumn("dynamic_customer_type", C.segment("registration_date")))


def monthly_performance(sales: DataFrame, policy: VoucherPolicy = POLICY,
                        registrations: DataFrame | None = None) -> DataFrame:
    """Revenue and distinct invoices by booking month, region, promotion category
    and membership status at the time of sale."""
    lines = segmented_lines(sales, registrations)
    return (lines
            .select("year", "month", "region",
                    C.promo_category("promotion_name", policy).alias("promo_category"),
                    "dynamic_customer_type", "revenue", "invoice_number")
            .groupBy("year", "month", "region", "promo_category", "dynamic_customer_type")
            .agg(F.sum("revenue").alias("revenue"),
                 F.countDistinct("invoice_number").alias("orders")))


def voucher_lines(sales: DataFrame, policy: VoucherPolicy = POLICY) -> DataFrame:
    """Every line that used either membership voucher, with its customer key, for
    figures that don't depend on the membership status."""
    return enrich.resolve_customers(sales.where(F.col("promotion_name").isin(*policy.names)))


def voucher_transactions(sales: DataFrame, policy: VoucherPolicy = POLICY,
                         registrations: DataFrame | None = None) -> DataFrame:
    """Every line that used either membership voucher, with its customer key and
    membership status at the time of sale. Repeats, zero and negative lines stay.
    """
    if registrations is None:
        registrations = enrich.earliest_registration(sales)
    else:
        registrations = registrations.select("customer_id", "registration_date")
    return (enrich.attach_customer_registration(voucher_lines(sales, policy), registrations)
            .select("order_date", "invoice_number", "customer_id", "promotion_name", "revenue",
                    C.segment("registration_date").alias("dynamic_customer_type")))


def brand_performance(sales: DataFrame) -> DataFrame:
    """Revenue, distinct invoices and units by booking year, brand and the
    segment judged from each line's own registration date."""
    return (enrich.segment_by_line(sales)
            .groupBy("year", "brand", "dynamic_customer_type")
            .agg(F.sum("revenue").alias("total_revenue"),
                 F.countDistinct("invoice_number").alias("total_orders"),
                 F.sum("quantity").alias("total_units")))
