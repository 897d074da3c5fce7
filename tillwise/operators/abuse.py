"""Voucher-abuse audit over one month of voucher redemptions.

Redemptions are rolled up to invoice level, enriched with the customer
dimension, and labelled with the first rule they break:

1. a non-member used the welcome voucher;
2. a non-member used the birthday voucher;
3. the welcome voucher was used more than ``grace_days`` after registration;
4. a voucher was used before registration;
5. the welcome voucher was used on more than ``max_welcome_uses`` invoices in
   the month (every such invoice is flagged, the first one included).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.config import CURRENT, POLICY, Period, VoucherPolicy
from tillwise.functions import columns as C
from tillwise.operators.joins import skew_safe_join

REDEMPTION_KEYS = ["order_date", "invoice_number", "customer_id", "promotion_name",
                   "dynamic_customer_type"]

NON_MEMBER_WELCOME = "Non-member Welcome Voucher Abuse"
NON_MEMBER_BIRTHDAY = "Non-member Birthday Voucher Abuse"
LATE_WELCOME = "Policy Violation: Late Welcome code"
BEFORE_REGISTRATION = "Used before registration"
MULTIPLE_USAGE = "Policy Violation: Multiple Usage"


def invoice_redemptions(txns: DataFrame, period: Period = CURRENT) -> DataFrame:
    """Positive voucher lines of the period summed per invoice, customer, voucher
    and segment. ``txns`` is the voucher ledger; the period is read from
    ``order_date`` as a half-open range, so it prunes a stored ledger's scan."""
    return (txns
            .where((F.col("revenue") > 0) & C.in_month("order_date", period))
            .groupBy(*REDEMPTION_KEYS)
            .agg(F.sum("revenue").alias("revenue")))


def redemption_features(redemptions: DataFrame, dim: DataFrame, hot: list | None = None) -> DataFrame:
    """Add ``is_member``, ``registration_date``, ``days_since_registration`` and
    ``usage_count`` (distinct invoices of the same customer and voucher within
    the input; 0 for lines that have neither a customer nor an invoice number).

    The usage counts are grouped distinct counts, one small map per customer, so
    a customer with very many invoices is never gathered into one task; they come
    back with the customer's other attributes in one salted join. ``hot`` names the
    customers to spread; without it they are looked for in the redemptions, which
    computes those once more.
    """
    lookup = dim.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "is_member", "registration_date")
    usage = (redemptions.groupBy("customer_id", "promotion_name")
             .agg(F.countDistinct("invoice_number").alias("uses"))
             .where(F.col("customer_id").isNotNull() & F.col("promotion_name").isNotNull())
             .groupBy("customer_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("promotion_name", "uses"))).alias("uses")))
    customers = usage.join(lookup, "customer_id", "left")
    joined = skew_safe_join(redemptions, customers, "customer_id", "left", hot=hot)
    return joined.select(
        *REDEMPTION_KEYS, "revenue", "is_member", "registration_date",
        F.datediff("order_date", "registration_date").alias("days_since_registration"),
        F.coalesce(F.col("uses")[F.col("promotion_name")], F.lit(0)).alias("usage_count"))


def abuse_reason(policy: VoucherPolicy = POLICY) -> Column:
    """First broken rule, or NULL when none applies."""
    seg = F.col("dynamic_customer_type")
    promo = F.col("promotion_name")
    days = F.col("days_since_registration")
    welcome = promo == F.lit(policy.welcome)
    return (F.when((seg == C.NON_MEMBER) & welcome, F.lit(NON_MEMBER_WELCOME))
            .when((seg == C.NON_MEMBER) & (promo == F.lit(policy.birthday)), F.lit(NON_MEMBER_BIRTHDAY))
            .when(welcome & (days > policy.grace_days), F.lit(LATE_WELCOME))
            .when(days < 0, F.lit(BEFORE_REGISTRATION))
            .when(welcome & (F.col("usage_count") > policy.max_welcome_uses), F.lit(MULTIPLE_USAGE)))


ABUSE_COLUMNS = ["order_date", "invoice_number", "customer_id", "promotion_name", "revenue",
                 "dynamic_customer_type", "is_member", "registration_date",
                 "days_since_registration", "fraud_reason"]


def label_abuse(features: DataFrame, policy: VoucherPolicy = POLICY) -> DataFrame:
    """Keep the feature rows that break a rule, labelled with the first one."""
    return (features.withColumn("fraud_reason", abuse_reason(policy))
            .where(F.col("fraud_reason").isNotNull())
            .select(*ABUSE_COLUMNS))


def voucher_abuse(txns: DataFrame, dim: DataFrame, period: Period = CURRENT,
                  policy: VoucherPolicy = POLICY, hot: list | None = None) -> DataFrame:
    """Invoices of the audited month that break a voucher rule; ``hot`` as in ``redemption_features``."""
    return label_abuse(redemption_features(invoice_redemptions(txns, period), dim, hot), policy)
