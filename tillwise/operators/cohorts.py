"""Cohorts: period buyers and retention, birthday-voucher users, the per-customer
revenue pairs behind the revenue bridge, and same-day activation of new members.

Two-period comparisons are computed in one scan with one grouped aggregate per
customer instead of a join of two aggregates. A NULL customer key is grouped
per period, so that base and current NULL keys stay apart exactly as they would
in a join on plain equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.config import BASE, CURRENT, POLICY, Period, VoucherPolicy
from tillwise.functions import columns as C
from tillwise.operators import enrich
from tillwise.operators.joins import skew_safe_join

REPEAT_BIRTHDAY = "Repeat Birthday Users"
FIRST_TIME_BIRTHDAY = "First-time Birthday Users"


def _flag(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def period_buyers(sales: DataFrame, period: Period = CURRENT,
                  policy: VoucherPolicy = POLICY) -> DataFrame:
    """Customers with a positive line dated in the period, flagged 1 when any of
    those lines used the birthday voucher."""
    return (sales
            .where((F.col("revenue") > 0) & C.in_month("order_date", period))
            .select(C.customer_key().alias("customer_id"),
                    _flag(F.col("promotion_name") == F.lit(policy.birthday)).alias("bday"))
            .groupBy("customer_id")
            .agg(F.max("bday").cast("int").alias("used_birthday")))


def two_period_buyers(sales: DataFrame, base: Period = BASE, current: Period = CURRENT,
                      policy: VoucherPolicy = POLICY) -> DataFrame:
    """One row per (customer, NULL-key period) with presence and birthday flags
    for both periods, from positive lines dated in either period."""
    is_base = C.in_month("order_date", base)
    is_cur = C.in_month("order_date", current)
    bday = F.col("promotion_name") == F.lit(policy.birthday)
    lines = (sales
             .where((F.col("revenue") > 0) & (is_base | is_cur))
             .select(C.customer_key().alias("customer_id"),
                     is_base.alias("is_base"), is_cur.alias("is_cur"), bday.alias("bday"),
                     "revenue"))
    null_period = F.when(F.col("customer_id").isNull(), F.col("is_base"))
    return (lines
            .groupBy("customer_id", null_period.alias("null_key_period"))
            .agg(F.max(_flag(F.col("is_base"))).alias("in_base"),
                 F.max(_flag(F.col("is_cur"))).alias("in_current"),
                 F.max(_flag(F.col("is_base") & F.col("bday"))).alias("bday_base"),
                 F.max(_flag(F.col("is_cur") & F.col("bday"))).alias("bday_current"),
                 F.sum(F.when(F.col("is_base"), F.col("revenue"))).alias("base_revenue")))


def cohort_retention(sales: DataFrame, base: Period = BASE, current: Period = CURRENT,
                     policy: VoucherPolicy = POLICY) -> DataFrame:
    """Base-month buyers, those who bought again in the current month, base
    birthday-voucher users who used it again, and those who did not.

    Counts are 0 on an empty base cohort while the two sums are NULL.
    """
    per_customer = two_period_buyers(sales, base, current, policy).where(F.col("in_base") == 1)
    known = F.col("customer_id").isNotNull()
    return per_customer.agg(
        F.count(F.when(known, F.lit(1))).alias("base_customers"),
        F.count(F.when(known & (F.col("in_current") == 1), F.lit(1))).alias("total_retained_customers"),
        F.sum(_flag((F.col("bday_base") == 1) & (F.col("bday_current") == 1))).cast("long")
        .alias("loyal_birthday_users"),
        F.sum(_flag((F.col("bday_base") == 1) & (F.col("bday_current") != 1))).cast("long")
        .alias("non_reuse_birthday_users"))


def birthday_user_groups(txns: DataFrame, base_year: int = BASE.year,
                         current_year: int = CURRENT.year, policy: VoucherPolicy = POLICY) -> DataFrame:
    """Each current-year birthday-voucher user, labelled a repeat user when it also
    used the voucher in the base year. Any amount counts; NULL keys are left out."""
    rows = (txns
            .where((F.col("promotion_name") == F.lit(policy.birthday))
                   & F.col("customer_id").isNotNull()
                   & (C.in_year("order_date", base_year) | C.in_year("order_date", current_year)))
            .select("customer_id",
                    _flag(C.in_year("order_date", base_year)).alias("b"),
                    _flag(C.in_year("order_date", current_year)).alias("c")))
    return (rows.groupBy("customer_id")
            .agg(F.max("b").alias("b"), F.max("c").alias("c"))
            .where(F.col("c") == 1)
            .select("customer_id",
                    F.when(F.col("b") == 1, F.lit(REPEAT_BIRTHDAY))
                    .otherwise(F.lit(FIRST_TIME_BIRTHDAY)).alias("birthday_user_group")))


def birthday_user_value(txns: DataFrame, base_year: int = BASE.year,
                        current_year: int = CURRENT.year, policy: VoucherPolicy = POLICY) -> DataFrame:
    """Customers, revenue and revenue per invoice of repeat versus first-time
    birthday-voucher users, over the current year's positive birthday lines.
    A user made so by a zero or negative line still belongs to its group."""
    groups = birthday_user_groups(txns, base_year, current_year, policy)
    lines = txns.where((F.col("promotion_name") == F.lit(policy.birthday))
                       & C.in_year("order_date", current_year)
                       & (F.col("revenue") > 0))
    return (skew_safe_join(lines, groups, "customer_id", "inner")
            .groupBy("birthday_user_group")
            .agg(F.countDistinct("customer_id").alias("customers"),
                 F.sum("revenue").alias("revenue"),
                 F.countDistinct("invoice_number").alias("orders"))
            .select("birthday_user_group", "customers", "revenue",
                    C.safe_ratio(F.col("revenue"), F.col("orders")).alias("aov")))


def customer_revenue_pairs(sales: DataFrame, base: Period = BASE,
                           current: Period = CURRENT) -> DataFrame:
    """Per customer key: net revenue booked in the base and the current month
    (NULL when absent) and whether any current line came from a new member or a
    line without a member number (1/0, NULL when absent from current)."""
    is_base = C.booked_in(base)
    is_cur = C.booked_in(current)
    seg = enrich.member_number_segment()
    lines = (sales.where(is_base | is_cur)
             .select(C.customer_key().alias("customer_id"), is_base.alias("is_base"),
                     is_cur.alias("is_cur"), "revenue",
                     seg.isin(C.NEW_MEMBER, C.NON_MEMBER).alias("new_or_non")))
    null_period = F.when(F.col("customer_id").isNull(), F.col("is_base"))
    return (lines
            .groupBy("customer_id", null_period.alias("null_key_period"))
            .agg(F.sum(F.when(F.col("is_base"), F.col("revenue"))).alias("base_revenue"),
                 F.sum(F.when(F.col("is_cur"), F.col("revenue"))).alias("current_revenue"),
                 F.max(F.when(F.col("is_cur"), _flag(F.col("new_or_non")))).alias("is_new_or_non"))
            .select("customer_id", "base_revenue", "current_revenue",
                    F.col("is_new_or_non").cast("int").alias("is_new_or_non")))


def _bridge_terms(pairs: DataFrame) -> list:
    b, c = F.col("base_revenue"), F.col("current_revenue")
    zero = F.lit(0).cast("decimal(28,2)")
    return [
        F.sum(F.coalesce(b, zero)).alias("base_revenue"),
        F.sum(F.when(b.isNotNull() & c.isNull(), b).otherwise(zero)).alias("revenue_loss"),
        F.sum(F.when(b.isNull() & c.isNotNull() & (F.col("is_new_or_non") == 1), c)
              .otherwise(zero)).alias("revenue_gain_from_new_members"),
        F.sum(F.when(b.isNotNull() & c.isNotNull(), c - b).otherwise(zero))
        .alias("revenue_variance_retained_members"),
    ]


def revenue_bridge(sales: DataFrame, base: Period = BASE, current: Period = CURRENT) -> DataFrame:
    """Base revenue, revenue lost from customers absent in the current month,
    revenue gained from current-only new members and non-members, and the change
    of customers present in both. Current-only old members fall in no term."""
    pairs = customer_revenue_pairs(sales, base, current)
    return pairs.agg(*_bridge_terms(pairs)).select(
        *[F.col(n).cast("decimal(38,2)").alias(n) for n in
          ("base_revenue", "revenue_loss", "revenue_gain_from_new_members",
           "revenue_variance_retained_members")])


def new_member_cohort(sales: DataFrame, period: Period = CURRENT, strict: bool = False) -> DataFrame:
    """Distinct (customer key, registration date) pairs registered in the period."""
    reg = C.registration("created_date", strict)
    return (sales.select(C.customer_key().alias("customer_id"), reg.alias("registration_date"))
            .where(C.in_month("registration_date", period))
            .distinct())


def activation_state(sales: DataFrame, period: Period = CURRENT, policy: VoucherPolicy = POLICY,
                     strict: bool = False, with_activity: bool = False) -> DataFrame:
    """Per customer registering in the period: its in-period registration dates,
    its welcome-voucher order dates and ``used_same_day`` (1 when the two sets
    meet). With ``with_activity`` it also carries the first cohort date and the
    customer's last order date and last welcome-voucher date over all lines.

    One grouped pass instead of a self-join. Both date sets are bounded by the
    number of calendar days, whatever the customer's line count.
    """
    reg = C.registration("created_date", strict)
    lines = sales.select(
        C.customer_key().alias("customer_id"),
        F.when(C.in_month(reg, period), reg).alias("cohort_date"),
        F.when(F.col("promotion_name") == F.lit(policy.welcome), F.col("order_date")).alias("welcome_date"),
        "order_date")
    aggs = [F.collect_set("cohort_date").alias("cohort_dates"),
            F.collect_set("welcome_date").alias("welcome_dates")]
    if with_activity:
        aggs += [F.min("cohort_date").alias("first_cohort_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.max("welcome_date").alias("last_welcome_date")]
    else:
        lines = lines.where(F.col("cohort_date").isNotNull() | F.col("welcome_date").isNotNull())
    per_customer = lines.groupBy("customer_id").agg(*aggs).where(F.size("cohort_dates") > 0)
    used = (F.col("customer_id").isNotNull()
            & F.coalesce(F.arrays_overlap("cohort_dates", "welcome_dates"), F.lit(False)))
    return per_customer.withColumn("used_same_day", _flag(used).cast("int"))


def activation_flags(sales: DataFrame, period: Period = CURRENT, policy: VoucherPolicy = POLICY,
                     strict: bool = False) -> DataFrame:
    """Per customer registering in the period: 1 if a welcome-voucher line of that
    customer is dated on any of its in-period registration dates, else 0. The
    voucher line itself need not carry that registration date."""
    return activation_state(sales, period, policy, strict).select("customer_id", "used_same_day")


def same_day_activation(sales: DataFrame, period: Period = CURRENT, policy: VoucherPolicy = POLICY,
                        strict: bool = True) -> DataFrame:
    """Size of the period's new-member cohort, split by same-day welcome-voucher use.

    ``strict`` (the default) fails the job on registration text that does not
    read as a date."""
    flags = activation_flags(sales, period, policy, strict)
    return flags.agg(
        F.count(F.lit(1)).alias("total_new_members"),
        F.sum(_flag(F.col("used_same_day") == 1)).cast("long").alias("same_day_users"),
        F.sum(_flag(F.col("used_same_day") == 0)).cast("long").alias("not_used_same_day_users"))
