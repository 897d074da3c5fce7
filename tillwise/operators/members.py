"""Membership registry: the current record per member, a versioned history, the
customer dimension enriched from it, and the birthday-voucher policy check.

The registry arrives as repeated exports; identical rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.config import POLICY, VoucherPolicy
from tillwise.functions import columns as C
from tillwise.operators.joins import hot_keys, skew_safe_join

ATTRIBUTES = ["created_date", "birth_month", "home_store", "status"]
MONEY = "decimal(28,2)"


def member_registry_latest(registry: DataFrame) -> DataFrame:
    """One row per member number: its latest exported version (greatest
    ``updated_at``; ties by status, home store, created date, birth month, NULL
    lowest), its parsed registration date and its number of distinct versions.

    A grouped ``max`` over a struct picks the row with partial aggregation,
    so a member with many versions never gathers them in one task.
    """
    versions = registry.distinct()
    pick = F.max(F.struct("updated_at", "status", "home_store", "created_date", "birth_month"))
    latest = (versions.groupBy("member_number")
              .agg(pick.alias("v"), F.count(F.lit(1)).alias("versions")))
    return latest.select(
        "member_number", F.col("v.created_date").alias("created_date"),
        C.registration_date(F.col("v.created_date")).alias("registration_date"),
        F.col("v.birth_month").alias("birth_month"), F.col("v.home_store").alias("home_store"),
        F.col("v.status").alias("status"), F.col("v.updated_at").alias("updated_at"), "versions")


def member_history_scd2(registry: DataFrame) -> DataFrame:
    """Versioned member history with validity intervals.

    Rows ordered by export time (ties by status, home store, created date, birth
    month, NULL first); a row equal to the previous kept row in all four
    attributes is merged into it. The window is per member, whose versions are
    few.
    """
    versions = registry.distinct()
    order = [F.col("updated_at").asc_nulls_first()] + [F.col(c).asc_nulls_first()
                                                       for c in ["status", "home_store", "created_date",
                                                                 "birth_month"]]
    w = Window.partitionBy("member_number").orderBy(*order)
    same_as_prev = F.lit(True)
    for c in ATTRIBUTES:
        same_as_prev = same_as_prev & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    kept = (versions.withColumn("keep", first | ~same_as_prev)
            .where(F.col("keep")))
    w2 = Window.partitionBy("member_number").orderBy(*order)
    return (kept.withColumn("valid_to", F.lead("updated_at").over(w2))
            .select("member_number", *ATTRIBUTES, F.col("updated_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def dim_customer_enriched(dim: DataFrame, latest: DataFrame) -> DataFrame:
    """The customer dimension with the member's current registry record."""
    reg = latest.select(F.col("member_number").alias("customer_id"), "birth_month", "home_store", "status",
                        F.col("registration_date").alias("registry_registration_date"))
    joined = dim.join(reg, on="customer_id", how="left")
    a, b = F.col("registration_date"), F.col("registry_registration_date")
    return joined.select("customer_id", "registration_date", "first_order_date", "is_member",
                         "birth_month", "home_store", "status", "registry_registration_date",
                         F.when(a.isNotNull() & b.isNotNull(), a != b).alias("date_mismatch"))


def birthday_voucher_policy_check(sales: DataFrame, latest: DataFrame,
                                  policy: VoucherPolicy = POLICY) -> DataFrame:
    """Birthday-voucher invoices that break the stated policy, with the first
    broken rule: a guest, not registered, birth month unknown, outside the birth
    month, or a second invoice in the same calendar year (all such invoices)."""
    lines = sales.where((F.col("promotion_name") == F.lit(policy.birthday))
                        & (F.col("revenue") > 0) & F.col("invoice_number").isNotNull())
    invoices = (lines.groupBy("customer_number", "invoice_number", "order_date")
                .agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    yearly = (invoices.where(F.col("customer_number").isNotNull())
              .groupBy("customer_number", F.year("order_date").alias("use_year"))
              .agg(F.countDistinct("invoice_number").alias("uses"))
              .where(F.col("use_year").isNotNull())
              .groupBy("customer_number")
              .agg(F.map_from_entries(F.collect_list(F.struct("use_year", "uses"))).alias("uses")))
    members = latest.select(F.col("member_number").alias("customer_number"), "birth_month",
                            F.lit(True).alias("registered"))
    members = yearly.join(members, "customer_number", "left")
    rows = (invoices.withColumn("use_year", F.year("order_date"))
            .transform(lambda df: skew_safe_join(
                df, members, "customer_number", "left", hot=hot_keys(lines, "customer_number")))
            .withColumn("uses_in_year", F.col("uses")[F.col("use_year")]))
    reason = (F.when(F.col("customer_number").isNull(), F.lit("Guest"))
              .when(F.col("registered").isNull(), F.lit("Not registered"))
              .when(F.col("birth_month").isNull(), F.lit("Birth month unknown"))
              .when(F.month("order_date") != F.col("birth_month"), F.lit("Outside birth month"))
              .when(F.col("uses_in_year") > 1, F.lit("Repeat use in year")))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("customer_number", "invoice_number", "order_date", "revenue", "birth_month", "reason"))
