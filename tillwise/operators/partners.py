"""Vouchers redeemed at partner shops: accounts that share phones, and rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.config import POLICY, VoucherPolicy
from tillwise.functions import columns as C
from tillwise.operators.components import connected_components
from tillwise.sources.store import stored

MONEY = "decimal(28,2)"


def account_rings(redemptions: DataFrame) -> DataFrame:
    """(member_number, ring_id): members joined by a chain of shared phones, two or more per ring.

    ``ring_id`` is the ring's smallest member number. Every phone first becomes a star
    around its smallest member, so one with n members gives n links, not n squared.
    """
    links = stored(redemptions.select("member_number", "device_id").dropna().distinct(), "phones")
    first = stored(links.groupBy("device_id").agg(F.min("member_number").alias("first")), "first-members")
    edges = links.join(first, "device_id").where("member_number <> first").select(F.col("member_number").alias("a"), F.col("first").alias("b"))
    return connected_components(edges).select(F.col("node").alias("member_number"), F.col("component").alias("ring_id"))


def voucher_account_rings(redemptions: DataFrame, policy: VoucherPolicy = POLICY) -> DataFrame:
    """Members of each ring with its size and what the ring got out of the welcome voucher.

    Rows equal in all columns count once. The voucher's uses include those without a
    phone, and an id that several members of a ring redeemed counts once.
    """
    rings = stored(account_rings(redemptions), "rings")
    uses = redemptions.where(F.col("promotion_name") == policy.welcome).distinct().join(rings, "member_number").groupBy("ring_id").agg(
        F.countDistinct("redemption_id").alias("welcome_redemptions"), F.sum("discount_amount").alias("welcome_discount"))
    totals = stored(rings.groupBy("ring_id").agg(F.count("*").alias("ring_members")).join(uses, "ring_id", "left"), "ring-totals")
    return rings.join(totals, "ring_id").select(
        "member_number", "ring_id", "ring_members", F.coalesce("welcome_redemptions", F.lit(0)).alias("welcome_redemptions"),
        F.coalesce("welcome_discount", F.lit(0)).cast(MONEY).alias("welcome_discount"))


def partner_voucher_validation(redemptions: DataFrame, registry: DataFrame, policy: VoucherPolicy = POLICY) -> DataFrame:
    """Each redemption with the first voucher rule it breaks, by the member's record at that moment.

    The record is the latest registry version not after the redemption; of versions
    exported at once, the one that ``member_registry_latest`` takes. A member's versions
    and first uses are few, so they travel as one row and each redemption picks from them.
    """
    rows = redemptions.distinct()
    welcome, birthday = (F.col("promotion_name") == name for name in policy.names)
    versions = registry.where("member_number is not null").distinct().groupBy("member_number").agg(
        F.sort_array(F.collect_list(F.struct("updated_at", "status", "home_store", "created_date", "birth_month"))).alias("versions"))
    first_use = F.min("redeemed_at").alias("first")
    used = rows.where(F.col("member_number").isNotNull())
    first_welcome = used.where(welcome).groupBy("member_number").agg(F.min("redeemed_at").alias("first_welcome"))
    first_birthday = used.where(birthday).groupBy("member_number", F.year("redeemed_at").alias("year")).agg(first_use).groupBy("member_number").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "first"))).alias("first_birthday"))
    members = stored(versions.join(first_welcome, "member_number", "full").join(first_birthday, "member_number", "full"), "member-records")

    found = rows.join(members, "member_number", "left").withColumn(
        "record", F.try_element_at(F.filter("versions", lambda v: v["updated_at"] <= F.col("redeemed_at")), F.lit(-1)))
    found = found.withColumns({"registration_date": C.registration_date(F.col("record.created_date")), "birth_month": F.col("record.birth_month"),
                               "day": F.to_date("redeemed_at")})
    registered, late = F.col("registration_date"), F.date_diff("day", "registration_date")
    reason = (
        F.when(welcome & registered.isNull(), "Non-member Welcome Voucher Abuse")
        .when(welcome & (late > policy.grace_days), "Policy Violation: Late Welcome code")
        .when(birthday & registered.isNull(), "Non-member Birthday Voucher Abuse")
        .when((welcome | birthday) & (late < 0), "Used before registration")
        .when(welcome & (F.col("first_welcome") < F.col("redeemed_at")), "Policy Violation: Multiple Usage")
        .when(birthday & F.col("birth_month").isNull(), "Birth month unknown")
        .when(birthday & (F.month("day") != F.col("birth_month")), "Outside birth month")
        .when(birthday & (F.try_element_at("first_birthday", F.year("day")) < F.col("redeemed_at")), "Repeat use in year"))
    return found.select("redemption_id", "redeemed_at", "member_number", "promotion_name", F.col("record.status").alias("status"),
                        "birth_month", "registration_date", reason.alias("reason"))
