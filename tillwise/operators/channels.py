"""One profile per member over all channels, and sales lines that can leave the house."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import columns as C
from tillwise.operators.quality import utc_date
from tillwise.sources.store import stored

MONEY = "decimal(28,2)"
#: HMAC pads its key to the hash's block and mixes it with these bytes.
BLOCK_BYTES, INNER, OUTER = 64, 0x36, 0x5C


def member_channel_profile(latest: DataFrame, sales: DataFrame, purchases: DataFrame, redemptions: DataFrame) -> DataFrame:
    """What each member spent in stores, the web shop and partner shops, and when they first and last bought.

    ``latest`` has the current registry record of each member; members found in another
    table only have a profile too. Each table is summed per member before they meet, so
    a card with very many lines is one row by then.
    """
    def summed(rows: DataFrame, member: str, day: Column, **amounts: Column) -> DataFrame:
        return rows.where(F.col(member).isNotNull()).groupBy(F.col(member).alias("member_number")).agg(
            F.min(day).alias("first"), F.max(day).alias("last"), *(F.sum(a).cast(MONEY).alias(n) for n, a in amounts.items()))

    paid, discount = F.col("list_amount") - F.col("discount_amount"), F.col("discount_amount")
    channels = [
        summed(sales, "customer_number", F.col("order_date"), store_revenue=F.col("revenue")),
        summed(purchases.distinct(), "member_number", F.col("purchased_on"), online_revenue=paid, discount_received=discount),
        summed(redemptions.distinct(), "member_number", utc_date("redeemed_at"), partner_revenue=paid, discount_received=discount)]
    records = latest.where("member_number is not null").select("member_number", "status", "registration_date")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*channels, records])
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast(MONEY).alias(name)
    return rows.groupBy("member_number").agg(
        F.max("status").alias("status"), F.max("registration_date").alias("registration_date"), total("store_revenue"), total("online_revenue"),
        total("partner_revenue"), total("discount_received"), F.min("first").alias("first_purchase_on"), F.max("last").alias("last_purchase_on"))


def pseudonym(value: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a text under a secret key, in hex; NULL stays NULL."""
    padded = key.ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ mix for b in padded)) for mix in (INNER, OUTER))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def pseudonymous_sales_release(sales: DataFrame, key: bytes, k: int = 5) -> DataFrame:
    """Every sales line with pseudonyms for member and invoice, and the month of registration.

    The same key gives the same pseudonyms in each release; nobody can compute them
    without it. A month that fewer than ``k`` members share is left out. The key has 16
    to 64 bytes and appears in the query's plan, so keep plans and logs as safe as it.
    """
    if not 16 <= len(key) <= BLOCK_BYTES:
        raise ValueError("the key must have 16 to 64 bytes")
    members = sales.where("customer_number is not null").groupBy("customer_number").agg(
        F.trunc(F.min(C.registration_date()), "month").alias("registration_month")).where("registration_month is not null")
    common = members.groupBy("registration_month").count().where(F.col("count") >= k).select("registration_month")
    months = stored(members.join(common, "registration_month"), "registration-months")
    return sales.join(months, "customer_number", "left").select(
        pseudonym(F.col("invoice_number"), key).alias("invoice_number"), "line_no", "order_date", "year", "month",
        pseudonym(F.col("customer_number"), key).alias("customer_number"), "registration_month", "region", "store_code", "brand", "sku",
        "promotion_name", "revenue", "quantity")
