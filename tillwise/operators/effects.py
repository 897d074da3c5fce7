"""What lies behind a change: voucher effects on matched members, price and volume, chance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.config import BASE, CURRENT, POLICY, Period, VoucherPolicy
from tillwise.functions import columns as C
from tillwise.operators import kpis
from tillwise.sources.store import stored

MONEY = "decimal(28,2)"
REDRAWS = 2_000
SEED = 11
BLOCK_CUSTOMERS = 4_000


def voucher_retention_effect(sales: DataFrame, base: Period = BASE, current: Period = CURRENT,
                             policy: VoucherPolicy = POLICY) -> DataFrame:
    """How many voucher users of the base month buy again, and for how much, beside similar non-users.

    Members are similar if they placed equally many orders in the base month and either
    both registered in it or neither did. Members are summed per kind first, so that the
    comparison joins a few counts and not members with each other.
    """
    in_base, in_current = (C.in_month("order_date", p) & (F.col("revenue") > 0) for p in (base, current))
    used = {name: F.coalesce(F.max(in_base & (F.col("promotion_name") == name)), F.lit(False)) for name in policy.names}
    members = sales.where("customer_number is not null").groupBy("customer_number").agg(
        F.max(in_base).alias("bought"), F.countDistinct(F.when(in_base, F.col("invoice_number"))).alias("orders"),
        F.min(C.registration_date()).alias("registration_date"), F.coalesce(F.max(in_current), F.lit(False)).cast("int").alias("returned"),
        F.coalesce(F.sum(F.when(in_current, F.col("revenue"))), F.lit(0)).cast("double").alias("revenue"),
        *(flag.alias(f"used_{k}") for k, flag in enumerate(used.values()))).where("bought")
    kind = ["orders", F.coalesce(C.in_month("registration_date", base), F.lit(False)).alias("new")]
    sums = lambda k, chosen: [F.count(F.when(chosen, 1)).alias(f"n_{k}"), F.coalesce(F.sum(F.when(chosen, F.col("returned"))), F.lit(0)).alias(f"returned_{k}"),
                              F.coalesce(F.sum(F.when(chosen, F.col("revenue"))), F.lit(0.0)).alias(f"revenue_{k}")]
    kinds = members.groupBy(*kind).agg(*sums("other", ~F.col("used_0") & ~F.col("used_1")), *sums(0, F.col("used_0")), *sums(1, F.col("used_1")))

    def row(k: int, name: str) -> Column:
        users = F.coalesce(F.sum(f"n_{k}"), F.lit(0))
        matched = lambda value: F.sum(F.when(F.col("n_other") > 0, value))
        like = lambda value: matched(F.col(f"n_{k}") * F.col(value) / F.when(F.col("n_other") > 0, F.col("n_other")))
        n = F.coalesce(matched(F.col(f"n_{k}")), F.lit(0))
        mean = lambda value, scale=1.0: C.safe_ratio(value, n, scale)
        return F.struct(F.lit(name).alias("promotion_name"), users.alias("users"), n.alias("matched_users"),
                        mean(matched(F.col(f"returned_{k}")), 100.0).alias("user_return_pct"), mean(like("returned_other"), 100.0).alias("similar_return_pct"),
                        mean(matched(F.col(f"revenue_{k}"))).alias("user_revenue"), mean(like("revenue_other")).alias("similar_revenue"))

    return kinds.agg(F.array(*(row(k, name) for k, name in enumerate(policy.names))).alias("rows")).select(F.inline("rows"))


def brand_price_volume_bridge(sales: DataFrame, catalog: DataFrame, base: Period = BASE, current: Period = CURRENT) -> DataFrame:
    """Each brand's revenue change, split into units sold, price per unit and range.

    A product sold in both months changes by its volume at the old price and by its
    price at the new volume; all other changes are changes of the range. The effects
    add up to the change. Products missing from the catalog are one brand, NULL.
    """
    amount = lambda column, period: F.coalesce(F.sum(F.when(C.booked_in(period), F.col(column))), F.lit(0))
    products = sales.where(C.booked_in(base) | C.booked_in(current)).groupBy("sku").agg(
        amount("revenue", base).alias("r0"), amount("revenue", current).alias("r1"), amount("quantity", base).alias("q0"), amount("quantity", current).alias("q1"))
    both = F.expr("q0 > 0 and q1 > 0")
    r0, r1 = (F.col(c).cast("double") for c in ("r0", "r1"))
    same_price = r0 * F.col("q1") / F.when(both, F.col("q0"))
    effects = products.join(catalog.select("sku", F.col("brand")), "sku", "left").select(
        "brand", "r0", "r1", F.when(both, same_price - r0).otherwise(0.0).alias("volume"), F.when(both, r1 - same_price).otherwise(0.0).alias("price"),
        F.when(both, 0.0).otherwise(r1 - r0).alias("range"))
    return effects.groupBy("brand").agg(
        F.sum("r0").cast(MONEY).alias("base_revenue"), F.sum("r1").cast(MONEY).alias("current_revenue"),
        F.sum("volume").alias("volume_effect"), F.sum("price").alias("price_effect"), F.sum("range").alias("range_effect"))


def return_time_after_discount(purchases: DataFrame) -> DataFrame:
    """How many web shop visits are followed by another after so many days, with and without a discount.

    The Kaplan-Meier estimate: a visit without a later one counts as away for the days
    until the table ends, and leaves the count after them. A member's visits are at most
    one a day, and counts by day are all that the running sums see.
    """
    end = purchases.agg(F.max("purchased_on")).first()[0]
    visits = purchases.groupBy("member_number", "purchased_on").agg(F.max(F.col("discount_amount") > 0).alias("discounted"))
    following = F.lead("purchased_on").over(Window.partitionBy("member_number").orderBy("purchased_on"))
    waits = visits.select("discounted", following.alias("following"), "purchased_on").groupBy(
        "discounted", F.date_diff(F.coalesce("following", F.lit(end).cast("date")), "purchased_on").alias("days")).agg(
        F.count("*").alias("waits"), F.count("following").alias("returned"))
    days = Window.partitionBy("discounted").orderBy("days")
    staying = waits.withColumn("at_risk", F.sum("waits").over(days.rowsBetween(Window.currentRow, Window.unboundedFollowing))).where("returned > 0")
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return staying.select("discounted", "days", "at_risk", "returned", (100 * away).alias("still_away_pct"))


def kpi_yoy_intervals(sales: DataFrame, base: Period = BASE, current: Period = CURRENT, redraws: int = REDRAWS) -> DataFrame:
    """The yearly changes of the headline KPIs, and what the middle 95% of redrawn customers give.

    A customer is drawn as often as a Poisson variable of mean one says, which is what
    drawing with replacement comes to for many customers. Blocks of customers add up
    their own redraws, each from a fixed seed, so no customer list is ever in one place.
    """
    lines = sales.where(C.booked_in(base) | C.booked_in(current)).select(
        C.customer_key().alias("customer_id"), "invoice_number", "revenue", C.booked_in(current).cast("int").alias("now"))
    invoices = lines.groupBy("customer_id", "now", "invoice_number").agg(F.sum("revenue").cast("double").alias("revenue"))
    measures = [f"{m}_{k}" for m in ("revenue", "orders", "lines") for k in (0, 1)]
    of = lambda k, value: F.when(F.col("now") == k, value)
    customers = stored(invoices.groupBy("customer_id").agg(
        *(F.coalesce(F.sum(of(k, F.col("revenue"))), F.lit(0.0)).alias(f"revenue_{k}") for k in (0, 1)),
        *(F.count(of(k, F.col("invoice_number"))).cast("double").alias(f"orders_{k}") for k in (0, 1)),
        *(F.count(of(k, F.lit(1))).cast("double").alias(f"lines_{k}") for k in (0, 1))), "customer-sums")
    blocks = max(1, customers.count() // BLOCK_CUSTOMERS)

    def redraw(block: pa.Table) -> pa.Table:
        block = block.sort_by("customer_id")
        values = np.column_stack([np.asarray(block[m]) for m in measures])
        rng, sums = np.random.default_rng([SEED, block["block"][0].as_py()]), np.zeros((redraws, len(measures)))
        for at in range(0, len(values), BLOCK_CUSTOMERS):
            part = values[at:at + BLOCK_CUSTOMERS]
            sums += rng.poisson(1.0, (redraws, len(part))) @ part
        return pa.table({"redraw": pa.array(range(redraws), pa.int32())} | {m: sums[:, k] for k, m in enumerate(measures)})

    drawn = customers.withColumn("block", F.pmod(F.xxhash64("customer_id"), F.lit(blocks))).groupBy("block").applyInArrow(
        redraw, ", ".join(["redraw int", *(f"{m} double" for m in measures)])).groupBy("redraw").agg(*(F.sum(m).alias(m) for m in measures))
    revenue = [F.when(F.col(f"lines_{k}") > 0, F.col(f"revenue_{k}")) for k in (0, 1)]
    orders = [F.col(f"orders_{k}") for k in (0, 1)]
    changes = {"revenue": C.yoy(revenue[1], revenue[0]), "orders": C.yoy(orders[1], orders[0]),
               "aov": C.yoy(C.safe_ratio(revenue[1], orders[1]), C.safe_ratio(revenue[0], orders[0]))}
    limits = drawn.select(F.inline(F.array(*(F.struct(F.lit(k).alias("kpi"), v.alias("change")) for k, v in changes.items())))).groupBy("kpi").agg(
        F.percentile("change", F.lit(0.025)).alias("low_pct"), F.percentile("change", F.lit(0.975)).alias("high_pct"))
    exact = kpis.kpi_yoy(sales, base, current).select(F.inline(F.array(*(
        F.struct(F.lit(k).alias("kpi"), F.col(f"{k}_yoy").alias("change_pct")) for k in changes))))
    return exact.join(limits, "kpi", "left")
