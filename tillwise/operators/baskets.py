"""Brands that customers combine: in one basket, and one after the other."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.store import stored


def least_count(total: int, min_pct: int) -> int:
    """The smallest number that is at least ``min_pct`` percent of ``total``."""
    return max(1, -(-total * min_pct // 100))


def support(total: int, min_pct: int) -> float:
    """That number as a share for Spark's miners, which round up ``share * total`` again.

    Half a count less keeps a share such as 0.01 from being rounded to one more.
    """
    return (least_count(total, min_pct) - 0.5) / max(1, total)


def brand_bundles(sales: DataFrame, min_pct: int = 1) -> DataFrame:
    """Sets of two or more brands that at least ``min_pct`` percent of all baskets contain.

    A basket holds the distinct brands of an invoice's lines with positive revenue.
    ``lift`` compares how often a set occurs with what its brands' own shares suggest.
    """
    baskets = stored(sales.where("revenue > 0 and brand is not null and invoice_number is not null").groupBy("invoice_number").agg(
        F.collect_set("brand").alias("items")).select("items"), "baskets")
    total = baskets.count()
    sets = stored(FPGrowth(minSupport=support(total, min_pct)).fit(baskets).freqItemsets, "brand-sets")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("brand"), (F.col("freq") / total).alias("share"))
    bundles = sets.where(F.size("items") > 1).select(F.sort_array("items").alias("brands"), F.col("freq").alias("baskets"))
    expected = bundles.select("brands", F.explode("brands").alias("brand")).join(single, "brand").groupBy("brands").agg(F.product("share").alias("expected"))
    share = F.col("baskets") / F.lit(total)
    return bundles.join(expected, "brands").select("brands", "baskets", (100 * share).alias("support_pct"), (share / F.col("expected")).alias("lift"))


def brand_journeys(purchases: DataFrame, min_pct: int = 1) -> DataFrame:
    """Sequences of two or more brands that at least ``min_pct`` percent of the members follow.

    Each brand is bought on a later day than the one before; other purchases may lie
    between.
    """
    days = purchases.where("brand is not null and member_number is not null").groupBy("member_number", "purchased_on").agg(
        F.collect_set("brand").alias("brands"))
    members = stored(days.groupBy("member_number").agg(F.sort_array(F.collect_list(F.struct("purchased_on", "brands"))).alias("days")).select(
        F.transform("days", lambda d: d["brands"]).alias("sequence")), "journeys")
    total, longest = members.agg(F.count("*"), F.max(F.size("sequence"))).first()
    found = PrefixSpan(minSupport=support(total, min_pct), maxPatternLength=max(1, longest or 0)).findFrequentSequentialPatterns(members)
    steps = found.where((F.size("sequence") > 1) & F.forall("sequence", lambda s: F.size(s) == 1))
    return steps.select(F.flatten("sequence").alias("brands"), F.col("freq").alias("members"), (100 * F.col("freq") / F.lit(total)).alias("member_pct"))
