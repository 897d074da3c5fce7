"""Brands to offer web shop members next, from what members with like tastes buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.topk import top_k
from tillwise.sources.store import stored


def brand_shares(purchases: DataFrame) -> DataFrame:
    """(member_number, brand, share): each brand's share of a member's purchases; repeated rows count once."""
    bought = purchases.distinct().where("brand is not null and member_number is not null").groupBy("member_number", F.initcap(F.trim("brand")).alias("brand")).agg(
        F.count("*").alias("n"))
    total = bought.groupBy("member_number").agg(F.sum("n").alias("total"))
    return bought.join(total, "member_number").select("member_number", "brand", (F.col("n") / F.col("total")).alias("share"))


def similar_brands(shares: DataFrame, neighbours: int) -> DataFrame:
    """(brand, other, likeness): the ``neighbours`` brands whose buyers are most alike, by the cosine of shares.

    A member adds one row for each two of their brands, which Spark sums before it shuffles.
    """
    pairs = shares.join(shares.select("member_number", F.col("brand").alias("other"), F.col("share").alias("with")), "member_number")
    products = stored(pairs.groupBy("brand", "other").agg(F.sum(F.col("share") * F.col("with")).alias("product")), "brand-products")
    size = products.where("brand = other").select("brand", F.sqrt("product").alias("size"))
    likeness = products.join(size, "brand").join(size.toDF("other", "other_size"), "other").select(
        "brand", "other", (F.col("product") / (F.col("size") * F.col("other_size"))).alias("likeness"))
    return top_k(likeness.where("brand <> other"), ["brand"], [F.col("likeness").desc(), F.col("other").asc()], neighbours).drop("rank")


def new_brand_recommendations(purchases: DataFrame, k: int = 5, neighbours: int = 20) -> DataFrame:
    """The ``k`` brands that each member has not bought yet and is most likely to like.

    A brand's score adds up how alike it is to the member's own brands, weighted by their
    shares. Members whose brands have no like ones get fewer rows.
    """
    shares = stored(brand_shares(purchases), "brand-shares")
    likes = stored(similar_brands(shares, neighbours), "similar-brands")
    scores = shares.join(likes, "brand").groupBy("member_number", F.col("other").alias("brand")).agg(F.sum(F.col("share") * F.col("likeness")).alias("score"))
    fresh = scores.join(shares.select("member_number", "brand"), ["member_number", "brand"], "left_anti")
    return top_k(fresh, ["member_number"], [F.col("score").desc(), F.col("brand").asc()], k).select("member_number", F.col("rank").cast("int").alias("rank"), "brand", "score")
