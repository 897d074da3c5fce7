"""Recommendations for web shop members against what they went on to buy."""

from __future__ import annotations

import datetime as dt

from tillwise.operators import tastes
from tillwise.sources.tables import ONLINE_PURCHASES, read_table

DAY = dt.date(2023, 5, 1)


def test_new_brands_are_found_far_more_often_than_by_popularity(spark, sf001):
    purchases = read_table(spark, sf001, "online_purchases")
    own = tastes.brand_shares(purchases.where("purchased_on < '2023-12-01'")).select("member_number", "brand").collect()
    later = tastes.brand_shares(purchases.where("purchased_on >= '2023-12-01'")).select("member_number", "brand").collect()
    offered: dict = {}
    for r in tastes.new_brand_recommendations(purchases.where("purchased_on < '2023-12-01'"), 5).collect():
        offered.setdefault(r["member_number"], set()).add(r["brand"])
    known: dict = {}
    for r in own:
        known.setdefault(r["member_number"], set()).add(r["brand"])
    new = [(r["member_number"], r["brand"]) for r in later if r["member_number"] in known and r["brand"] not in known[r["member_number"]]]
    leading = [b for b, _ in sorted({b: sum(b in k for k in known.values()) for b in {r["brand"] for r in own}}.items(), key=lambda x: -x[1])]
    caught = sum(b in offered.get(m, ()) for m, b in new) / len(new)
    popular = sum(b in [x for x in leading if x not in known[m]][:5] for m, b in new) / len(new)
    assert caught > 1.5 * popular
    assert all(len(brands) <= 5 and not brands & known[m] for m, brands in offered.items())
    # Upper-case spellings count as the brand's usual one.
    assert set().union(*offered.values()) <= {r[0] for r in purchases.select("brand").distinct().collect()}


def test_hand_worked_members(spark):
    bought = {"a": "XY", "b": "XYZ", "c": "X", "d": "Q"}
    rows = [(m, DAY, brand, 1, None, None) for m, brands in bought.items() for brand in brands]
    rows += [rows[0], ("a", DAY, "x", 1, None, None), ("c", DAY, None, 1, None, None)]
    found = {(r["member_number"], r["rank"]): r["brand"] for r in tastes.new_brand_recommendations(spark.createDataFrame(rows, ONLINE_PURCHASES)).collect()}
    # Z goes with X and Y; Y is closer to X than Z is; nobody shares Q.
    assert found == {("a", 1): "Z", ("c", 1): "Y", ("c", 2): "Z"}
    assert tastes.new_brand_recommendations(spark.createDataFrame([], ONLINE_PURCHASES)).count() == 0
